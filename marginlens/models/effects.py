"""Least-squares estimates of the effect of one percentage point of discount."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    covar_pop,
    explode,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    to_json,
    var_pop,
    when,
)

from marginlens.operators.joins import look_up
from marginlens.operators.matrices import solve_conjugate_gradient, gram_times
from marginlens.operators.running import with_running_totals
from marginlens.operators.staging import ScratchSpace

OUTCOMES = ("quantity", "net_sales", "profit")
MEASURES = ("discount_pct", *OUTCOMES)

# Fixed effects of the adjusted regression, in addition to the customer fixed effects.
ITEM_COLUMNS = ("category", "sub_category")
MONTH_COLUMNS = ("order_month_year",)

# Residual variance below this fraction of the original variance is treated as floating-point error.
EPSILON = 1e-11
# The solver stops once further fitting could explain at most this fraction of the discount variance.
TOLERANCE = 1e-20


def fit_quantity_response(orders: DataFrame, min_orders: int = 30) -> DataFrame:
    """Fit a linear regression of log quantity on discount percentage for each sub-category."""
    log_quantity = log("quantity")
    discount = col("discount_pct").cast("double")
    # Comparing min and max is exact, whereas the floating-point variance of a constant may not be 0.
    is_constant = F.min("quantity") == F.max("quantity")
    intercept = when(is_constant, log(F.min("quantity"))).otherwise(
        regr_intercept(log_quantity, discount)
    )
    return (
        orders.groupBy(*ITEM_COLUMNS)
        .agg(
            count("*").alias("total_orders"),
            intercept.alias("intercept"),
            when(is_constant, 0.0)
            .otherwise(regr_slope(log_quantity, discount))
            .alias("slope"),
            when(~is_constant, regr_r2(log_quantity, discount)).alias("r_squared"),
            (F.min("discount_pct") < F.max("discount_pct")).alias("varies"),
        )
        .filter((col("total_orders") >= min_orders) & col("varies"))
        .drop("varies")
    )


def estimate_adjusted_effect(orders: DataFrame) -> DataFrame:
    """Regress each outcome on discount, with and without customer, sub-category and month fixed effects.

    By the Frisch-Waugh-Lovell theorem, the adjusted slope equals the slope on the residual discount after removing
    the fixed effects. A slope is null if the discount has no remaining variance.
    """
    with ScratchSpace(orders.sparkSession, "effects") as scratch:
        staged_orders = scratch.stage(
            orders.select(
                "customer_key",
                *ITEM_COLUMNS,
                *MONTH_COLUMNS,
                *[col(c).cast("double") for c in MEASURES],
            )
        )
        stats = staged_orders.agg(
            count("*").alias("orders"),
            (F.min("discount_pct") < F.max("discount_pct")).alias("varies"),
            var_pop("discount_pct").alias("variance"),
            struct(*[avg(column).alias(column) for column in MEASURES]).alias("means"),
            array(*[covar_pop("discount_pct", outcome) for outcome in OUTCOMES]).alias(
                "covariances"
            ),
        ).first()

        raw_slopes = adjusted_slopes = [None] * len(OUTCOMES)
        if stats.varies:
            raw_slopes = [
                covariance / stats.variance for covariance in stats.covariances
            ]
            centred = staged_orders.withColumns(
                {column: col(column) - stats.means[column] for column in MEASURES}
            )
            sum_of_squares = stats.variance * stats.orders
            cross_products = _compute_residual_products(
                _aggregate_demeaned_cells(centred, scratch),
                TOLERANCE * sum_of_squares,
                scratch,
            )
            if cross_products[0] > EPSILON * sum_of_squares:
                adjusted_slopes = list(cross_products[1:] / cross_products[0])
    result = {
        "outcome": list(OUTCOMES),
        "total_orders": [stats.orders] * len(OUTCOMES),
        "raw_slope": pa.array(raw_slopes, pa.float64()),
        "adjusted_slope": pa.array(adjusted_slopes, pa.float64()),
    }
    return orders.sparkSession.createDataFrame(pa.table(result))


def _aggregate_demeaned_cells(orders: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Count ``orders`` and sum each measure's deviation from the customer mean, by customer, item and month.

    ``times_<measure>`` sums the products of those deviations with the discount. Customers with a single order are
    dropped because their fixed effect explains that order completely.
    """
    cell_totals = orders.groupBy("customer_key", *ITEM_COLUMNS, *MONTH_COLUMNS).agg(
        count("*").cast("double").alias("orders"),
        *[F.sum(name).alias(f"sum_{name}") for name in MEASURES],
        *[
            F.sum(col(name) * col("discount_pct")).alias(f"times_{name}")
            for name in MEASURES
        ],
    )
    customer_window = Window.partitionBy("customer_key")
    deviations = {"own_orders": F.sum("orders").over(customer_window)}
    for name in MEASURES:
        mean = F.sum(f"sum_{name}").over(customer_window) / deviations["own_orders"]
        deviations[name] = col(f"sum_{name}") - mean * col("orders")
        deviations[f"times_{name}"] = col(f"times_{name}") - mean * col(
            "sum_discount_pct"
        )
    return scratch.stage(
        cell_totals.withColumns(deviations)
        .filter("own_orders > 1")
        .drop(*[f"sum_{m}" for m in MEASURES])
    )


def _compute_residual_products(
    cells: DataFrame, tolerance: float, scratch: ScratchSpace
) -> np.ndarray:
    """Return the dot product of the residual discount with each of :data:`MEASURES`.

    Demeaning has already removed the customer fixed effects. The item and month effects solve normal equations whose
    matrix is a sum of one outer product per item and month, minus one per customer. Each solver iteration makes one
    pass over those vectors.
    """
    terms = array(to_json(struct(*ITEM_COLUMNS)), to_json(struct(*MONTH_COLUMNS)))
    cell_terms = cells.withColumn("term", explode(terms))
    term_totals = cell_terms.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("orders", *MEASURES)]
    )
    indexed_terms = scratch.stage(
        with_running_totals(term_totals, [], ["term"], []).withColumn(
            "index", col("position") - 1
        )
    )
    indexed_cells = look_up(cell_terms, indexed_terms.select("term", "index"), ["term"])

    item_month_vectors = (
        indexed_cells.groupBy(*ITEM_COLUMNS, *MONTH_COLUMNS)
        .agg(
            collect_set("index").alias("indices"), (F.sum("orders") / 2).alias("weight")
        )
        .select("indices", lit([1.0, 1.0]).alias("values"), "weight")
    )
    customer_vectors = (
        indexed_cells.groupBy("customer_key", "own_orders", "index")
        .agg(F.sum("orders").alias("orders"))
        .groupBy("customer_key", "own_orders")
        .agg(collect_list(struct("index", "orders")).alias("terms"))
        .selectExpr(
            "terms.index AS indices",
            "terms.orders AS values",
            "-1 / own_orders AS weight",
        )
    )
    vectors = scratch.stage(item_month_vectors.unionByName(customer_vectors))

    totals = (
        indexed_terms.select("index", "orders", *MEASURES).toArrow().sort_by("index")
    )
    order_counts, *targets = (totals[name].to_numpy() for name in ("orders", *MEASURES))
    coefficients = solve_conjugate_gradient(
        partial(gram_times, vectors), targets[0], order_counts, tolerance
    )
    within_customer_products = cells.agg(
        *[coalesce(F.sum(f"times_{name}"), lit(0.0)) for name in MEASURES]
    ).first()
    return np.array(within_customer_products) - np.array(targets) @ coefficients
