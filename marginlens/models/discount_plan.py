"""Allocate discounts to customers under a budget constraint."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    inline,
    lag,
    lit,
    log,
    log2,
    max_by,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    when,
)

from marginlens.functions.money import PERCENT, money, coalesce_zero
from marginlens.models.effects import ITEM_COLUMNS
from marginlens.operators.joins import look_up
from marginlens.operators.running import with_running_totals
from marginlens.operators.staging import materialize, stage
from marginlens.orders.cleaning import get_latest_order_date

LEVELS = (5, 10, 15, 20)
HORIZON_DAYS = 180
YEAR_DAYS = 365
# Half-life of an order's weight in a customer's expected demand.
HALF_LIFE_DAYS = 180
# Default budget, as a fraction of the discounts given in the last horizon.
BUDGET_SHARE = Decimal("0.25")
# Shrinkage prior: a sub-category's response is halved at this sum of squared discount deviations (percentage points).
PRIOR_SPREAD = 2_000.0
# Smoothing pseudo-count added to both the expected and actual orders of each customer cohort.
PRIOR_ORDERS = 20.0


def plan_discounts(
    orders: DataFrame, budget: Decimal | None = None, levels: Sequence[int] = LEVELS
) -> DataFrame:
    """Return each customer's discount for the next horizon, with its expected cost and incremental profit.

    Most customers get no discount: it is only profitable when the quantity uplift outweighs the lost margin.
    """
    amount_columns = ("gross_sales", "discount_amount", "net_sales", "profit")
    orders = materialize(
        orders.select(
            "customer_key",
            "order_date",
            *ITEM_COLUMNS,
            "quantity",
            "discount_pct",
            *amount_columns,
        )
    )
    orders_with_age = orders.withColumn(
        "age", datediff(get_latest_order_date(orders), "order_date")
    )
    if budget is None:
        recent_discount_total = (
            orders_with_age.filter(col("age") < HORIZON_DAYS)
            .agg(coalesce_zero(F.sum("discount_amount")))
            .first()[0]
        )
        budget = max(recent_discount_total, Decimal(0)) * BUDGET_SHARE
    return allocate_budget(
        estimate_discount_options(orders_with_age, levels), budget, levels
    )


def estimate_discount_options(orders: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Estimate each customer's full-price ``baseline_profit`` and each level's ``cost_<level>`` and ``gain_<level>``.

    Each sub-category has a cost ratio and an exponential response of quantity to discount. Demand is projected from
    a customer's recent purchases, scaled by the retention of similar customers a year earlier. ``orders`` must have
    an ``age`` column in days, and is scanned three times.
    """
    discount = col("discount_pct").cast("double")

    def fit_ridge_slope(target: Column) -> Column:
        return regr_sxy(target, discount) / (regr_sxx(target, discount) + PRIOR_SPREAD)

    # The log transform stops bulk orders from skewing a sub-category, but models the geometric mean quantity
    # rather than the arithmetic mean. Correct for this with the difference between the two slopes over all orders.
    log_slope = fit_ridge_slope(log("quantity"))
    response = log_slope + (
        orders.agg(
            fit_ridge_slope(col("quantity")) / avg("quantity") - log_slope
        ).first()[0]
        or 0.0
    )
    cost_ratio = try_divide(
        F.sum(col("net_sales") - col("profit")), F.sum("gross_sales")
    ).cast("double")
    item_params = materialize(
        orders.groupBy(*ITEM_COLUMNS).agg(
            greatest(response, lit(0.0)).alias("response"),
            coalesce(cost_ratio, lit(1.0)).alias("cost_share"),
        )
    )

    baseline_demand = (
        _recency_weight(col("age"))
        * col("gross_sales").cast("double")
        * exp(-col("response") * discount)
    )

    def estimate_sales(level: int) -> Column:
        return baseline_demand * exp(col("response") * level)

    def estimate_profit(level: int) -> Column:
        return estimate_sales(level) * (1 - level / 100 - col("cost_share"))

    amounts = {
        "baseline_profit": estimate_profit(0),
        **{f"cost_{level}": estimate_sales(level) * level / 100 for level in levels},
        **{
            f"gain_{level}": estimate_profit(level) - estimate_profit(0)
            for level in levels
        },
    }
    age_a_year_ago = col("age") - YEAR_DAYS
    historical_age = when(age_a_year_ago >= 0, age_a_year_ago)
    customers = stage(
        look_up(orders, item_params, ITEM_COLUMNS)
        .groupBy("customer_key")
        .agg(
            *[F.sum(amount).alias(name) for name, amount in amounts.items()],
            count("*").alias("orders"),
            F.min("age").alias("idle_days"),
            count(historical_age).alias("earlier_orders"),
            F.min(historical_age).alias("earlier_idle_days"),
            F.sum(_recency_weight(historical_age)).alias("promised"),
            count_if(age_a_year_ago.between(-HORIZON_DAYS, -1)).alias("placed"),
        )
    )
    expected_amounts = [
        money(col(name) * col("persistence")).alias(name) for name in amounts
    ]
    return _with_retention_factor(customers).select("customer_key", *expected_amounts)


def _recency_weight(age: Column) -> Column:
    """Return an exponential decay weight, scaled so a steady customer's weights sum to their orders per horizon."""
    return (
        F.pow(0.5, age / HALF_LIFE_DAYS) * log(lit(2.0)) * HORIZON_DAYS / HALF_LIFE_DAYS
    )


def _with_retention_factor(customers: DataFrame) -> DataFrame:
    """Add ``persistence``: the cohort's ratio of actual to expected orders a year earlier, defaulting to 1.

    Churn and seasonality make past orders alone a poor predictor. Cohorts group customers by order count (in log2
    buckets) and by whether they ordered in the last horizon.
    """

    def build_cohort_keys(orders_column: str, idle_days_column: str) -> list[Column]:
        return [
            floor(log2(orders_column)).alias("size"),
            (col(idle_days_column) >= HORIZON_DAYS).alias("idle"),
        ]

    retention = (F.sum("placed") + PRIOR_ORDERS) / (F.sum("promised") + PRIOR_ORDERS)
    cohorts = customers.filter("earlier_orders > 0").groupBy(
        *build_cohort_keys("earlier_orders", "earlier_idle_days")
    )
    cohort_retention = materialize(cohorts.agg(retention.alias("persistence")))
    customers_with_cohort = customers.select(
        "*", *build_cohort_keys("orders", "idle_days")
    )
    return look_up(
        customers_with_cohort, cohort_retention, ["size", "idle"], "left"
    ).fillna(1.0, ["persistence"])


def allocate_budget(
    options: DataFrame, budget: Decimal, levels: Sequence[int]
) -> DataFrame:
    """Choose one level per customer to maximize gain within the budget (a multiple-choice knapsack problem).

    Only levels on the upper convex hull of a customer's costs and gains are considered. Steps along all hulls are
    taken greedily by marginal ROI (gain per unit cost) until the budget is exhausted. The optimality gap is less
    than the gain of one step.
    """
    options = materialize(
        options.withColumns({"cost_0": money(lit(0)), "gain_0": money(lit(0))})
    )
    sorted_levels = (0, *sorted(levels))

    def compute_delta(measure: str, low: int, high: int) -> Column:
        return (col(f"{measure}_{high}") - col(f"{measure}_{low}")).cast("double")

    # The epsilon gives a zero-cost step a finite ROI with the correct sign.
    marginal_rois = {
        pair: compute_delta("gain", *pair) / (compute_delta("cost", *pair) + 1e-9)
        for pair in combinations(sorted_levels, 2)
    }

    def build_level_struct(level: int) -> Column:
        incoming_rois = [
            roi for (_, high), roi in marginal_rois.items() if high == level
        ]
        outgoing_rois = [roi for (low, _), roi in marginal_rois.items() if low == level]
        return struct(
            lit(level).alias("level"),
            col(f"cost_{level}").alias("cost"),
            col(f"gain_{level}").alias("gain"),
            array_min(array(*incoming_rois)).alias("yield_in"),
            array_max(array(lit(0.0), *outgoing_rois)).alias("yield_on"),
        )

    previous_cost = lag("cost", default=0).over(
        Window.partitionBy("customer_key").orderBy("level")
    )
    hull_steps = (
        options.select(
            "customer_key", inline(array(*map(build_level_struct, sorted_levels[1:])))
        )
        .filter("yield_in > yield_on")
        .withColumn("step_cost", col("cost") - previous_cost)
    )
    ranked_steps = with_running_totals(
        hull_steps, [], [-col("yield_in"), "customer_key", "level"], ["step_cost"]
    )
    allocations = (
        ranked_steps.filter(col("running_step_cost") <= budget)
        .groupBy("customer_key")
        .agg(
            *[
                max_by(column, "level").alias(column)
                for column in ("level", "cost", "gain")
            ]
        )
    )
    return options.join(allocations, "customer_key", "left").select(
        "customer_key",
        coalesce("level", lit(0)).cast(PERCENT).alias("discount_pct"),
        "baseline_profit",
        coalesce_zero("cost").alias("expected_discount_amount"),
        coalesce_zero("gain").alias("expected_added_profit"),
    )
