"""Estimates from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
)

from marginlens.customers.scores import NUM_SCORE_BINS, SCORE_COLUMNS
from marginlens.customers.segments import rfm_segment
from marginlens.operators.staging import materialize

# 2 ** 14 registers: a standard error of 0.8 percent in at most 16 KB.
HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

# With this many counters, a count is overestimated by at most 0.022 percent of all orders. The threshold below
# therefore includes every label with a share of at least 0.1 percent, and none under 0.05 percent.
MAX_TRACKED_LABELS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.00075
# Per-task sketches are merged into this many groups before the final single-task merge.
MERGE_GROUPS = 64


def monthly_reach(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of customers per category and month."""
    return orders.groupBy("category", "order_year", "order_month").agg(
        count("*").alias("total_orders"),
        hll_sketch_agg("customer_key", HLL_PRECISION).alias("customers"),
    )


def reach_by_period(monthly_df: DataFrame) -> DataFrame:
    """Roll up sketches to order and approximate customer counts per category and month, quarter, year and ``all``."""
    periods = array(
        format_string("%04d-%02d", "order_year", "order_month"),
        format_string("%04d-Q%d", "order_year", ceil(col("order_month") / 3)),
        format_string("%04d", "order_year"),
        lit("all"),
    )
    return (
        monthly_df.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Compute RFM scores from approximate quintiles. Scores depend only on the value, so ties are never split."""
    measures = (unix_date(F.max("order_date")), count("*"), F.sum("net_sales"))
    measure_aggs = [
        measure.cast("double").alias(score_col)
        for score_col, measure in zip(SCORE_COLUMNS, measures)
    ]
    customers = materialize(orders.groupBy("customer_key").agg(*measure_aggs))
    probabilities = [score / NUM_SCORE_BINS for score in range(1, NUM_SCORE_BINS)]
    score_exprs = {
        score_col: sum(
            ((col(score_col) > cut).cast("int") for cut in cut_points), lit(1)
        )
        for score_col, cut_points in zip(
            SCORE_COLUMNS,
            customers.approxQuantile(
                list(SCORE_COLUMNS), probabilities, 1 / PERCENTILE_ACCURACY
            ),
        )
    }
    return customers.withColumns(score_exprs).withColumn("rfm_segment", rfm_segment())


def margin_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of order margin by category and discount level."""
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = percentile_approx(
        "profit_margin_pct", list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return (
        orders.filter("profit_margin_pct IS NOT NULL")
        .groupBy("category", "discount_pct")
        .agg(
            count("*").alias("total_orders"),
            *[estimates[index].alias(name) for index, name in enumerate(percentiles)],
        )
    )


def heavy_hitters(orders: DataFrame) -> DataFrame:
    """Find customers and products with about 0.1 percent of all orders or more, without counting every label."""
    dimensions = {"customer": "customer_key", "product": "product_name"}
    max_tracked = lit(MAX_TRACKED_LABELS)
    top_k = lit(int(1 / HEAVY_HITTER_MIN_SHARE) * 2)
    sketch_aggs = [
        call_function("approx_top_k_accumulate", column, max_tracked).alias(name)
        for name, column in dimensions.items()
    ]
    partial_df = orders.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        count("*").alias("orders"), *sketch_aggs
    )
    # Group by a constant: a global aggregate would combine zero sketches on empty partitions, which Spark cannot do.
    merged_df = partial_df.groupBy(lit("all")).agg(
        F.sum("orders").alias("orders"),
        *[
            call_function("approx_top_k_combine", name, max_tracked).alias(name)
            for name in dimensions
        ],
    )
    top_k_estimates = [
        call_function("approx_top_k_estimate", name, top_k).alias(name)
        for name in dimensions
    ]
    return (
        merged_df.select("orders", *top_k_estimates)
        .unpivot("orders", list(dimensions), "dimension", "top")
        .select("orders", "dimension", inline("top"))
        .filter(
            col("item").isNotNull()
            & (col("count") >= col("orders") * HEAVY_HITTER_MIN_SHARE)
        )
        .select(
            "dimension", col("item").alias("label"), col("count").alias("approx_orders")
        )
    )
