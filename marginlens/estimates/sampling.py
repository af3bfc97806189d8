"""Deterministic sampling based on a seeded hash of the order ID."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from marginlens.functions.calendar import floor_div
from marginlens.functions.money import percent
from marginlens.operators.joins import look_up
from marginlens.operators.staging import materialize

STRATUM_COLUMNS = ("region", "discount_pct")
# The leading bits of the order hash split each stratum uniformly into 2 ** BUCKET_BITS buckets.
BUCKET_BITS = 12

RESAMPLES = 2_000
RESAMPLE_BATCH_SIZE = 250


def stratified_sample(
    orders: DataFrame, one_in_n: int = 100, min_per_stratum: int = 30, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in_n`` of the orders per region and discount level, rounded up, taking the lowest hashes.

    Row counts per hash bucket determine which buckets to sample and how many orders to take from each. Only
    those buckets are ranked, each in its own window partition, regardless of stratum size.
    """
    output_cols = (
        "order_id",
        "order_date",
        "region",
        "category",
        "discount_pct",
        "net_sales",
        "profit",
    )
    order_hash = xxhash64(lit(seed), "order_id")
    bucketed_df = materialize(
        orders.select(
            *output_cols, shiftright(order_hash, 64 - BUCKET_BITS).alias("bucket")
        )
    )

    stratum_size = F.sum("count").over(Window.partitionBy(*STRATUM_COLUMNS))
    sample_size = least(
        stratum_size,
        greatest(
            floor_div(stratum_size + one_in_n - 1, one_in_n), lit(min_per_stratum)
        ),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*STRATUM_COLUMNS).orderBy("bucket")
    ) - col("count")
    bucket_quotas_df = materialize(
        bucketed_df.groupBy(*STRATUM_COLUMNS, "bucket")
        .count()
        .select(
            *STRATUM_COLUMNS,
            "bucket",
            (sample_size - preceding_count).alias("places"),
            (stratum_size / sample_size).alias("sample_weight"),
        )
        .where("places > 0")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*STRATUM_COLUMNS, "bucket").orderBy(order_hash, "order_id")
    )
    return (
        look_up(bucketed_df, bucket_quotas_df, [*STRATUM_COLUMNS, "bucket"])
        .withColumn("place", rank_in_bucket)
        .where("place <= places")
        .select(*output_cols, "sample_weight")
    )


def margin_intervals(
    orders: DataFrame, confidence: float = 0.95, min_orders: int = 100, seed: int = 0
) -> DataFrame:
    """Bootstrap a margin confidence interval for each discount level with at least ``min_orders`` orders with sales.

    Margin depends only on total profit and net sales, so orders are pre-aggregated into random buckets and the
    buckets are resampled. This varies the sums as resampling orders would and preserves the effect of outliers.
    It takes one pass over the data, and a task sees one row per bucket. In small levels, most buckets hold one order.
    """
    tail_probability = (1 - confidence) / 2

    def bootstrap_interval(level_pdf: pd.DataFrame) -> pd.DataFrame:
        bucket_sums = level_pdf.sort_values("bucket")[
            ["profit", "net_sales"]
        ].to_numpy()
        rng = np.random.default_rng(seed)
        margins = []
        for _ in range(RESAMPLES // RESAMPLE_BATCH_SIZE):
            indices = rng.integers(
                len(bucket_sums), size=(RESAMPLE_BATCH_SIZE, len(bucket_sums))
            )
            margins.append(
                100
                * bucket_sums[:, 0][indices].sum(axis=1)
                / bucket_sums[:, 1][indices].sum(axis=1)
            )
        low, high = np.nanquantile(
            np.concatenate(margins),
            [tail_probability, 1 - tail_probability],
            method="inverted_cdf",
        )
        summary_pdf = level_pdf[
            ["discount_pct", "total_orders", "profit_margin_pct"]
        ].head(1)
        return summary_pdf.assign(margin_low=low, margin_high=high)

    bucket = shiftright(xxhash64(lit(seed), "order_id"), 64 - BUCKET_BITS).alias(
        "bucket"
    )
    buckets_df = orders.groupBy("discount_pct", bucket).agg(
        count("*").alias("orders"),
        count_if(col("net_sales") > 0).alias("sold"),
        F.sum("profit").alias("profit"),
        F.sum("net_sales").alias("net_sales"),
    )

    def sum_over_level(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("discount_pct"))

    eligible_buckets_df = buckets_df.select(
        "discount_pct",
        "bucket",
        col("profit").cast("double").alias("profit"),
        col("net_sales").cast("double").alias("net_sales"),
        sum_over_level("orders").alias("total_orders"),
        sum_over_level("sold").alias("sold"),
        percent(sum_over_level("profit"), sum_over_level("net_sales")).alias(
            "profit_margin_pct"
        ),
    ).where(col("sold") >= min_orders)
    schema = (
        "discount_pct decimal(5,2), total_orders long, profit_margin_pct decimal(38,2), "
        "margin_low double, margin_high double"
    )
    return eligible_buckets_df.groupBy("discount_pct").applyInPandas(
        bootstrap_interval, schema
    )
