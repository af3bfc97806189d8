"""Exact quantile boundaries using radix selection instead of a global sort.

``ntile`` over all rows runs in a single task, and even a distributed sort shuffles every row. Finding a few
boundaries needs neither: count the rows per sort key prefix, select the bin that contains each target
position, and repeat within that bin. Only histograms are shuffled, ties add no cost, and each pass
narrows the search by a factor of about 10,000.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    char,
    col,
    concat,
    expr,
    length,
    lit,
    posexplode,
    substring,
    unix_date,
    when,
)

# Characters added to the prefix per pass, giving at most 16 ** 4 histogram bins under one prefix.
PREFIX_STEP = 4
# Bins with at most this many rows are sorted directly.
SORTABLE_ROWS = 200_000


def encode_sortable_number(value: Column) -> Column:
    """Encode a non-negative, fixed-scale number as an order-preserving string: a length prefix, then its digits."""
    digits = value.cast("string")
    return concat(char(length(digits) + ord("A")), digits)


def encode_sortable_date(value: Column) -> Column:
    """Encode a date as an order-preserving string. Pre-1970 dates get a marker that sorts before any length prefix."""
    epoch_days = unix_date(value).cast("long")
    return when(epoch_days >= 0, encode_sortable_number(epoch_days)).otherwise(
        concat(lit("A"), encode_sortable_number(epoch_days + 2**31))
    )


def keys_at_positions(
    rows: DataFrame, group_by: Sequence[str], positions: Sequence[str]
) -> pa.Table:
    """Find the ``sort_key`` at the given positions in each group's sort order.

    ``rows`` is scanned once per pass, so it should be materialized. ``sort_key`` must be unique within a
    group, and the ``group_by`` columns must be non-null and low-cardinality. ``positions`` are 1-based SQL
    expressions over the group's ``size``. The result has one row per group and position, with
    the ``group_by`` columns, ``cut`` (the index into ``positions``) and ``sort_key``.
    """
    prefix_length = 1 + PREFIX_STEP
    histogram_df = _build_prefix_histogram(rows, group_by, prefix_length)
    with_size_df = histogram_df.withColumn(
        "size", F.sum("rows").over(Window.partitionBy(*group_by))
    )
    target_positions = posexplode(array(*map(expr, positions))).alias("cut", "position")
    target_bins = _find_target_bins(
        with_size_df.select("*", target_positions), group_by
    )

    while any(count > SORTABLE_ROWS for count in target_bins["rows"].to_pylist()):
        candidates_df = _filter_to_bins(rows, target_bins, group_by, prefix_length)
        prefix_length += PREFIX_STEP
        target_bins = _find_target_bins(
            _build_prefix_histogram(
                candidates_df, [*group_by, "cut", "position"], prefix_length
            ),
            group_by,
        )

    row_number = F.row_number().over(
        Window.partitionBy(*group_by, "cut").orderBy("sort_key")
    )
    ranked_df = _filter_to_bins(rows, target_bins, group_by, prefix_length).withColumn(
        "place", row_number
    )
    return (
        ranked_df.filter("place = position")
        .select(*group_by, "cut", "sort_key")
        .toArrow()
    )


def _filter_to_bins(
    rows: DataFrame, target_bins: pa.Table, group_by: Sequence[str], prefix_length: int
) -> DataFrame:
    """Return the rows that fall in ``target_bins``, which has one bin per group and ``cut``."""
    bins_df = broadcast(
        rows.sparkSession.createDataFrame(target_bins.drop_columns("rows"))
    )
    return rows.withColumn("prefix", substring("sort_key", 1, prefix_length)).join(
        bins_df, [*group_by, "prefix"]
    )


def _build_prefix_histogram(
    rows: DataFrame, group_by: Sequence[str], prefix_length: int
) -> DataFrame:
    """Count the rows per key prefix, and the rows in the same group that sort before that prefix."""
    histogram_df = rows.groupBy(
        *group_by, substring("sort_key", 1, prefix_length).alias("prefix")
    ).agg(F.count("*").alias("rows"))
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*group_by).orderBy("prefix")
    )
    return histogram_df.withColumn("before", cumulative_count - col("rows"))


def _find_target_bins(histogram_df: DataFrame, group_by: Sequence[str]) -> pa.Table:
    """Return the bin containing each target position, with the position made relative to the start of the bin."""
    relative_positions_df = histogram_df.withColumn(
        "position", col("position") - col("before")
    )
    target_bins_df = relative_positions_df.filter(
        col("position").between(1, col("rows"))
    )
    return target_bins_df.select(
        *group_by, "cut", "prefix", "position", "rows"
    ).toArrow()
