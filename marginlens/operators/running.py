"""Running totals and exact percentiles over groups of any size, up to the whole table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    lag,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from marginlens.functions.money import money
from marginlens.operators.joins import join_null_safe
from marginlens.operators.staging import stage

# Approximate number of rows sampled per partition to estimate the range bounds.
SAMPLES_PER_PARTITION = 40


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Sequence[str],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals per group in ascending order of ``order_by``, which must be unique within a group.

    Adds ``position`` (1-based), ``running_<c>`` and ``overall_<c>`` for each non-null column in ``sums``,
    and ``previous_<c>`` for each column in ``previous``. Negate a numeric column to sort it in descending order.

    A plain window would send an entire group to one task. Instead, one shuffle range-partitions the rows evenly,
    the window runs within each partition, and groups that span partitions are adjusted with offsets from the others.
    """
    df = stage(df)
    sort_key = struct(
        _to_positional_struct(lit(0), *group_by).alias("group"),
        _to_positional_struct(*order_by).alias("order"),
    )
    sort_key = sort_key.cast(df.select(sort_key).schema.toNullable()[0].dataType)
    bounds, num_partitions = _sample_range_bounds(df, sort_key)
    # explode() stops the optimizer from inlining the key into each binary search step, and the search into filters.
    keyed_df = df.withColumn("_key", explode(array(sort_key)))
    assigned_df = keyed_df.withColumn(
        "_slice",
        explode(array(_find_range_index(bounds, num_partitions - 1, col("_key")))),
    )

    partition_window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned_df = assigned_df.drop("_key").repartitionById(num_partitions, "_slice")
    local_totals_df = partitioned_df.select(
        "*",
        row_number().over(partition_window).cast("long").alias("position"),
        *[F.sum(c).over(running_window).alias(f"running_{c}") for c in sums],
        *[F.sum(c).over(unbounded_window).alias(f"overall_{c}") for c in sums],
        *[lag(c).over(partition_window).alias(f"previous_{c}") for c in previous],
    )

    # Safe to broadcast: at most two rows per partition, regardless of input size.
    offsets_df = broadcast(
        _compute_partition_offsets(assigned_df, bounds, group_by, sums, previous)
    )
    updates = {"position": col("position") + coalesce("_carry.position", lit(0))}
    for c in sums:
        updates[f"running_{c}"] = col(f"running_{c}") + coalesce(
            f"_carry.running_{c}", lit(0)
        )
        updates[f"overall_{c}"] = coalesce(f"_carry.overall_{c}", f"overall_{c}")
    for c in previous:
        updates[f"previous_{c}"] = when(
            col("position") == 1, col(f"_carry.previous_{c}")
        ).otherwise(col(f"previous_{c}"))
    joined_df = join_null_safe(
        local_totals_df, offsets_df, ["_slice", *group_by], "left"
    )
    return joined_df.withColumns(updates).drop("_slice", "_carry")


def _to_positional_struct(*columns: Column | str) -> Column:
    return struct(
        *[
            (col(c) if isinstance(c, str) else c).alias(f"_{i}")
            for i, c in enumerate(columns)
        ]
    )


def _sample_range_bounds(df: DataFrame, sort_key: Column) -> tuple[Column, int]:
    """Return sampled range bounds as a sorted constant array, and the partition count (at most the shuffle setting)."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, shuffle_partitions * SAMPLES_PER_PARTITION / max(df.count(), 1))
    sorted_keys = transform(
        sort_array(collect_list(sort_key)), lambda key: to_json(key)
    )
    sample = df.sample(fraction, seed=0).agg(sorted_keys).first()[0]
    num_partitions = max(
        1, min(shuffle_partitions, len(sample) * 2 // SAMPLES_PER_PARTITION)
    )
    bounds_json = ",".join(
        sample[len(sample) * i // num_partitions] for i in range(1, num_partitions)
    )
    bounds_type = ArrayType(df.select(sort_key).schema[0].dataType)
    return sort_array(from_json(lit(f"[{bounds_json}]"), bounds_type)), num_partitions


def _find_range_index(bounds: Column, num_bounds: int, sort_key: Column) -> Column:
    """Count the sorted bounds that are less than or equal to ``sort_key``, using binary search."""
    steps = lit([2**bit for bit in reversed(range(num_bounds.bit_length()))]).cast(
        "array<int>"
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(bounds, acc + step - 1) <= sort_key, acc + step
        ).otherwise(acc),
    )


def _compute_partition_offsets(
    assigned_df: DataFrame,
    bounds: Column,
    group_by: Sequence[str],
    sums: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    """Compute cross-partition offsets for the groups at each partition's bounds; no other group can span partitions."""
    in_lower_group, in_upper_group = (
        get(bounds, col("_slice") + shift)["group"] == col("_key.group")
        for shift in (-1, 0)
    )
    subtotals_df = (
        assigned_df.filter(in_lower_group | in_upper_group)
        .groupBy("_slice", *group_by)
        .agg(
            count("*").alias("_rows"),
            *[F.sum(c).alias(f"_sum_{c}") for c in sums],
            *[max_by(c, "_key").alias(f"_last_{c}") for c in previous],
        )
    )
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = struct(
        F.sum("_rows").over(preceding_window).alias("position"),
        *[
            F.sum(f"_sum_{c}").over(preceding_window).alias(f"running_{c}")
            for c in sums
        ],
        *[
            F.sum(f"_sum_{c}").over(unbounded_window).alias(f"overall_{c}")
            for c in sums
        ],
        *[
            lag(f"_last_{c}").over(group_window).alias(f"previous_{c}")
            for c in previous
        ],
    )
    return subtotals_df.select("_slice", *group_by, offsets.alias("_carry"))


def compute_exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's ``row_count`` and, for each named percentile p, the value at position ``ceil(p * n / 100)``.

    Values are aggregated into frequency counts before sorting.
    """
    frequencies_df = df.groupBy(*group_by, value_column).agg(count("*").alias("rows"))
    cumulative_df = with_running_totals(
        frequencies_df, group_by, [value_column], ["rows"]
    )

    def reaches_percentile(percentile: int) -> Column:
        return money("running_rows") * 100 >= money("overall_rows") * percentile

    return cumulative_df.groupBy(*group_by).agg(
        F.max("overall_rows").alias("row_count"),
        *[
            F.min(when(reaches_percentile(percentile), col(value_column))).alias(name)
            for name, percentile in percentiles.items()
        ],
    )
