"""Incrementally update stored aggregates with a batch, writing only the affected keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from marginlens.operators.joins import join_null_safe, filter_by_keys
from marginlens.operators.staging import materialize
from marginlens.sources.warehouse import Warehouse


def merge_deltas(
    warehouse: Warehouse,
    table: str,
    key_columns: Sequence[str],
    deltas: DataFrame,
    count: str | None = None,
) -> DataFrame:
    """Add ``deltas`` (one row per key) to the stored sums, deleting keys whose ``count`` column drops to 0.

    Returns the deltas with a ``presence`` column: 1 for inserted keys, -1 for deleted keys and 0 otherwise.
    """
    if table not in warehouse:
        return warehouse.replace(table, deltas).withColumn("presence", lit(1))

    sum_columns = [column for column in deltas.columns if column not in key_columns]
    deltas = materialize(deltas)
    existing = filter_by_keys(
        warehouse.read(table), deltas.select(*key_columns)
    ).select(*key_columns, struct(*sum_columns).alias("held"))
    joined = materialize(join_null_safe(deltas, existing, key_columns, "left"))

    updated_sums = {
        column: col(column) + coalesce(col("held")[column], lit(0))
        for column in sum_columns
    }
    is_deleted = updated_sums[count] == 0 if count else lit(False)
    updates = joined.withColumns({**updated_sums, "gone": is_deleted})
    warehouse.merge(
        table, key_columns, updates, deleted=col("gone"), new=isnull("held")
    )
    presence_delta = (~is_deleted).cast("int") - col("held").isNotNull().cast("int")
    return joined.select(*deltas.columns, presence_delta.alias("presence"))
