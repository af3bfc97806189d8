"""Null-safe joins and skew-resistant lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_SETTING = "spark.marginlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Estimated hash table overhead per row and per field, excluding variable-length data.
ROW_BYTES = 32
FIELD_BYTES = 16

# A key is salted if sampling estimates at least HOT_ROWS rows and ranks it among the MAX_HOT_KEYS most frequent.
# Each remaining key holds at most about one percent of the rows and is left to adaptive query execution.
HOT_ROWS = 10_000
MAX_HOT_KEYS = 100
SAMPLED_SHARE = 0.01


def join_null_safe(
    left: DataFrame, right: DataFrame, labels: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on ``labels``. The join keys appear once, taken from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in labels}
    conditions = [
        expr(f"`{key}` <=> `{right_key}`") for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def look_up(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``rows`` to a stored or materialized lookup ``table``. Supports inner and all left join types.

    The table's size is estimated first. If it fits, it is broadcast to avoid shuffling ``rows``. Otherwise both sides
    are shuffled, and hot keys are salted across tasks, with their lookup rows replicated for every salt value.
    """
    if fits_broadcast(table):
        return join_null_safe(rows, broadcast(table), join_keys, how)

    key_hash = xxhash64(*join_keys)
    hot_hashes = _find_hot_values(rows, key_hash)
    if not hot_hashes:
        return join_null_safe(rows, table, join_keys, how)

    num_salts = when(
        key_hash.isin(hot_hashes),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    ).otherwise(1)
    # Salt by partition ID: unlike a row hash it spreads exact duplicates, and unlike a random salt it is stable on retry.
    salted_rows = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(
        salted_rows, replicated_table, [*join_keys, "_salt"], how
    ).drop("_salt")


def join_bucketed(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join stored ``rows`` to a stored ``table`` that has one row per ``key``.

    Rows bucketed by the join key are neither shuffled nor sorted. Hot keys use a broadcast join instead, so their
    rows do not all go to the single task that handles their bucket.
    """
    is_hot = has_hot_key(rows, key)
    non_skewed_join = rows.filter(~is_hot).join(table.hint("shuffle_hash"), key)
    return non_skewed_join.union(
        rows.filter(is_hot).join(broadcast(table.filter(is_hot)), key)
    )


def has_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching the hot values of ``key`` in the stored ``rows``. Triggers a Spark job."""
    key_hash = xxhash64(key)
    return key_hash.isin(_find_hot_values(rows, key_hash))


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key appears in the stored or materialized ``keys_df``."""
    return look_up(rows, keys_df, keys_df.columns, "left_semi")


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table's estimated in-memory size is within :data:`BROADCAST_SETTING`. Triggers a Spark job."""
    row_bytes = sum(
        (
            _estimate_field_bytes(col(field.name), field.dataType)
            for field in table.schema
        ),
        lit(ROW_BYTES),
    )
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= get_broadcast_limit(table.sparkSession)


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _find_hot_values(rows: DataFrame, value: Column) -> list:
    sample_counts = (
        rows.select(value.alias("value"))
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy("value")
        .count()
    )
    top_counts = (
        sample_counts.filter(col("count") >= HOT_ROWS * SAMPLED_SHARE)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [row.value for row in top_counts]


def _estimate_field_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, (StringType, BinaryType)):
        return FIELD_BYTES + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_field_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            FIELD_BYTES,
        )
    if isinstance(kind, (ArrayType, MapType)):
        raise TypeError(
            f"A lookup table cannot hold {kind.simpleString()}, whose size is not measured"
        )
    return FIELD_BYTES
