"""Bloom filter pre-filtering, so that rows without a matching key can skip a shuffle.

The filter is a table of 64-bit words that stays small enough to broadcast regardless of the number of keys.
It has no false negatives. False positives increase as it saturates, which adds work but does not affect results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from marginlens.operators.staging import stage

FILTER_WORDS = 2**21


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``rows`` into possible matches for ``keys`` and definite non-matches. Matching is null-safe.

    The filter is staged so that either output can be read repeatedly.
    """
    return _split_by_key_filter(rows, keys, stage)


def split_candidate_duplicates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``rows`` into possible duplicates on ``key`` and unique rows. Only keys are shuffled."""
    return _split_by_key_filter(
        rows, rows.groupBy(key).count().filter("count > 1").select(key), lambda df: df
    )


def _split_by_key_filter(
    rows: DataFrame, keys: DataFrame, stage_filter: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    one = lit(1).cast("long")
    bits = [
        call_function(
            "shiftleft", one, shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (46, 52, 58)
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])

    bloom_filter_df = stage_filter(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    joined_df = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter_df), "_word", "left"
    )
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(might_contain).select(*rows.columns), joined_df.filter(
        ~might_contain
    ).select(*rows.columns)
