"""Prune near-duplicate candidates that share little more than a template with their candidate group.

Pages from one site may all fall just below the similarity threshold, so none is linked to the pivot. A shingle is
*rare* if it is absent from the pivot and occurs in few sets of the group; all others are *common* (column ``usual``).
The overlap of two sets is at most their shared rare count plus the smaller of their common counts. A set with too few
common shingles to match any set size in the group is therefore compared only with sets that share its rare shingles,
without missing any match.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    row_number,
    sort_array,
    xxhash64,
)

from marginlens.llm.arrays import list_array, run_bounds, rebatch_by_key
from marginlens.llm.shingles import build_shingle_sets
from marginlens.operators.joins import look_up
from marginlens.operators.staging import ScratchSpace

# Maximum document frequency of a rare shingle, and maximum number of candidates per set in one block.
RARE_HOLDERS = 64


class CandidateSplit(NamedTuple):
    """The ``members`` removable from their group, and block assignments (``seats``) covering all their candidate pairs."""

    members: DataFrame
    seats: DataFrame


def split_candidates(
    candidates: DataFrame,
    blocks: DataFrame,
    width: int,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> CandidateSplit:
    """Split off the ``loose`` rows of ``candidates`` that can only match through rare shingles.

    ``candidates`` has each ``member`` with its ``family`` and ``n_shingles``. ``blocks`` has the ``text`` of the same
    members, sorted into blocks that each begin with their family's pivot.
    """
    posting_lists = scratch.stage(
        _group_rare_shingles(
            scratch.stage(_subtract_pivot_shingles(blocks, width)), scratch
        )
    )
    postings = posting_lists.select(
        explode("holders").alias("member"), "holders", "shingles"
    )
    rare_counts = postings.groupBy("member").agg(F.sum("shingles").alias("rare"))
    common_count = col("n_shingles") - coalesce("rare", lit(0))
    set_stats = candidates.join(rare_counts, "member", "left").select(
        "member", "family", "loose", "n_shingles", common_count.alias("usual")
    )
    set_stats = scratch.stage(
        set_stats.withColumn("reach", _max_match_size(col("usual"), threshold))
    )
    prunable = scratch.stage(
        _find_unmatchable_sets(set_stats, scratch)
        .filter("loose")
        .select("member", "n_shingles", "usual")
    )

    pairs = (
        postings.filter("size(holders) > 1")
        .join(prunable, "member")
        .withColumn("partner", explode("holders"))
    )
    pairs = (
        pairs.filter("partner <> member")
        .groupBy(*prunable.columns, "partner")
        .agg(F.sum("shingles").alias("shared"))
    )
    pairs = pairs.join(
        set_stats.selectExpr("member AS partner", "struct(n_shingles, usual) AS its"),
        "partner",
    )
    max_overlap = col("shared") + least("usual", "its.usual")
    candidate_pairs = pairs.filter(
        col("its.n_shingles") <= _max_match_size(max_overlap, threshold)
    )
    return CandidateSplit(
        prunable.select("member"), _build_candidate_blocks(candidate_pairs)
    )


def _subtract_pivot_shingles(blocks: DataFrame, width: int) -> DataFrame:
    """Return each ``member`` with its ``family`` and its ``shingles`` that are not in the pivot."""

    def subtract_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block"):
            for start, end in run_bounds(batch["block"].to_numpy()):
                shingle_sets = build_shingle_sets(batch["text"][start:end], width)
                residuals = [
                    np.setdiff1d(shingle_set, shingle_sets[0], assume_unique=True)
                    for shingle_set in shingle_sets
                ]
                shingle_lists = list_array(
                    np.concatenate(residuals).view(np.int64),
                    np.array([len(residual) for residual in residuals]),
                )
                yield batch[start:end].select(["member", "family"]).append_column(
                    "shingles", shingle_lists
                )

    texts = blocks.select("block", "member", "family", "text")
    return texts.mapInArrow(
        subtract_pivot, "member long, family long, shingles array<long>"
    )


def _group_rare_shingles(residuals: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each distinct posting list (``holders``) with the number of rare ``shingles`` that have exactly that list."""
    postings = residuals.withColumn("shingle", explode("shingles"))
    postings = postings.select("member", xxhash64("family", "shingle").alias("shingle"))
    common_shingles = scratch.stage(
        postings.groupBy("shingle")
        .count()
        .filter(col("count") > RARE_HOLDERS)
        .drop("count")
    )
    by_rare_shingle = look_up(
        postings, common_shingles, ["shingle"], "left_anti"
    ).groupBy("shingle")
    posting_lists = by_rare_shingle.agg(
        sort_array(collect_list("member")).alias("holders")
    )
    return posting_lists.groupBy("holders").agg(count("*").alias("shingles"))


def _max_match_size(overlap: Column, threshold: Fraction) -> Column:
    """Return the largest set size that meets the Jaccard threshold with this row, given ``overlap`` shared shingles."""
    return floor(
        overlap * (threshold.numerator + threshold.denominator) / threshold.numerator
    ) - col("n_shingles")


def _find_unmatchable_sets(set_stats: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the sets with no size-compatible set in their family, where each size is within the other's ``reach``.

    The window has one row per size, so it scales with the longest text rather than the number of candidates.
    """
    actual_sizes = set_stats.select("family", col("n_shingles").alias("size"), "reach")
    probe_sizes = set_stats.select("family", col("reach").alias("size"))
    by_size = actual_sizes.unionByName(probe_sizes, allowMissingColumns=True).groupBy(
        "family", "size"
    )
    running_max = F.max(F.max("reach")).over(
        Window.partitionBy("family").orderBy("size")
    )
    size_bounds = scratch.stage(
        by_size.agg(running_max.alias("farthest")).withColumnRenamed("size", "reach")
    )
    return look_up(set_stats, size_bounds, ["family", "reach"]).filter(
        "farthest IS NULL OR farthest < n_shingles"
    )


def _build_candidate_blocks(pairs: DataFrame) -> DataFrame:
    """Group each ``member`` with its candidates in blocks of bounded size, deduplicating identical blocks."""
    partner_index = (
        row_number().over(Window.partitionBy("member").orderBy("partner")) - 1
    )
    chunks = pairs.withColumn("part", floor(partner_index / RARE_HOLDERS)).groupBy(
        "member", "part"
    )
    blocks = chunks.agg(
        sort_array(array_append(collect_list("partner"), col("member"))).alias(
            "members"
        )
    )
    blocks = blocks.select("members").distinct()
    return blocks.select(
        xxhash64("members").alias("block"), explode("members").alias("member")
    )
