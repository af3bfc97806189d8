"""Verify candidates against their full shingle sets, without materializing pairs and with little text replication.

Overlapping candidates form a connected component (``family``). Most components fit in one block, where each text is
sent once and all sets are compared. A larger component is hash-partitioned into several blocks, and its most central
set, the pivot, is replicated to each, which connects a large group of near-duplicates in linear time. Candidates that
remain unconnected are compared in a second blocked pass, so no link is missed. In that pass, a dense cluster's
``loose`` sets, which are close to the pivot but not connected to it, are compared with the whole cluster. If they exceed
one block, those that share only a template with the cluster are split off first and compared only with possible matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from marginlens.llm.arrays import (
    SLICE_BYTES,
    balanced_ranges,
    least_connected,
    is_run_start,
    rebatch_by_key,
)
from marginlens.llm.chosen_path import Candidates
from marginlens.llm.documents import DOCUMENT_KEY, document_key, raw_text
from marginlens.llm.shingles import compute_intersection_sizes, build_shingle_sets
from marginlens.llm.templates import split_candidates
from marginlens.operators.components import connected_components
from marginlens.operators.joins import look_up, filter_by_keys
from marginlens.operators.staging import ScratchSpace

# Approximate upper bounds on the number of shingles and sets per block.
BLOCK_SHINGLES = 2**19
BLOCK_SETS = 512


def verify_candidates(
    docs: DataFrame,
    sets: DataFrame,
    candidates: Candidates,
    width: int,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``member`` to ``leader`` edges that form the same connected components as the similar candidate pairs."""
    members = scratch.stage(
        _candidate_components(candidates, scratch).join(sets.drop("tokens"), "member")
    )
    candidate_docs = look_up(
        docs.select(*document_key(), raw_text().alias("text")), members, DOCUMENT_KEY
    )
    texts = scratch.stage(candidate_docs.drop(*DOCUMENT_KEY).dropDuplicates(["member"]))

    pivot = F.max(struct("crowded_nodes", "member"))["member"]
    components = members.groupBy("family").agg(
        _block_count(lit(True)).alias("blocks"), pivot.alias("pivot")
    )
    large_components = scratch.stage(components.filter("blocks > 1"))
    with_pivots = look_up(texts, large_components, ["family"], "left").withColumn(
        "leads", col("member").eqNullSafe(col("pivot"))
    )
    num_blocks = coalesce("blocks", lit(1))
    block_ids = when(col("leads"), _all_block_ids(num_blocks)).otherwise(
        array(_assign_block(num_blocks))
    )
    block_members = with_pivots.withColumn("block", explode(block_ids)).withColumn(
        "block", xxhash64("family", "block")
    )
    edges = scratch.stage(_compare(block_members, width, threshold))
    if large_components.isEmpty():
        return edges

    split_members = look_up(members, large_components, ["family"]).join(
        edges, "member", "left"
    )
    split_members = scratch.stage(
        split_members.withColumn("leader", coalesce("leader", "member"))
    )
    assignments = _unresolved_group_blocks(candidates.groups, split_members)
    clusters = split_members.filter("crowded_nodes > 0").withColumn(
        "loose", col("leader") != col("pivot")
    )
    oversized = (
        clusters.groupBy("family")
        .agg(_block_count(col("loose")).alias("parts"))
        .filter("parts > 1")
    )
    if not (oversized := scratch.stage(oversized.select("family"))).isEmpty():
        pivot_blocks = _partition_by_block(
            filter_by_keys(block_members.filter("crowded_nodes > 0"), oversized)
        )
        template_split = split_candidates(
            filter_by_keys(clusters, oversized), pivot_blocks, width, threshold, scratch
        )
        clusters = clusters.join(template_split.members, "member", "left_anti")
        assignments = assignments.unionByName(template_split.seats)
    block_members = (
        assignments.unionByName(_unresolved_cluster_blocks(clusters, scratch))
        .join(texts, "member")
        .withColumn("leads", lit(False))
    )
    return edges.unionByName(_compare(block_members, width, threshold))


def _candidate_components(candidates: Candidates, scratch: ScratchSpace) -> DataFrame:
    """Return each candidate ``member`` with its component (``family``) and dense node count (``crowded_nodes``)."""
    cluster_edges = candidates.crowded.selectExpr("centre AS a", "member AS b")
    group_edges = candidates.groups.select(
        col("members")[0].alias("a"), explode("members").alias("b")
    )
    components = connected_components(group_edges.unionByName(cluster_edges))
    members = components.select(
        explode(array("node", "root")).alias("member"), col("root").alias("family")
    )
    node_counts = candidates.crowded.groupBy("member").agg(
        F.sum("nodes").alias("crowded_nodes")
    )
    return (
        members.distinct()
        .join(node_counts, "member", "left")
        .fillna(0, ["crowded_nodes"])
    )


def _unresolved_group_blocks(groups: DataFrame, split_members: DataFrame) -> DataFrame:
    """Assign a block to each group in a split component that is neither connected nor contained in its dense cluster."""
    assignments = groups.select(
        xxhash64("members").alias("block"), explode("members").alias("member")
    )
    is_unresolved = (F.min("leader") < F.max("leader")) & (F.min("crowded_nodes") == 0)
    blocks = assignments.join(split_members, "member").groupBy("block")
    blocks = blocks.agg(
        is_unresolved.alias("open"), collect_list("member").alias("members")
    )
    return blocks.filter("open").select("block", explode("members").alias("member"))


def _unresolved_cluster_blocks(clusters: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign blocks so that each ``loose`` set is compared with every dense cluster member in its component."""
    is_loose = col("loose")
    part_counts = clusters.groupBy("family").agg(
        _block_count(is_loose).alias("loose_parts"),
        _block_count(~is_loose).alias("joined_parts"),
    )
    clusters = look_up(
        clusters, scratch.stage(part_counts.filter("loose_parts > 0")), ["family"]
    )
    loose_parts = col("loose_parts")
    joined_parts = col("joined_parts")
    part = when(is_loose, _assign_block(loose_parts)).otherwise(
        loose_parts + _assign_block(joined_parts)
    )
    other_parts = _all_block_ids(
        when(is_loose, loose_parts + joined_parts).otherwise(loose_parts)
    )
    part_pairs = clusters.select(
        "family", "member", part.alias("part"), explode(other_parts).alias("other")
    )
    block = xxhash64("family", least("part", "other"), greatest("part", "other"))
    return part_pairs.select(block.alias("block"), "member")


def _block_count(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the sets matching ``condition``."""
    weight = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_SETS))
    return ceil(F.sum(when(condition, weight).otherwise(0)) / BLOCK_SHINGLES)


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("member"), num_blocks)


def _all_block_ids(num_blocks: Column) -> Column:
    return sequence(lit(0), num_blocks - 1)


def _compare(seated: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Link each set to the first member of its connected component within a ``block``. Pivots (``leads``) sort first."""

    def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block"):
            bounds = np.append(
                np.flatnonzero(is_run_start(batch["block"].to_numpy())), batch.num_rows
            )
            block_bytes = np.add.reduceat(
                pc.binary_length(batch["text"]).to_numpy(), bounds[:-1]
            )
            leaders = np.arange(batch.num_rows)
            for first, last in balanced_ranges(block_bytes, SLICE_BYTES):
                sets = build_shingle_sets(
                    batch["text"][bounds[first] : bounds[last]], width
                )
                for start, end in zip(bounds[first:last], bounds[first + 1 :]):
                    leaders[start:end] = start + _find_leaders(
                        sets[start - bounds[first] : end - bounds[first]], threshold
                    )
            linked = np.flatnonzero(leaders < np.arange(batch.num_rows))
            yield pa.record_batch(
                {
                    "member": batch["member"].take(linked),
                    "leader": batch["member"].take(leaders[linked]),
                }
            )

    return (
        _partition_by_block(seated)
        .select("block", "member", "text")
        .mapInArrow(link_blocks, "member long, leader long")
    )


def _partition_by_block(seated: DataFrame) -> DataFrame:
    return seated.repartition("block").sortWithinPartitions(
        "block", desc("leads"), "member"
    )


def _find_leaders(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = compute_intersection_sizes(sets)
    is_similar = threshold.denominator * intersections >= threshold.numerator * (
        sizes[:, None] + sizes - intersections
    )
    return least_connected(len(sets), *np.nonzero(is_similar))
