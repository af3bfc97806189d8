"""Candidate generation for a set similarity join using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Two sets *match* if they share at least as many MinHash tokens as a pair at the threshold does with high probability.
All sets start at the root of a tree. Each node samples token positions and routes its sets to child nodes by their
values at those positions. The branching factor is set so that matching sets are expected to share a child of every
node they have in common, while other sets quickly diverge. Small nodes are compared by brute force, large nodes are
split again, and independent trees are added until the target recall is reached.

Near-duplicates never diverge, and their paths multiply at every level. So when most sets in the large nodes of a centre
match it, those sets stop branching. They are emitted as a *dense cluster*, along with any set there that could match them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marginlens.llm.arrays import (
    expand_lengths,
    flat_bytes,
    least_connected,
    list_array,
    scramble,
    rebatch_by_key,
)
from marginlens.llm.shingles import NUM_PERMUTATIONS
from marginlens.operators.joins import look_up
from marginlens.operators.staging import ScratchSpace

# Number of tree levels to descend within a task before counting node sizes.
LEVELS_PER_STEP = 3
# Fraction of the false negative budget allotted to comparing MinHash tokens instead of full sets.
TOKEN_MISS_RATE = 0.01
# Depth used to approximate the probability that a shared path survives indefinitely.
ENDLESS = 1_000


class Forest(NamedTuple):
    """Search parameters. ``recall`` holds for a pair exactly at the threshold, regardless of tree depth."""

    threshold: float
    recall: float = 0.9999
    leaf_size: int = 64

    def least_agreement(self) -> int:
        """Return the minimum number of tokens two sets must share to match."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreements()), TOKEN_MISS_RATE * (1 - self.recall)
            )
        )

    def branching(self) -> float:
        """Return the branching factor: the mean number of token positions sampled per node."""
        return NUM_PERMUTATIONS / self.least_agreement()

    def trees(self) -> int:
        """Return the minimum number of trees needed to reach the target recall."""
        extra_child_prob, min_children = math.modf(self.branching())
        shared_counts = np.arange(NUM_PERMUTATIONS + 1)
        survival_prob = (shared_counts >= self.least_agreement()).astype(float)
        for _ in range(ENDLESS):
            child_miss_prob = 1 - survival_prob * shared_counts / NUM_PERMUTATIONS
            survival_prob = 1 - child_miss_prob**min_children * (
                1 - extra_child_prob * (1 - child_miss_prob)
            )
        return next(
            n
            for n in count(1)
            if self._agreements() @ (1 - survival_prob) ** n <= 1 - self.recall
        )

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the number of tokens shared by two sets at the threshold."""
        p = self.threshold
        return np.array(
            [
                math.comb(NUM_PERMUTATIONS, n)
                * p**n
                * (1 - p) ** (NUM_PERMUTATIONS - n)
                for n in range(NUM_PERMUTATIONS + 1)
            ]
        )


class Candidates(NamedTuple):
    """Search results. ``groups`` lists the ``members`` connected by matches within a leaf, up to the leaf size.

    ``crowded`` has one row per dense cluster ``member`` and ``centre``, with the number of ``nodes`` they share.
    """

    groups: DataFrame
    crowded: DataFrame


def find_candidates(
    sets: DataFrame, forest: Forest, scratch: ScratchSpace
) -> Candidates:
    """Find candidates in a materialized table of distinct sets, each with a ``member`` id and its MinHash ``tokens``.

    Counting node sizes shuffles only node and member ids, and the members of a large node are never collected.
    """
    if not (0.5 <= forest.threshold <= 1 and 0 < forest.recall < 1):
        raise ValueError(
            f"The threshold must lie in [0.5, 1] and the recall in (0, 1): {forest}"
        )

    def descend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _descend(batch, forest.branching())

    def compare_leaf_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "leaf"):
            yield _similar_groups(batch, forest.least_agreement())

    roots = np.random.default_rng(0).integers(-(2**63), 2**63, forest.trees()).tolist()
    active = sets.select(
        "member", "tokens", lit(roots).cast("array<long>").alias("nodes")
    )
    leaf_dfs = []
    cluster_dfs = [sets.selectExpr("member", "member AS centre", "0 AS nodes").limit(0)]
    while True:
        node_members = scratch.stage(
            active.mapInArrow(descend_batches, "node long, member long")
        )
        large_nodes = scratch.stage(
            node_members.groupBy("node").count().filter(col("count") > forest.leaf_size)
        )
        if large_nodes.isEmpty():
            leaf_dfs.append(node_members)
            break
        with_sizes = look_up(node_members, large_nodes, ["node"], "left")
        leaf_dfs.append(with_sizes.filter("count IS NULL").drop("count"))
        scored = _compare_to_centres(
            with_sizes.filter("count IS NOT NULL").drop("count"),
            active.drop("nodes"),
            scratch,
        )
        flagged = _flag_dense_clusters(scored, forest.least_agreement(), scratch)
        cluster_dfs.append(
            flagged.filter("crowded").select(
                "member", "centre", size("nodes").alias("nodes")
            )
        )
        branching = flagged.filter("branches").groupBy("member", "tokens")
        active = scratch.stage(
            branching.agg(flatten(collect_list("nodes")).alias("nodes"))
        )

    leaves = reduce(DataFrame.unionByName, leaf_dfs).repartition("node").groupBy("node")
    leaves = leaves.agg(sort_array(collect_set("member")).alias("members")).filter(
        "size(members) > 1"
    )
    leaf_members = (
        leaves.select("members")
        .distinct()
        .select(xxhash64("members").alias("leaf"), explode("members"))
    )
    leaf_members = leaf_members.toDF("leaf", "member").join(
        sets.select("member", "tokens"), "member"
    )
    groups = (
        leaf_members.repartition("leaf")
        .sortWithinPartitions("leaf", "member")
        .mapInArrow(compare_leaf_members, "members array<long>")
    )
    return Candidates(
        scratch.stage(groups.distinct()), reduce(DataFrame.unionByName, cluster_dfs)
    )


def _compare_to_centres(
    node_members: DataFrame, signatures: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per member and ``centre``, with their common large ``nodes`` and ``shared`` token count.

    A node's centre is its member that appears in the most large nodes, so a near-duplicate's many paths map to few centres.
    """

    @arrow_udf("long")
    def count_shared_tokens(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((_unpack_tokens(left) == _unpack_tokens(right)).sum(axis=1))

    node_members = scratch.stage(
        node_members.withColumn(
            "paths", F.count("*").over(Window.partitionBy("member"))
        )
    )
    centres = scratch.stage(
        node_members.groupBy("node").agg(
            F.max(struct("paths", "member"))["member"].alias("centre")
        )
    )
    centre_signatures = scratch.stage(
        signatures.toDF("centre", "central").join(centres, "centre", "left_semi")
    )
    pairs = (
        look_up(node_members, centres, ["node"])
        .groupBy("member", "centre")
        .agg(collect_list("node").alias("nodes"))
    )
    with_signatures = look_up(
        scratch.stage(pairs.join(signatures, "member")), centre_signatures, ["centre"]
    )
    return scratch.stage(
        with_signatures.withColumn(
            "shared", count_shared_tokens("tokens", "central")
        ).drop("central")
    )


def _flag_dense_clusters(
    scored: DataFrame, min_shared: int, scratch: ScratchSpace
) -> DataFrame:
    """Flag whether each member is in its centre's dense cluster (``crowded``) and whether it still ``branches``.

    By the triangle inequality, two matching sets in a node either both join the cluster or both keep branching.
    """
    is_match, is_candidate = (
        col("shared") >= cutoff
        for cutoff in (min_shared, 2 * min_shared - NUM_PERMUTATIONS)
    )
    majority_matches = F.sum(when(is_match, 1).otherwise(-1) * size("nodes")) >= 0
    centres = scratch.stage(
        scored.groupBy("centre").agg(majority_matches.alias("cohesive"))
    )
    flags = {
        "crowded": col("cohesive") & is_candidate,
        "branches": ~(col("cohesive") & is_match),
    }
    return look_up(scored, centres, ["centre"]).withColumns(flags)


def _descend(batch: pa.RecordBatch, branching_factor: float) -> pa.RecordBatch:
    """Route each set down from its current nodes. A node's id is the hash of its path and also seeds its sampling."""
    tokens = _unpack_tokens(batch["tokens"])
    nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
    row_indices, _ = expand_lengths(batch["nodes"].value_lengths().to_numpy())
    for _ in range(LEVELS_PER_STEP):
        parents, branches = expand_lengths(
            (branching_factor + (nodes >> 32) / 2**32).astype(int)
        )
        branch_hashes = scramble(nodes[parents] + branches.astype(np.uint64))
        row_indices = row_indices[parents]
        nodes = scramble(
            branch_hashes + tokens[row_indices, branch_hashes % NUM_PERMUTATIONS]
        )
    return pa.record_batch(
        {"node": nodes.view(np.int64), "member": batch["member"].take(row_indices)}
    )


def _similar_groups(batch: pa.RecordBatch, min_shared: int) -> pa.RecordBatch:
    """Compare signatures pairwise within each leaf and return the connected components of the matching pairs."""
    tokens = _unpack_tokens(batch["tokens"])
    leaves = batch["leaf"].to_numpy()
    left_rows, pairs = np.arange(batch.num_rows), []
    for offset in count(1):
        left_rows = left_rows[left_rows + offset < batch.num_rows]
        left_rows = left_rows[leaves[left_rows] == leaves[left_rows + offset]]
        matches = left_rows[
            (tokens[left_rows] == tokens[left_rows + offset]).sum(
                axis=1, dtype=np.uint8
            )
            >= min_shared
        ]
        pairs.append([matches, matches + offset])
        if not len(left_rows):
            break
    groups = least_connected(batch.num_rows, *np.concatenate(pairs, axis=1))
    sizes = np.bincount(groups)
    order = np.argsort(groups, kind="stable")
    members = batch["member"].take(order[sizes[groups[order]] > 1])
    return pa.record_batch({"members": list_array(members, sizes[sizes > 1])})


def _unpack_tokens(packed: pa.Array) -> np.ndarray:
    return flat_bytes(packed)[0].view(np.uint16).reshape(-1, NUM_PERMUTATIONS)
