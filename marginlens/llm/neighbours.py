"""Approximate nearest neighbour search using multi-index hashing of learned binary codes, with exact reranking.

Rows are hash-partitioned by id into shards of bounded size, so heavily duplicated vectors do not cause skew. Each
shard is paired with each bounded block of queries, retrieves all codes within a Hamming radius, and returns only its
nearest rows. The radius is calibrated as the smallest that achieves the target recall on a sample of queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from marginlens.llm.arrays import binary_array, flat_bytes
from marginlens.llm.binary_codes import (
    SUBSTRING_BITS,
    MultiIndex,
    hamming_distances,
    learn_rotation,
)
from marginlens.operators.staging import stage

SUBSTRINGS = 16
RECALL = 0.98
# Sample sizes for learning the rotation (in total vector elements) and calibrating the radius (in queries).
SAMPLED_VALUES = 2**19
MIN_SAMPLED_ROWS = 32
SAMPLED_QUERIES = 128
SHARD_ROWS = 2**14
BLOCK_QUERIES = 2**12

MATCHES_SCHEMA = "query_id long, vec_id long, score double, differing_bits int"


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = RECALL,
    num_substrings: int = SUBSTRINGS,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each row matching ``is_query``, excluding the row itself.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` (the exact Euclidean distance), breaking ties by
    ascending id. If there are fewer than ``k`` other rows, all are returned. Every valid row is indexed. A row is
    excluded if its ``vec_id`` is null, or if its ``embedding`` is null, is all zeros, contains a null or non-finite
    value, or does not have the most common dimension. Rows are deduplicated by id, keeping the minimum vector. The
    result is empty if there are no queries. Other columns are ignored.
    """
    index = _build_index(_prepare_embeddings(embeddings, is_query), num_substrings)
    row_count, query_count = index.agg(count("*"), count_if("is_query")).first()
    queries = stage(index.filter("is_query"))
    radius = _estimate_search_radius(index, queries, k, recall)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        multi_index = MultiIndex(_codes(shard).reshape(-1, num_substrings))

        def probe(code: np.ndarray) -> np.ndarray:
            # Expand the radius if the query would otherwise get fewer than k neighbours.
            for search_radius in range(
                radius, num_substrings * (SUBSTRING_BITS + 1), num_substrings
            ):
                if len(candidates := multi_index.within(code, search_radius)) >= min(
                    k + 1, shard.num_rows
                ):
                    break
            return candidates

        return _find_nearest(shard, query_block, k, probe)

    num_shards = math.ceil(row_count / SHARD_ROWS) or 1
    num_blocks = math.ceil(query_count / BLOCK_QUERIES) or 1
    index_groups = _replicate_to_partitions(
        index, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    query_groups = _replicate_to_partitions(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    ranked = _rank_top_k(
        index_groups.cogroup(query_groups).applyInArrow(search_shard, MATCHES_SCHEMA), k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_embeddings(embeddings: DataFrame, is_query: Column) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    rows = embeddings.select(col("vec_id").cast("long"), vector, is_query).toDF(
        "vec_id", "vector", "is_query"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    rows = rows.filter(
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )
    most_common_dim = (
        rows.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    rows = rows.filter(
        F.size("vector") == (most_common_dim.size if most_common_dim else 0)
    )
    return stage(
        rows.groupBy("vec_id").agg(
            F.min("vector").alias("vector"), F.max("is_query").alias("is_query")
        )
    )


def _build_index(rows: DataFrame, num_substrings: int) -> DataFrame:
    """Add a binary ``code`` column, using a rotation learned from a sample of the vectors."""
    if (dim_row := rows.select(F.size("vector")).first()) is None:
        return rows.withColumn("code", lit(b""))
    sample = _sample(rows, max(SAMPLED_VALUES // dim_row[0], MIN_SAMPLED_ROWS))
    rotation = learn_rotation(_to_vector_matrix(sample), num_substrings)

    @arrow_udf("binary")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        codes = rotation.encode(vectors.flatten().to_numpy().reshape(-1, dim_row[0]))
        return binary_array(codes.ravel(), np.arange(len(codes) + 1) * num_substrings)

    return rows.withColumn("code", encode_vectors("vector"))


def _sample(rows: DataFrame, size: int) -> pa.Table:
    """Sample up to ``size`` rows by id hash. A prefilter limits the sort to about twice that many rows."""
    sample_key = pmod(xxhash64("vec_id"), lit(rows.count() or 1))
    return (
        rows.filter(sample_key < 2 * size)
        .orderBy(sample_key, "vec_id")
        .limit(size)
        .toArrow()
    )


def _estimate_search_radius(
    index: DataFrame, queries: DataFrame, k: int, recall: float
) -> int:
    """Estimate the Hamming radius needed for ``recall`` from the brute-force neighbours of sampled queries."""
    query_sample = index.sparkSession.sparkContext.broadcast(
        _sample(queries, SAMPLED_QUERIES)
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest(
                pa.table(batch), query_sample.value, k
            ).to_batches()

    bit_distances = (
        _rank_top_k(index.mapInArrow(search_brute_force, MATCHES_SCHEMA), k)
        .toArrow()["differing_bits"]
        .to_numpy()
    )
    return (
        int(np.quantile(bit_distances, recall, method="higher"))
        if len(bit_distances)
        else 0
    )


def _replicate_to_partitions(
    rows: DataFrame,
    partition_col: str,
    num_partitions: int,
    other: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a partition by id hash, and replicate it for every partition of the ``other`` side."""
    other_partition_id = explode(sequence(lit(0), lit(num_replicas - 1)))
    partition_id = pmod(F.hash("vec_id"), lit(num_partitions))
    return rows.select(
        "vec_id",
        "vector",
        "code",
        partition_id.alias(partition_col),
        other_partition_id.alias(other),
    )


def _find_nearest(
    rows: pa.Table, queries: pa.Table, k: int, probe: Callable | None = None
) -> pa.Table:
    """Return each query's ``k`` nearest rows among the candidates from ``probe``, or among all rows if it is None."""
    empty_ids = np.zeros(0, np.int64)
    matches = [(empty_ids, empty_ids, np.zeros(0), np.zeros(0, np.int32))]
    if rows.num_rows and queries.num_rows:
        ids = rows["vec_id"].to_numpy()
        vectors = _to_vector_matrix(rows)
        codes = _codes(rows).reshape(rows.num_rows, -1)
        query_codes = _codes(queries).reshape(queries.num_rows, -1)
        for query_id, vector, code in zip(
            queries["vec_id"].to_numpy(), _to_vector_matrix(queries), query_codes
        ):
            candidates = probe(code) if probe else np.arange(len(ids))
            candidates = candidates[ids[candidates] != query_id]
            distances = np.sqrt(np.square(vectors[candidates] - vector).sum(axis=1))
            top_k = np.lexsort([ids[candidates], distances])[:k]
            bit_distances = hamming_distances(codes[candidates[top_k]], code)
            matches.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                    bit_distances,
                )
            )
    return pa.table(
        [*map(np.concatenate, zip(*matches))],
        ["query_id", "vec_id", "score", "differing_bits"],
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _to_vector_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    )


def _codes(rows: pa.Table) -> np.ndarray:
    return flat_bytes(rows["code"].combine_chunks())[0].view(np.uint16)
