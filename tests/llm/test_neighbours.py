"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from marginlens.llm import binary_codes, neighbours, queries
from tests.llm.corpus import read_input_rows, sort_rows, with_conflicting_columns


def search(spark, rows, query_predicate="vec_id % 100 = 0"):
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    return neighbours.nearest_neighbours(embeddings_df, expr(query_predicate)).collect()


def compute_recall(results, rows, query_modulus):
    """Return recall@10, asserting that each query has ten ranked rows with correct distances."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    hits = []
    for query_id, vector in zip(
        ids[ids % query_modulus == 0], vectors[ids % query_modulus == 0]
    ):
        distances = dict(zip(ids, np.linalg.norm(vectors - vector, axis=1)))
        expected_ids = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        query_results = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in query_results] == list(range(1, 11))
        assert [row.score for row in query_results] == pytest.approx(
            [distances[row.vec_id] for row in query_results], rel=1e-12
        )
        hits += [row.vec_id in expected_ids for row in query_results]
    assert len(hits) == len(results)
    return np.mean(hits)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 17, 26, 64, 99])
def test_probing_returns_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    codes = np.packbits(
        rng.random((3_000, 64)) < rng.random((3_000, 1)) ** 2, axis=1
    ).view(np.uint16)
    index = binary_codes.MultiIndex(codes)
    for code in codes[:20]:
        hamming_distances = np.unpackbits((codes ^ code).view(np.uint8), axis=1).sum(
            axis=1
        )
        assert (
            index.within(code, radius).tolist()
            == np.flatnonzero(hamming_distances <= radius).tolist()
        )


def test_recall_on_input_embeddings(spark, large_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_input_rows(large_dir, "embeddings")
    ]
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, large_dir).collect(), rows, 100
        )
        >= 0.9
    )


def test_recall_across_shards_and_blocks_with_clustered_and_skewed_vectors(
    spark, as_if_large, monkeypatch
):
    for name, value in {
        "SHARD_ROWS": 1_500,
        "BLOCK_QUERIES": 100,
        "SAMPLED_QUERIES": 30,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(0)
    vectors = (
        50
        + rng.normal(size=(20, 24)).repeat(200, axis=0) * 3
        + rng.normal(size=(4_000, 24))
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    assert compute_recall(search(spark, rows, "vec_id % 20 = 0"), rows, 20) >= 0.9


def test_excludes_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (7, [9.0, 9.0]),
        (-3, [1.0, -2.0]),
        (5, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 0.0]),
        *[(100 * (n + 1), vector) for n, vector in enumerate(invalid_vectors)],
    ]
    assert sort_rows(search(spark, rows)) == [
        (0, 1, 5, 0.0),
        (0, 2, -3, 2.0),
        (0, 3, 7, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_without_rows_candidates_or_queries(spark, rows):
    assert search(spark, rows) == []
