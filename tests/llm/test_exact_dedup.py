"""Tests for exact deduplication, using a plain Python group-by on text as the reference."""

import hashlib
from collections import defaultdict

import pytest

from marginlens.llm import exact_dedup
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    generate_text,
    sort_rows,
)

LONG_TEXT = generate_text(1, 700)
# Texts that are prefixes of each other, contain the same blocks in a different order, or differ by one byte near the end.
SIMILAR_TEXTS = [
    "ab" * 8,
    "ab" * 16,
    "ab" * 24,
    "ab" * 24,
    "a" * 16 + "b" * 16,
    "b" * 16 + "a" * 16,
    "a",
    "A",
    "a ",
    "\0",
]
ROWS = [
    *enumerate(
        [
            *SIMILAR_TEXTS,
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + ".",
            LONG_TEXT[:-1] + "!",
            *["hot"] * 40,
        ]
    ),
    *EDGE_CASE_DOCUMENTS,
]


def expected(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda x: (x is not None, x), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("block_bytes", [16, 1024])
def test_groups_documents_with_identical_text(spark, block_bytes):
    actual = exact_dedup.find_exact_duplicates(
        make_documents(spark, ROWS), block_bytes
    ).drop("text_hash")
    assert sort_rows(actual.collect()) == sort_rows(expected(ROWS))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, as_if_large):
    docs = make_documents(spark, ROWS)
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sort_rows(deduplicated.select("doc_id").collect()) == sort_rows(
        row[:1] for row in expected(ROWS) if row[3]
    )


def test_handles_empty_input(spark):
    assert exact_dedup.find_exact_duplicates(make_documents(spark, [])).count() == 0
