"""Test passage deduplication against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginlens.llm import passage_dedup, prefix_free, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    replace_random_words,
    read_input_rows,
    generate_text,
    sort_rows,
)


def deduplicate_brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes


def assert_matches_brute_force(spark, rows, window, **kwargs):
    actual = passage_dedup.remove_duplicate_passages(
        make_documents(spark, rows), window, **kwargs
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(deduplicate_brute_force(rows, window))


def test_shared_passages_edits_periodic_texts_and_edge_cases(spark):
    passage = generate_text(1, 100)
    long_text = EDGE_CASE_DOCUMENTS[-1][1]
    texts = [
        *[f"<{generate_text(size, 60)[:size]}>" for size in (199, 200, 201)],
        *[f"[{generate_text(size, 60)[:size]}]" for size in (199, 200, 201)],
        *[
            f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 30 - seed)}"
            for seed in range(2, 30)
        ],
        *[replace_random_words(generate_text(50, 400), seed, 4) for seed in range(8)],
        *[
            "a" * 200,
            "b" * 201,
            "é" * 150,
            "xyz" * 500,
            "\0" * 199,
            generate_text(60, 50) * 2,
            passage[:150],
            passage[150:300],
        ],
        long_text[prefix_free.PART_BYTES - 170 : prefix_free.PART_BYTES + 90],
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS], 200)


@pytest.mark.parametrize(
    ("window", "bucket_contexts"), [(2, 1000), (13, 1000), (14, 3)]
)
def test_binary_alphabet_with_small_and_oversized_buckets(
    spark, as_if_large, window, bucket_contexts
):
    rng = random.Random(window)
    texts = ["".join(rng.choices("\0b", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), window, bucket_contexts=bucket_contexts
    )


def test_removes_high_frequency_passage(spark):
    passage = generate_text(1, 50)
    texts = [
        f"{generate_text(seed, 40)} {passage} {generate_text(seed + 1000, 40)}"
        for seed in range(2, 300)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200, bucket_contexts=100)


def test_empty_input(spark):
    assert (
        passage_dedup.remove_duplicate_passages(make_documents(spark, [])).count() == 0
    )


def test_query_matches_brute_force_on_input_documents(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_input_rows(small_dir)]
    assert sort_rows(
        queries.repeated_passages(spark, small_dir).collect()
    ) == sort_rows(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in deduplicate_brute_force(rows, 200)
    )


@settings(deadline=None)
@given(st.binary(min_size=2, max_size=250))
def test_every_window_contains_a_trigger(window):
    assert len(
        prefix_free.find_trigger_starts(np.frombuffer(window, np.uint8), len(window))
    )
