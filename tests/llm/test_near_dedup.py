"""Test near-duplicate clusters against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marginlens.llm import chosen_path, confirmation, near_dedup, shingles, templates
from marginlens.llm.chosen_path import Forest
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    replace_random_words,
    generate_text,
    sort_rows,
    tokenize_words,
)


def build_shingle_set(text, width):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_brute_force(rows, width, threshold):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets, labels = [build_shingle_set(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and Fraction(
            overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ) >= Fraction(str(threshold)):
            merged_labels = (labels[i], labels[j])
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return [
        (rows[n][0], len(shingle_sets[n]), rows[label][0], label == n)
        for n, label in enumerate(labels)
    ]


def assert_matches_brute_force(spark, rows, width, forest):
    actual_df = near_dedup.find_near_duplicates(
        make_documents(spark, rows), width, forest
    ).drop("text_hash")
    assert sort_rows(actual_df.collect()) == sort_rows(
        cluster_brute_force(rows, width, forest.threshold)
    )


def test_duplicates_chains_threshold_boundary_and_edge_cases(spark):
    words = generate_text(1, 400).split()
    chain = [" ".join(words[start : start + 200]) for start in range(0, 200, 10)]
    # Jaccard similarity to the first text is exactly 0.85 for the second text and 0.84 for the third.
    boundary_words = generate_text(2, 102).split()
    at_threshold = [
        " ".join(boundary_words),
        " ".join(boundary_words[:87]),
        " ".join(boundary_words[16:]),
    ]
    variants = [
        replace_random_words(generate_text(seed, 150), edits, edits)
        for seed in range(10, 30)
        for edits in range(8)
    ]
    short_texts = [
        "One",
        "one",
        " ONE\n",
        "one two",
        "one\ttwo",
        "one two three",
        "É",
        "é",
        "one one one one",
        "one one one",
    ]
    texts = [*chain, *at_threshold, *variants, *short_texts]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS], 3, Forest(0.85)
    )


def test_clusters_larger_than_a_block_stay_connected(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(confirmation, "BLOCK_SETS", 16)
    base_text = generate_text(3, 300)
    words = generate_text(4, 900).split()
    variants = [
        replace_random_words(base_text, seed, 1 + seed % 9) for seed in range(120)
    ]
    outliers = [
        replace_random_words(
            replace_random_words(base_text, 500 + seed // 2, 9), 600 + seed, 1
        )
        for seed in range(20)
    ]
    chain = [" ".join(words[start : start + 200]) for start in range(0, 700, 14)]
    texts = [*variants, *outliers, *chain, *[variants[0]] * 80]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 5, Forest(0.8, leaf_size=8)
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(confirmation, "BLOCK_SETS", 16)
    row_counts = []
    original_compare = confirmation._compare

    def spy_compare(assignments_df, *args):
        row_counts.append(assignments_df.count())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(confirmation, "_compare", spy_compare)
    # Any two pages have a similarity of about 0.8, and 10% of the pages have a near-duplicate.
    pages = [
        f"{generate_text(5, 300)} {generate_text(seed, 32 + seed % 9)}"
        for seed in range(100, 400)
    ]
    texts = [
        *pages,
        *[replace_random_words(page, seed, 2) for seed, page in enumerate(pages[:30])],
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 3, Forest(0.85, leaf_size=8)
    )
    assert len(row_counts) == 2 and sum(row_counts) < 2 * len(texts)


def test_template_pruning_preserves_matches_at_threshold(spark, monkeypatch):
    monkeypatch.setattr(confirmation, "BLOCK_SETS", 8)
    monkeypatch.setattr(templates, "RARE_HOLDERS", 3)

    def make_page(*sections):
        return " ".join(
            f"{name}x{i}"
            for name, word_count in [("template", 76), *sections]
            for i in range(word_count)
        )

    # Four shared words plus ten unique words give a similarity of exactly 0.8. The shared words count as rare in a pair and frequent across five pages.
    pairs = [
        make_page((f"pair{n // 2}", 4 - n // 2 % 2), (f"own{n}", 10 + n // 2 % 2))
        for n in range(60)
    ]
    groups_of_five = [
        make_page((f"five{n // 5}", 4), (f"own{n}", 10)) for n in range(60, 75)
    ]
    # The hub page has more candidate matches than fit in a block, and the short pages match on the template alone.
    hub_and_spokes = [
        make_page(*[(f"ray{n}", 4) for n in range(5)]),
        *[make_page((f"ray{n}", 4), (f"tip{n}", 4)) for n in range(5)],
    ]
    for texts in (
        [*pairs, *groups_of_five],
        [*pairs, *hub_and_spokes, make_page(("short", 11)), make_page(("longer", 12))],
    ):
        assert_matches_brute_force(
            spark, list(enumerate(texts)), 1, Forest(0.8, leaf_size=8)
        )


def test_empty_input(spark):
    assert near_dedup.find_near_duplicates(make_documents(spark, [])).count() == 0


def test_pairs_at_threshold_share_deep_node_at_target_recall():
    forest, num_pairs = Forest(0.8, recall=0.95), 600
    texts = [
        " ".join(generate_text(seed, 100, 10**9).split()[:size])
        for seed in range(num_pairs)
        for size in (100, 80)
    ]
    signatures = [
        row.tobytes()
        for row in shingles.compute_minhash_signatures(
            shingles.build_shingle_sets(pa.array(texts), 1)
        )
    ]
    nodes = (
        np.random.default_rng(1)
        .integers(-(2**63), 2**63, (num_pairs, forest.trees()))
        .repeat(2, axis=0)
        .tolist()
    )
    for _ in range(4):
        batch = pa.record_batch(
            {"member": range(len(texts)), "tokens": signatures, "nodes": nodes}
        )
        nodes = [[] for _ in texts]
        for child in chosen_path._descend(batch, forest.branching()).to_pylist():
            nodes[child["member"]].append(child["node"])
    assert (
        sum(
            bool(set(left) & set(right)) for left, right in zip(nodes[::2], nodes[1::2])
        )
        / num_pairs
        >= 0.92
    )


@pytest.mark.parametrize("cells", [7, 2**22])
def test_intersection_sizes_are_exact(monkeypatch, cells):
    monkeypatch.setattr(shingles, "MATRIX_CELLS", cells)
    texts = [generate_text(seed, 40, vocabulary=8) for seed in range(6)]
    sizes = shingles.compute_intersection_sizes(
        shingles.build_shingle_sets(pa.array(texts), 2)
    )
    for i, j in combinations(range(6), 2):
        assert sizes[i, j] == len(
            build_shingle_set(texts[i], 2) & build_shingle_set(texts[j], 2)
        )
