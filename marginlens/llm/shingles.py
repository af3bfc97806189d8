"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from marginlens.llm.arrays import (
    balanced_ranges,
    lower_words,
    lengths_to_offsets,
    is_run_start,
    scramble,
)

# Two sets match at each signature position with probability equal to their Jaccard similarity.
NUM_PERMUTATIONS = 128
SHINGLE_BATCH_SIZE = 2**15
MATRIX_CELLS = 2**22


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of ``width``-word shingles. A shorter text is one shingle."""
    words, word_counts = lower_words(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    # Zero-pad each text so that shingles do not cross text boundaries.
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[
        np.arange(len(words))
        + width * np.repeat(np.arange(len(word_counts)), word_counts)
    ] = word_hashes[encoded.indices.to_numpy()]
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingles = shingles * 0x9E3779B97F4A7C15 + padded[shift : shift + len(shingles)]
    shingles = scramble(shingles)
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + size])
        for start, size in zip(offsets.tolist(), sizes.tolist())
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_shingles]


def compute_minhash_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of :data:`NUM_PERMUTATIONS` 16-bit MinHash values per set. An empty set gets all zeros."""
    multipliers = (
        scramble(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    signatures = np.zeros((len(shingle_sets), NUM_PERMUTATIONS), np.uint16)
    for start, end in balanced_ranges(sizes, SHINGLE_BATCH_SIZE):
        nonempty_rows = start + np.flatnonzero(sizes[start:end])
        values, offsets = (
            np.concatenate(shingle_sets[start:end]).astype(np.uint32) | 1,
            lengths_to_offsets(sizes[nonempty_rows])[:-1],
        )
        signatures[nonempty_rows] = (
            np.stack(
                [
                    np.minimum.reduceat(values * multiplier, offsets)
                    for multiplier in multipliers
                ],
                axis=1,
            )
            >> 1
        )
    return signatures


def compute_intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes for a bounded number of sets. The diagonal is not meaningful."""
    shingles = np.concatenate(shingle_sets)
    sort_indices = np.argsort(shingles)
    is_first = is_run_start(shingles[sort_indices])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[sort_indices[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    column_count = columns.max(initial=-1) + 1
    chunk_size = MATRIX_CELLS // len(shingle_sets) + 1
    sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for chunk_start in range(0, column_count, chunk_size):
        start, end = np.searchsorted(columns, [chunk_start, chunk_start + chunk_size])
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, column_count - chunk_start)), np.float32
        )
        incidence[rows[start:end], columns[start:end] - chunk_start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
