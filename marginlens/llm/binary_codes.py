"""Binary hashing of vectors, with multi-index hashing to search one shard (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from marginlens.llm.arrays import expand_lengths, lengths_to_offsets

SUBSTRING_BITS = 16
ROTATION_STEPS = 20


class Rotation(NamedTuple):
    """Encoder that centres and rotates each vector, then packs its sign bits into a row of 16-bit substrings."""

    centre: np.ndarray
    axes: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.axes > 0, axis=1).view(
            np.uint16
        )


def learn_rotation(sample: np.ndarray, num_substrings: int) -> Rotation:
    """Fit a rotation that minimizes quantization error, using iterative quantization (Gong and Lazebnik, 2011).

    The axes are an orthogonal map with one output dimension per code bit, which may be more or fewer than the input has.
    """
    centre = np.median(sample, axis=0)
    centred = sample - centre
    normalized = centred / np.maximum(
        np.linalg.norm(centred, axis=1, keepdims=True), np.finfo(float).tiny
    )
    axes = _nearest_orthogonal(
        np.random.default_rng(0).standard_normal(
            (len(centre), num_substrings * SUBSTRING_BITS)
        )
    )
    for _ in range(ROTATION_STEPS):
        # Adding the current axes leaves them unchanged in directions that the sample does not span.
        axes = _nearest_orthogonal(normalized.T @ np.sign(normalized @ axes) + axes)
    return Rotation(centre, axes)


def hamming_distances(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ query).sum(axis=1, dtype=np.int32)


class MultiIndex:
    """One hash table per code substring, stored in a single array ordered by substring position and value."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._tables = np.arange(codes.shape[1]) << SUBSTRING_BITS
        keys = (codes + self._tables).ravel()
        self._rows = np.argsort(keys) // codes.shape[1]
        self._sizes = np.bincount(keys, minlength=codes.shape[1] << SUBSTRING_BITS)
        self._starts, self._filled = lengths_to_offsets(self._sizes), self._sizes > 0
        masks = np.arange(2**SUBSTRING_BITS)
        self._flips_below = [
            masks[np.bitwise_count(masks) < bits] for bits in range(SUBSTRING_BITS + 2)
        ]

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance ``radius`` of ``query``, inclusive.

        ``radius + 1`` is split into one limit per substring. By the pigeonhole principle, every match has a
        substring whose distance is below its limit, so each table only needs to be probed below that limit.
        """
        limits = (
            min(radius, len(query) * SUBSTRING_BITS) + 1 + np.arange(len(query))
        ) // len(query)
        probes = np.concatenate(
            [
                key ^ self._flips_below[limit]
                for key, limit in zip(query + self._tables, limits)
            ]
        )
        probes = probes[self._filled[probes]]
        buckets, offsets = expand_lengths(self._sizes[probes])
        rows = np.flatnonzero(
            np.bincount(self._rows[self._starts[probes][buckets] + offsets])
        )
        return rows[hamming_distances(self._codes[rows], query) <= radius]


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh
