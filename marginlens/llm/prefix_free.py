"""Prefix-free parsing (Boucher et al., 2019), used to sort suffixes by their first ``window`` bytes.

A *trigger* is a substring of about half a window whose minimum 8-byte rolling hash is at its first or last position.
This depends only on the substring itself and, unlike the usual hash-modulo test, guarantees that every window contains
a complete trigger. A *phrase* extends from just after the start of one trigger to the end of the next. No phrase
suffix containing that final trigger is a prefix of another, so corpus suffixes are ordered by the rank of their phrase
suffix in the dictionary, and then by the rank of the remainder of the parse.

A phrase's *context* is the phrase plus the following bytes, up to the end of the last window that starts in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marginlens.llm.arrays import (
    eight_byte_windows,
    balanced_ranges,
    expand_lengths,
    flat_bytes,
    is_run_start,
)

HASHED_BYTES = 8
# Long texts are parsed in chunks of this size. Every chunk boundary ends a phrase.
PART_BYTES = 2**17


def max_trigger_bytes(window: int) -> int:
    """Return the maximum trigger length for which every window is guaranteed to contain a trigger."""
    return (window + min(HASHED_BYTES, window) + 1) // 2


def find_trigger_starts(data: np.ndarray, window: int) -> np.ndarray:
    """Return the start offsets of all triggers in ascending order."""
    ngram_size = min(HASHED_BYTES, window)
    ngrams = eight_byte_windows(np.pad(data, (0, HASHED_BYTES - ngram_size))) << 8 * (
        HASHED_BYTES - ngram_size
    )
    hashes = (ngrams * 0x9E3779B97F4A7C15 >> 32).astype(np.uint32)
    span = max_trigger_bytes(window) - ngram_size + 1
    rolling_min, covered = hashes, 1
    while step := min(covered, span - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    return np.flatnonzero(
        (rolling_min == hashes[: len(rolling_min)])
        | (rolling_min == hashes[span - 1 :])
    )


def parse(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parse the texts delimited by ``offsets``, yielding phrase starts, window counts per phrase and trigger starts.

    Every window that lies within a single text starts in exactly one phrase and contains that phrase's trigger.
    """
    text_idx, chunk_idx = expand_lengths(-(-np.diff(offsets) // PART_BYTES))
    chunk_starts = offsets[text_idx] + chunk_idx * PART_BYTES
    chunk_ends = np.minimum(chunk_starts + PART_BYTES, offsets[text_idx + 1])
    for first, stop in balanced_ranges(chunk_ends - chunk_starts, PART_BYTES):
        start = chunk_starts[first]
        end = chunk_ends[stop - 1]
        triggers = start + find_trigger_starts(data[start : end + window - 1], window)
        boundaries = np.sort(
            np.concatenate([chunk_starts[first:stop], triggers[triggers < end - 1] + 1])
        )
        text_ends = offsets[np.searchsorted(offsets, boundaries, side="right")]
        widths = (
            np.minimum(np.append(boundaries[1:], end), text_ends - window + 1)
            - boundaries
        )
        phrase_starts = boundaries[widths > 0]
        yield phrase_starts, widths[widths > 0], triggers[
            np.searchsorted(triggers, phrase_starts)
        ]


def find_unique_windows(
    contexts: pa.Array, is_repeated: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context index, offset within the context and width of each run of windows that occur only once.

    ``contexts`` must include all distinct contexts for their triggers, and ``is_repeated`` flags those that occur more
    than once. Identical windows are adjacent in suffix order and start at the same distance before their trigger.
    """
    data, offsets = flat_bytes(contexts)
    starts, ends = offsets[:-1], offsets[1:]
    triggers = find_trigger_starts(data, window)
    triggers = triggers[np.searchsorted(triggers, starts)]
    parse_ranks, lcp = _sort_parse(data, triggers, ends, window)
    trigger_ranks = np.cumsum(lcp < max_trigger_bytes(window))[parse_ranks]

    is_unique = np.zeros(len(data) + 1, bool)
    for prefix_len, (phrases, dictionary_ranks) in enumerate(
        _sort_dictionary(data, starts, triggers, trigger_ranks)
    ):
        has_window = triggers[phrases] - prefix_len + window <= ends[phrases]
        phrases = phrases[has_window]
        dictionary_ranks = dictionary_ranks[has_window]
        suffix_order = np.argsort(dictionary_ranks * len(starts) + parse_ranks[phrases])
        phrases = phrases[suffix_order]
        tail_ranks = np.cumsum(lcp < window - prefix_len)[parse_ranks[phrases]]
        is_boundary = np.append(
            is_run_start(dictionary_ranks[suffix_order]) | is_run_start(tail_ranks),
            True,
        )
        is_unique[triggers[phrases] - prefix_len] = (
            is_boundary[:-1] & is_boundary[1:] & ~is_repeated[phrases]
        )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    )
    context_idx = np.searchsorted(offsets, run_starts, side="right") - 1
    return context_idx, run_starts - starts[context_idx], run_ends - run_starts


def _sort_parse(
    data: np.ndarray, triggers: np.ndarray, ends: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of the suffix at each phrase boundary, and the longest common prefix (LCP) array by rank."""
    suffixes = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, depth)), depth
    )[triggers]
    suffixes[np.arange(depth) >= (ends - triggers)[:, None]] = 0
    suffix_array = np.argsort(suffixes.view(f"S{depth}").ravel())
    suffixes = suffixes[suffix_array]
    mismatches = np.ones((len(triggers), depth + 1), bool)
    mismatches[1:, :depth] = suffixes[1:] != suffixes[:-1]
    return np.argsort(suffix_array), mismatches.argmax(axis=1)


def _sort_dictionary(
    data: np.ndarray, starts: np.ndarray, triggers: np.ndarray, ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield phrase indices and suffix ranks for each phrase suffix length, starting with the trigger alone.

    Suffixes are ranked by their first byte, then by the rank of the remaining suffix. Equal suffixes share a rank.
    """
    phrases, prefix_len = np.arange(len(starts)), 0
    while len(phrases):
        yield phrases, ranks
        prefix_len += 1
        can_extend = triggers[phrases] - prefix_len >= starts[phrases]
        phrases = phrases[can_extend]
        first_bytes = data[triggers[phrases] - prefix_len].astype(np.int64)
        ranks = np.unique(first_bytes << 32 | ranks[can_extend], return_inverse=True)[1]
