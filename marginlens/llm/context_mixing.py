"""A bitwise language model using online logistic context mixing (Mahoney, 2005).

Each predictor looks up the odds of the next bit given one context: the last 1, 3 or 5 bytes, or the last 8 bytes of the
current word prefix. A mixer computes a weighted sum of their log odds, with weights gated by nibble and by whether the
byte starts a word. An adaptive piecewise-linear calibration map then corrects for over- or underconfidence.

Predictor counts come from the full training corpus. The mixer and calibration map are reset for every text and updated
by online gradient descent on its code length, so a score depends only on the text and the corpus, not on partitioning.

Texts are normalised to lower-cased words separated by single spaces, followed by an end marker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marginlens.llm import context_counts
from marginlens.llm.arrays import (
    binary_array,
    cache_sized_slices,
    eight_byte_windows,
    flat_bytes,
    coalesce_batches,
    coalesce_batches_bounded,
    list_array,
    factorize,
    factorize_chunks,
    factorize_words,
    lengths_to_offsets,
    is_run_start,
    release_memory,
    with_memory_release,
    split_batches,
)
from marginlens.llm.context_counts import (
    ODDS_UNIT,
    SHARDED_COUNTS_SCHEMA,
    BlockPredictors,
    Predictors,
)
from marginlens.llm.documents import raw_text

ORDERS = (1, 3, 5)
# An n-gram consists of a byte and its highest-order context.
GRAM_BYTES = max(ORDERS) + 1
COUNTED_BYTES = 6 * 2**20
COUNTED_WORD_BYTES = 2 * 2**20
# Counting uses about 80 bytes of memory per input byte, so word batches are processed in slices of this size.
WORD_SLICE_BYTES = 2**19

INITIAL_WEIGHTS = (0.1, 0.3, 0.2, 0.4)
GATES = 2
# Breakpoints of the piecewise-linear calibration map, in log odds.
KNOTS = (1.0, 3.0)
# The step size for mixer and calibration weights is LEARNING_RATE / (bytes read + SETTLED_BYTES).
LEARNING_RATE = 2.0
SETTLED_BYTES = 512
# Weights are updated after each text segment. Segment length grows with position, within these bounds.
SHORTEST_STRETCH, LONGEST_STRETCH = 32, 512
CACHE_CHUNK_BYTES = 2**13

LEAD_IN, END_MARK = " " * 8, "\n"

# Dictionary-encoded words: the distinct words and the dictionary index of each occurrence.
Words = tuple[pa.Array, np.ndarray]


def train(
    docs: DataFrame, vocabulary: DataFrame, num_shards: int, frequent_counts: int
) -> tuple[Predictors, DataFrame]:
    """Count all contexts, returning predictors from at most ``frequent_counts`` counts and a DataFrame of the rest.

    ``vocabulary`` holds the ``count`` of every ``word`` in the texts, so each distinct word is processed only once.
    """

    def count_text_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = map(
            _count_in_texts, coalesce_batches_bounded(batches, "text", COUNTED_BYTES)
        )
        return with_memory_release(
            context_counts.shard_counts(partial_counts, num_shards)
        )

    def count_word_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = map(
            _count_in_words, coalesce_batches(batches, "word", COUNTED_WORD_BYTES)
        )
        return with_memory_release(
            context_counts.shard_counts(partial_counts, num_shards)
        )

    counts_df = docs.select(raw_text().alias("text")).mapInArrow(
        count_text_contexts, SHARDED_COUNTS_SCHEMA
    )
    counts_df = counts_df.unionByName(
        vocabulary.mapInArrow(count_word_contexts, SHARDED_COUNTS_SCHEMA)
    )
    return context_counts.aggregate_counts(counts_df, frequent_counts // num_shards)


def extract_context_pairs(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (context, next byte) pairs that :func:`code_lengths` looks up, possibly with duplicates."""
    pairs = [
        order_counts[:2]
        for order_counts in _count_orders(_extract_grams(data, starts, ends))
    ]
    return _concat_parts(*pairs, _word_pairs(words[0]))


def encode_words(
    words: pa.Array, words_per_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode tokenised texts as model input, returning the bytes and each text's start and end offsets."""
    return _frame_texts(
        pc.binary_join(list_array(words.cast(pa.binary()), words_per_text), b" ")
    )


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case non-null texts and encode them like :func:`encode_words`, without tokenising them first."""
    data, offsets = flat_bytes(pc.ascii_lower(pc.ascii_trim_whitespace(texts)))
    whitespace_indices = np.flatnonzero((data >= ord("\t")) & (data <= ord("\r")))
    data = data.copy()
    data[whitespace_indices] = ord(" ")
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    return _frame_texts(
        binary_array(
            data[keep_mask],
            offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
        )
    )


def factorize_terminated_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Words:
    """Dictionary-encode the words of the texts, each including its trailing space or end marker."""
    text_bytes = data[: ends[-1]][_in_range_mask(starts, ends)]
    is_boundary = np.append(True, text_bytes == ord(" "))
    is_boundary[lengths_to_offsets(ends - starts)] = True
    return factorize_words(binary_array(text_bytes, np.flatnonzero(is_boundary)))


def code_lengths(
    predictors: Predictors | BlockPredictors,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    words: Words | None = None,
) -> np.ndarray:
    """Return the code length of each text in bits. Scoring is vectorised across texts, longest first.

    Pass the result of :func:`factorize_terminated_words` as ``words`` to avoid recomputing it.
    """
    words, word_ids = words or factorize_terminated_words(data, starts, ends)
    grams, gram_ids = factorize_chunks(
        _iter_gram_chunks(data, starts, ends),
        int((ends - starts).sum()) + LONGEST_STRETCH,
    )
    # Arrow and NumPy cannot reuse each other's freed memory.
    release_memory()
    gram_odds, word_odds, is_word_start = _odds_tables(predictors, grams, words)
    del grams
    release_memory()
    word_byte_indices = _word_byte_indices(words, word_ids, LONGEST_STRETCH)

    sort_order = np.argsort(starts - ends)
    starts, lengths = (
        lengths_to_offsets(ends - starts)[sort_order],
        (ends - starts)[sort_order],
    )
    weights = np.tile(
        np.array(INITIAL_WEIGHTS, np.float32), (2, len(sort_order), GATES, 1)
    )
    knot_weights = np.zeros((2, len(sort_order), 1, len(KNOTS)), np.float32)
    nats, bytes_read = np.zeros(len(sort_order)), 0
    while num_active := np.count_nonzero(lengths > bytes_read):
        segment_len = min(max(bytes_read // 4, SHORTEST_STRETCH), LONGEST_STRETCH)
        step_size = LEARNING_RATE / (bytes_read + segment_len + SETTLED_BYTES)
        segment_views = [
            np.lib.stride_tricks.sliding_window_view(indices, segment_len)
            for indices in (gram_ids, word_byte_indices)
        ]
        for chunk_start in range(0, num_active, CACHE_CHUNK_BYTES // segment_len):
            chunk = slice(
                chunk_start,
                min(chunk_start + CACHE_CHUNK_BYTES // segment_len, num_active),
            )
            gram_idx, word_idx = (
                view[starts[chunk] + bytes_read] for view in segment_views
            )
            valid_mask = (
                np.arange(bytes_read, bytes_read + segment_len) < lengths[chunk, None]
            )
            odds, gates = _mixer_inputs(
                gram_odds.take(gram_idx, axis=0),
                word_odds.take(word_idx),
                is_word_start.take(word_idx),
                valid_mask,
            )
            nats[sort_order[chunk]] += _mix(
                odds, gates, weights[:, chunk], knot_weights[:, chunk], step_size
            )
        bytes_read += segment_len
    return nats / math.log(2)


def _build_context_pairs(
    grams: np.ndarray, words: pa.Array
) -> tuple[tuple[np.ndarray, ...], list[np.ndarray]]:
    """Return (context, byte) pairs for distinct words, then distinct n-grams, plus each n-gram's lower-order indices.

    Lower-order pairs are shared by many n-grams, so they are deduplicated.
    """
    parts = [_word_pairs(words), _order_pairs(grams, max(ORDERS))]
    lower_order_indices = []
    indices = np.arange(len(grams), dtype=np.int32)
    for order in reversed(ORDERS[:-1]):
        grams, gram_ids = factorize(
            grams & 256**GRAM_BYTES - 256 ** (max(ORDERS) - order)
        )
        indices = gram_ids.take(indices)
        lower_order_indices.insert(
            0, indices + sum(len(contexts) for contexts, _ in parts)
        )
        parts.append(_order_pairs(grams, order))
    return _concat_parts(*parts), lower_order_indices


def _odds_tables(
    predictors: Predictors | BlockPredictors, grams: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build odds lookup tables for the distinct n-grams and the bytes of the distinct words, plus a word-start mask.

    The last column of the n-gram table is reserved for the word predictor's odds.
    """
    (contexts, next_bytes), lower_order_indices = _build_context_pairs(grams, words)
    release_memory()
    odds = predictors.odds(contexts, next_bytes)
    num_word_bytes = len(flat_bytes(words)[0])
    is_word_start = contexts[:num_word_bytes] == 0
    del contexts, next_bytes
    release_memory()
    gram_odds = np.empty((len(grams), len(INITIAL_WEIGHTS)), odds.dtype)
    max_order_odds = odds[num_word_bytes:][: len(grams)]
    for chunk in cache_sized_slices(len(grams)):
        for column, indices in enumerate(lower_order_indices):
            gram_odds[chunk, column] = odds.take(indices[chunk])
        gram_odds[chunk, len(lower_order_indices)] = max_order_odds[chunk]
    return gram_odds, odds[:num_word_bytes].copy(), is_word_start


def _mixer_inputs(
    gram_odds: np.ndarray,
    word_odds: np.ndarray,
    is_word_start: np.ndarray,
    valid_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each predictor's log odds for the observed bits, and one-hot gates that are zero past the end of a text."""
    gram_odds[:, :, -1] = word_odds
    odds = gram_odds[..., None].view(np.uint32).transpose(3, 2, 0, 1).copy()
    gates = np.stack(
        [valid_mask & is_word_start, valid_mask & ~is_word_start], axis=1
    ) * np.uint32(0x01010101)
    return odds.view(np.int8).astype(np.float32).swapaxes(1, 2), gates.view(
        np.uint8
    ).astype(np.float32)


def _mix(
    odds: np.ndarray,
    gates: np.ndarray,
    weights: np.ndarray,
    knot_weights: np.ndarray,
    step_size: float,
) -> np.ndarray:
    """Return the log loss in nats for one segment of each text, and update ``weights`` and ``knot_weights`` in place.

    The loss uses the weights from before the update. The axes are (nibble, text, predictor/gate/knot, bit).
    """
    logits = np.einsum("htgb,tgb->htb", (weights * ODDS_UNIT) @ odds, gates)
    clipped_logits = np.empty(
        (*knot_weights.shape[:2], len(KNOTS), logits.shape[2]), np.float32
    )
    for i, knot in enumerate(KNOTS):
        logits.clip(-knot, knot, out=clipped_logits[:, :, i])
    neg_logits = (-knot_weights @ clipped_logits)[:, :, 0] - logits
    inverse_probs = 1 + np.exp(neg_logits.clip(-30, 30, out=neg_logits), out=neg_logits)

    errors = np.divide(neg_logits, inverse_probs, out=neg_logits)[:, :, None]
    weights += (errors * gates) @ odds.swapaxes(2, 3) * (step_size * ODDS_UNIT)
    knot_weights += errors @ clipped_logits.swapaxes(2, 3) * step_size
    return np.einsum("tb,tgb->t", np.log(inverse_probs[0] * inverse_probs[1]), gates)


def _frame_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(LEAD_IN.encode(), texts, END_MARK.encode(), b"")
    )
    return data, offsets[:-1] + len(LEAD_IN), offsets[1:]


def _word_prefix(histories: np.ndarray) -> np.ndarray:
    """Keep only the bytes after the last space in each history. The most recent byte is the most significant."""
    low_bits = 0x0101010101010101
    xor_spaces = histories ^ 0x20 * low_bits
    space_mask = (
        ~((xor_spaces & 0x7F * low_bits) + 0x7F * low_bits | xor_spaces)
        & 0x80 * low_bits
    )
    for shift in (8, 16, 32):
        space_mask |= space_mask >> shift
    return histories & ~((space_mask >> 7) * 0xFF)


def _in_range_mask(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``ends[-1]`` that is true within each [start, end) range."""
    return np.repeat(
        np.tile([False, True], len(starts)),
        np.diff(np.column_stack([starts, ends]).ravel(), prepend=0),
    )


def _iter_gram_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the n-gram ending at each byte of the texts, in cache-sized chunks."""
    windows = eight_byte_windows(data[: ends[-1]])
    valid_mask = _in_range_mask(starts, ends)[7:]
    for chunk in cache_sized_slices(len(windows)):
        yield windows[chunk][valid_mask[chunk]] >> 64 - 8 * GRAM_BYTES


def _extract_grams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the same n-grams as :func:`_iter_gram_chunks` in a single array."""
    grams = eight_byte_windows(data[: ends[-1]])[_in_range_mask(starts, ends)[7:]]
    grams >>= 64 - 8 * GRAM_BYTES
    return grams


def _word_byte_indices(
    words: pa.Array, numbers: np.ndarray, padding: int
) -> np.ndarray:
    """Map each byte of the non-empty words to its index in the dictionary's buffer, and append ``padding`` zeros."""
    offsets = flat_bytes(words)[1].astype(np.int32)
    word_lengths, end = np.diff(offsets), 0
    indices = np.zeros(word_lengths[numbers].sum() + padding, np.int32)
    for chunk in cache_sized_slices(len(numbers)):
        chunk_lengths = word_lengths.take(numbers[chunk])
        chunk_offsets = lengths_to_offsets(chunk_lengths).astype(np.int32)
        start, end = end, end + int(chunk_offsets[-1])
        shifts = np.repeat(
            offsets.take(numbers[chunk]) - chunk_offsets[:-1], chunk_lengths
        )
        np.add(shifts, np.arange(end - start, dtype=np.int32), out=indices[start:end])
    return indices


def _order_pairs(grams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Split n-grams into (context, last byte), tagging contexts with the order and a space, which no word contains."""
    contexts = grams >> 8 * (max(ORDERS) - order) & 256**order - 1
    return contexts | (order << 48 | ord(" ") << 56), (grams >> 8 * max(ORDERS)).astype(
        np.uint8
    )


def _word_pairs(
    words: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each word and return a (word prefix, next byte) pair for every byte."""
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(LEAD_IN.encode(), words, terminator, b"")
    )
    valid_mask = _in_range_mask(offsets[:-1] + len(LEAD_IN), offsets[1:])
    contexts = eight_byte_windows(data)[:-1][valid_mask[8:]]
    for chunk in np.split(
        contexts, range(CACHE_CHUNK_BYTES, len(contexts), CACHE_CHUNK_BYTES)
    ):
        chunk[:] = _word_prefix(chunk)
    return contexts, data[valid_mask]


def _concat_parts(*parts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    return tuple(map(np.concatenate, zip(*parts)))


def _count_orders(
    grams: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the distinct (context, byte) pairs and their counts for each order. Sorts ``grams`` in place."""
    grams.sort()
    offsets, total = None, len(grams)
    for order in sorted(ORDERS, reverse=True):
        run_starts = np.flatnonzero(
            is_run_start(
                grams if offsets is None else grams >> 8 * (max(ORDERS) - order)
            )
        )
        grams = grams[run_starts]
        offsets = run_starts if offsets is None else offsets[run_starts]
        yield *_order_pairs(grams, order), np.diff(offsets, append=total)


def _count_in_words(batch: pa.RecordBatch) -> np.ndarray:
    """Compute the word predictor's counts, treating every word as space-terminated."""
    return context_counts.merge_counts_by_range(
        *map(_count_in_slice, split_batches([batch], "word", WORD_SLICE_BYTES))
    )


def _count_in_slice(batch: pa.RecordBatch) -> np.ndarray:
    counts = np.repeat(
        batch["count"].to_numpy(), pc.binary_length(batch["word"]).to_numpy() + 1
    )
    contexts, next_bytes = _word_pairs(batch["word"], b" ")
    # Pre-aggregate equal pairs: many words share a prefix, and sorting is slow with so many duplicate contexts.
    contexts, codes = factorize(contexts)
    pairs, codes = factorize(codes.astype(np.uint64) << 8 | next_bytes)
    pair_counts = np.zeros(len(pairs), np.int64)
    np.add.at(pair_counts, codes, counts)
    return context_counts.summed(
        contexts[pairs >> 8], pairs.astype(np.uint8), pair_counts
    )


def _count_in_texts(batch: pa.RecordBatch) -> np.ndarray:
    """Compute counts for each order, plus word predictor adjustments that swap each final space for an end marker."""
    data, starts, ends = encode_texts(batch["text"])
    release_memory()
    last_words = _word_prefix(eight_byte_windows(data)[ends - len(END_MARK) - 8])
    adjustments = [
        (
            contexts,
            np.full(len(contexts), ord(byte), np.uint8),
            np.full(len(contexts), delta),
        )
        for contexts, byte, delta in (
            (last_words, END_MARK, 1),
            (last_words[ends - starts > len(END_MARK)], " ", -1),
        )
    ]
    partial_counts = [
        *starmap(
            context_counts.summed,
            chain(_count_orders(_extract_grams(data, starts, ends)), adjustments),
        )
    ]
    release_memory()
    return context_counts.merge_counts_by_range(*partial_counts)
