"""Encode text with any ``tokenizers`` definition file, caching token ids per word where that is safe."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marginlens.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
)

CACHE_BYTES = 48 * 2**20
# Uncached words are tokenized in batches of this size, each word followed by a rare word as a delimiter.
WORDS_PER_CALL = 128
WORD_END = "~"
# Trailing punctuation that is cached separately from the preceding word.
PUNCTUATION = "!#$%&*,.:;?"
# Per-word encoding is assumed safe if it gives this text the same ids as encoding it whole.
PROBE_TEXT = f" One word,\tit's  42 !\r\n\x0b\x0c\u0301é . . new york. {' '.join(f'Ab{mark}' for mark in PUNCTUATION)}!! "


class WordCachingTokenizer:
    """Tokenizer that caches ids per word in size-bounded Arrow arrays, since frequent words make up most of any text."""

    def __init__(self, definition: str) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self._word_end = self._ask(WORD_END)
        self._by_word = len(self._word_end) == 1 and self._by_parts(
            pa.array([PROBE_TEXT])
        )[0].tolist() == self._ask(PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. No special tokens are added."""
        if self._by_word:
            return self._by_parts(texts)
        ids = pa.array((self._ask(text.as_py()) for text in texts), self._word_ids.type)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _by_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        part_ids = self._look_up(parts.dictionary).take(parts.indices)
        ids = list_array(
            part_ids.flatten(), np.diff(part_ids.offsets.to_numpy()[::2])
        ).take(words.indices)
        text_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct words. A full cache evicts its newer half, as frequent words are cached early."""
        while self._words.nbytes + self._word_ids.nbytes > CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        batches = (
            new_words.slice(start, WORDS_PER_CALL)
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *(self._ask_words(batch.to_pylist()) for batch in batches)]
        )
        return self._word_ids.take(cache_indices)

    def _ask_words(self, words: list[str]) -> pa.Array:
        """Tokenize all words in one call, falling back to one call per word if any contains the delimiter's id."""
        ids = np.array(self._ask(f" {WORD_END} ".join([*words, ""])), np.uint32)
        is_delimiter = ids == self._word_end
        if is_delimiter.sum() != len(words):
            return pa.array(map(self._ask, words), self._word_ids.type)
        return list_array(
            ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        )

    def _ask(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two: a stem and any trailing punctuation that follows an ASCII letter (possibly empty)."""
    data, offsets = flat_bytes(words)
    stems = pc.ascii_rtrim(words, PUNCTUATION)
    is_splittable = pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1))
    split_offsets = (
        offsets[:-1]
        + pc.if_else(
            is_splittable, pc.binary_length(stems), pc.binary_length(words)
        ).to_numpy()
    )
    return binary_array(
        data, np.append(np.column_stack([offsets[:-1], split_offsets]), len(data))
    ).view(pa.string())
