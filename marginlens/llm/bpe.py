"""Byte-level BPE using dynamic programming over prefixes instead of iterative pair merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the pair
on its own yields the same two tokens (Berglund and van der Merwe, 2023). Every prefix therefore has a unique last token.
An Aho-Corasick automaton finds the tokens that end each prefix, the one compatible with the preceding token is stored,
and the encoding is recovered by backtracking from the end. This takes linear time even for arbitrarily long words.

Encoding and decoding need no shuffle, and per-worker caches are bounded.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Callable, Hashable, Iterator
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from tokenizers import Regex, normalizers

from marginlens.llm.arrays import list_array, run_bounds, split_batches
from marginlens.llm.documents import doc_id, limit_arrow_batch_size, valid_text
from marginlens.llm.vocabularies import broadcast_encoder

# Byte-level pre-tokenization pattern. Merges never cross piece boundaries.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a tokenizer file. The rest map to U+0100, U+0101 and so on.
PRINTABLE_BYTES = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))

CACHED_CHARACTERS = 6_000_000
CACHED_PAIRS = 300_000
DECODED_ROWS = 256


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and token ``ids``. ``with_decoded`` adds the round-tripped text.

    The tokenizer file must define a byte-level BPE in ``tokenizers`` format. Special tokens in the text are recognized,
    but none are added. Null text yields no tokens. Rows are encoded independently and without truncation, so null and
    duplicate document ids pass through, and empty input returns no rows. Other columns are ignored.
    """
    get_codec = broadcast_encoder(docs.sparkSession, tokenizer_path, Codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = get_codec()
        for batch in split_batches(batches, "text"):
            ids = codec.encode(batch["text"])
            decoded = {"decoded": codec.decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return (
        limit_arrow_batch_size(docs)
        .select(doc_id(), valid_text().alias("text"))
        .mapInArrow(encode_batches, schema)
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    get_codec = broadcast_encoder(encoded.sparkSession, tokenizer_path, Codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                chunk = batch.slice(start, DECODED_ROWS)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": get_codec().decode(chunk["ids"]),
                    }
                )

    ids = coalesce(col("ids").cast("array<int>"), F.array()).alias("ids")
    return (
        limit_arrow_batch_size(encoded)
        .select(doc_id(), ids)
        .mapInArrow(decode_batches, "doc_id long, text string")
    )


class BoundedCache(dict):
    """Memoization cache that is cleared on the next miss once the total length of its keys reaches ``capacity``."""

    def __init__(self, function: Callable, capacity: int) -> None:
        self._function = function
        self._capacity = capacity
        self._used = 0

    def __missing__(self, key: Hashable) -> object:
        if self._used >= self._capacity:
            self.clear()
            self._used = 0
        self._used += len(key)
        value = self[key] = self._function(key)
        return value


class Codec:
    """Executor-side encoder and decoder holding the lookup tables for one tokenizer."""

    def __init__(self, definition: str) -> None:
        spec = _byte_level_spec(definition)
        vocabulary = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = regex.compile(
            "(" + ("|".join(map(regex.escape, longest_first)) or "(?!)") + ")"
        )
        self._piece_pattern = _piece_pattern()

        alphabet = _byte_alphabet()
        token_strings = {
            token: text.translate(alphabet)
            for text, token in vocabulary.items()
            if text not in self._specials
        }
        token_bytes = {
            token: text.encode("latin-1") for token, text in token_strings.items()
        }
        token_bytes |= {token: text.encode() for text, token in self._specials.items()}
        self._contents = pa.array(
            [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)]
        )
        self._lengths = pc.binary_length(self._contents).to_pylist()

        # Map each reachable token to its merge rank and its left and right parts. Single bytes have rank -1.
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._origins = {
            token: (-1, token, token)
            for token, text in token_strings.items()
            if len(text) == 1
        }
        for pair, rank in self._ranks.items():
            if all(part in self._origins for part in pair) and self._stays_apart(
                pair, rank
            ):
                self._origins[vocabulary["".join(merges[rank])]] = (rank, *pair)
        self._suffixes = ahocorasick.Automaton()
        for token in self._origins:
            self._suffixes.add_word(token_strings[token], token)
        self._suffixes.make_automaton()

        self._compatible = BoundedCache(self._stays_apart, 2 * CACHED_PAIRS)
        self._piece_ids = BoundedCache(self._encode_piece, CACHED_CHARACTERS)

    def encode(self, texts: pa.Array) -> pa.Array:
        packed = [b"".join(self._encode_parts(text)) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return list_array(ids, np.array([len(row) // ids.itemsize for row in packed]))

    def decode(self, ids: pa.Array) -> pa.Array:
        empty_id = len(self._contents) - 1
        tokens = np.minimum(
            ids.flatten().fill_null(empty_id).to_numpy().view(np.uint32), empty_id
        )
        joined = pc.binary_join(
            list_array(self._contents.take(tokens), ids.value_lengths().to_numpy()), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_parts(self, text: str) -> Iterator[bytes]:
        for part in self._special_pattern.split(text):
            if part in self._specials:
                yield array("i", [self._specials[part]]).tobytes()
            else:
                for chunk in _chunk_text(part):
                    yield b"".join(
                        map(
                            self._piece_ids.__getitem__,
                            self._piece_pattern.findall(chunk),
                        )
                    )

    def _encode_piece(self, piece: str) -> bytes:
        lengths = self._lengths
        compatible = self._compatible
        last_tokens: list[int] = []
        prefix_length = 0
        for end, token in self._suffixes.iter(piece.encode().decode("latin-1")):
            if end == prefix_length:
                prev_end = end - lengths[token]
                if prev_end < 0 or compatible[last_tokens[prev_end], token]:
                    last_tokens.append(token)
                    prefix_length += 1
        ids = array("i")
        while prefix_length:
            token = last_tokens[prefix_length - 1]
            ids.append(token)
            prefix_length -= lengths[token]
        ids.reverse()
        return ids.tobytes()

    def _stays_apart(self, pair: tuple[int, int], before: float = math.inf) -> bool:
        """Return True if no merge ranked below ``before`` crosses the boundary between two tokens as they are built.

        Undoes the tokens' merges in reverse order. When two merges have the same rank, the left one applies first.
        """
        left, right = pair
        while self._ranks.get((left, right), math.inf) >= before:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, before = left_suffix, left_rank
            elif right_rank >= 0:
                right, before = right_prefix, right_rank + 1
            else:
                return True
        return False


def _piece_pattern() -> regex.Pattern:
    """Compile :data:`PIECE_PATTERN`, limiting letters and digits to the Unicode version that ``tokenizers`` uses."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", errors="ignore")
    )
    alphanumerics = regex.sub(r"[^\p{L}\p{N}]+", "", all_chars)
    unsupported = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(
        alphanumerics
    )
    pattern = PIECE_PATTERN
    if unsupported:
        runs = run_bounds(
            np.array([ord(char) - index for index, char in enumerate(unsupported)])
        )
        ranges = "".join(
            f"{unsupported[start]}-{unsupported[end - 1]}" for start, end in runs
        )
        for category in (r"\p{L}", r"\p{N}"):
            pattern = pattern.replace(
                category,
                f"[{category}--[{unsupported[0]}-{unsupported[-1]}&&[{ranges}]]]",
            )
    return regex.compile(pattern, regex.VERSION1)


def _chunk_text(text: str, size: int = 2**18) -> Iterator[str]:
    """Split long text before whitespace, which is always a piece boundary, to avoid holding all pieces in memory."""
    start = 0
    while len(text) - start > size and (
        boundary := regex.search(r"\S\s", text, pos=start + size)
    ):
        yield text[start : boundary.start() + 1]
        start = boundary.start() + 1
    yield text[start:]


def _byte_alphabet() -> dict[int, int]:
    """Map each code point used in a tokenizer file to the byte it represents."""
    code_points = count(0x100)
    return {
        (
            byte if any(byte in span for span in PRINTABLE_BYTES) else next(code_points)
        ): byte
        for byte in range(0x100)
    }


def _byte_level_spec(definition: str) -> dict:
    spec = json.loads(definition)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        model.get(key)
        for key in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    ]
    unsupported += [
        token[key]
        for token in spec["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )
    return spec
