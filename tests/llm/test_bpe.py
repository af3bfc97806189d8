"""Tests for byte-level BPE, using the ``tokenizers`` library as the reference."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginlens.llm import bpe, queries
from marginlens.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    read_input_rows,
    sort_rows,
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.Codec(Path(path).read_text(encoding="utf-8"))


def assert_same_ids(codec, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, max_examples=500)
@given(st.one_of(st.text(), st.text("aaeinrst '\n\t-=.01")))
def test_encode_matches_reference_for_arbitrary_text(codec, library, text):
    assert_same_ids(codec, library, [text])


def test_encode_matches_reference_for_all_tokens_and_long_runs(codec, library):
    tokens = library.decode_batch(
        [[token_id] for token_id in range(library.get_vocab_size())],
        skip_special_tokens=False,
    )
    runs = [
        pattern * repeats
        for pattern in ("a", "-", "=", " ", "\n", "0", "ab", "ÃÂ")
        for repeats in (*range(1, 140), 20_000)
    ]
    assert_same_ids(
        codec,
        library,
        [*tokens, *runs, "".join(token.strip() for token in tokens[:5_000])],
    )


def test_unicode_character_classes_match_reference(codec, library):
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_same_ids(
        codec, library, ["'s".join(characters[start::400]) for start in range(400)]
    )


def test_full_cache_does_not_affect_encoding(path, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHARACTERS", 10)
    monkeypatch.setattr(bpe, "CACHED_PAIRS", 3)
    assert_same_ids(
        bpe.Codec(Path(path).read_text(encoding="utf-8")),
        library,
        ["the theory of the other theory"] * 2,
    )


def test_edge_case_documents_round_trip(spark, path, library):
    encoded = bpe.encode(make_documents(spark, EDGE_CASE_DOCUMENTS), path)
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows(encoded.collect()) == sort_rows(expected)
    assert sort_rows(bpe.decode(encoded, path).collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_decode_handles_incomplete_characters_and_unknown_ids(spark, path, library):
    partial_char_ids = library.encode("😀").ids[:1]
    rows = [(1, partial_char_ids), (2, [-1, 64, None, 10**6]), (3, None), (4, [])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), path
    )
    assert dict(decoded.collect()) == {
        1: library.decode(partial_char_ids),
        2: "a",
        3: "",
        4: "",
    }


def test_handles_empty_input(spark, path):
    assert bpe.decode(bpe.encode(make_documents(spark, []), path), path).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(
            Path(get_tokenizer_path(queries.PACKING_TOKENIZER)).read_text(
                encoding="utf-8"
            )
        )


def test_round_trip_query_matches_reference(spark, small_dir, library):
    def build_expected_row(row):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    actual = queries.bpe_round_trip(spark, small_dir).collect()
    assert sort_rows(actual) == sort_rows(
        map(build_expected_row, read_input_rows(small_dir))
    )
