"""The helpers that tasks use on Arrow and NumPy arrays."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marginlens.llm import arrays
from tests.llm.corpus import tokenize_words


@settings(deadline=None)
@given(st.lists(st.text("aZÉ \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=12), max_size=6))
def test_words_are_divided_and_lowered_in_ascii_only(texts):
    words, counts = arrays.lower_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.to_pylist() == [
        word for text in texts for word in tokenize_words(text)
    ]
    assert counts.tolist() == [len(tokenize_words(text)) for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 7))
def test_no_group_is_divided_and_no_row_lost(keys, batch_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    parts = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert [key for part in parts for key in part] == sorted(keys)
    assert sum(len(set(part)) for part in parts) == len(set(keys))


def test_a_slice_passes_its_size_only_by_its_last_row():
    batch = pa.record_batch(
        {"text": ["abc", "", "defghijklmnop", None, "q", "rs", "tuv"]}
    )
    parts = [
        part["text"].to_pylist() for part in arrays.split_batches([batch], "text", 4)
    ]
    assert parts == [["abc", "", "defghijklmnop"], [None, "q", "rs", "tuv"]]


def test_links_connect_a_shuffled_chain():
    chain = np.random.default_rng(0).permutation(np.arange(1, 500))
    assert arrays.least_connected(501, chain[:-1], chain[1:]).tolist() == [
        0,
        *[1] * 499,
        500,
    ]


def test_small_batches_are_gathered_in_their_order():
    batches = [pa.record_batch({"text": [letter * 96]}) for letter in "abcde"]
    parts = [
        "".join(text[0] for text in part["text"].to_pylist())
        for part in arrays.coalesce_batches(batches, "text", 200)
    ]
    assert parts == ["ab", "cd", "e"]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1), max_size=40),
    st.sampled_from([1, 3_000]),
)
def test_equal_values_and_no_others_share_a_number(values, repeats):
    given_values = np.repeat(np.array(values, np.uint64), repeats)
    distinct, places = arrays.factorize(given_values)
    assert sorted(distinct.tolist()) == sorted(set(values))
    assert np.array_equal(distinct[places], given_values)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 7, 14, 15, 40]), st.text("aé\0", max_size=3)),
        max_size=40,
    )
)
def test_equal_words_and_no_others_share_a_number(parts):
    words = [("a" * stem + ending).encode() for stem, ending in parts]
    distinct, places = arrays.factorize_words(pa.array([b"skipped", *words])[1:])
    assert sorted(distinct.to_pylist()) == sorted(set(words))
    assert distinct.take(places).to_pylist() == words


def test_short_words_with_one_hash_stay_apart(monkeypatch):
    monkeypatch.setattr(arrays, "scramble", np.zeros_like)
    words = [b"ab", b"cd", b"ab", b"ef", b"cd"]
    distinct, places = arrays.factorize_words(pa.array(words))
    assert (len(distinct), distinct.take(places).to_pylist()) == (3, words)
