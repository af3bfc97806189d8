"""Test sequence packing against a serial deficit round-robin reference."""

import zlib
from collections import Counter, defaultdict, deque
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginlens.llm import packing, queries, token_ids
from marginlens.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    read_input_rows,
    generate_text,
    sort_rows,
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]


@pytest.fixture(
    scope="module", params=[queries.PACKING_TOKENIZER, queries.BYTE_TOKENIZER]
)
def both_tokenizers(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return token_ids.WordCachingTokenizer(tokenizer_json), Tokenizer.from_str(
        tokenizer_json
    )


def numbers(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def schedule_serially(queues, quanta):
    deficits, stream = [0.0] * len(queues), []
    while any(queues):
        for i, queue in enumerate(queues):
            deficits[i] += quanta[i]
            while queue and deficits[i] >= 1:
                stream.append(queue.popleft())
                deficits[i] -= 1
    return stream


def test_windows_match_serial_reference(spark, as_if_large, path, ids_of):
    proportions = {"books": 17 / 32, "code": 5 / 32, "web": 10 / 32}
    window_size = 100
    rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 40),
            None,
            list(proportions)[doc_id % 3],
        )
        for doc_id in range(150)
    ]
    queues = [
        deque(
            token_id for row in rows if row[3] == source for token_id in ids_of(row[1])
        )
        for source in proportions
    ]
    stream = schedule_serially(
        queues, [share * window_size for share in proportions.values()]
    )

    pieces_df = packing.pack(
        make_documents(spark, rows, partitions=5), path, 2, window_size, proportions
    )
    windows = (
        packing.assemble(pieces_df, window_size, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.n_tokens for row in windows[:-1]] == [window_size] * (len(windows) - 1)
    assert [token_id for row in windows for token_id in numbers(row.ids)] == stream + [
        7
    ] * (-len(stream) % window_size)


def test_edge_cases_and_small_sources_are_fully_packed_regardless_of_partitioning(
    spark, path, ids_of
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[
            (doc_id, generate_text(doc_id, 5), None, f"site{doc_id}")
            for doc_id in range(400)
        ],
    ]
    pieces, repartitioned_pieces = (
        packing.pack(
            make_documents(spark, rows, num_partitions), path, 2, 512
        ).collect()
        for num_partitions in (1, 4)
    )
    assert sort_rows(pieces) == sort_rows(repartitioned_pieces)
    packed_tokens = Counter(
        (row.doc_id, row.start + n, token_id)
        for row in pieces
        for n, token_id in enumerate(numbers(row.ids))
    )
    assert packed_tokens == Counter(
        (row[0], n, token_id)
        for row in rows
        for n, token_id in enumerate(ids_of(row[1]))
    )
    positions = sorted(
        row.sequence_id * 512 + row.offset + n
        for row in pieces
        for n in range(row.length)
    )
    assert positions == list(range(packed_tokens.total()))


@pytest.mark.parametrize("hot", [0, 700])
def test_small_sources_keep_their_proportions_when_ids_are_grouped_by_source(
    spark, as_if_large, path, ids_of, hot
):
    source_sizes = {None: 6, **{f"site{i}": (1, 3, 6)[i % 3] for i in range(600)}}
    sources = Counter({"hot": hot, **source_sizes}).elements()
    rows = [(doc_id, "a b c", None, source) for doc_id, source in enumerate(sources)]
    pieces = (
        packing.pack(make_documents(spark, rows), path, 2, 512)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    stream = [row.source for row in pieces for _ in range(row.length)]
    tokens_per_doc = len(ids_of("a b c"))
    assert len(stream) == len(rows) * tokens_per_doc
    for end in range(512, len(stream), 512):
        token_counts, progress = Counter(stream[:end]), end / len(stream)
        assert token_counts["hot"] / tokens_per_doc == pytest.approx(
            hot * progress, abs=1
        )
        # Allow one document of error, plus a margin for scheduling drift in the shared queue.
        assert (
            max(
                abs(token_counts[source] / tokens_per_doc - size * progress)
                for source, size in source_sizes.items()
            )
            < 1.25
        )


def test_short_window_is_not_padded_at_power_of_two(spark, path, ids_of):
    pieces_df = packing.pack(make_documents(spark, [(1, "a b c")]), path, 2)
    assert [numbers(row.ids) for row in packing.assemble(pieces_df).collect()] == [
        ids_of("a b c")
    ]


def test_empty_input(spark, path):
    assert packing.pack(make_documents(spark, []), path, 2).count() == 0


def test_rejects_proportions_summing_above_one(spark, path):
    with pytest.raises(ValueError, match="at most 1"):
        packing.pack(
            make_documents(spark, []), path, 2, proportions={"a": 0.7, "b": 0.7}
        )


def test_query_preserves_source_proportions_in_every_window(spark, small_dir, ids_of):
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"]) for row in read_input_rows(small_dir)
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    corpus_counts = Counter()
    window_counts = defaultdict(Counter)
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )
        corpus_counts[piece.source] += piece.length
        window_counts[piece.sequence_id][piece.source] += piece.length
    assert corpus_counts.total() == sum(map(len, ids_by_doc.values()))
    for sequence_id in range(len(window_counts) - 1):
        assert window_counts[sequence_id].total() == 4096
        for source, token_count in corpus_counts.items():
            assert window_counts[sequence_id][source] == pytest.approx(
                4096 * token_count / corpus_counts.total(), abs=len(corpus_counts)
            )


FRAGMENTS = [
    *"aIJΣé1.,~'<|> \n\x0b\x1c\x85\xa0̸́̇̌",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
        min_size=1,
        max_size=4,
    )
)
def test_caching_tokenizer_matches_reference_tokenizer(both_tokenizers, texts):
    caching_tokenizer, reference_tokenizer = both_tokenizers
    ids, offsets = caching_tokenizer.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_full_cache_does_not_change_token_ids(path, ids_of, monkeypatch):
    monkeypatch.setattr(token_ids, "CACHE_BYTES", 300)
    caching_tokenizer = token_ids.WordCachingTokenizer(
        Path(path).read_text(encoding="utf-8")
    )
    for seed in range(5):
        assert (
            caching_tokenizer.encode(pa.array([generate_text(seed, 80, 60)]))[
                0
            ].tolist()
            == ids_of(generate_text(seed, 80, 60))[:-1]
        )
