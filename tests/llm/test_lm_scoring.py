"""Test LM scores against reference unigram and bitwise context-mixing models, and on held-out texts."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginlens.llm import context_counts, lm_scoring, queries
from marginlens.llm import context_mixing as mixing
from marginlens.llm.arrays import lower_words
from marginlens.operators import staging
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    read_input_rows,
    generate_text,
    sort_rows,
    tokenize_words,
)

END_TOKEN = None
TRAINING_ROWS = [(seed, generate_text(seed, 100, 300)) for seed in range(50)]


def baseline(rows, training_rows):
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*tokenize_words(text), END_TOKEN]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize_words(text), END_TOKEN]]
        score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), score


def assert_matches_baseline(scored, rows, training_rows):
    actual = sort_rows(
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in scored
    )
    expected = sort_rows(baseline(rows, training_rows))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-10, abs=1e-10
    )


@pytest.fixture(scope="module")
def predictors(spark):
    docs = make_documents(spark, TRAINING_ROWS)
    return mixing.train(
        docs, lm_scoring._build_vocabulary(docs), 3, lm_scoring.MAX_FREQUENT_COUNTS
    )[0]


def encode_text(text):
    return (mixing.LEAD_IN + " ".join(tokenize_words(text)) + mixing.END_MARK).encode()


def get_contexts(data, position):
    history = data[position - 8 : position]
    return [
        *[(order, history[-order:]) for order in mixing.ORDERS],
        ("word", history.split(b" ")[-1]),
    ]


def count_bits(training_rows):
    """Count the bit prefixes of the bytes that follow each context."""
    return Counter(
        (context, f"{data[position]:08b}"[: bit + 1])
        for data in (encode_text(text) for _, text in training_rows)
        for position in range(8, len(data))
        for context in get_contexts(data, position)
        for bit in range(8)
    )


def compute_quantized_odds(counts, context, byte, bit):
    observed_count, flipped_count = (
        counts[context, f"{value:08b}"[: bit + 1]]
        for value in (byte, byte ^ 128 >> bit)
    )
    log_odds = math.log(
        (observed_count + context_counts.PRIOR_COUNT)
        / (flipped_count + context_counts.PRIOR_COUNT)
    )
    return max(-127, min(round(log_odds / mixing.ODDS_UNIT), 127)) * mixing.ODDS_UNIT


def compute_reference_code_length(counts, text):
    """Compute the code length in bits with a plain loop that shares only constants with the model."""
    data = encode_text(text)
    weights = defaultdict(lambda: np.array(mixing.INITIAL_WEIGHTS))
    bits = 0.0
    bytes_read = 0
    weights |= {nibble: np.zeros(len(mixing.KNOTS)) for nibble in (0, 1)}
    while 8 + bytes_read < len(data):
        chunk_size = min(
            max(bytes_read // 4, mixing.SHORTEST_STRETCH), mixing.LONGEST_STRETCH
        )
        gradients = defaultdict(float)
        for position in range(
            8 + bytes_read, min(8 + bytes_read + chunk_size, len(data))
        ):
            contexts = get_contexts(data, position)
            for bit in range(8):
                log_odds = np.array(
                    [
                        compute_quantized_odds(counts, context, data[position], bit)
                        for context in contexts
                    ]
                )
                weight_key = bit // 4, bool(contexts[-1][1])
                logit = weights[weight_key] @ log_odds
                clipped_logits = np.array(
                    [max(-knot, min(logit, knot)) for knot in mixing.KNOTS]
                )
                probability = 1 / (
                    1 + math.exp(min(30, -logit - weights[bit // 4] @ clipped_logits))
                )
                bits -= math.log2(probability)
                gradients[weight_key] += (1 - probability) * log_odds
                gradients[bit // 4] += (1 - probability) * clipped_logits
        bytes_read += chunk_size
        for weight_key, gradient in gradients.items():
            weights[weight_key] += (
                mixing.LEARNING_RATE / (bytes_read + mixing.SETTLED_BYTES) * gradient
            )
    return bits


def test_code_lengths_match_reference(predictors):
    texts = ["", "W1", generate_text(99, 200, 300), "quite unheard-of Wörter, " * 9]
    actual = mixing.code_lengths(
        predictors, *mixing.encode_words(*lower_words(pa.array(texts)))
    )
    counts = count_bits(TRAINING_ROWS)
    assert actual == pytest.approx(
        [compute_reference_code_length(counts, text) for text in texts], rel=1e-4
    )


@pytest.mark.parametrize(
    "bound",
    [{}, {"frequent_counts": 900}, {"frequent_counts": 0}],
    ids=["all", "some", "none"],
)
def test_scores_match_reference_for_any_broadcast_limit(
    spark, as_if_large, monkeypatch, bound
):
    if bound:
        monkeypatch.setattr(lm_scoring, "SHARD_BYTES", 2_000)
    training_rows = [
        *[(seed, generate_text(seed, 100)) for seed in range(30)],
        (30, "überlange Wortungetüme " * 3),
        (31, None),
    ]
    rows = [
        *training_rows[-4:],
        (32, generate_text(32, 100)),
        (33, "quite unheard-of 漢字, überlange Wortungeheuer"),
    ]
    scored = (
        lm_scoring.score(
            make_documents(spark, rows), make_documents(spark, training_rows), **bound
        )
        .orderBy("doc_id")
        .collect()
    )
    counts = count_bits(training_rows)
    expected = [
        compute_reference_code_length(counts, text) * -math.log10(2) for _, text in rows
    ]
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-5)


def test_early_flush_preserves_counts(monkeypatch):
    monkeypatch.setattr(context_counts, "HELD_COUNTS", 1_000)
    partial_counts = [
        mixing._count_in_texts(pa.record_batch({"text": [text]}))
        for _, text in TRAINING_ROWS[:6]
    ]
    batches = list(context_counts.shard_counts(partial_counts, 5))
    sharded = context_counts._unpack_records(
        pa.concat_batches(batches)["counts"], context_counts.COUNT_DTYPE
    )
    assert len(batches) > 1
    assert (
        context_counts._merge_counts(sharded).tolist()
        == context_counts._merge_counts(*partial_counts).tolist()
    )


def test_counts_requests_and_responses_are_compressed():
    batch = pa.record_batch({"text": [generate_text(seed, 500) for seed in range(40)]})
    counts, empty_predictors = mixing._count_in_texts(
        batch
    ), context_counts.build_predictors(pa.array([], pa.binary()))
    counts = counts[counts["count"] > 0]
    (sharded,) = context_counts.shard_counts([counts], 1)
    requests = context_counts.build_lookup_requests(
        counts["context"], counts["byte"], empty_predictors, 1
    )
    rows = {
        "rare": [sharded["counts"][0].as_py(), None],
        "pairs": [None, requests["pairs"][0].as_py()],
    }
    (responses,) = context_counts._resolve_request_batches(
        [pa.record_batch({"shard": [0, 0], "block": [None, 7], **rows})]
    )
    for packed, record_bytes in (
        (sharded["counts"], 17),
        (requests["pairs"], 9),
        (responses["odds"], 8),
    ):
        assert packed.nbytes < 0.6 * record_bytes * len(counts)
    block_predictors = context_counts.BlockPredictors(
        empty_predictors, responses["odds"], 1
    )
    full_predictors = context_counts.build_predictors(sharded["counts"])
    assert np.array_equal(
        *(
            model.odds(counts["context"], counts["byte"])
            for model in (block_predictors, full_predictors)
        )
    )


def test_texts_are_staged_without_lookup_requests(spark, monkeypatch):
    staged_columns = []
    original_stage = lm_scoring.stage
    monkeypatch.setattr(
        lm_scoring,
        "stage",
        lambda df: staged_columns.append(df.columns) or original_stage(df),
    )
    lm_scoring.score(
        make_documents(spark, TRAINING_ROWS[:2]),
        make_documents(spark, TRAINING_ROWS[:2]),
        frequent_counts=0,
    )
    assert [columns for columns in staged_columns if "texts" in columns] == [
        ["texts", "block"]
    ]


def test_blocks_and_counts_are_staged_without_large_parquet_buffers(spark, monkeypatch):
    staged_dfs = []
    original_write = staging._through_table
    monkeypatch.setattr(
        staging,
        "_through_table",
        lambda *args: staged_dfs.append(original_write(*args)) or staged_dfs[-1],
    )
    # Synthetic texts of random hex digits, which compress poorly.
    rows = [
        (seed, random.Random(seed).randbytes(1_500_000).hex(" ", 8))
        for seed in range(3)
    ]
    lm_scoring.score(
        make_documents(spark, rows).coalesce(1),
        make_documents(spark, TRAINING_ROWS[:2]),
        frequent_counts=0,
    )
    file_metadata = [
        pq.read_metadata(path) for df in staged_dfs for path in df.inputFiles()
    ]
    chunks = [
        chunk
        for metadata in file_metadata
        for group in metadata.to_dict()["row_groups"]
        for chunk in group["columns"]
    ]
    text_chunks, count_chunks = (
        [chunk for chunk in chunks if chunk["path_in_schema"] == name]
        for name in ("texts", "rare")
    )
    assert [chunk["num_values"] for chunk in text_chunks] == [1, 1, 1]
    assert count_chunks and {
        chunk["compression"] for chunk in text_chunks + count_chunks
    } == {"UNCOMPRESSED"}


def test_block_exceeds_size_limit_only_for_single_long_text(monkeypatch):
    monkeypatch.setattr(lm_scoring, "SCORED_BYTES", 1_000)
    sizes = [200, 200, 200, 900, 200]
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": ["a " * size]})
        for doc_id, size in enumerate(sizes)
    ]
    blocks = [
        lm_scoring._deserialize_block(block["texts"][0])
        for block in lm_scoring._encode_blocks(batches)
    ]
    assert [block["doc_id"].to_pylist() for block in blocks] == [[0, 1], [2], [3], [4]]
    assert [len(words) for block in blocks for words in block["words"]] == sizes


def test_counts_and_requests_are_sorted_in_small_batches(monkeypatch):
    partial_counts = [
        mixing._count_in_texts(pa.record_batch({"text": [generate_text(seed, 2_000)]}))
        for seed in range(3)
    ]
    partial_counts = [part[part["count"] > 0] for part in partial_counts]
    counts = context_counts._merge_counts(*partial_counts)
    empty_predictors = context_counts.build_predictors(pa.array([], pa.binary()))
    pairs = [np.tile(counts[name][::-1], 2) for name in context_counts.PAIR_DTYPE.names]
    expected = context_counts.build_predictors(
        context_counts._pack_records([counts])
    ).odds(*pairs)

    sort_sizes = []
    original_sort = context_counts._in_order
    monkeypatch.setattr(context_counts, "SORTED_AT_ONCE", 1_000, raising=False)
    monkeypatch.setattr(
        context_counts,
        "_in_order",
        lambda *args: sort_sizes.append(len(args[0])) or original_sort(*args),
    )
    (sharded,) = context_counts.shard_counts(partial_counts, 256)
    rare_counts = pa.table(
        {
            "shard": sharded["shard"],
            "rare": sharded["counts"],
            "block": [0] * sharded.num_rows,
        }
    )
    requests = pa.table(
        context_counts.build_lookup_requests(*pairs, empty_predictors, 256)
    )
    rows = (
        pa.concat_tables([rare_counts, requests], promote_options="default")
        .sort_by("shard")
        .combine_chunks()
    )
    responses = pa.concat_batches(
        list(context_counts._resolve_request_batches(rows.to_batches()))
    )["odds"]
    assert np.array_equal(
        context_counts.BlockPredictors(empty_predictors, responses, 256).odds(*pairs),
        expected,
    )
    assert max(sort_sizes) < len(counts) / 5


def test_words_are_tokenized_per_slice_and_counted_across_slices(monkeypatch):
    slice_sizes = []
    texts = [text for _, text in TRAINING_ROWS]
    monkeypatch.setattr(lm_scoring, "COUNTED_BYTES", 10_000)
    monkeypatch.setattr(
        lm_scoring,
        "lower_words",
        lambda text_slice: slice_sizes.append(len(text_slice))
        or lower_words(text_slice),
    )
    batches = list(
        lm_scoring._count_words(pa.record_batch({"text": [text]}) for text in texts)
    )
    counts = Counter()
    for row in pa.concat_batches(batches).to_pylist():
        counts[row["word"].decode()] += row["count"]
    assert counts == Counter(word for text in texts for word in tokenize_words(text))
    assert (len(batches), max(slice_sizes)) == (3, 1)


def test_word_context_counts_are_independent_of_slice_size(monkeypatch):
    (words,) = lm_scoring._count_words(
        [pa.record_batch({"text": [text for _, text in TRAINING_ROWS]})]
    )
    expected = mixing._count_in_words(words)
    monkeypatch.setattr(mixing, "WORD_SLICE_BYTES", 100)
    assert mixing._count_in_words(words).tolist() == expected.tolist()


def test_most_ngrams_skip_dictionary_encoding_to_save_memory(predictors, monkeypatch):
    encoded_sizes = []
    original_encode = pc.dictionary_encode
    monkeypatch.setattr(
        pc,
        "dictionary_encode",
        lambda values: encoded_sizes.append(len(values)) or original_encode(values),
    )
    data, starts, ends = mixing.encode_words(
        *lower_words(pa.array([generate_text(seed, 500, 50) for seed in range(40)]))
    )
    mixing.code_lengths(predictors, data, starts, ends)
    assert max(encoded_sizes) < len(data) / 2


def test_in_memory_context_lookup_avoids_sorting(predictors, monkeypatch):
    texts = [text for _, text in TRAINING_ROWS]
    sort_sizes = []
    original_argsort = np.argsort
    monkeypatch.setattr(
        np,
        "argsort",
        lambda values, **kwargs: sort_sizes.append(len(values))
        or original_argsort(values, **kwargs),
    )
    mixing.code_lengths(predictors, *mixing.encode_words(*lower_words(pa.array(texts))))
    assert max(sort_sizes) == len(texts)


def test_serialized_block_dictionary_encodes_words():
    batch = pa.record_batch(
        {"doc_id": [1, 2, 3], "text": ["To be\tor  not to BE ", " \n", "to be"]}
    )
    (blocks,) = lm_scoring._encode_blocks([batch])
    texts = lm_scoring._deserialize_block(blocks["texts"][0])["words"]
    assert texts.to_pylist() == [
        [b"to ", b"be ", b"or ", b"not ", b"to ", b"be\n"],
        [b"\n"],
        [b"to ", b"be\n"],
    ]
    assert len(texts.values.dictionary) == 6


@settings(deadline=None)
@given(
    st.lists(
        st.text("aZÉ \0\x08\t\n\x0b\x0c\r\x0e\x1c\x85\xa0", max_size=12),
        min_size=1,
        max_size=6,
    )
)
def test_text_encoding_matches_word_by_word_encoding(texts):
    data, starts, ends = mixing.encode_texts(pa.array(["skipped", *texts])[1:])
    assert [data[start - 8 : end].tobytes() for start, end in zip(starts, ends)] == [
        encode_text(text) for text in texts
    ]


def test_frequent_words_keep_separate_counts_on_hash_collision(spark):
    training_rows = [(1, "internationalised " * 3 + "internationalisation")]
    rows = [
        (2, "internationalised"),
        (3, "internationalisation"),
        (4, "internationalising"),
        (5, ""),
    ]
    assert_matches_baseline(
        lm_scoring.score(
            make_documents(spark, rows), make_documents(spark, training_rows)
        ).collect(),
        rows,
        training_rows,
    )


def test_next_byte_probabilities_sum_to_one(predictors):
    prefix = (mixing.LEAD_IN + generate_text(7, 20, 300)).encode()
    data = np.frombuffer(
        b"".join(prefix + bytes([byte]) for byte in range(256)), np.uint8
    )
    starts = np.arange(256) * (len(prefix) + 1)
    prefix_bits, extended_bits = (
        mixing.code_lengths(
            predictors, data, starts + 8, starts + len(prefix) + extra_bytes
        )
        for extra_bytes in (0, 1)
    )
    assert np.exp2(prefix_bits - extended_bits).sum() == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("frequent_words", [0, 40])
def test_edge_case_rows_with_broadcast_and_joined_words(
    spark, as_if_large, frequent_words
):
    rows = [
        *[(seed, generate_text(seed, 80, 10 * seed)) for seed in range(1, 30)],
        *EDGE_CASE_DOCUMENTS,
    ]
    training_rows = rows[5:-1]
    scored = lm_scoring.score(
        make_documents(spark, rows),
        make_documents(spark, training_rows),
        frequent_words,
    ).collect()
    assert_matches_baseline(scored, rows, training_rows)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_empty_training_or_scoring_input(spark):
    empty_df = make_documents(spark, [])
    (row,) = lm_scoring.score(
        make_documents(spark, [(1, "two words")]), empty_df
    ).collect()
    assert tuple(row) == (
        1,
        3,
        0,
        0,
        0.0,
        pytest.approx(-80 * math.log10(2)),
        pytest.approx(8),
    )
    assert lm_scoring.score(empty_df, empty_df).count() == 0


def test_query_achieves_low_bits_per_byte_on_held_out_documents(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_input_rows(medium_dir)]
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    scored = queries.document_scores(spark, medium_dir).collect()
    assert_matches_baseline(scored, rows, training_rows)
    held_out = [row for row in scored if row.held_out]
    assert len(held_out) == len(rows) - len(training_rows)
    assert np.median([row.bits_per_byte for row in held_out]) < 2.6


def test_shuffling_characters_increases_code_length(predictors):
    text = generate_text(77, 100, 300)
    # Deliberately corrupted for the test.
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    original_bits, shuffled_bits = mixing.code_lengths(
        predictors, *mixing.encode_words(*lower_words(pa.array([text, shuffled])))
    )
    assert shuffled_bits > 1.5 * original_bits
