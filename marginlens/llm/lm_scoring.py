"""Score document likelihood under a language model trained on the corpus, alongside a unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from marginlens.llm import context_counts, context_mixing
from marginlens.llm.arrays import (
    binary_array,
    to_byte_planes,
    flat_bytes,
    from_byte_planes,
    coalesce_batches_bounded,
    list_array,
    lower_words,
    lengths_to_offsets,
    release_memory,
    with_memory_release,
    split_batches,
    word_keys,
)
from marginlens.llm.context_counts import BlockPredictors, Predictors
from marginlens.llm.documents import doc_id, limit_arrow_batch_size, raw_text
from marginlens.operators.staging import mark_blob_column, stage

SMOOTHING = 0.1
# Limits on the number and byte length of words whose counts are broadcast. All other words are looked up with a join.
MAX_FREQUENT_WORDS = 500_000
MAX_FREQUENT_WORD_BYTES = 64
# Limit on the broadcast (context, next byte) counts for frequent contexts. These limits do not affect scores.
MAX_FREQUENT_COUNTS = 1_500_000
# Bytes of training text per shard of the context table.
SHARD_BYTES = 4 * 2**20
COUNTED_BYTES = 16 * 2**20
SCORED_BYTES = 6 * 2**20


def score(
    docs: DataFrame,
    training: DataFrame,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    frequent_counts: int = MAX_FREQUENT_COUNTS,
) -> DataFrame:
    """Train on all texts in ``training`` and score the full text of every row in ``docs``.

    Texts are tokenised on ASCII whitespace, with A-Z lower-cased and an end token appended. Returns ``doc_id`` and:

    - ``score``: the log10 probability under the context-mixing model, with its code length in ``bits_per_byte``.
    - ``base_score``: the log10 probability under a smoothed unigram model fitted on ``train_tokens`` tokens.
    - ``n_known``: how many of the document's ``n_tokens`` tokens occur in the training texts.

    A null text consists of just the end token. Duplicate rows count once per occurrence in training and scoring, and
    null ids pass through. With no training data, every byte costs eight bits and the baseline is 0. Empty input
    returns no rows, and extra columns are ignored.
    """
    vocabulary = _build_vocabulary(limit_arrow_batch_size(training))
    sum_exprs = [
        coalesce(F.sum(col("count") * weight), lit(0))
        for weight in (1, length("word") + 1)
    ]
    vocab_size, total_words, total_bytes = vocabulary.agg(
        count("*"), *sum_exprs
    ).first()
    num_train_docs = training.count()
    num_shards = total_bytes // SHARD_BYTES + 1
    frequent_contexts, rare_contexts = context_mixing.train(
        training, vocabulary, num_shards, frequent_counts
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    contexts_bc = broadcast(frequent_contexts)
    word_counts_bc = broadcast(_most_frequent_words(vocabulary, max_frequent_words))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in zip(batch["block"], batch["texts"]):
                requests = _build_block_requests(
                    _deserialize_block(block), contexts_bc.value, num_shards
                )
                release_memory()
                yield requests.append_column(
                    "block", pa.repeat(block_id, requests.num_rows)
                )

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch["texts"]):
                predictors = BlockPredictors(
                    contexts_bc.value,
                    batch["answers"].slice(i, 1).flatten(),
                    num_shards,
                )
                yield _score(
                    _deserialize_block(block), predictors, word_counts_bc.value
                )
                release_memory()

    blocks = docs.select(doc_id(), raw_text().alias("text"))
    blocks = blocks.mapInArrow(
        lambda batches: with_memory_release(_encode_blocks(batches)), "texts binary"
    )
    blocks = stage(
        mark_blob_column(blocks, "texts").withColumn(
            "block", monotonically_increasing_id()
        )
    )
    lookup_results = context_counts.resolve_lookup_requests(
        blocks.mapInArrow(build_requests, "shard int, pairs binary, block long"),
        rare_contexts,
    )
    schema = "doc_id long, bits double, n_bytes long, n_tokens long, known long, logs double, rare array<binary>"
    scores_df = blocks.join(lookup_results, "block", "left").mapInArrow(
        score_blocks, schema
    )
    scores_df = stage(scores_df.withColumn("row", monotonically_increasing_id()))
    rare_words_df = scores_df.select("row", explode("rare").alias("word")).join(
        vocabulary, "word"
    )
    rare_words_df = rare_words_df.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_logs"),
    )

    # Assign every token the out-of-vocabulary log probability, then add the log probability ratios of known tokens.
    oov_log_prob = math.log10(
        SMOOTHING
        / (
            total_words
            + num_train_docs
            + SMOOTHING * (vocab_size + bool(num_train_docs) + 1)
        )
    )
    known_log_ratio = (
        col("logs")
        + coalesce("rare_logs", lit(0.0))
        + math.log10(num_train_docs / SMOOTHING + 1)
    )
    return scores_df.join(rare_words_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + coalesce("rare_known", lit(0)) + int(num_train_docs > 0)).alias(
            "n_known"
        ),
        lit(total_words + num_train_docs).cast("long").alias("train_tokens"),
        (col("n_tokens") * oov_log_prob + known_log_ratio).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _build_vocabulary(docs: DataFrame) -> DataFrame:
    texts = docs.select(raw_text().alias("text"))
    partial_counts = texts.mapInArrow(
        lambda batches: with_memory_release(_count_words(batches)),
        "word binary, count long",
    )
    return stage(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts. Tokenising makes several copies, so it runs per slice and only words are buffered."""
    buffered_words, bytes_read = [], 0
    for chunk in split_batches(batches, "text"):
        buffered_words.append(lower_words(chunk["text"])[0].cast(pa.binary()))
        bytes_read += chunk.nbytes
        if bytes_read >= COUNTED_BYTES:
            yield _to_word_count_batch(buffered_words)
            buffered_words, bytes_read = [], 0
    if buffered_words:
        yield _to_word_count_batch(buffered_words)


def _to_word_count_batch(words: list[pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(
        pc.value_counts(pa.chunked_array(words)).flatten(), names=["word", "count"]
    )


def _most_frequent_words(vocabulary: DataFrame, size: int) -> pa.Table:
    """Return at most ``size`` top words, using a count threshold from a histogram to avoid sorting the vocabulary."""
    short_words = vocabulary.filter(length("word") <= MAX_FREQUENT_WORD_BYTES)
    histogram = (
        short_words.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(size)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= size
    ]
    return _sort_by_hash(
        short_words.filter(
            col("count") >= int(top_counts.min(initial=np.iinfo(np.int64).max))
        ).toArrow()
    )


def _sort_by_hash(word_counts: pa.Table) -> pa.Table:
    """Add a word ``hash`` column and sort by it, so the lookup index need not be rebuilt for each block."""
    hashed = word_counts.append_column(
        "hash", pa.array(word_keys(word_counts["word"].combine_chunks())[1])
    )
    return hashed.sort_by(
        [("hash", "ascending"), ("count", "descending"), ("word", "ascending")]
    ).combine_chunks()


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack texts into blocks of dictionary-encoded words, so context lookup and scoring need not tokenise them again."""
    for batch in coalesce_batches_bounded(batches, "text", SCORED_BYTES):
        yield pa.record_batch(
            {
                "texts": [
                    _serialize_block(
                        batch["doc_id"], *_dictionary_encode_texts(batch["text"])
                    )
                ]
            }
        )


def _dictionary_encode_texts(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a dictionary of terminated words (most frequent first), the word ids, and the word count of each text."""
    data, starts, ends = context_mixing.encode_texts(texts)
    release_memory()
    dictionary, word_ids = context_mixing.factorize_terminated_words(data, starts, ends)
    word_ends = np.cumsum(np.diff(flat_bytes(dictionary)[1]).take(word_ids))
    lengths = np.diff(
        np.searchsorted(word_ends, np.cumsum(ends - starts), "right"), prepend=0
    )
    sort_order = np.argsort(
        -np.bincount(word_ids, minlength=len(dictionary)), stable=True
    )
    ranks = np.empty(len(dictionary), np.int32)
    ranks[sort_order] = np.arange(len(dictionary))
    return dictionary.take(sort_order), ranks.take(word_ids), lengths


def _decode_texts(
    texts: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, context_mixing.Words]:
    """Return a block's text bytes, each text's start and end offsets, and the dictionary-encoded terminated words."""
    dictionary = texts.values.dictionary
    word_ids = texts.values.indices.to_numpy()
    model_input = context_mixing.encode_words(
        pc.binary_slice(dictionary, 0, -1).take(word_ids),
        texts.value_lengths().to_numpy(),
    )
    release_memory()
    return *model_input, (dictionary, word_ids)


def _serialize_block(
    ids: pa.Array, dictionary: pa.Array, numbers: np.ndarray, lengths: np.ndarray
) -> bytes:
    """Serialize a block into one compressed value, keeping its rows together and compact during rare context lookup."""
    word_bytes, offsets = flat_bytes(dictionary)
    byte_planes = {
        "sizes": to_byte_planes(np.diff(offsets).astype(np.int32)),
        "numbers": to_byte_planes(numbers),
    }
    columns = {"doc_id": ids, "lengths": lengths, "letters": word_bytes, **byte_planes}
    batch = pa.record_batch(
        {
            name: list_array(values, np.array([len(values)]))
            for name, values in columns.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: pa.Scalar) -> pa.RecordBatch:
    """Deserialize a block into a record batch with the ``doc_id`` and ``words`` of each text."""
    batch = pa.ipc.open_stream(
        block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    word_lengths, word_ids = (
        from_byte_planes(batch[name].values.to_numpy(), np.int32)
        for name in ("sizes", "numbers")
    )
    dictionary = binary_array(
        batch["letters"].values.to_numpy(), lengths_to_offsets(word_lengths)
    )
    words = list_array(
        pa.DictionaryArray.from_arrays(word_ids, dictionary),
        batch["lengths"].values.to_numpy(),
    )
    return pa.record_batch({"doc_id": batch["doc_id"].values, "words": words})


def _build_block_requests(
    batch: pa.RecordBatch, frequent: Predictors, num_shards: int
) -> pa.RecordBatch:
    """Build a block's lookup requests for each shard of the rare context table."""
    return context_counts.build_lookup_requests(
        *context_mixing.extract_context_pairs(*_decode_texts(batch["words"])),
        frequent,
        num_shards,
    )


def _score(
    batch: pa.RecordBatch, predictors: BlockPredictors, frequent: pa.Table
) -> pa.RecordBatch:
    """Return each text's code length, the baseline contribution of its frequent words, and its remaining ``rare`` words."""
    data, starts, ends, words = _decode_texts(batch["words"])
    bits = context_mixing.code_lengths(predictors, data, starts, ends, words)
    release_memory()
    baseline = _score_baseline(batch["words"], frequent)
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "bits": bits, "n_bytes": ends - starts, **baseline}
    )


def _score_baseline(
    texts: pa.ListArray, frequent: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Compute unigram statistics with one lookup per distinct word. An empty text's lone end marker is not a word."""
    words = pc.binary_slice(texts.values.dictionary, 0, -1)
    word_ids = texts.values.indices.to_numpy()
    is_word = (pc.binary_length(words).to_numpy() > 0).take(word_ids)
    lengths = texts.value_lengths().to_numpy()
    word_ids = word_ids[is_word]
    lengths = lengths * is_word[texts.offsets.to_numpy()[:-1]]
    counts = _lookup_word_counts(words, frequent)
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    rare_indices = np.flatnonzero((counts == 0).take(word_ids))
    num_rare = np.bincount(doc_indices[rare_indices], minlength=len(lengths))
    return {
        "n_tokens": lengths.astype(np.int64) + 1,
        "known": lengths - num_rare,
        "logs": np.bincount(
            doc_indices, np.log10(counts / SMOOTHING + 1).take(word_ids), len(lengths)
        ).astype(float),
        "rare": list_array(words.take(word_ids[rare_indices]), num_rare),
    }


def _lookup_word_counts(words: pa.Array, frequent: pa.Table) -> np.ndarray:
    """Look up each word's count in ``frequent``. Misses and hash collisions return 0 and fall back to the join."""
    counts = np.zeros(len(words), np.int64)
    hashes = word_keys(words)[1]
    if frequent.num_rows:
        sort_order = np.argsort(hashes)
        candidates = frequent.take(
            np.searchsorted(frequent["hash"].to_numpy()[:-1], hashes[sort_order])
        )
        counts[sort_order] = (
            candidates["count"].to_numpy()
            * pc.equal(candidates["word"], words.take(sort_order)).to_numpy()
        )
    return counts
