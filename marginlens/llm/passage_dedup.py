"""Corpus-wide exact substring deduplication, using suffix sorting over a prefix-free parse.

Identical windows share a trigger, so suffixes can be bucketed by trigger and each bucket sorted independently. The
parse is shuffled as fingerprints. A bucket with one distinct context needs no sorting: its windows are duplicates if
and only if that context is. Raw bytes are shuffled only for the other buckets, once per distinct context.

Only *unique* windows are joined back to documents, so even a heavily duplicated passage adds no rows to that join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from marginlens.llm import prefix_free
from marginlens.llm.arrays import (
    expand_lengths,
    flat_bytes,
    coalesce_batches,
    list_array,
    is_run_start,
    split_batches,
    rebatch_by_key,
)
from marginlens.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    limit_arrow_batch_size,
    raw_text,
)
from marginlens.operators.joins import join_null_safe
from marginlens.operators.staging import stage

WINDOW = 200
# Maximum contexts per bucket to sort in one task. Windows of larger buckets are distributed across the cluster.
MAX_BUCKET_CONTEXTS = 100_000
# Oversized buckets detected by sampling are salted from the first shuffle on. This affects the plan, not the result.
HOT_BUCKETS = 10_000
SAMPLED_PHRASES = 50
PARSE_BATCH_BYTES = 8 * 2**20

RUNS_SCHEMA = "doc_id long, text_hash long, start int, width int"


def remove_duplicate_passages(
    docs: DataFrame, window: int = WINDOW, bucket_contexts: int = MAX_BUCKET_CONTEXTS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a ``window``-byte substring that also occurs elsewhere, in
    the same or another document. All occurrences are removed, including overlapping ones, and substrings never cross
    document boundaries. Removal may split a multibyte character, so ``kept`` is binary. Contexts are considered equal
    if two 64-bit hashes match.

    Null text is treated as empty, and texts shorter than the window are unchanged. Duplicate rows count as repeated
    occurrences of their text, and rows with a null or shared id are each evaluated on their own text. Empty input
    returns no rows, and other columns are ignored.
    """
    if window < 2:
        raise ValueError("The window must have at least two bytes")
    texts = limit_arrow_batch_size(docs).select(
        *document_key(), raw_text().cast("binary").alias("text")
    )
    contexts = _distinct_contexts(texts, window, bucket_contexts).filter(
        "contested OR NOT repeated"
    )
    run = struct("start", "width")
    by_document = contexts.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY)
    parsed = stage(
        by_document.agg(
            collect_list(when(~col("contested"), run)).alias("settled"),
            collect_list(
                expr("if(contested, struct(start, width, bucket, repeated), NULL)")
            ).alias("contested"),
        )
    )

    candidates = _with_context_bytes(
        texts, parsed.filter("size(contested) > 0").drop("settled"), window
    )
    unique_runs = _unique_runs_by_bucket(
        candidates.filter("bucket IS NOT NULL"), window
    )
    if not parsed.filter(
        "exists(contested.bucket, bucket -> bucket IS NULL)"
    ).isEmpty():
        unique_runs = unique_runs.unionByName(
            _unique_runs_by_window(candidates.filter("bucket IS NULL"), window)
        )
    doc_runs = unique_runs.groupBy(*DOCUMENT_KEY).agg(collect_list(run).alias("sorted"))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield _remove_duplicate_spans(batch, window)

    joined = join_null_safe(
        join_null_safe(texts, parsed.drop("contested"), DOCUMENT_KEY, "left"),
        doc_runs,
        DOCUMENT_KEY,
        "left",
    )
    all_unique_runs = concat(coalesce("settled", array()), coalesce("sorted", array()))
    joined = joined.select("doc_id", "text", all_unique_runs.alias("unique"))
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return joined.mapInArrow(deduplicate_batches, schema)


def _distinct_contexts(
    texts: DataFrame, window: int, bucket_contexts: int
) -> DataFrame:
    """Return one row per distinct context, flagged as ``repeated`` if it occurs more than once.

    ``contested`` means the bucket is hot or has multiple distinct contexts, so its windows must be compared.
    ``bucket`` is null unless it is contested and small enough for one task.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, "text", PARSE_BATCH_BYTES):
            yield _parse(batch, window)

    schema = f"{RUNS_SCHEMA}, bucket long, context long, copies long"
    sample = texts.sample(
        min(1.0, SAMPLED_PHRASES / bucket_contexts), seed=0
    ).mapInArrow(parse_batches, schema)
    # Sampling is per document, so count each document once no matter how often it repeats a trigger.
    sample = sample.select("bucket", "text_hash").distinct()
    hot_buckets = (
        sample.groupBy("bucket")
        .count()
        .filter(col("count") > min(SAMPLED_PHRASES, bucket_contexts))
    )
    is_hot = col("bucket").isin(
        [row.bucket for row in hot_buckets.orderBy(desc("count")).take(HOT_BUCKETS)]
    )

    phrases = texts.mapInArrow(parse_batches, schema).withColumn(
        "salt", when(is_hot, col("context"))
    )
    bucket_spec = Window.partitionBy("bucket", "salt").orderBy("context")
    full_bucket_spec = bucket_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = phrases.select(
        "*",
        lag("context")
        .over(bucket_spec)
        .eqNullSafe(col("context"))
        .alias("follows_copy"),
        (
            lead("context").over(bucket_spec).eqNullSafe(col("context"))
            | (col("copies") > 1)
        ).alias("repeated"),
    )
    deduplicated = flagged.filter("NOT follows_copy").withColumn(
        "contexts", count("*").over(full_bucket_spec)
    )
    return deduplicated.select(
        *DOCUMENT_KEY,
        "start",
        "width",
        "repeated",
        (is_hot | (col("contexts") > 1)).alias("contested"),
        when(
            ~is_hot & col("contexts").between(2, bucket_contexts), col("bucket")
        ).alias("bucket"),
    )


def _parse(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return each context's first occurrence in the batch, with its trigger and context fingerprints and its count."""
    data, offsets = flat_bytes(batch["text"])
    chunks = [np.zeros((5, 0), np.int64)]
    for starts, widths, triggers in prefix_free.parse(data, offsets, window):
        buckets = _fingerprints(
            data, triggers, triggers + prefix_free.max_trigger_bytes(window)
        )
        context_hashes = _fingerprints(data, starts, starts + widths + window - 1)
        chunks.append(
            _merge_duplicate_contexts(
                np.stack(
                    [buckets, context_hashes, starts, widths, np.ones_like(starts)]
                )
            )
        )
    buckets, context_hashes, starts, widths, counts = _merge_duplicate_contexts(
        np.concatenate(chunks, axis=1)
    )
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    run_cols = _build_run_columns(batch, doc_idx, starts - offsets[doc_idx], widths)
    return pa.record_batch(
        {**run_cols, "bucket": buckets, "context": context_hashes, "copies": counts}
    )


def _fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, _substrings(data, starts, ends)), np.uint64
    ).view(np.int64)


def _substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[memoryview]:
    return map(memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist()))


def _merge_duplicate_contexts(phrases: np.ndarray) -> np.ndarray:
    """Merge (bucket, context, start, width, copies) columns with the same bucket and context, and sort by start."""
    phrases = phrases[:, np.argsort(phrases[1])]
    group_starts = np.flatnonzero(is_run_start(phrases[0]) | is_run_start(phrases[1]))
    merged = phrases[:, group_starts]
    merged[2], merged[4] = np.minimum.reduceat(
        phrases[2], group_starts
    ), np.add.reduceat(phrases[4], group_starts)
    return merged[:, np.argsort(merged[2])]


def _with_context_bytes(
    texts: DataFrame, candidate_docs: DataFrame, window: int
) -> DataFrame:
    """Return one row per ``contested`` context in ``candidate_docs``, with its ``bytes`` extracted from the text."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            data, offsets = flat_bytes(batch["text"])
            doc_idx, _ = expand_lengths(batch["contested"].value_lengths().to_numpy())
            starts, widths, buckets, is_repeated = (
                batch["contested"].flatten().flatten()
            )
            run_cols = _build_run_columns(
                batch, doc_idx, starts.to_numpy(), widths.to_numpy()
            )
            buffer_starts = offsets[doc_idx] + run_cols["start"]
            contexts = pa.array(
                _substrings(
                    data, buffer_starts, buffer_starts + run_cols["width"] + window - 1
                ),
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    **run_cols,
                    "bucket": buckets,
                    "repeated": is_repeated,
                    "bytes": contexts,
                }
            )

    schema = f"{RUNS_SCHEMA}, bucket long, repeated boolean, bytes binary"
    return join_null_safe(texts, candidate_docs, DOCUMENT_KEY).mapInArrow(
        extract_contexts, schema
    )


def _unique_runs_by_bucket(contexts: DataFrame, window: int) -> DataFrame:
    """Find runs of unique windows by sorting the suffixes within each bucket."""

    def find_unique_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            is_repeated = batch["repeated"].to_numpy(zero_copy_only=False)
            context_idx, starts, widths = prefix_free.find_unique_windows(
                batch["bytes"], is_repeated, window
            )
            yield pa.record_batch(
                _build_run_columns(
                    batch,
                    context_idx,
                    batch["start"].to_numpy()[context_idx] + starts,
                    widths,
                )
            )

    return (
        contexts.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_unique_runs, RUNS_SCHEMA)
    )


def _unique_runs_by_window(contexts: DataFrame, window: int) -> DataFrame:
    """Find unique windows in buckets of any size by exploding to one row per window and grouping by its bytes."""
    windows = contexts.select(
        "*", explode(sequence(lit(0), col("width") - 1)).alias("shift")
    )
    run = struct(
        *DOCUMENT_KEY,
        (col("start") + col("shift")).alias("start"),
        lit(1).alias("width"),
    )
    by_content = windows.groupBy(substring("bytes", col("shift") + 1, window))
    flagged = by_content.agg(
        F.min(run).alias("run"),
        ((count("*") > 1) | F.max("repeated")).alias("repeated"),
    )
    return flagged.filter("NOT repeated").select("run.*")


def _build_run_columns(
    batch: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> dict:
    """Build the :data:`RUNS_SCHEMA` columns for runs of windows, taking document keys from the rows at ``row_idx``."""
    keys = {name: batch[name].take(row_idx) for name in DOCUMENT_KEY}
    return {**keys, "start": starts.astype(np.int32), "width": widths.astype(np.int32)}


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Remove the bytes covered by any window outside the ``unique`` runs."""
    data, offsets = flat_bytes(batch["text"])
    run_doc_idx, _ = expand_lengths(batch["unique"].value_lengths().to_numpy())
    run_starts, widths = (
        column.to_numpy() for column in batch["unique"].flatten().flatten()
    )
    # No window starts in the last window - 1 bytes of a text, so treat that range as one more unique run.
    unique_starts = np.concatenate(
        [
            offsets[run_doc_idx] + run_starts,
            np.maximum(offsets[:-1], offsets[1:] - window + 1),
        ]
    )
    unique_ends = np.concatenate(
        [[0], offsets[run_doc_idx] + run_starts + widths, offsets[1:]]
    )
    gap_starts = np.sort(unique_ends)[:-1]
    gap_ends = np.sort(unique_starts)
    starts = gap_starts[gap_starts < gap_ends]
    ends = gap_ends[gap_starts < gap_ends] + window - 1

    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    is_new_span = is_run_start(doc_idx) | (starts > np.roll(ends, 1))
    doc_idx = doc_idx[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    span_counts = np.bincount(doc_idx, minlength=batch.num_rows)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    kept_segments = _substrings(
        data,
        np.sort(np.append(offsets[:-1], ends)),
        np.sort(np.append(starts, offsets[1:])),
    )
    kept_bytes = [
        b"".join(next(kept_segments) for _ in range(num_spans + 1))
        for num_spans in span_counts.tolist()
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": list_array(spans, span_counts),
            "kept": kept_bytes,
        }
    )
