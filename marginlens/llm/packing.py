"""Sequence packing: fill training windows with documents according to a target source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995). In each cycle, a queue's
deficit increases by its quantum (its share of one window), and the queue emits as many whole tokens as the deficit
allows. The fractional remainder carries over. The resulting token stream is split into windows, so all but the last
are full. When a queue is exhausted, its share is redistributed proportionally among the others.

After ``n`` cycles a queue has received ``n`` quanta, which determines both its emitted token count and its deficit. A
task can therefore resume the schedule at any cycle with the same deficits as a sequential run.

Sources with a quantum of only a few tokens would be heavily fragmented. They pool their quanta in a shared queue that
interleaves whole documents. Each has its own deficit, which grows in proportion to the source's size and determines
when its next document is scheduled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from marginlens.llm.arrays import (
    binary_array,
    expand_lengths,
    flat_bytes,
    lengths_to_offsets,
    is_run_start,
    split_batches,
)
from marginlens.llm.documents import doc_id, limit_arrow_batch_size, valid_text
from marginlens.llm.token_ids import WordCachingTokenizer
from marginlens.llm.vocabularies import broadcast_encoder
from marginlens.operators.running import with_running_totals
from marginlens.operators.staging import stage

WINDOW = 4_096
# Sources with fewer tokens per window than this share one queue, which interleaves whole documents.
MIN_QUANTUM = 16
# Fixed-point scale: quanta and deficits are integers in units of 1 / TOKEN_COST tokens.
TOKEN_COST = 2**16
TOKENIZE_BATCH_BYTES = 4 * 2**20
DOCUMENT_ORDER = ["doc_id", "content", "row"]

PIECES_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Schedule(NamedTuple):
    """A deficit round-robin schedule: the quantum and total token count of each queue, in service order."""

    quanta: np.ndarray
    totals: np.ndarray

    def served(self, queues: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted after ``cycles`` cycles: the granted quanta minus the carried deficit."""
        active_cycles = self.cycle_of(queues, self.totals[queues] - 1) + 1
        granted = np.minimum(cycles, active_cycles) * self.quanta[queues]
        return np.minimum(granted // TOKEN_COST, self.totals[queues])

    def cycle_of(
        self, queues: np.ndarray | int, queue_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the 0-based cycle in which the token at each queue offset is emitted."""
        return ((queue_offsets + 1) * TOKEN_COST - 1) // self.quanta[queues]

    def turn_start(self, queues: np.ndarray, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted by all queues before a queue's turn in the given cycle."""
        return sum(
            self.served(other, cycles + (other < queues))
            for other in range(len(self.quanta))
        )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = WINDOW,
    proportions: Mapping[str, float] | None = None,
    min_quantum: int = MIN_QUANTUM,
) -> DataFrame:
    """Tokenize documents, append ``eos_id``, and split them into pieces that fill windows of ``window`` tokens.

    Each piece has its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` in the document, its
    ``length``, its window's ``sequence_id``, its ``offset`` in that window, and its token ``ids`` as little-endian
    32-bit integers.

    ``proportions`` maps sources to their share of a window. Unlisted sources split the remainder by size, so by
    default every window matches the corpus mixture. No token is dropped or duplicated, and each queue gets at least
    one token per cycle. Documents are ordered by id (nulls first) and then by content hash, regardless of input order
    or partitioning. Unlisted sources with fewer than ``min_quantum`` tokens per window instead maintain their relative
    proportions across consecutive windows, to within one document per source.

    A null text produces only ``eos_id``, a null source is treated like any other source, duplicate rows are packed
    once per occurrence, and long texts span multiple windows. Empty input returns no pieces. Other columns are ignored.
    """
    id_dtype = np.min_scalar_type(
        max(eos_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    )
    tokenized = stage(
        _tokenize(limit_arrow_batch_size(docs), tokenizer_path, eos_id, id_dtype)
    )
    schedule, queue = _build_schedule(tokenized, window, proportions or {}, min_quantum)
    queue_offsets = _assign_queue_offsets(
        tokenized.select(*DOCUMENT_ORDER, "source", "doc_tokens", queue.alias("queue")),
        schedule,
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            yield _split_into_pieces(batch, schedule, window, id_dtype)

    return (
        tokenized.drop("content")
        .join(queue_offsets, "row")
        .mapInArrow(pack_batches, PIECES_SCHEMA)
    )


def assemble(pieces: DataFrame, window: int = WINDOW, pad_id: int = 0) -> DataFrame:
    """Concatenate pieces into one row per window: ``sequence_id``, ``n_tokens`` and ``ids`` encoded as in :func:`pack`.

    A partial window is padded with ``pad_id``, unless its length is a power of two.
    """
    ordered_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ordered_ids.alias("parts")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    concatenated_ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part))
    return windows.select(
        "sequence_id", "n_tokens", concat(concatenated_ids, padding).alias("ids")
    )


def _tokenize(
    docs: DataFrame, tokenizer_path: str, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize each document and assign it a ``row`` id. Token ``ids`` use the smallest dtype that fits them."""
    get_tokenizer = broadcast_encoder(
        docs.sparkSession, tokenizer_path, WordCachingTokenizer
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TOKENIZE_BATCH_BYTES):
            ids, offsets = get_tokenizer().encode(batch["text"])
            lengths = np.diff(offsets) + 1
            ids_with_eos = binary_array(
                np.insert(ids.astype(id_dtype), offsets[1:], eos_id),
                lengths_to_offsets(lengths),
            )
            yield batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(lengths)
            ).append_column("ids", ids_with_eos)

    texts = docs.select(
        doc_id(),
        col("source").cast("string").alias("source"),
        valid_text().alias("text"),
    )
    tokenized = texts.mapInArrow(
        tokenize_batches, "doc_id long, source string, doc_tokens long, ids binary"
    )
    return tokenized.withColumns(
        {"content": xxhash64("ids", "source"), "row": monotonically_increasing_id()}
    )


def _build_schedule(
    tokenized: DataFrame,
    window: int,
    proportions: Mapping[str, float],
    min_quantum: int,
) -> tuple[Schedule, Column]:
    """Return the schedule and an expression assigning each document to a queue. Small sources share the last queue."""
    remaining_share = 1 - math.fsum(proportions.values())
    if remaining_share < -1e-9 or any(share <= 0 for share in proportions.values()):
        raise ValueError("Proportions must be positive and add up to at most 1")

    has_proportion = coalesce(col("source").isin(list(proportions)), lit(False))
    source_sizes = tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    token_sums = tokenized.agg(
        F.sum("doc_tokens"), F.sum(when(~has_proportion, col("doc_tokens")))
    ).first()
    total_tokens = token_sums[0] or 0
    share_per_token = remaining_share / (token_sums[1] or 1)
    dedicated = source_sizes.filter(
        has_proportion | (col("tokens") * share_per_token * window >= min_quantum)
    ).collect()
    dedicated.sort(key=lambda row: (row.source is not None, row.source))

    totals = [
        *(row.tokens for row in dedicated),
        total_tokens - sum(row.tokens for row in dedicated),
    ]
    shares = [
        proportions.get(row.source, row.tokens * share_per_token) for row in dedicated
    ]
    shares.append(totals[-1] * share_per_token)
    quanta = [
        max(TOKEN_COST, math.ceil(share * window * TOKEN_COST)) for share in shares
    ]
    queue_cases = [
        when(col("source").eqNullSafe(row.source), queue_id)
        for queue_id, row in enumerate(dedicated)
    ]
    return Schedule(np.array(quanta), np.array(totals)), coalesce(
        *queue_cases, lit(len(dedicated))
    )


def _assign_queue_offsets(doc_lengths: DataFrame, schedule: Schedule) -> DataFrame:
    """Return each ``row`` with its ``queue`` and the offset (``place``) of its first token in that queue.

    In the shared queue, a document is scheduled once its source has been granted a large enough fraction of its tokens
    to cover it. A per-source jitter moves this forward by a fraction of a document; otherwise, all sources with few
    documents would be scheduled at the same time.
    """
    running_tokens = col("running_doc_tokens")
    doc_tokens = col("doc_tokens")
    output_cols = ["row", "queue", (running_tokens - doc_tokens).alias("place")]
    source_totals = with_running_totals(
        doc_lengths, ["source"], DOCUMENT_ORDER, ["doc_tokens"]
    )
    if not schedule.totals[-1]:
        return source_totals.select(*output_cols)

    is_shared = col("queue") == len(schedule.totals) - 1
    jitter = xxhash64("source") / 2.0**64 + 0.5
    virtual_time = (
        (running_tokens - jitter * doc_tokens) / col("overall_doc_tokens")
    ).alias("due")
    shared_docs = source_totals.filter(is_shared).select(
        *DOCUMENT_ORDER, "doc_tokens", "queue", virtual_time
    )
    interleaved = with_running_totals(
        shared_docs, ["queue"], ["due", *DOCUMENT_ORDER], ["doc_tokens"]
    )
    return (
        source_totals.filter(~is_shared)
        .select(*output_cols)
        .unionByName(interleaved.select(*output_cols))
    )


def _split_into_pieces(
    batch: pa.RecordBatch, schedule: Schedule, window: int, id_dtype: np.dtype
) -> pa.RecordBatch:
    """Split documents at round-robin turn boundaries, then at window boundaries."""
    queues, queue_offsets, doc_lengths = (
        batch[name].to_numpy() for name in ("queue", "place", "doc_tokens")
    )
    first_cycles = schedule.cycle_of(queues, queue_offsets)
    doc_idx, turn_idx = expand_lengths(
        schedule.cycle_of(queues, queue_offsets + doc_lengths - 1) - first_cycles + 1
    )
    queues = queues[doc_idx]
    cycles = first_cycles[doc_idx] + turn_idx
    served_before = schedule.served(queues, cycles)
    queue_starts = np.maximum(queue_offsets[doc_idx], served_before)
    starts = schedule.turn_start(queues, cycles) + queue_starts - served_before
    ends = (
        starts
        + np.minimum(
            (queue_offsets + doc_lengths)[doc_idx], schedule.served(queues, cycles + 1)
        )
        - queue_starts
    )
    # Once the other queues are exhausted, consecutive turns are contiguous and merge into one piece.
    is_new_span = is_run_start(doc_idx) | (starts != np.roll(ends, 1))
    doc_idx = doc_idx[is_new_span]
    queue_starts = queue_starts[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    span_idx, window_idx = expand_lengths((ends - 1) // window - starts // window + 1)
    sequence_ids = starts[span_idx] // window + window_idx
    positions = np.maximum(starts[span_idx], sequence_ids * window)
    lengths = np.minimum(ends[span_idx], (sequence_ids + 1) * window) - positions
    piece_doc_idx = doc_idx[span_idx]
    ids = flat_bytes(batch["ids"])[0].view(id_dtype).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(piece_doc_idx),
            "source": batch["source"].take(piece_doc_idx),
            "start": queue_starts[span_idx]
            - queue_offsets[piece_doc_idx]
            + positions
            - starts[span_idx],
            "length": lengths,
            "doc_tokens": doc_lengths[piece_doc_idx],
            "sequence_id": sequence_ids,
            "offset": positions - sequence_ids * window,
            "ids": binary_array(ids, lengths_to_offsets(lengths)),
        }
    )
