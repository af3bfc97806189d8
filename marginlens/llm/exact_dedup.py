"""Exact deduplication by deterministic block naming (based on Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and a sort assigns identical blocks the same integer id (the ``name`` column).
Each text becomes a much shorter id sequence, whose adjacent pairs are assigned ids in the same way until one remains.
Blocks are compared byte for byte, so hash collisions cannot cause false matches, and shuffled rows do not grow with
text length.

Blocks are deduplicated within each batch before the sort, which limits skew. Even a text that makes up a third of the
corpus adds only one row per batch and block to the sort, and its duplicates stay in their original batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marginlens.llm.arrays import (
    binary_array,
    expand_lengths,
    flat_bytes,
    coalesce_batches,
    list_array,
    lengths_to_offsets,
)
from marginlens.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    limit_arrow_batch_size,
    filter_kept_documents,
    raw_text,
)
from marginlens.operators.joins import look_up
from marginlens.operators.staging import ScratchSpace, stage

BLOCK_BYTES = 1_024
PAIR_BYTES = 16
BATCH_BYTES = 16 * 2**20
ADDRESSES_PER_TASK = 2**36

PASSTHROUGH_COLUMNS = [*DOCUMENT_KEY, "text_sha256"]
# Each level holds three row types per batch: distinct blocks (address, block, uses), unresolved documents encoded as
# sequences of those blocks (codes), and resolved documents with their final content id (name).
LEVEL_SCHEMA = pa.schema(
    {
        "batch": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "text_sha256": pa.string(),
        "codes": pa.list_(pa.int32()),
        "name": pa.int64(),
        "address": pa.int64(),
        "block": pa.binary(),
        "uses": pa.int64(),
    }
)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the document key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per duplicate group is ``kept``: the
    one with the largest ``doc_id``, or one of them in a tie. Null ids sort lowest, and rows that share an id are each
    evaluated on their own text. Empty input returns no rows, and extra columns are ignored.
    """
    content_ids = assign_content_ids(docs, block_bytes)
    group_stats = content_ids.groupBy("level", "name").agg(
        F.max(struct("doc_id", "row")).alias("keeper"), count("*").alias("group_size")
    )
    joined_df = look_up(
        content_ids,
        stage(group_stats.where("group_size > 1")),
        ["level", "name"],
        "left",
    )
    return joined_df.select(
        *DOCUMENT_KEY,
        coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (coalesce("keeper.row", "row") == col("row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, block_bytes))


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return a staged DataFrame with a unique ``row`` id per document and a (``level``, ``name``) key for its text."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_address = TaskContext.get().partitionId() * ADDRESSES_PER_TASK
        for batch in coalesce_batches(batches, "text", BATCH_BYTES):
            data, offsets = flat_bytes(batch["text"])
            yield from _split_into_blocks(
                base_address,
                pa.table(batch.select(PASSTHROUGH_COLUMNS)),
                data,
                offsets,
                block_bytes,
            ).to_batches()
            base_address += len(data) // block_bytes + batch.num_rows

    text = raw_text().cast("binary")
    texts = docs.select(
        *document_key(), sha2(text, 256).alias("text_sha256"), text.alias("text")
    )
    with ScratchSpace(docs.sparkSession, "block-names") as scratch:
        levels = [
            scratch.stage(
                limit_arrow_batch_size(texts).mapInArrow(
                    split_texts, from_arrow_schema(LEVEL_SCHEMA)
                )
            )
        ]
        while not levels[-1].where("address IS NOT NULL").isEmpty():
            levels.append(scratch.stage(_next_level(levels[-1])))
        resolved_dfs = [
            level_df.where("name IS NOT NULL").select(
                *PASSTHROUGH_COLUMNS, lit(level_idx).alias("level"), "name"
            )
            for level_idx, level_df in enumerate(levels)
        ]
        return stage(
            reduce(DataFrame.unionByName, resolved_dfs).withColumn(
                "row", monotonically_increasing_id()
            )
        )


def _next_level(level_df: DataFrame) -> DataFrame:
    """Assign identical blocks their minimum address as an id, then cogroup the ids with their source batches."""
    block_window = Window.partitionBy("block")
    block_ids = level_df.where("address IS NOT NULL").select(
        "batch",
        "address",
        F.min("address").over(block_window).alias("name"),
        F.sum("uses").over(block_window).alias("uses"),
    )
    shared_blocks = block_ids.where("uses > 1").select(
        col("batch").alias("origin"), "address", "name"
    )
    unresolved_docs = level_df.where("codes IS NOT NULL").select(
        "batch", *PASSTHROUGH_COLUMNS, "codes"
    )
    return (
        unresolved_docs.groupBy("batch")
        .cogroup(shared_blocks.groupBy("origin"))
        .applyInArrow(_replace_blocks_with_ids, from_arrow_schema(LEVEL_SCHEMA))
    )


def _replace_blocks_with_ids(documents: pa.Table, shared: pa.Table) -> pa.Table:
    """Replace one batch's blocks with their ids, and split each unresolved document into id pairs.

    A document is resolved once it is reduced to a single id, or contains a globally unique block that identifies it.
    """
    base_address = documents["batch"][0].as_py()
    code_lists = documents["codes"].combine_chunks()
    codes = code_lists.flatten().to_numpy()
    lengths = code_lists.value_lengths().to_numpy()
    shared_codes = shared["address"].to_numpy() - base_address
    block_ids = base_address + np.arange(codes.max() + 1)
    block_ids[shared_codes] = shared["name"].to_numpy()
    unshared_ids = block_ids.copy()
    unshared_ids[shared_codes] = -1

    starts = lengths_to_offsets(lengths)[:-1]
    content_ids = np.where(
        lengths == 1,
        block_ids[codes[starts]],
        np.maximum.reduceat(unshared_ids[codes], starts),
    )
    is_resolved = content_ids >= 0
    passthrough = documents.select(PASSTHROUGH_COLUMNS)
    resolved_docs = passthrough.filter(is_resolved).append_column(
        "name", pa.array(content_ids[is_resolved])
    )
    remaining_ids = block_ids[codes[np.repeat(~is_resolved, lengths)]]
    offsets = lengths_to_offsets(lengths[~is_resolved]) * remaining_ids.itemsize
    pairs = _split_into_blocks(
        base_address,
        passthrough.filter(~is_resolved),
        remaining_ids.view(np.uint8),
        offsets,
        PAIR_BYTES,
    )
    return pa.concat_tables(
        [pairs, resolved_docs], promote_options="default"
    ).combine_chunks()


def _split_into_blocks(
    base_address: int,
    documents: pa.Table,
    data: np.ndarray,
    offsets: np.ndarray,
    block_bytes: int,
) -> pa.Table:
    """Split byte strings into blocks of ``block_bytes`` and return the level's rows. An empty string is one empty block."""
    block_counts = np.maximum(1, -(-np.diff(offsets) // block_bytes))
    doc_indices, block_positions = expand_lengths(block_counts)
    blocks = binary_array(
        data, np.append(offsets[doc_indices] + block_positions * block_bytes, len(data))
    ).dictionary_encode()
    distinct_blocks = {
        "address": base_address + np.arange(len(blocks.dictionary)),
        "block": blocks.dictionary,
        "uses": np.bincount(blocks.indices.to_numpy()),
    }
    encoded_docs = documents.append_column(
        "codes", list_array(blocks.indices, block_counts)
    )
    rows = pa.concat_tables(
        [LEVEL_SCHEMA.empty_table(), encoded_docs, pa.table(distinct_blocks)],
        promote_options="default",
    )
    return rows.set_column(0, "batch", pa.array(np.full(rows.num_rows, base_address)))
