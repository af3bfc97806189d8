"""Shared helpers for corpus operators: reading document columns and applying filter decisions to the source rows.

A documents DataFrame has ``doc_id`` and ``text`` columns, either of which may contain nulls or duplicates. Any extra
columns are allowed, because operators select the columns they need before adding their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from marginlens.operators.joins import look_up, filter_by_keys
from marginlens.operators.ranking import get_first_per_group
from marginlens.operators.staging import stage

# Join key that identifies a document across scans, even if its id is null or shared with another text.
DOCUMENT_KEY = ["doc_id", "text_hash"]

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under twice the slice size, so that splitting a batch leaves no small remainder.
TEXT_BATCH_SIZE = "3900k"


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes, unless :data:`ARROW_BATCH_BYTES_KEY` is already set.

    Spark's default is tuned for short rows. With full texts it uses on the order of 100 MB of off-heap memory per
    core. The setting is not restored, because DataFrames are evaluated lazily.
    """
    if docs.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        docs.sparkSession.conf.set(ARROW_BATCH_BYTES_KEY, TEXT_BATCH_SIZE)
    return docs


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def raw_text() -> Column:
    """Return the text as stored, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_text() -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(raw_text())


def document_key() -> list[Column]:
    """Return the column expressions for :data:`DOCUMENT_KEY`."""
    return [doc_id(), xxhash64(raw_text()).alias("text_hash")]


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` marked ``kept`` in ``decisions``, which must have one row per input row.

    At most one row is retained per id and text. Only keys with rows to drop are joined against the documents.
    """
    decisions_by_key = decisions.groupBy(*DOCUMENT_KEY).agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = stage(decisions_by_key.filter("NOT kept OR rows > 1").drop("rows"))
    keyed_docs = docs.select(*document_key(), struct("*").alias("row"))
    retained_docs = look_up(
        keyed_docs, affected_keys.drop("kept"), DOCUMENT_KEY, "left_anti"
    )
    duplicate_keys = affected_keys.filter("kept").drop("kept")
    if not duplicate_keys.isEmpty():
        retained_docs = retained_docs.unionByName(
            get_first_per_group(
                filter_by_keys(keyed_docs, duplicate_keys),
                DOCUMENT_KEY,
                [to_json("row")],
            )
        )
    return retained_docs.select("row.*")
