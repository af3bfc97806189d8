"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "score",
    "text_hash",
    "member",
    "ids",
    "start",
    "count",
    "masked",
    "host",
    "_salt",
    "_place",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}at{index}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


# Covers null and duplicate IDs; duplicate rows; null, empty, blank and very long texts; and unusual characters.
EDGE_CASE_DOCUMENTS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n\x0b\x0c"),
    (-4, "Ünïcödé İ ß 漢字 😀\x00\x1f\x85 é ΟΔΟΣ it's <|endoftext|> 12345"),
    (-3, generate_text(-3, 60)),
    (-3, generate_text(-3, 60)),
    (-2, generate_text(1001, 50)),
    (-2, generate_text(1002, 50)),
    (None, generate_text(1003, 50)),
    (None, generate_text(1002, 50)),
    (None, None),
    (2**62, generate_text(1004, 60_000)),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text, lang, source) DataFrame plus ``CONFLICTING_COLUMNS``. Omitted trailing fields are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_input_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
