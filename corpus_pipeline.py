"""Pipeline that turns raw documents into packed training windows.

Each stage consumes the previous stage's output. Results are written to shared storage as Parquet and read back, so
losing an executor only reruns tasks of the current stage. Every stage except the last preserves its input columns.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.llm import exact_dedup, language_id, near_dedup, packing, secret_scan
from marginlens.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from marginlens.llm.vocabularies import get_tokenizer_path
from marginlens.operators.staging import ScratchSpace, stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents with no recognised language."""
    return language_id.fit(docs).keep_identified(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80 percent of their five-word shingles and keep the smallest id per cluster."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document's text, leaving everything else unchanged."""
    return secret_scan.redact(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into windows that preserve the source mix, returning the chunks with their token ids."""
    return packing.pack(docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (_, final_transform) = STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        for _, transform in cleaning_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))
