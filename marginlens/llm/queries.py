"""Queries that run each corpus operator with its production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Large outputs, such as token ids and cleaned text, are reported as digests; the underlying operators return
the full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from marginlens.llm import (
    bpe,
    exact_dedup,
    language_id,
    lm_scoring,
    near_dedup,
    neighbours,
    packing,
    passage_dedup,
    secret_scan,
    url_filter,
)
from marginlens.llm.chosen_path import Forest
from marginlens.llm.documents import in_fold
from marginlens.llm.vocabularies import get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by word-trigram Jaccard similarity of at least 0.85, labelling clusters by their minimum id."""
    clusters = near_dedup.find_near_duplicates(
        _read_table(spark, data_dir, "documents"),
        width=3,
        forest=Forest(threshold=0.85),
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(
        _read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_TOKENIZER),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with 25% of the documents held out."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions = language_id.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under context-mixing and word-count models, trained with 10% held out."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 10)
    scored = lm_scoring.score(docs, docs.filter(~is_held_out))
    return scored.select("doc_id", is_held_out.alias("held_out"), *scored.columns[1:])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the longest matching rule, falling back to its aliases."""
    return url_filter.apply_url_rules(
        _read_table(spark, data_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    groups = exact_dedup.find_exact_duplicates(
        _read_table(spark, data_dir, "documents")
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token windows that match the source mixture, and return each piece's position."""
    pieces = packing.pack(
        _read_table(spark, data_dir, "documents"),
        get_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicated 200-byte substrings, with a digest of the remaining text."""
    return passage_dedup.remove_duplicate_passages(
        _read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of pattern matches, and spans for all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return secret_scan.scan_secrets(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by Euclidean distance for each embedding whose id is a multiple of 100."""
    matches = neighbours.nearest_neighbours(
        _read_table(spark, data_dir, "embeddings"), col("vec_id") % 100 == 0
    )
    return matches.orderBy("query_id", "rank")


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
