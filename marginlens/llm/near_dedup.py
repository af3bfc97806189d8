"""Near-duplicate detection using connected components over documents with similar word shingle sets.

Identical sets are deduplicated first, so each copy costs one row and no comparisons. A chosen-path similarity join on
the MinHash signatures of the distinct sets generates candidate pairs, which are then verified against the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
)

from marginlens.llm.arrays import binary_array, split_batches
from marginlens.llm.chosen_path import Forest, find_candidates
from marginlens.llm.confirmation import verify_candidates
from marginlens.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    limit_arrow_batch_size,
    filter_kept_documents,
    raw_text,
)
from marginlens.llm.shingles import (
    NUM_PERMUTATIONS,
    compute_minhash_signatures,
    build_shingle_sets,
)
from marginlens.operators.components import connected_components
from marginlens.operators.joins import look_up
from marginlens.operators.staging import ScratchSpace, stage

SHINGLE_WORDS = 5
DEFAULT_FOREST = Forest(threshold=0.8)


def find_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, forest: Forest = DEFAULT_FOREST
) -> DataFrame:
    """Cluster near-duplicates and return the document key, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle set contains the 64-bit hashes of the distinct
    ``width``-word n-grams; a shorter text forms a single shingle. Two texts match if the Jaccard similarity of their
    sets meets the forest's threshold. There are no false positives, and each match is found with probability at
    least the forest's recall.

    ``component_id`` is the minimum ``doc_id`` in the connected component. Exactly one row with that id is ``kept``,
    even if the row is duplicated. Null ids sort last, and rows that share an id are each evaluated on their own text.
    Texts that are null or contain no words never match. Empty input returns no rows; other columns are ignored.
    """
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.stage(_sketch(limit_arrow_batch_size(docs), width))
        groups = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("row").alias("member"), count("*"))
        )
        duplicates = scratch.stage(
            groups.toDF("digest", "member", "rows").filter("rows > 1").drop("rows")
        )
        members = look_up(sketches, duplicates, ["digest"], "left").withColumn(
            "member", coalesce("member", "row")
        )
        distinct_sets = scratch.stage(
            members.filter("member = row AND n_shingles > 0").drop("digest", "row")
        )

        candidates = find_candidates(distinct_sets, forest, scratch)
        edges = verify_candidates(
            docs,
            distinct_sets,
            candidates,
            width,
            Fraction(forest.threshold).limit_denominator(),
            scratch,
        )
        roots = connected_components(edges.toDF("a", "b")).select(
            col("node").alias("member"), "root"
        )
        with_roots = look_up(members, roots, ["member"], "left").withColumn(
            "root", coalesce("root", "member")
        )
        clustered = stage(with_roots.select(*DOCUMENT_KEY, "n_shingles", "row", "root"))

    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, "row")
    )
    components = clustered.groupBy("root").agg(
        representative.alias("keeper"), count("*").alias("rows")
    )
    return look_up(
        clustered, stage(components.filter("rows > 1").drop("rows")), ["root"], "left"
    ).select(
        *DOCUMENT_KEY,
        "n_shingles",
        coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        (coalesce("keeper.row", "row") == col("row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, forest: Forest = DEFAULT_FOREST
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates` with all columns unchanged. Duplicate rows appear once."""
    return filter_kept_documents(docs, find_near_duplicates(docs, width, forest))


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    """Compute each document's ``row`` id, shingle count, 128-bit set ``digest`` and MinHash signature (``tokens``)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = build_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOCUMENT_KEY},
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "tokens": binary_array(
                        compute_minhash_signatures(sets).ravel(),
                        np.arange(len(sets) + 1) * NUM_PERMUTATIONS,
                    ),
                }
            )

    schema = (
        "doc_id long, text_hash long, n_shingles long, digest binary, tokens binary"
    )
    sketches = docs.select(*document_key(), raw_text().alias("text")).mapInArrow(
        sketch_batches, schema
    )
    return sketches.withColumn("row", monotonically_increasing_id())
