"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams of the full text.
A classifier trained on just two similar languages can focus on the features that distinguish them, and the second stage
evaluates only the predicted family's classifiers. Each classifier is fitted in its own task on a bounded sample;
prediction needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    xxhash64,
)

from marginlens.llm.documents import doc_id, limit_arrow_batch_size, valid_text

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Unlisted labels are grouped into one additional family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

EXAMPLES_PER_CLASS = 1_000
FEATURE_BITS = 14
# Limits the size of the broadcast model to 128 MB.
MAX_CLASSIFIERS = 2_048
HINGE_COST = 1.0
EPOCHS = 20
# A text exactly on the SVM margin gets a confidence of 0.98.
CONFIDENCE_SLOPE = 4.0
# A text unlike any training language scores about 0.25, and a mix of two training languages about 0.5.
MIN_SCORE = 0.35
CHUNK_BYTES = 2**18

# Translation table that maps non-letter ASCII bytes to spaces.
LETTER_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(0x100)
)
FAMILY_MODEL_KEY = ""


class LanguageModel:
    """Fitted one-vs-one models. Each entry in ``contests`` holds class labels and one weight row per class pair."""

    def __init__(self, models: dict[str, tuple[list[str], np.ndarray]]) -> None:
        self.contests = models

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for every row, based only on its full text.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
        Ties resolve to the first label. Null and duplicate ids pass through, empty input returns no rows, and extra
        columns are ignored.
        """
        predictions = limit_arrow_batch_size(docs).select(
            doc_id(), self._prediction(docs).alias("found")
        )
        return predictions.select("doc_id", "found.*")

    def keep_identified(
        self, docs: DataFrame, least_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the rows whose language score exceeds ``least_score``, preserving all columns.

        An empty model cannot identify languages, so it only filters out texts without letters.
        """
        if not self.contests:
            return docs.filter(valid_text().rlike(r"\p{L}"))
        return limit_arrow_batch_size(docs).filter(
            self._prediction(docs)["score"] > least_score
        )

    def _prediction(self, docs: DataFrame) -> Column:
        models_bc = docs.sparkSession.sparkContext.broadcast(self.contests)

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict(texts: pa.Array) -> pa.Array:
            predictions = [_predict(text.as_py(), models_bc.value) for text in texts]
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        return predict(valid_text())


def fit(
    labelled_docs: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Each classifier uses at most ``examples_per_class`` distinct full texts per class, sampled by smallest hash, so
    duplicates count once and the model does not depend on row order or partitioning.
    """
    spark = labelled_docs.sparkSession
    train_df = labelled_docs.select(
        col("lang").cast("string").alias("lang"), valid_text().alias("text")
    )
    train_df = train_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    train_df = train_df.withColumn("draw", xxhash64("text"))
    # Hashes are uniformly distributed, so a language's distinct count gives a threshold that selects more than enough texts.
    sample_fraction = (1.5 * examples_per_class + 50) / approx_count_distinct("draw")
    thresholds = (
        train_df.groupBy("lang")
        .agg(((sample_fraction - 0.5) * 2.0**64).alias("last_draw"))
        .limit(MAX_CLASSIFIERS + 2)
        .toArrow()
    )

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family = defaultdict(list)
    for language in sorted(thresholds["lang"].to_pylist()):
        languages_by_family[family_by_language.get(language, "other")].append(language)
    classes = (
        {FAMILY_MODEL_KEY: sorted(languages_by_family), **languages_by_family}
        if languages_by_family
        else {}
    )
    class_pairs = [
        (model_key, pair)
        for model_key, labels in classes.items()
        for pair in combinations(labels, 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"The labels need more than {MAX_CLASSIFIERS} machines; divide them into smaller families"
        )

    weights = np.zeros((len(class_pairs), 2**FEATURE_BITS), np.float32)
    if class_pairs:
        label_assignments = [
            {"machine": classifier_id, "lang": language, "sign": sign}
            for classifier_id, (model_key, pair) in enumerate(class_pairs)
            for label, sign in zip(pair, (1, -1))
            for language in (
                languages_by_family[label] if model_key == FAMILY_MODEL_KEY else [label]
            )
        ]
        thresholds_df = broadcast(spark.createDataFrame(thresholds))
        sample_df = (
            train_df.join(thresholds_df, "lang")
            .filter("draw <= last_draw")
            .dropDuplicates(["lang", "draw"])
        )
        examples = sample_df.join(
            broadcast(spark.createDataFrame(pa.Table.from_pylist(label_assignments))),
            "lang",
        )
        examples = _sample_per_group(examples, ["machine", "sign"], examples_per_class)
        weights_df = examples.groupBy("machine").applyInArrow(
            _fit_svm, "machine long, weights binary"
        )
        for classifier_id, weight_bytes in weights_df.collect():
            weights[classifier_id] = np.frombuffer(weight_bytes, np.float32)
    model_keys = np.array([model_key for model_key, _ in class_pairs], str)
    return LanguageModel(
        {
            model_key: (labels, weights[model_keys == model_key])
            for model_key, labels in classes.items()
        }
    )


def _sample_per_group(
    df: DataFrame, group_cols: list[str], sample_size: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy("draw"))
    return (
        df.withColumn("place", row_number)
        .filter(col("place") <= sample_size)
        .drop("place")
    )


def _extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash 1- to 4-byte n-grams of the lower-cased words into a sparse unit vector of square-root relative frequencies."""
    data = b"   " + text.lower().encode().translate(LETTER_BYTES) + b" "
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    counts = np.zeros(2**FEATURE_BITS, np.int64)
    for start in range(0, len(windows), CHUNK_BYTES):
        chunk = windows[start : start + CHUNK_BYTES]
        grams = chunk[chunk >> 16 != 0x2020] >> np.array(
            [[0], [8], [16], [24]], np.uint32
        )
        counts += np.bincount(
            (grams * 0x9E3779B1 >> 32 - FEATURE_BITS).ravel(), minlength=len(counts)
        )
    indices = np.flatnonzero(counts > 0)
    frequencies = counts[indices].astype(np.float32)
    return indices, np.sqrt(frequencies / frequencies.sum())


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008), with balanced class weights."""
    examples = examples.sort_by([("draw", "ascending"), ("sign", "ascending")])
    feature_vectors = [
        _extract_ngram_features(text.as_py()) for text in examples["text"]
    ]
    signs = examples["sign"].to_pylist()
    costs = {
        sign: HINGE_COST * max(len(signs), EXAMPLES_PER_CLASS) / (2 * signs.count(sign))
        for sign in set(signs)
    }
    weights = np.zeros(2**FEATURE_BITS)
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(signs)):
            (indices, values), sign = feature_vectors[i], signs[i]
            dual = min(
                max(duals[i] + 1 - sign * (weights[indices] @ values), 0), costs[sign]
            )
            if dual != duals[i]:
                weights[indices] += (dual - duals[i]) * sign * values
                duals[i] = dual
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )


def _predict(
    text: str, models: dict[str, tuple[list[str], np.ndarray]]
) -> tuple[str, float]:
    if not models or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    feature_vector = _extract_ngram_features(text)
    family, family_confidence = _predict_one_vs_one(
        *models[FAMILY_MODEL_KEY], *feature_vector
    )
    language, confidence = _predict_one_vs_one(*models[family], *feature_vector)
    return language, family_confidence * confidence


def _predict_one_vs_one(
    labels: list[str], weights: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> tuple[str, float]:
    """Return the class with the most votes (ties broken by total margin) and a confidence from its minimum margin."""
    if len(labels) == 1:
        return labels[0], 1.0
    margins = {label: [] for label in labels}
    for (pos_label, neg_label), margin in zip(
        combinations(labels, 2), (weights[:, indices] @ values).tolist()
    ):
        margins[pos_label].append(margin)
        margins[neg_label].append(-margin)
    best_label = max(
        labels,
        key=lambda label: (
            sum(margin > 0 for margin in margins[label]),
            sum(margins[label]),
        ),
    )
    return (
        best_label,
        (1 + float(np.tanh(CONFIDENCE_SLOPE * min(margins[best_label]) / 2))) / 2,
    )
