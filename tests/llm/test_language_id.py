"""Tests for language identification on held-out texts."""

import random
import zlib

from marginlens.llm import language_id, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    read_input_rows,
    sort_rows,
)

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "sk en der og hv et af ej øb",
    "no": "sk en der og hv et av ei øp",
    "es": "la de que os ra to ción ue ll",
    "pt": "la de que os ra to ção ão lh",
    "it": "la de que os ra to zio gli tt",
    "xx": "ка ро ми ту",
}


def generate_sentence(language, seed, num_words=40):
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


TRAINING_ROWS = [
    (seed, generate_sentence(language, seed), language)
    for language in SYLLABLES
    for seed in range(25)
]


def test_distinguishes_similar_languages_within_family(spark):
    model = language_id.fit(
        make_documents(
            spark,
            [
                *TRAINING_ROWS,
                *[TRAINING_ROWS[0]] * 100,
                *EDGE_CASE_DOCUMENTS,
                (0, "1234", "zz"),
            ],
        ),
        20,
    )
    classifier_counts = {
        model_key: len(weights) for model_key, (_, weights) in model.contests.items()
    }
    assert classifier_counts == {
        language_id.FAMILY_MODEL_KEY: 3,
        "germanic": 1,
        "romance": 3,
        "other": 0,
    }
    labels = [language for language in SYLLABLES for _ in range(20)]
    test_docs = make_documents(
        spark,
        [
            (i, generate_sentence(language, 100 + i).upper(), "xx")
            for i, language in enumerate(labels)
        ],
    )
    assert [
        row.lang_pred for row in model.identify(test_docs).orderBy("doc_id").collect()
    ] == labels


def test_edge_case_predictions_are_independent_of_partitioning(spark):
    docs = make_documents(spark, [*EDGE_CASE_DOCUMENTS, (1, "12 + 34 = 46 😀")])
    models = [
        language_id.fit(make_documents(spark, TRAINING_ROWS, num_partitions), 10)
        for num_partitions in (1, 5)
    ]
    predictions, repartitioned_predictions = (
        model.identify(docs).collect() for model in models
    )
    assert sort_rows(predictions) == sort_rows(repartitioned_predictions)
    assert sort_rows(row for row in predictions if row.lang_pred == "und") == sort_rows(
        (doc_id, "und", 0.0) for doc_id in (-7, -6, -5, None, 1)
    )
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1
        for row in predictions
        if row.lang_pred != "und"
    )
    identified_docs = models[0].keep_identified(docs, least_score=0)
    assert (identified_docs.dtypes, identified_docs.count()) == (
        docs.dtypes,
        len(predictions) - 5,
    )


def test_filters_out_languages_not_seen_in_training(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    unknown_language_docs = make_documents(
        spark, [(-1, "这是一段没有学过的文字"), (-2, "Αυτή η γλώσσα δεν διδάχθηκε")]
    )
    identified_docs = language_id.fit(docs).keep_identified(
        docs.unionByName(unknown_language_docs.select(*docs.columns))
    )
    assert sorted(row.doc_id for row in identified_docs.collect()) == sorted(
        row.doc_id for row in docs.collect()
    )


def test_handles_single_label_and_empty_training_sets(spark):
    docs = make_documents(spark, [(1, "words", "en"), (2, "...", "en")])
    assert sort_rows(language_id.fit(docs).identify(docs).collect()) == [
        (1, "en", 1.0),
        (2, "und", 0.0),
    ]
    empty_model = language_id.fit(make_documents(spark, []))
    assert sort_rows(empty_model.identify(docs).collect()) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert [row.doc_id for row in empty_model.keep_identified(docs).collect()] == [1]
    assert empty_model.identify(make_documents(spark, [])).count() == 0


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_input_rows(medium_dir)}
    held_out = [
        row
        for row in queries.document_languages(spark, medium_dir).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
