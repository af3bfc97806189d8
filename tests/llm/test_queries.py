"""Test corpus queries against their SQL equivalents, and the pipeline end to end."""

import duckdb
import pytest

import corpus_pipeline
from marginlens.llm import queries, sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    replace_random_words,
    generate_text,
    sort_rows,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, sql.EXACT_DUPLICATES),
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
    ],
    ids=["exact", "near"],
)
def test_queries_match_reference_sql(spark, medium_dir, query, statement):
    actual_df = query(spark, medium_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement)
        assert actual_df.columns == expected.columns
        assert sort_rows(actual_df.collect()) == sort_rows(expected.fetchall())


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The password is a dummy test value.
    texts = [
        "12345 !!!",
        *[generate_text(1, 90)] * 2,
        generate_text(2, 300),
        replace_random_words(generate_text(2, 300), 1, 2),
        "a password=madeup123",
    ]
    docs = make_documents(
        spark,
        [
            *[(n, text, "en", "web") for n, text in enumerate(texts)],
            (6, "ça va", "fr"),
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        run_stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = docs.collect()

    def get_doc_ids(stage_name):
        return sorted(
            (row.doc_id for row in stage_outputs[stage_name]),
            key=lambda doc_id: (doc_id is None, doc_id),
        )

    assert get_doc_ids("language_id") == [
        -4,
        -3,
        -3,
        -2,
        -2,
        1,
        2,
        3,
        4,
        5,
        6,
        2**62,
        None,
        None,
    ]
    assert get_doc_ids("exact_dedup") == [-4, -3, -2, -2, 2, 3, 4, 5, 6, 2**62, None]
    assert (
        get_doc_ids("near_dedup")
        == get_doc_ids("secret_scan")
        == [-4, -3, -2, -2, 2, 3, 5, 6, 2**62, None]
    )
    assert [
        row.text
        for row in set(stage_outputs["secret_scan"]) - set(stage_outputs["near_dedup"])
    ] == ["a [REDACTED]"]
    assert set(get_doc_ids("packing")) == set(get_doc_ids("secret_scan"))


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
