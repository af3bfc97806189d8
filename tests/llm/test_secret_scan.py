"""Test secret scanning and redaction. All credentials in this file are dummy test values."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginlens.llm import queries, secret_scan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    read_input_rows,
    sort_rows,
)

HEX = "0123456789abcdef" * 2


def find_reference_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(findings, key=lambda finding: finding[1])


FRAGMENTS = ["Token", "api_key", "ſecret", "pwd", "AKIA", "ABCD1234", HEX[:16]]
FRAGMENTS += ["😀", "${a}", "<a>", "</a>", *"a=:+ \"'\\\n"]


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_findings_match_reference_and_prefilter_has_no_false_negatives(text):
    findings = secret_scan.find_secrets(text)
    assert [
        finding[:3] for finding in findings if finding.kind in secret_scan.PATTERNS
    ] == find_reference_matches(text)
    assert not findings or list(secret_scan._prefilter_texts(pa.array([text]))) == [
        text
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('db_password = "n0t!a#real$one"', [("literal", "n0t!a#real$one")]),
        ('{"clientSecret":\t"k9!fake_Value"}', [("literal", "k9!fake_Value")]),
        ("export SIGNING_KEY=Zm9v!YmFy9\n", [("literal", "Zm9v!YmFy9")]),
        ("'passphrase' => 'made up 4 tests'", [("literal", "made up 4 tests")]),
        ("<db><Password>Fak3!value</Password></db>", [("literal", "Fak3!value")]),
        ('private_key: str = r"Fak3!value"', [("literal", "Fak3!value")]),
        ('dsn = "Server=db;Pwd=Fak3!value;"', [("literal", "Fak3!value")]),
        (
            'a = "Fak3!value"\nb = a\nconfig["api_key"] = b',
            [("propagated", "Fak3!value")],
        ),
        (
            'head := "Fak3"\nsecret := head + "!value"',
            [("propagated", "Fak3"), ("literal", "!value")],
        ),
        ("BASE=Fak3!value\nDB_PASSWORD=${BASE}", [("propagated", "Fak3!value")]),
        ('a = "Fak3!value"\na = load()\npassword = a', []),
        ('greeting = "Fak3!value"\npassword = ""', []),
        ('pwd = getenv("SOME_NAME_1")\npwd = "<your password 1>"', []),
        ('if pwd == "Fak3!value": pass', []),
        ("The secret: nobody knows it. Her credentials: impeccable.", []),
    ],
)
def test_flags_literals_assigned_or_propagated_to_credential_names(text, expected):
    findings = [
        finding
        for finding in secret_scan.find_secrets(text)
        if finding.kind not in secret_scan.PATTERNS
    ]
    assert [
        (finding.kind, text[finding.start : finding.end]) for finding in findings
    ] == expected


def test_constant_propagation_avoids_exponential_expansion():
    text = (
        'v0 = "Fak3!value"\n'
        + "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(5_000))
        + "pwd = v5000"
    )
    assert [
        (finding.kind, finding.start, finding.end)
        for finding in secret_scan.find_secrets(text)
    ] == [("propagated", 6, 16)]


def test_scans_and_redacts_edge_case_rows(spark):
    text_with_secrets = f'😀 token = "{HEX}" and AKIA0000MADEUP0000.'
    docs = make_documents(
        spark, [*EDGE_CASE_DOCUMENTS, (1, text_with_secrets)]
    ).selectExpr("*", "CAST(-1 AS long) AS n_chars")
    scanned = secret_scan.scan_secrets(docs).collect()
    assert len(scanned) == len(EDGE_CASE_DOCUMENTS) + 1
    assert [
        (row.doc_id, *finding[:3]) for row in scanned for finding in row.findings
    ] == [
        (1, "assign", 2, 43),
        (1, "hex", 11, 43),
        (1, "access", 49, 67),
    ]
    redacted_df = secret_scan.redact(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        *[(*row, -1) for row in EDGE_CASE_DOCUMENTS],
        (1, '😀 [REDACTED]" and [REDACTED].', 29),
    ]
    assert sort_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect()
    ) == sort_rows(expected)


def test_empty_input(spark):
    assert secret_scan.scan_secrets(make_documents(spark, [])).count() == 0


def test_query_matches_reference_on_input_documents(spark, large_dir):
    def summarize_findings(row):
        findings = find_reference_matches(row["text"])
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind in ("assign", "access", "hex")
        ]
        return row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    actual = queries.secret_findings(spark, large_dir).collect()
    assert sort_rows(actual) == sort_rows(
        map(summarize_findings, read_input_rows(large_dir))
    )
