"""Tests for CSV ingestion from files on disk. The data is synthetic and includes intentionally malformed lines."""

import gzip
import logging
from decimal import Decimal

import pytest

from marginlens.plans import csv_reports, ingest
from marginlens.sources import csv_lines
from marginlens.sources.schemas import CSV_HEADER, CSV_LINE_SCHEMA
from marginlens.streaming.csv_folder import build_csv_load_job
from tests.awkward_rows import EDGE_CASE_ROWS, CSV_LINE_CASES
from tests.builders import make_csv_line, make_dataframe
from tests.comparison import assert_same_rows


def make_csv_export(*lines: str, line_end: str = "\n") -> bytes:
    return line_end.join([CSV_HEADER, *lines, ""]).encode()


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def exports(spark, inbox):
    return csv_lines.CsvFolder(spark, str(inbox))


def test_each_line_parses_or_reports_its_first_error(spark):
    parsed = csv_lines.parse_csv_lines(
        make_dataframe(spark, EDGE_CASE_ROWS["order_csv_lines"], CSV_LINE_SCHEMA)
    ).collect()
    assert {row.line: row.reason for row in parsed} == CSV_LINE_CASES
    valid_rows = {row.order_id: row for row in parsed if row.reason is None}
    assert (
        valid_rows[-2].product_name,
        valid_rows[-2].city,
        valid_rows[-2].region,
    ) == ('a "b", c', None, " x ")
    assert (valid_rows[-2].discount, valid_rows[-3].profit) == (
        Decimal("5.01"),
        Decimal("-0.01"),
    )
    assert (valid_rows[-3].quantity, valid_rows[-3].sales) == (-7, None)
    assert valid_rows[-4].product_name == 'long "text", ' * 2_000


@pytest.mark.parametrize("large", [False, True])
def test_line_numbers_are_preserved_across_file_splits(
    inbox, exports, configure, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        make_csv_line(line_no) if line_no % 50 else "" for line_no in range(2, 400)
    ]
    (inbox / "shop+1").mkdir()
    (inbox / "shop+1" / "long 100%.csv").write_bytes(
        make_csv_export(*lines, line_end="\r\n")
    )
    (inbox / "short.csv.gz").write_bytes(gzip.compress(make_csv_export(*lines[:3])))
    parsed = exports.read()
    # Simulate split boundaries changing when the cluster gains or loses executors.
    configure({"spark.sql.files.maxPartitionBytes": "3k"})
    expected = [
        (file_name, line_no, line_no, "Card")
        for file_name, end in (("shop+1/long 100%.csv", 400), ("short.csv.gz", 5))
        for line_no in range(2, end)
        if line_no % 50
    ]
    assert (
        sorted(
            parsed.select("file_name", "line_no", "order_id", "payment_mode").collect()
        )
        == expected
    )


def test_each_file_is_loaded_once_across_runs(warehouse, inbox, exports):
    assert build_csv_load_job(warehouse, exports).catch_up().read(ingest.RAW).isEmpty()
    (inbox / "a.csv").write_bytes(
        make_csv_export(
            make_csv_line(1), make_csv_line(1), "cut,off", make_csv_line(2, quantity=0)
        )
    )
    build_csv_load_job(warehouse, exports).catch_up()
    (inbox / "b.csv").write_bytes(make_csv_export(make_csv_line(1, sales="7.50")))
    (inbox / "only-header.csv").write_bytes(make_csv_export())
    for _ in range(2):
        build_csv_load_job(warehouse, exports).catch_up()

    assert sorted(row.order_id for row in warehouse.read(ingest.RAW).collect()) == [
        1,
        1,
        1,
        2,
    ]
    assert warehouse.read(ingest.REJECTED).collect() == [
        ("a.csv", 4, "cut,off", "shape")
    ]
    ledger = sorted(warehouse.read(ingest.LEDGER).collect())
    assert ledger == [("a.csv", 3, 1, 2, 200), ("b.csv", 1, 0, 1, Decimal("7.50"))]


def test_discount_report_ignores_duplicate_file(warehouse, inbox, exports, caplog):
    csv_bytes = make_csv_export(
        make_csv_line(1, discount="5"),
        make_csv_line(2, discount='"5.00"'),
        make_csv_line(3),
        "broken",
    )
    (inbox / "a.csv").write_bytes(csv_bytes)
    with caplog.at_level(logging.INFO, "marginlens"):
        initial_report = csv_reports.discount_report(warehouse, exports)
    assert [
        (row.discount_pct, row.total_orders) for row in initial_report.collect()
    ] == [(0, 1), (5, 2)]
    assert "cleaned_orders" in caplog.text and "mismatch_rows" in caplog.text

    (inbox / "again.csv").write_bytes(csv_bytes)
    assert_same_rows(csv_reports.discount_report(warehouse, exports), initial_report)
    assert [
        warehouse.read(name).count()
        for name in (ingest.RAW, ingest.REJECTED, "clean_orders")
    ] == [6, 2, 3]


def test_segment_report_stores_every_customer(warehouse, inbox, exports):
    lines = [
        make_csv_line(order_id, customer_name=f"c{order_id % 7}", sales=order_id)
        for order_id in range(10)
    ]
    (inbox / "a.csv").write_bytes(make_csv_export(*lines))
    summary = csv_reports.segment_report(warehouse, exports).collect()
    assert (
        sum(row.total_customers for row in summary)
        == warehouse.read("customer_segments").count()
        == 7
    )
    assert sum(row.total_spending for row in summary) == 45
    assert summary == sorted(summary, key=lambda row: -row.total_spending)
