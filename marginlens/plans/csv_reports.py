"""End-to-end report pipelines from a folder of CSV exports to a warehouse. Each run overwrites the previous output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginlens.operators.concurrency import run_concurrently
from marginlens.plans import datasets
from marginlens.plans.ingest import RAW, REJECTED
from marginlens.sources import csv_lines
from marginlens.sources.warehouse import Warehouse


def discount_report(warehouse: Warehouse, exports: csv_lines.CsvFolder) -> DataFrame:
    """Write raw and clean orders and the report by discount level; log the totals and the formula check."""
    validation_reports = [datasets.OVERALL, "sales_formula_check"]
    _build_reports(warehouse, exports, [*validation_reports, "discount_by_level"])
    datasets.log_validation_reports(warehouse, validation_reports)
    return datasets.read_sorted(warehouse, "discount_by_level")


def segment_report(warehouse: Warehouse, exports: csv_lines.CsvFolder) -> DataFrame:
    """Write raw and clean orders, customer features, segments and the segment summary."""
    _build_reports(warehouse, exports, ["customer_segment_summary"])
    return datasets.read_sorted(warehouse, "customer_segment_summary")


def _build_reports(
    warehouse: Warehouse, exports: csv_lines.CsvFolder, names: Sequence[str]
) -> None:
    parsed_lines = exports.read()
    records = csv_lines.get_valid_records(parsed_lines)
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            [
                lambda: datasets.build(
                    warehouse, warehouse.replace(RAW, records), names
                ),
                lambda: warehouse.replace(
                    REJECTED, csv_lines.get_rejected_lines(parsed_lines)
                ),
            ],
        )
