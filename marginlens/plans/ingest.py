"""Load CSV lines into the raw table, the quarantine table and a ledger of per-file load statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from marginlens.functions.money import coalesce_zero
from marginlens.operators.concurrency import run_concurrently
from marginlens.orders.cleaning import is_valid
from marginlens.plans.increments import merge_deltas
from marginlens.sources import csv_lines
from marginlens.sources.warehouse import Warehouse

RAW = "raw_orders"
REJECTED = "rejected_lines"
LEDGER = "csv_ledger"


def load_lines(warehouse: Warehouse, parsed_lines: DataFrame) -> None:
    """Load the parsed lines of complete files into all three tables in one commit, creating any missing tables."""
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.append(
                    RAW, csv_lines.get_valid_records(parsed_lines)
                ),
                lambda: warehouse.append(
                    REJECTED, csv_lines.get_rejected_lines(parsed_lines)
                ),
                lambda: merge_deltas(
                    warehouse,
                    LEDGER,
                    ["file_name"],
                    _build_ledger_entries(parsed_lines),
                ),
            ],
        )


def _build_ledger_entries(parsed_lines: DataFrame) -> DataFrame:
    is_loaded = col("reason").isNull()
    is_valid_record = is_loaded & is_valid()
    return parsed_lines.groupBy("file_name").agg(
        count_if(is_loaded).alias("loaded_lines"),
        count_if(~is_loaded).alias("rejected_lines"),
        count_if(is_valid_record).alias("valid_records"),
        coalesce_zero(F.sum(when(is_valid_record, col("sales")))).alias("valid_sales"),
    )
