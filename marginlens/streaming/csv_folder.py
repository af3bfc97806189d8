"""Incremental ingestion of CSV exports from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginlens.plans.ingest import load_lines
from marginlens.sources.csv_lines import CsvFolder
from marginlens.sources.warehouse import Warehouse
from marginlens.streaming.job import StreamJob


def build_csv_load_job(
    warehouse: Warehouse, source: CsvFolder, **options: str | int
) -> StreamJob:
    """Build a job that loads each file in ``source`` exactly once into the raw, quarantine and ledger tables.

    Call ``catch_up()`` on a schedule for a batch load, or ``follow()`` to load continuously; the two can alternate
    on one warehouse. Files must appear atomically, by a move or an upload. ``options`` are passed to the file source.
    """

    def write_batch(batch_df: DataFrame) -> None:
        load_lines(warehouse, source.parse(batch_df))

    return StreamJob("csv-folder", warehouse, source.stream(**options), write_batch)
