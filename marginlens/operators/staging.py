"""Staging of intermediate results on shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from marginlens.sources.filesystem import Folder

SHARED_DIR_SETTING = "spark.checkpoint.dir"

BLOB_METADATA_KEY = "marginlens.packed"
BLOB_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="marginlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path on shared storage."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and truncate the lineage. All columns are written, so select the required ones first."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, which unlike :func:`materialize` allows column pruning.

    Use this for iterative self-joins. A checkpoint inherits Spark's size estimate and each self-join squares it,
    so after about twenty iterations query planning stalls on computing the estimate.

    The table is written to a new directory, which is deleted when the application exits.
    """
    folder = Folder(rows.sparkSession, new_run_dir(rows.sparkSession, "staged"))
    staged_df = _through_table(rows, str(folder))
    folder.remove_at_exit()
    return staged_df


def mark_blob_column(rows: DataFrame, column: str) -> DataFrame:
    """Mark ``column`` as holding large, compressed blobs, so :func:`stage` uses small pages and skips compression.

    Otherwise Parquet buffers 100 rows per page regardless of their size. Its codecs then allocate off-heap buffers of
    that size and retain them for the lifetime of the executor.
    """
    return rows.withMetadata(column, {BLOB_METADATA_KEY: True})


class ScratchSpace:
    """Context manager that stages tables in a temporary directory and deletes it on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = Folder(spark, new_run_dir(spark, purpose))

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def stage(self, rows: DataFrame) -> DataFrame:
        return _through_table(rows, f"{self._folder}/{uuid.uuid4().hex}")


def _through_table(rows: DataFrame, folder: str) -> DataFrame:
    options = (
        BLOB_WRITE_OPTIONS
        if any(BLOB_METADATA_KEY in field.metadata for field in rows.schema)
        else {}
    )
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
