"""Bucketed Parquet datasets, which avoid a shuffle when grouping or joining on the bucket key.

Spark keeps bucketing metadata only in its catalog, so the directory is registered as a uniquely named external table
just long enough to write or open it. Dropping that table does not delete the data files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, path: str, key: str, num_buckets: int
) -> None:
    """Write a new Parquet dataset, bucketed and sorted by ``key``, to the fully qualified ``path``."""
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, format="parquet", path=path
        )


def read_buckets(
    spark: SparkSession, schema: StructType, path: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a dataset written by :func:`write_bucketed`."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY (`{key}`) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name).select(*schema.names)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"marginlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
