"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.sources import schemas

INPUT_SCHEMAS = {
    "order_records": schemas.ORDER_RECORD_SCHEMA,
    "order_csv_lines": schemas.CSV_LINE_SCHEMA,
    "order_feed": schemas.FEED_MESSAGE_SCHEMA,
    "order_corrections": schemas.CORRECTION_SCHEMA,
    "saved_filters": schemas.SAVED_FILTER_SCHEMA,
    "discount_offers": schemas.DISCOUNT_OFFER_SCHEMA,
}

# By default the file source ignores files modified more than a week before the newest one.
READ_ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, **options: str | int
) -> DataFrame:
    """Stream an input table as files are added to it. ``options`` are passed to the file source.

    The path is written as a glob pattern because the file source accepts a single file only in that form.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).options(
        **READ_ALL_FILES_OPTIONS, **options
    )
    return reader.parquet(f"{data_dir}/{table}.{{parquet}}")
