"""CSV extracts for a dashboard tool, written to round-trip losslessly."""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marginlens.operators.concurrency import run_concurrently
from marginlens.operators.joins import join_bucketed
from marginlens.orders.cleaning import LABEL_COLUMNS
from marginlens.plans import datasets
from marginlens.sources.filesystem import Folder
from marginlens.sources.warehouse import Warehouse

ORDER_EXTRACT = "order_extract"
EXTRACTS = (ORDER_EXTRACT, *datasets.DATASETS)

RFC_4180 = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Nulls are written as empty fields and empty strings as "". Spark reads both as null by default, so the reader's
# nullValue is a sentinel that never occurs in the data. Multiline values make a file unsplittable, so
# maxRecordsPerFile keeps each file small enough for one task.
WRITE_OPTIONS = {
    **RFC_4180,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}
READ_OPTIONS = {
    **RFC_4180,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": uuid.uuid4().hex,
}

# Extracts with more rows than this setting allows are written as .csv.gz, which takes about a quarter of the space.
PLAIN_ROWS_SETTING = "spark.marginlens.plainCsvRows"
DEFAULT_PLAIN_ROWS = 500_000
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def build_order_extract(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Join stored orders to stored segments to add each customer's repeat status and segment."""
    segment_columns = ("repeat_status", "customer_segment")
    return join_bucketed(
        orders, segments.select("customer_key", *segment_columns), "customer_key"
    ).select(
        "order_id",
        "order_date",
        "customer_key",
        "customer_name",
        *LABEL_COLUMNS,
        "quantity",
        "discount_pct",
        "net_sales",
        "profit",
        *segment_columns,
    )


def export_extracts(source: Warehouse, target: str) -> DataFrame:
    """Write each of the :data:`EXTRACTS` as CSV to ``<target>/<name>``, and return the order extract as read back.

    Files are written to a staging directory next to those folders and published only after every table has been read
    back with the expected row count. The previous export is archived under ``<target>/_replaced``.
    Large extracts are compressed; see :data:`PLAIN_ROWS_SETTING`.
    """
    spark, run_id = source.spark, uuid.uuid4().hex
    tables = {name: source.read_bucketed(name) for name in datasets.DATASETS}
    # The extract must have as many rows as there are orders.
    expected_counts = _count_rows({**tables, ORDER_EXTRACT: tables[datasets.ORDERS]})
    tables[ORDER_EXTRACT] = build_order_extract(
        tables[datasets.ORDERS], tables[datasets.SEGMENTS]
    )
    target_dir = Folder(spark, target)
    staging_dir = Folder(spark, f"{target}/_drafts/{run_id}")
    max_uncompressed_rows = int(
        spark.conf.get(PLAIN_ROWS_SETTING, str(DEFAULT_PLAIN_ROWS))
    )

    def write_extract(name: str) -> None:
        compression_options = (
            GZIP_OPTIONS if expected_counts.get(name, 0) > max_uncompressed_rows else {}
        )
        tables[name].write.options(**WRITE_OPTIONS, **compression_options).csv(
            f"{staging_dir}/{name}"
        )

    def read_extract(folder: Folder, name: str) -> DataFrame:
        return (
            spark.read.options(**READ_OPTIONS)
            .schema(tables[name].schema)
            .csv(f"{folder}/{name}")
        )

    try:
        run_concurrently(spark, [partial(write_extract, name) for name in EXTRACTS])
        actual_counts = _count_rows(
            {name: read_extract(staging_dir, name) for name in EXTRACTS}
        )
        if actual_counts != expected_counts:
            raise RuntimeError(
                f"The export was not published: expected the rows {expected_counts}, read back {actual_counts}"
            )
        _publish_extracts(
            staging_dir, target_dir, Folder(spark, f"{target}/_replaced/{run_id}")
        )
    finally:
        staging_dir.remove()
    return read_extract(target_dir, ORDER_EXTRACT)


def _publish_extracts(
    staging_dir: Folder, target_dir: Folder, archive_dir: Folder
) -> None:
    """Archive the current extracts and publish the staged ones. If a move fails, earlier moves are rolled back."""
    with ExitStack() as rollback:
        for name in EXTRACTS:
            for source, destination in (
                (target_dir, archive_dir),
                (staging_dir, target_dir),
            ):
                if source.holds(name):
                    source.move(name, destination)
                    rollback.callback(destination.move, name, source)
        rollback.pop_all()


def _count_rows(tables: dict[str, DataFrame]) -> dict[str, int]:
    tagged = reduce(
        DataFrame.union,
        [df.select(lit(name).alias("table")) for name, df in tables.items()],
    )
    return dict(tagged.groupBy("table").count().collect())
