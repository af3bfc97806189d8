"""Order feed monitoring: hourly data quality, and orders that the back office corrects shortly after receipt.

Redeliveries are deduplicated map-side before any shuffle, so duplicates of a hot message do not skew one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    unix_micros,
    when,
)

from marginlens.functions.calendar import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    utc_hour,
)
from marginlens.functions.money import PERCENT, money, percent
from marginlens.orders.cleaning import (
    SALES_TOLERANCE,
    expected_sales,
    is_valid,
    filter_valid_records,
)
from marginlens.plans.increments import merge_deltas
from marginlens.sources.warehouse import Warehouse
from marginlens.streaming.job import StreamJob

HOURLY_QUALITY_TABLE = "hourly_quality"
CORRECTED_ORDERS_TABLE = "corrected_orders"
# Messages for the same order and time bucket are salted across this many join keys.
MESSAGE_SALT_BUCKETS = 8


def build_quality_monitor_job(warehouse: Warehouse, feed_df: DataFrame) -> StreamJob:
    """Build a job that counts deliveries, distinct messages, invalid ones and sales mismatches by UTC hour of receipt.

    Previously seen message IDs are kept in the state store, so a redelivery costs one lookup however late it arrives.
    """
    sales_diff = F.abs(
        col("sales") - expected_sales(col("quantity") * col("unit_price"), "discount")
    )
    flagged_df = feed_df.select(
        "message_id",
        utc_hour("received_at").alias("hour_start"),
        (~is_valid()).alias("invalid"),
        (is_valid() & (sales_diff > SALES_TOLERANCE)).alias("mismatch"),
    )
    # Rows with a null message ID count deliveries; the others count distinct messages.
    events_df = flagged_df.select("hour_start").unionByName(
        _deduplicate_stream(flagged_df, "message_id"), allowMissingColumns=True
    )

    def write_batch(batch_df: DataFrame) -> None:
        counts_df = batch_df.groupBy("hour_start").agg(
            count_if(isnull("message_id")).alias("deliveries"),
            count("message_id").alias("messages"),
            count_if("invalid").alias("invalid_messages"),
            count_if("mismatch").alias("mismatch_messages"),
        )
        merge_deltas(warehouse, HOURLY_QUALITY_TABLE, ["hour_start"], counts_df)

    return StreamJob("quality-monitor", warehouse, events_df, write_batch)


def read_hourly_quality(warehouse: Warehouse) -> DataFrame:
    """Read the counts stored by :func:`build_quality_monitor_job` and add the percentage of invalid messages."""
    return warehouse.read(HOURLY_QUALITY_TABLE).withColumn(
        "invalid_pct", percent("invalid_messages", "messages", PERCENT)
    )


def build_corrected_orders_job(
    warehouse: Warehouse,
    feed_df: DataFrame,
    corrections_df: DataFrame,
    hours: int = 168,
) -> StreamJob:
    """Build a job that joins each valid message to every replacement or cancellation of its order in the next ``hours``.

    Each matched pair is appended once. The stream-stream join buffers both sides in state, so either may arrive
    first, with any delay, and a batch looks up only its own keys. The join key includes the order and a time bucket,
    so a hot order's messages are compared only with changes that are close in time.
    """
    window_micros = hours * MICROS_PER_HOUR

    def time_bucket(timestamp_col: str) -> Column:
        return floor_div(unix_micros(timestamp_col), window_micros)

    messages_df = _deduplicate_stream(
        filter_valid_records(feed_df).select(
            "message_id", "order_id", "received_at", "sales"
        ),
        "message_id",
    )
    messages_df = messages_df.withColumns(
        {
            "period": time_bucket("received_at"),
            "salt": pmod("message_id", MESSAGE_SALT_BUCKETS),
        }
    )
    changes_df = corrections_df.filter(
        col("change_type").isin("replace", "cancel") & col("order_id").isNotNull()
    ).select(
        "change_id",
        "order_id",
        "changed_at",
        "change_type",
        col("sales").alias("new_sales"),
    )
    changes_df = (
        _deduplicate_stream(changes_df, "change_id")
        .withColumn(
            "period",
            explode(array(time_bucket("changed_at"), time_bucket("changed_at") - 1)),
        )
        .withColumn(
            "salt", explode(lit(list(range(MESSAGE_SALT_BUCKETS))).cast("array<long>"))
        )
    )

    delay_micros = unix_micros("changed_at") - unix_micros("received_at")
    corrected_sales = when(col("change_type") == "cancel", lit(0)).otherwise(
        col("new_sales")
    )
    matched_df = (
        messages_df.join(changes_df, ["order_id", "period", "salt"])
        .filter(delay_micros.between(0, window_micros))
        .select(
            "message_id",
            "change_id",
            "order_id",
            "change_type",
            floor_div(delay_micros, MICROS_PER_SECOND).alias("delay_seconds"),
            money(corrected_sales - col("sales")).alias("sales_change"),
        )
    )
    return StreamJob(
        "corrected-orders",
        warehouse,
        matched_df,
        partial(warehouse.append, CORRECTED_ORDERS_TABLE),
    )


def _deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, keeping the first delivery."""

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates([key])
