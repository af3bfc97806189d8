"""Clean orders and their reports, maintained incrementally from the order feed.

The cost of a micro-batch is proportional to its size. All state is kept in Spark's state store, and the output tables
only receive keyed writes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    expr,
    isnull,
    lit,
    unix_date,
    when,
)

from marginlens.customers import features
from marginlens.customers.segments import BEHAVIOR_LABELS, with_behavior_labels
from marginlens.functions.calendar import utc_date
from marginlens.functions.money import PERCENT
from marginlens.orders.cleaning import (
    derive_orders,
    dedup_sort_key,
    filter_valid_records,
)
from marginlens.plans.increments import merge_deltas
from marginlens.sales import metrics
from marginlens.sales.reports import level_report
from marginlens.sources.tables import READ_ALL_FILES_OPTIONS
from marginlens.sources.warehouse import Warehouse
from marginlens.streaming.job import JobChain, StreamJob, StreamLog
from marginlens.streaming.state import track_customer_sums, order_changes

LIVE_ORDERS_TABLE = "clean_orders"
LATE_MESSAGES_TABLE = "late_messages"
FIXED_SEGMENTS_TABLE = "fixed_segments"

# A factory for the job that maintains one report from the stream of signed order changes.
LiveReport = Callable[[Warehouse, DataFrame], StreamJob]


def clean_orders(warehouse: Warehouse, feed_df: DataFrame) -> StreamJob:
    """Build a job that upserts the feed's valid, deduplicated orders into :data:`LIVE_ORDERS_TABLE`."""
    deduplicated_df = (
        filter_valid_records(feed_df)
        .groupBy("order_id")
        .agg(
            F.min(dedup_sort_key()).alias("record"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    orders_df = derive_orders(
        deduplicated_df.select("order_id", "record.*", "first_received_at"),
        "first_received_at",
    )
    return StreamJob(
        "clean-orders",
        warehouse,
        orders_df,
        partial(warehouse.merge, LIVE_ORDERS_TABLE, ["order_id"]),
        "update",
    )


def build_live_reports_chain(
    warehouse: Warehouse, feed_df: DataFrame, report_builders: Sequence[LiveReport]
) -> JobChain:
    """Build a job chain that maintains the given reports from one shared changelog of order inserts and retractions."""
    changelog = StreamLog("order-changes", warehouse, order_changes(feed_df))
    return JobChain(
        [
            changelog,
            *(build_job(warehouse, changelog.read()) for build_job in report_builders),
        ]
    )


def discount_levels(warehouse: Warehouse, changes: DataFrame) -> StreamJob:
    """Build the discount level report job. Every order changes the shares, so each batch overwrites the small report."""

    def write_batch(batch_df: DataFrame) -> None:
        merge_deltas(
            warehouse,
            "discount_level_totals",
            ["discount_pct"],
            _compute_level_deltas(batch_df),
            "total_orders",
        )
        warehouse.replace(
            "discount_levels", level_report(warehouse.read("discount_level_totals"))
        )

    return StreamJob(
        "discount-levels", warehouse, _aggregate_customer_levels(changes), write_batch
    )


def customer_labels(warehouse: Warehouse, changes: DataFrame) -> StreamJob:
    """Build a job that maintains each customer's running totals and the labels that do not depend on other customers.

    Totals are tracked per day so that the last order date can revert when an order is retracted.
    """
    sum_columns = [
        name for name in features.SCORING_TOTALS if name != "last_order_date"
    ]
    output_columns = (
        "total_spending",
        "total_profit",
        "avg_discount_pct",
        "last_order_date",
        "repeat_status",
        *BEHAVIOR_LABELS,
    )

    def write_batch(batch_df: DataFrame) -> None:
        daily_df = batch_df.withColumn("last_order_date", date_from_unix_date("cell"))
        current_df = daily_df.withColumns(
            {name: when(col("sign") > 0, col(name)) for name in features.SCORING_TOTALS}
        )
        totals_df = current_df.groupBy("customer_key").agg(
            *features.combined_total_aggs()
        )
        labeled_df = with_behavior_labels(features.with_ratios(totals_df)).select(
            "customer_key", "total_orders", *output_columns
        )
        warehouse.merge(
            "customer_labels",
            ["customer_key"],
            labeled_df,
            deleted=isnull("total_orders"),
        )

    measures = {name: expr(features.TOTAL_AGGREGATES[name][1]) for name in sum_columns}
    return StreamJob(
        "customer-labels",
        warehouse,
        track_customer_sums(changes, unix_date("order_date"), measures),
        write_batch,
    )


def segment_sales(
    warehouse: Warehouse, feed_df: DataFrame, load_segments: Callable[[], DataFrame]
) -> JobChain:
    """Keep sales by segment and discount level live; unknown customers have a null segment.

    The first run stores the ``segments``, which then stay fixed, and reads them once into the customers' state.
    """
    if FIXED_SEGMENTS_TABLE not in warehouse:
        with warehouse.transaction():
            warehouse.replace(
                FIXED_SEGMENTS_TABLE,
                load_segments().select("customer_key", "customer_segment"),
            )
    reader = warehouse.spark.readStream.schema(
        warehouse.read(FIXED_SEGMENTS_TABLE).schema
    ).options(**READ_ALL_FILES_OPTIONS)
    segments_df = reader.parquet(*warehouse.folders(FIXED_SEGMENTS_TABLE))
    merge_keys = ["customer_segment", "discount_pct"]
    output_columns = (
        *merge_keys,
        "total_orders",
        "total_customers",
        "net_revenue_after_discount",
        "total_profit",
    )

    def write_batch(batch_df: DataFrame) -> None:
        deltas_df = _compute_level_deltas(batch_df, "customer_segment").select(
            *output_columns
        )
        merge_deltas(warehouse, "segment_sales", merge_keys, deltas_df, "total_orders")

    def build_report_job(warehouse: Warehouse, changes: DataFrame) -> StreamJob:
        return StreamJob(
            "segment-sales",
            warehouse,
            _aggregate_customer_levels(changes, segments_df),
            write_batch,
        )

    return build_live_reports_chain(warehouse, feed_df, [build_report_job])


def daily_sales(
    warehouse: Warehouse, feed_df: DataFrame, grace_days: int = 7
) -> JobChain:
    """Build a job chain that maintains daily sales by region and routes late messages to a separate table.

    A message is late if it was received more than ``grace_days`` after its order date. Unlike a watermark, this
    depends only on the message itself, not on delivery order.
    """

    def build_report_job(warehouse: Warehouse, changes: DataFrame) -> StreamJob:
        upsert = partial(
            warehouse.merge,
            "daily_sales",
            metrics.DAILY_KEYS,
            deleted=col("total_orders") == 0,
        )
        return StreamJob(
            "daily-sales",
            warehouse,
            metrics.aggregate_signed_daily_sales(changes),
            upsert,
            "update",
        )

    is_late = coalesce(
        datediff(utc_date("received_at"), "order_date") > grace_days, lit(False)
    )
    # Deduplicate with a count: unlike dropDuplicates, its partial aggregation combines redeliveries before the shuffle.
    late_df = feed_df.filter(is_late).groupBy(*feed_df.columns).count().drop("count")
    late_messages_job = StreamJob(
        "late",
        warehouse,
        late_df,
        partial(warehouse.merge, LATE_MESSAGES_TABLE, ["message_id"]),
        "update",
    )
    return JobChain(
        [
            *build_live_reports_chain(
                warehouse, feed_df.filter(~is_late), [build_report_job]
            ).jobs,
            late_messages_job,
        ]
    )


def _aggregate_customer_levels(
    changes: DataFrame, segments_df: DataFrame | None = None
) -> DataFrame:
    measures = {
        "total_orders": lit(1),
        **{name: col(column) for name, column in metrics.SUM_SOURCE_COLUMNS.items()},
    }
    customer_levels_df = track_customer_sums(
        changes, (col("discount_pct") * 100).cast("int"), measures, segments_df
    )
    return customer_levels_df.withColumn(
        "discount_pct", (col("cell") / 100).cast(PERCENT)
    )


def _compute_level_deltas(
    customer_levels_df: DataFrame, *group_columns: str
) -> DataFrame:
    """Compute a batch's deltas per discount level.

    Each customer has one aggregate per level, so summing the signs gives the change in customer count.
    """
    signed_df = customer_levels_df.withColumns(
        {name: col(name) * col("sign") for name in metrics.ADDITIVE_METRICS}
    )
    return signed_df.groupBy(*group_columns, "discount_pct").agg(
        *metrics.rollup_sums(), F.sum("sign").alias("total_customers")
    )
