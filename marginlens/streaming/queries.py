"""Streaming jobs over a data directory. Each processes all available input into its own warehouse and returns its table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginlens.customers.segments import segment_customers
from marginlens.orders.queries import read_orders
from marginlens.sources.tables import stream_table
from marginlens.sources.warehouse import Warehouse
from marginlens.streaming import monitors, orders


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean orders table, maintained incrementally from the order feed."""
    job = orders.clean_orders(
        Warehouse.for_job(spark, "live-orders"), _stream_order_feed(spark, data_dir)
    )
    return job.catch_up().read(orders.LIVE_ORDERS_TABLE)


def stream_discount_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount level report, updated incrementally as orders arrive."""
    warehouse = Warehouse.for_job(spark, "live-levels")
    job = orders.build_live_reports_chain(
        warehouse, _stream_order_feed(spark, data_dir), [orders.discount_levels]
    )
    return job.catch_up().read("discount_levels").orderBy("discount_pct")


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by region from the feed, excluding messages that arrived more than a week late."""
    job = orders.daily_sales(
        Warehouse.for_job(spark, "live-days"), _stream_order_feed(spark, data_dir)
    )
    return job.catch_up().read("daily_sales")


def stream_customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's running totals, repeat status, discount behavior and profitability from the feed."""
    warehouse = Warehouse.for_job(spark, "live-customers")
    job = orders.build_live_reports_chain(
        warehouse, _stream_order_feed(spark, data_dir), [orders.customer_labels]
    )
    return job.catch_up().read("customer_labels")


def stream_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's sales by customer segment and discount level, with segments derived from the raw table."""
    load_segments = partial(segment_customers, read_orders(spark, data_dir))
    job = orders.segment_sales(
        Warehouse.for_job(spark, "live-segments"),
        _stream_order_feed(spark, data_dir),
        load_segments,
    )
    return job.catch_up().read("segment_sales")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics on redeliveries, invalid records and sales formula mismatches in the feed."""
    job = monitors.build_quality_monitor_job(
        Warehouse.for_job(spark, "feed-quality"), _stream_order_feed(spark, data_dir)
    )
    return monitors.read_hourly_quality(job.catch_up())


def stream_corrected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders replaced or cancelled within a week of receipt, with the resulting change in sales."""
    corrections_df = stream_table(spark, data_dir, "order_corrections")
    job = monitors.build_corrected_orders_job(
        Warehouse.for_job(spark, "live-corrections"),
        _stream_order_feed(spark, data_dir),
        corrections_df,
    )
    return job.catch_up().read(monitors.CORRECTED_ORDERS_TABLE)


def _stream_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "order_feed")
