"""Jobs that read a data directory and write tables. Each uses its own warehouse and returns what it wrote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from marginlens.customers.segments import segment_customers
from marginlens.functions.rules import first_match
from marginlens.operators.joins import look_up
from marginlens.operators.sieves import split_by_candidate_keys
from marginlens.orders.lookup import MONTHLY_LAYOUT
from marginlens.orders.queries import raw_orders, read_orders
from marginlens.plans import consolidation, datasets, export, maintained, vouchers
from marginlens.plans.order_store import OrderStore
from marginlens.sources.csv_lines import parse_csv_lines
from marginlens.sources.schemas import RECORD_COLUMNS
from marginlens.sources.tables import read_table
from marginlens.sources.warehouse import Warehouse


def rebuild_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all analysis datasets, and return the row count and totals of each."""
    return datasets.rebuild_all(
        Warehouse.for_job(spark, "datasets"), raw_orders(spark, data_dir)
    )


def export_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all datasets and the segment-labelled orders as CSV, and return those orders as read back."""
    source = Warehouse.for_job(spark, "datasets")
    datasets.build(source, raw_orders(spark, data_dir))
    return export.export_extracts(source, Warehouse.for_job(spark, "extracts").root)


def consolidate_order_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine records, CSV exports, feed and corrections, rebuild all datasets, and reconcile each month."""
    tables = ("order_records", "order_csv_lines", "order_feed", "order_corrections")
    records, lines, feed, corrections = (
        read_table(spark, data_dir, table) for table in tables
    )
    return consolidation.consolidate(
        Warehouse.for_job(spark, "close"),
        records,
        parse_csv_lines(lines),
        feed,
        corrections,
    )


def discount_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the voucher test's uplift in orders, revenue and profit by segment and discount level."""
    offers = read_table(spark, data_dir, "discount_offers")
    segments = segment_customers(read_orders(spark, data_dir))
    return vouchers.evaluate_offers(
        Warehouse.for_job(spark, "voucher-test"), offers, segments
    )


def merge_feed_into_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders, merge the feed into them, and return each order with its ``merge_action``."""
    store = OrderStore(Warehouse.for_job(spark, "merge"))
    store.merge(raw_orders(spark, data_dir))
    changes = store.merge(_read_feed_records(spark, data_dir))
    actions = changes.rows.select(
        "order_id", _classify_change(col("before"), col("after")).alias("merge_action")
    )
    candidates, unaffected = split_by_candidate_keys(
        store.orders(), actions.select("order_id")
    )
    orders_with_action = candidates.join(actions, "order_id", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    return orders_with_action.fillna({"merge_action": "unchanged"})


def apply_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders, then apply the back office's replacements and cancellations."""
    store = OrderStore(Warehouse.for_job(spark, "corrections"))
    store.merge(raw_orders(spark, data_dir))
    store.correct(read_table(spark, data_dir, "order_corrections"))
    return store.orders("change_id")


def refresh_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly trend, then recompute the months affected by the feed."""
    store = OrderStore(
        Warehouse.for_job(spark, "trend"),
        [maintained.monthly_sales_trend],
        MONTHLY_LAYOUT,
    )
    before, after = _snapshot_before_and_after_feed(
        store, "monthly_sales_trend", data_dir
    )
    row_struct = struct(*after.columns)
    joined = after.join(
        before.select("order_month_year", row_struct.alias("before")),
        "order_month_year",
        "left",
    )
    return joined.select(
        *after.columns,
        _classify_change(col("before"), row_struct).alias("refresh_action"),
    )


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer features, then recompute them for customers affected by the feed."""
    store = OrderStore(
        Warehouse.for_job(spark, "features"), [maintained.customer_features]
    )
    before, after = _snapshot_before_and_after_feed(
        store, "customer_features", data_dir
    )
    previous_counts = before.select(
        "customer_key", col("total_orders").alias("previous_orders")
    )
    return look_up(after, previous_counts, ["customer_key"], "left").fillna(
        {"previous_orders": 0}
    )


def _read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed").select(*RECORD_COLUMNS)


def _snapshot_before_and_after_feed(
    store: OrderStore, table: str, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Merge the raw records, then the feed, and return a snapshot of the maintained ``table`` after each merge."""
    spark = store.warehouse.spark
    store.merge(raw_orders(spark, data_dir))
    before = store.warehouse.read(table)
    store.merge(_read_feed_records(spark, data_dir))
    return before, store.warehouse.read(table)


def _classify_change(before: Column, after: Column) -> Column:
    return first_match(
        {"inserted": before.isNull(), "unchanged": before == after}, "updated"
    )
