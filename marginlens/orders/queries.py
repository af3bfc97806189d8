"""Cleaning, audit and lookup queries over a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginlens.orders import audits, cleaning, lookup
from marginlens.sources import csv_lines
from marginlens.sources.tables import read_table
from marginlens.sources.warehouse import Warehouse

# If set, queries read clean orders from this warehouse instead of cleaning the raw table each time.
STORED_ORDERS_SETTING = "spark.marginlens.storedOrders"

AUTUMN_SEASON = (date(2024, 10, 15), date(2024, 12, 15))


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order records with their declared schema."""
    return read_table(spark, data_dir, "order_records")


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass validation, including duplicates."""
    return cleaning.filter_valid_records(raw_orders(spark, data_dir))


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid record per order, with its raw values unchanged."""
    return cleaning.deduplicate_records(raw_orders(spark, data_dir))


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean orders for downstream queries: the stored table if configured, or a lazy plan over the raw table."""
    if warehouse_path := spark.conf.get(STORED_ORDERS_SETTING, None):
        return Warehouse(spark, warehouse_path).read("clean_orders")
    return cleaning.clean_records(raw_orders(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean order table and return it."""
    warehouse = Warehouse.for_job(spark, "clean-orders")
    with warehouse.transaction():
        return warehouse.replace(
            "clean_orders", cleaning.clean_records(raw_orders(spark, data_dir))
        )


def clean_date_slice(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = AUTUMN_SEASON
) -> DataFrame:
    """Write the clean orders partitioned by month, then read ``period`` using partition pruning."""
    warehouse = Warehouse.for_job(spark, "orders-by-month")
    with warehouse.transaction():
        stored_df = warehouse.replace(
            "clean_orders", read_orders(spark, data_dir), lookup.MONTHLY_LAYOUT
        )
    return lookup.filter_by_date_range(stored_df, *period)


def raw_record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records matching each saved filter that specifies an order or a customer."""
    stored_df = lookup.store_for_lookup(
        Warehouse.for_job(spark, "record-lookup"), raw_orders(spark, data_dir)
    )
    return lookup.find_records(stored_df, read_table(spark, data_dir, "saved_filters"))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed CSV lines with their location and rejection reason, so they can be fixed upstream."""
    return csv_lines.get_rejected_lines(
        csv_lines.parse_csv_lines(read_table(spark, data_dir, "order_csv_lines"))
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all raw records and their sales as ``kept``, ``repeated`` or ``invalid`` for report reconciliation."""
    return audits.cleaning_funnel(raw_orders(spark, data_dir))


def invalid_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that fail validation and return the quarantine table."""
    warehouse = Warehouse.for_job(spark, "quarantine")
    with warehouse.transaction():
        return warehouse.replace(
            "invalid_records", audits.find_invalid_records(raw_orders(spark, data_dir))
        )


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplication drops, distinguishing exact duplicates from conflicting records."""
    return audits.find_duplicate_orders(raw_orders(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for missing values, padding and inconsistent casing."""
    return audits.profile_columns(raw_orders(spark, data_dir))


def sales_formula_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether recorded sales equal quantity times unit price minus the discount."""
    return audits.formula_check(read_orders(spark, data_dir))


def formula_mismatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose sales do not match the price formula."""
    return audits.find_formula_mismatches(read_orders(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders priced far from their product's median, which pass validation but distort margins."""
    return audits.find_price_outliers(read_orders(spark, data_dir))
