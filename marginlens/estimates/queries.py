"""Approximate queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.estimates import sampling, sketches
from marginlens.orders.queries import read_orders
from marginlens.sources.warehouse import Warehouse


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per category and month, then merge them to estimate distinct customers over longer periods."""
    warehouse = Warehouse.for_job(spark, "reach")
    with warehouse.transaction():
        monthly_df = warehouse.replace(
            "monthly_reach", sketches.monthly_reach(read_orders(spark, data_dir))
        )
    return sketches.reach_by_period(monthly_df)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary scores from approximate cut points."""
    return sketches.rfm_scores(read_orders(spark, data_dir))


def approx_margin_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order margin percentiles by category and discount level."""
    return sketches.margin_percentiles(read_orders(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with a large share of all orders, such as guest accounts and best sellers."""
    return sketches.heavy_hitters(read_orders(spark, data_dir))


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a small weighted sample for fast dashboards that covers every region and discount level."""
    return sampling.stratified_sample(read_orders(spark, data_dir))


def margin_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95 percent confidence intervals for each discount level's margin, to separate differences from noise."""
    return sampling.margin_intervals(read_orders(spark, data_dir))
