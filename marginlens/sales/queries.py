"""Sales and discount queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.orders.queries import read_orders
from marginlens.sales import dashboard, discounts, reports, trends
from marginlens.sources.tables import read_table


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orders, customers, sales, profit, margin and date range of the cleaned data."""
    return reports.overall(read_orders(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region count, category count and distinct discount levels of the cleaned data."""
    return reports.profile_orders(read_orders(spark, data_dir))


def discount_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue, profit and shares of the total by discount level."""
    return reports.by_level(read_orders(spark, data_dir))


def discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics by category and discount level."""
    return reports.by_category_and_level(read_orders(spark, data_dir))


def discount_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discount amount, revenue, profit and margin by product."""
    return reports.by_product(read_orders(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue, profit and discount by category and sub-category."""
    return reports.by_sub_category(read_orders(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue, discount and profit by month."""
    return reports.by_month(read_orders(spark, data_dir))


def payment_mode_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue, margin and discount by payment mode."""
    return reports.by_payment_mode(read_orders(spark, data_dir))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, revenue, profit and discount by region and city."""
    return reports.by_city(read_orders(spark, data_dir))


def best_margin_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount level with the highest profit margin."""
    return reports.best_margin(discount_by_level(spark, data_dir))


def discount_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and order value at the lowest and highest discount levels."""
    return reports.min_max_levels(discount_by_level(spark, data_dir))


def top_payment_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment mode with the highest net revenue."""
    return reports.top_payment_mode(payment_mode_analysis(spark, data_dir))


def discount_lift_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discount's lift over full price in quantity, revenue and profit per order, by product."""
    return discounts.lift_by_product(read_orders(spark, data_dir))


def discount_profit_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether profit per order at each discount level differs significantly from that at full price."""
    return discounts.compute_profit_significance(read_orders(spark, data_dir))


def loss_making_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loss-making orders, including how many losses were caused by the discount alone."""
    return discounts.summarize_losses(read_orders(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact order value percentiles by discount level, showing the spread that an average hides."""
    return discounts.order_value_distribution(read_orders(spark, data_dir))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth, year-over-year growth and year-to-date revenue by category."""
    return trends.category_growth(read_orders(spark, data_dir))


def yearly_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year profit change into volume, discount and cost effects."""
    return trends.profit_bridge(read_orders(spark, data_dir))


def rolling_region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's active customers, revenue, margin and discount over the trailing 30 days."""
    return trends.rolling_region_metrics(read_orders(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for every drill-down by region, category, discount level and month."""
    return dashboard.cube(read_orders(spark, data_dir))


def dashboard_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for every saved dashboard filter."""
    return dashboard.compute_filter_metrics(
        read_orders(spark, data_dir), read_table(spark, data_dir, "saved_filters")
    )
