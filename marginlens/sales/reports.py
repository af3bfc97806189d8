"""Standard performance reports. Each takes either the cleaned orders or an upstream report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count_distinct,
    lit,
    sort_array,
    struct,
)

from marginlens.functions.money import PERCENT, percent
from marginlens.operators.ranking import get_max_rows
from marginlens.orders.cleaning import PRODUCT_COLUMNS
from marginlens.sales.metrics import (
    AMOUNT_METRICS,
    PROFITABILITY_METRICS,
    VOLUME_METRICS,
    report,
    aggregate_orders,
    with_ratios,
)

PERFORMANCE_METRICS = (*VOLUME_METRICS, *PROFITABILITY_METRICS, "avg_discount_pct")


def overall(orders: DataFrame) -> DataFrame:
    """Return one row of grand totals, against which every other report can be reconciled."""
    column_mapping = {
        "total_orders": "cleaned_orders",
        "total_customers": "unique_customers",
        "net_revenue_after_discount": "total_net_sales",
        "total_profit": "total_profit",
        "profit_margin_pct": "overall_profit_margin_pct",
    }
    date_bounds = [
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]
    return report(
        orders,
        [],
        [*column_mapping, "first_order_date", "last_order_date"],
        *date_bounds,
    ).withColumnsRenamed(column_mapping)


def profile_orders(orders: DataFrame) -> DataFrame:
    """Return one row with the order, region and category counts and the distinct discount levels."""
    combinations = orders.groupBy("region", "category", "discount_pct").count()
    return combinations.agg(
        coalesce(F.sum("count"), lit(0)).alias("total_orders"),
        count_distinct("region").alias("region_count"),
        count_distinct("category").alias("category_count"),
        sort_array(collect_set("discount_pct")).alias("discount_levels"),
    )


def by_level(orders: DataFrame) -> DataFrame:
    """Return each discount level's metrics and share of total revenue and profit, lowest level first."""
    return level_report(aggregate_orders(orders, ["discount_pct"]))


def level_report(aggregates: DataFrame) -> DataFrame:
    """Build :func:`by_level` from per-level aggregates. A global window is safe with at most 10,001 valid levels."""
    global_window = Window.partitionBy()

    def percent_of_total(metric: str) -> Column:
        return percent(metric, F.sum(metric).over(global_window))

    return (
        with_ratios(aggregates)
        .select(
            "discount_pct",
            *VOLUME_METRICS,
            *AMOUNT_METRICS,
            "avg_order_value",
            "avg_profit_per_order",
            "profit_margin_pct",
            percent_of_total("net_revenue_after_discount")
            .cast(PERCENT)
            .alias("revenue_share_pct"),
            percent_of_total("total_profit").alias("profit_share_pct"),
        )
        .orderBy("discount_pct")
    )


def by_category_and_level(orders: DataFrame) -> DataFrame:
    metric_names = (
        *VOLUME_METRICS,
        *AMOUNT_METRICS,
        "profit_margin_pct",
        "avg_discount_pct",
        "avg_order_value",
    )
    return report(orders, ["category", "discount_pct"], metric_names)


def by_product(orders: DataFrame) -> DataFrame:
    return report(
        orders,
        PRODUCT_COLUMNS,
        (*VOLUME_METRICS, "avg_discount_pct", *AMOUNT_METRICS, "profit_margin_pct"),
    )


def by_sub_category(orders: DataFrame) -> DataFrame:
    return report(
        orders,
        ["category", "sub_category"],
        (*PERFORMANCE_METRICS, "total_discount_amount"),
    )


def by_city(orders: DataFrame) -> DataFrame:
    return report(
        orders, ["region", "city"], (*PERFORMANCE_METRICS, "total_discount_amount")
    )


def by_payment_mode(orders: DataFrame) -> DataFrame:
    return report(orders, ["payment_mode"], PERFORMANCE_METRICS)


def by_month(orders: DataFrame) -> DataFrame:
    """Return monthly metrics. ``month_start_date`` is the month's first order date, which need not be day 1."""
    metric_names = (
        "month_start_date",
        *VOLUME_METRICS,
        *AMOUNT_METRICS,
        "profit_margin_pct",
        "avg_discount_pct",
    )
    return report(
        orders,
        ["order_month_year"],
        metric_names,
        F.min("order_date").alias("month_start_date"),
    )


def best_margin(levels: DataFrame) -> DataFrame:
    """Return the discount level from :func:`by_level` with the highest margin, including ties."""
    return get_max_rows(levels, "profit_margin_pct").select(
        "discount_pct", "total_orders", *PROFITABILITY_METRICS
    )


def min_max_levels(levels: DataFrame) -> DataFrame:
    """Return the lowest and highest discount levels from :func:`by_level`."""
    level_struct = struct(
        "discount_pct",
        "total_orders",
        "net_revenue_after_discount",
        "avg_order_value",
        "profit_margin_pct",
    )
    extremes = levels.agg(
        F.min(level_struct).alias("lowest"), F.max(level_struct).alias("highest")
    )
    return (
        extremes.unpivot([], None, "extreme", "level")
        .filter("level IS NOT NULL")
        .select("extreme", "level.*")
    )


def top_payment_mode(payment_modes: DataFrame) -> DataFrame:
    """The mode of :func:`by_payment_mode` with the highest net revenue; all of them if several tie."""
    revenue_column = "net_revenue_after_discount"
    return get_max_rows(
        payment_modes.select("payment_mode", "total_orders", revenue_column),
        revenue_column,
    )
