"""Metric definitions shared by all reports.

A report aggregates counts and sums per group, then derives ratios from them. Each report selects the
metrics it needs, and Spark prunes the rest from the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from marginlens.functions.money import PERCENT, money, percent, ratio, total

# Maps each sum metric to its source column in the orders.
SUM_SOURCE_COLUMNS = {
    "total_quantity": "quantity",
    "gross_revenue_before_discount": "gross_sales",
    "net_revenue_after_discount": "net_sales",
    "total_profit": "profit",
    "discount_points": "discount_pct",
}
ADDITIVE_METRICS = ("total_orders", *SUM_SOURCE_COLUMNS)

DAILY_KEYS = ("order_date", "region")
VOLUME_METRICS = ("total_orders", "total_customers", "total_quantity")
AMOUNT_METRICS = (
    "gross_revenue_before_discount",
    "total_discount_amount",
    "net_revenue_after_discount",
    "total_profit",
)
PROFITABILITY_METRICS = (
    "net_revenue_after_discount",
    "total_profit",
    "profit_margin_pct",
)


def order_sums() -> list[Column]:
    """Return additive aggregates over cleaned orders. Order ids are unique, so the row count is the order count."""
    return [
        count("*").alias("total_orders"),
        *[_sum_metric(name, column) for name, column in SUM_SOURCE_COLUMNS.items()],
    ]


def rollup_sums() -> list[Column]:
    """Return aggregates that roll up the output of :func:`order_sums`."""
    return [_sum_metric(name, name) for name in ADDITIVE_METRICS]


def aggregate_orders(
    orders: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute sums and exact distinct customer counts per group. Both are pre-aggregated before each shuffle."""
    customer_count = count_distinct("customer_key").alias("total_customers")
    return orders.groupBy(*keys).agg(*order_sums(), customer_count, *extra_aggs)


def aggregate_signed_orders(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum order metrics per group, weighted by ``sign``, which is -1 for a retracted order."""
    sign = col("sign")
    signed_metrics = {
        "total_orders": sign,
        **{name: col(column) * sign for name, column in SUM_SOURCE_COLUMNS.items()},
    }
    return changes.withColumns(signed_metrics).groupBy(*keys).agg(*rollup_sums())


def aggregate_signed_daily_sales(changes: DataFrame) -> DataFrame:
    """Aggregate the order count, revenue, discount and profit of signed orders by :data:`DAILY_KEYS`."""
    metric_names = (
        "total_orders",
        "net_revenue_after_discount",
        "total_discount_amount",
        "total_profit",
    )
    return with_ratios(aggregate_signed_orders(changes, DAILY_KEYS)).select(
        *DAILY_KEYS, *metric_names
    )


def with_ratios(aggregates: DataFrame) -> DataFrame:
    """Add the discount amount, profit margin and per-order averages. The average discount weights orders equally."""
    return aggregates.withColumns(
        {
            "total_discount_amount": money(
                expr("gross_revenue_before_discount - net_revenue_after_discount")
            ),
            "profit_margin_pct": percent("total_profit", "net_revenue_after_discount"),
            "avg_discount_pct": ratio("discount_points", "total_orders", PERCENT),
            "avg_order_value": ratio("net_revenue_after_discount", "total_orders"),
            "avg_profit_per_order": ratio("total_profit", "total_orders"),
        }
    )


def report(
    orders: DataFrame,
    keys: Sequence[str],
    metric_names: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the requested metrics with one row per observed combination of ``keys``, including null keys."""
    return with_ratios(aggregate_orders(orders, keys, *extra_aggs)).select(
        *keys, *metric_names
    )


def _sum_metric(name: str, column: str) -> Column:
    return (F.sum(column) if name in VOLUME_METRICS else total(column)).alias(name)
