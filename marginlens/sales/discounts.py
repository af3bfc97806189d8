"""Discount effectiveness: compare each discount level with the full-price baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from marginlens.functions.money import PERCENT, money, percent, ratio, total
from marginlens.operators.running import compute_exact_percentiles
from marginlens.orders.cleaning import PRODUCT_COLUMNS

# Two-sided critical value of the normal distribution at 95% confidence.
CRITICAL_VALUE = 1.96


def lift_by_product(orders: DataFrame) -> DataFrame:
    """Compute the lift over full price in mean quantity, order value and profit per order, by product and discount."""
    levels = _with_full_price_baseline(
        orders,
        PRODUCT_COLUMNS,
        quantity=F.sum("quantity"),
        sales=F.sum("net_sales"),
        profit=F.sum("profit"),
    )
    return levels.select(
        *PRODUCT_COLUMNS,
        "discount_pct",
        "total_orders",
        "full_price_orders",
        percent(
            _scaled_mean_difference("quantity"),
            money("full.quantity") * col("total_orders"),
        ).alias("quantity_lift_pct"),
        ratio(_scaled_mean_difference("sales"), _sample_size_product()).alias(
            "order_value_change"
        ),
        ratio(_scaled_mean_difference("profit"), _sample_size_product()).alias(
            "profit_per_order_change"
        ),
    )


def compute_profit_significance(orders: DataFrame, min_orders: int = 30) -> DataFrame:
    """Run Welch's t-test on profit per order at each discount level against full price, by category."""
    # Merging partial moments introduces floating-point error when the true variance is exactly 0.
    variance = when(F.min("profit") == F.max("profit"), 0.0).otherwise(
        var_samp("profit")
    )
    levels = _with_full_price_baseline(
        orders, ["category"], profit=F.sum("profit"), noise=variance / count("*")
    )
    return (
        levels.filter(least("total_orders", "full_price_orders") >= min_orders)
        .select(
            "category",
            "discount_pct",
            "total_orders",
            "full_price_orders",
            (
                _scaled_mean_difference("profit").cast("double")
                / _sample_size_product().cast("double")
            ).alias("mean_difference"),
            sqrt(col("noise") + col("full.noise")).alias("std_error"),
        )
        .withColumn("t_statistic", try_divide("mean_difference", "std_error"))
        .withColumn(
            "significant", coalesce(F.abs("t_statistic") > CRITICAL_VALUE, lit(False))
        )
    )


def summarize_losses(orders: DataFrame) -> DataFrame:
    """Summarize loss-making orders, including how many would have broken even without the discount."""
    profit = col("profit")
    return (
        orders.groupBy("category", "sub_category", "discount_pct")
        .agg(
            count("*").alias("total_orders"),
            count_if(profit < 0).alias("loss_orders"),
            percent(count_if(profit < 0), count("*"), PERCENT).alias("loss_order_pct"),
            total(when(profit < 0, profit)).alias("total_loss"),
            count_if((profit < 0) & (profit + col("discount_amount") >= 0)).alias(
                "discount_caused_orders"
            ),
        )
        .filter("loss_orders > 0")
    )


def order_value_distribution(orders: DataFrame) -> DataFrame:
    """Compute exact order value percentiles for each discount level."""
    percentiles = {
        "p25": 25,
        "p50": 50,
        "p75": 75,
        "p90": 90,
        "p99": 99,
        "max_order_value": 100,
    }
    distribution = compute_exact_percentiles(
        orders, ["discount_pct"], "net_sales", percentiles
    )
    return distribution.withColumnRenamed("row_count", "total_orders")


def _with_full_price_baseline(
    orders: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by group and positive discount, with the group's full-price baseline in ``full``.

    Each window partition has one row per discount level, regardless of the number of orders in the group.
    """
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    levels = orders.groupBy(*keys, "discount_pct").agg(
        count("*").alias("total_orders"), *agg_exprs
    )
    lowest_level = first(struct("discount_pct", "total_orders", *measures)).over(
        Window.partitionBy(*keys).orderBy("discount_pct")
    )
    return (
        levels.withColumn("full", lowest_level)
        .filter("discount_pct > 0 AND full.discount_pct = 0")
        .withColumn("full_price_orders", col("full.total_orders"))
    )


def _scaled_mean_difference(measure: str) -> Column:
    """Return the discounted mean minus the full-price mean, scaled by :func:`_sample_size_product` to stay exact."""
    return money(measure) * col("full_price_orders") - money(f"full.{measure}") * col(
        "total_orders"
    )


def _sample_size_product() -> Column:
    return money("total_orders") * col("full_price_orders")
