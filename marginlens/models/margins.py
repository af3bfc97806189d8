"""Predict an order's profit margin at a planned discount.

The cost of goods is a fairly stable share of list price, and a discount reduces only the price. The model therefore
estimates that cost share per product and derives the margin at any discount from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
)

from marginlens.operators.joins import look_up
from marginlens.operators.staging import materialize
from marginlens.orders.cleaning import PRODUCT_COLUMNS, get_latest_order_date

# Shrinkage strength: at this order count, a group's mean and its parent's estimate have equal weight.
PRIOR_ORDERS = 3
# Winsorize cost shares at these quantiles: a sale recorded as one cent has a margin in the negative millions.
TRIM_QUANTILES = (0.01, 0.99)
# Keeps the margin finite at a 100% discount.
MIN_PRICE_SHARE = 0.01


def predict_margins(planned_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``predicted_margin_pct`` to rows with product columns and a ``discount_pct``; null without history.

    Estimates are shrunk up the hierarchy (product, sub-category, category, all orders), so rare and unseen
    values fall back to their parent's estimate. ``history`` is read twice.
    """
    cost_share = (1 - col("profit_margin_pct").cast("double") / 100) * _price_share()
    observed_shares = history.filter("profit_margin_pct IS NOT NULL").select(
        *PRODUCT_COLUMNS, cost_share.alias("share")
    )
    quantiles = observed_shares.approxQuantile(
        "share", [TRIM_QUANTILES[0], 0.5, TRIM_QUANTILES[1]], 0.001
    )
    if not quantiles:
        return planned_orders.withColumn(
            "predicted_margin_pct", lit(None).cast("double")
        )
    lower_bound, median, upper_bound = map(lit, quantiles)
    winsorized_share = least(greatest("share", lower_bound), upper_bound)
    product_totals = materialize(
        observed_shares.groupBy(*PRODUCT_COLUMNS).agg(
            count("*").alias("orders"), F.sum(winsorized_share).alias("shares")
        )
    )

    estimates = planned_orders.withColumn("cost_share", median)
    smoothed_share = (col("shares") + PRIOR_ORDERS * col("cost_share")) / (
        col("orders") + PRIOR_ORDERS
    )
    for depth in range(1, len(PRODUCT_COLUMNS) + 1):
        group_keys = PRODUCT_COLUMNS[:depth]
        group_totals = product_totals.groupBy(*group_keys).agg(
            F.sum("orders").alias("orders"), F.sum("shares").alias("shares")
        )
        estimates = look_up(
            estimates,
            (
                product_totals
                if group_keys == PRODUCT_COLUMNS
                else materialize(group_totals)
            ),
            group_keys,
            "left",
        )
        estimates = estimates.withColumn(
            "cost_share", coalesce(smoothed_share, "cost_share")
        ).drop("orders", "shares")
    margin = 100 * (1 - col("cost_share") / _price_share())
    return estimates.select(
        *planned_orders.columns, margin.alias("predicted_margin_pct")
    )


def backtest_margins(orders: DataFrame, held_out_days: int = 180) -> DataFrame:
    """Return actual and predicted margins for the last ``held_out_days``, training on earlier orders."""
    orders = materialize(
        orders.select(
            "order_id",
            "order_date",
            *PRODUCT_COLUMNS,
            "discount_pct",
            "profit_margin_pct",
        )
    )
    is_held_out = datediff(get_latest_order_date(orders), "order_date") < held_out_days
    predictions = predict_margins(
        orders.filter(is_held_out & isnotnull("profit_margin_pct")),
        orders.filter(~is_held_out),
    )
    return predictions.select("order_id", "profit_margin_pct", "predicted_margin_pct")


def _price_share() -> Column:
    return greatest(1 - col("discount_pct").cast("double") / 100, lit(MIN_PRICE_SHARE))
