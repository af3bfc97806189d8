"""Time series metrics. Orders are pre-aggregated by day, month or year, which bounds every window partition's size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
)

from marginlens.functions.calendar import floor_div, month_label, month_number
from marginlens.functions.money import money, coalesce_zero, percent, ratio, total
from marginlens.operators.joins import join_null_safe
from marginlens.operators.staging import materialize
from marginlens.sales.metrics import (
    ADDITIVE_METRICS,
    order_sums,
    rollup_sums,
    with_ratios,
)


def monthly_category_revenue(orders: DataFrame) -> DataFrame:
    """Return ``revenue`` per category for every month from the first order to the last, filling gaps with 0.

    The ``orders`` column is 0 for gap-filled months, and ``last_month`` is the end of the period.
    """
    monthly_sales = materialize(
        orders.groupBy("category", month_number("order_date").alias("month")).agg(
            count("*").alias("orders"), total("net_sales").alias("revenue")
        )
    )
    first_month, last_month = (
        lit(month).cast("int")
        for month in monthly_sales.agg(F.min("month"), F.max("month")).first()
    )
    month_spine = (
        monthly_sales.select("category")
        .distinct()
        .withColumn("month", explode(sequence(first_month, last_month)))
    )
    return join_null_safe(
        month_spine, monthly_sales, ["category", "month"], "left"
    ).withColumns(
        {
            "orders": coalesce("orders", lit(0)),
            "revenue": coalesce_zero("revenue"),
            "last_month": last_month,
        }
    )


def category_growth(orders: DataFrame) -> DataFrame:
    """Compute each category's monthly revenue, month-over-month and year-over-year growth, and year-to-date total."""
    category_window = Window.partitionBy("category").orderBy("month")
    ytd_window = Window.partitionBy("category", floor_div(col("month"), 12)).orderBy(
        "month"
    )

    def compute_growth_pct(lag_months: int) -> Column:
        prior_revenue = lag("revenue", lag_months).over(category_window)
        return percent(col("revenue") - prior_revenue, prior_revenue)

    return monthly_category_revenue(orders).select(
        "category",
        month_label(col("month")).alias("order_month_year"),
        col("revenue").alias("net_revenue_after_discount"),
        money(F.sum("revenue").over(ytd_window)).alias("ytd_revenue"),
        compute_growth_pct(1).alias("mom_growth_pct"),
        compute_growth_pct(12).alias("yoy_growth_pct"),
    )


def profit_bridge(orders: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year profit change into three additive effects.

    The volume effect is the profit on the change in gross revenue at the prior year's rates. The discount effect
    is the amount saved or lost relative to the prior year's discount rate. The residual is attributed to the cost
    of goods. When a category starts or stops selling, its entire change is attributed to volume, so for each year
    after the first, the category changes sum to the change in total profit.
    """
    source_columns = {
        "gross": "gross_sales",
        "given": "discount_amount",
        "profit": "profit",
    }
    agg_exprs = [
        total(column).alias(metric) for metric, column in source_columns.items()
    ]
    yearly_totals = materialize(
        orders.groupBy("category", "order_year").agg(*agg_exprs)
    )
    first_year, last_year = yearly_totals.agg(
        F.min("order_year"), F.max("order_year")
    ).first()
    prior_totals = yearly_totals.selectExpr(
        "category",
        "order_year + 1 AS order_year",
        *[f"{m} AS earlier_{m}" for m in source_columns],
    )
    yoy_totals = (
        yearly_totals.unionByName(prior_totals, allowMissingColumns=True)
        .groupBy("category", "order_year")
        .agg(
            *[
                coalesce_zero(F.sum(name)).alias(name)
                for metric in source_columns
                for name in (metric, f"earlier_{metric}")
            ]
        )
    )

    def scale_to_current_volume(metric: str) -> Column:
        # Express gross revenue in cents to keep the product at two decimal places.
        scaled = ratio(
            col("gross") * 100 * col(f"earlier_{metric}"), col("earlier_gross") * 100
        )
        return coalesce(scaled, metric)

    return (
        yoy_totals.filter(
            (col("order_year") > first_year) & (col("order_year") <= last_year)
        )
        .select(
            "category",
            "order_year",
            col("profit").alias("total_profit"),
            money(col("profit") - col("earlier_profit")).alias("profit_change"),
            money(scale_to_current_volume("profit") - col("earlier_profit")).alias(
                "volume_effect"
            ),
            money(scale_to_current_volume("given") - col("given")).alias(
                "discount_effect"
            ),
        )
        .withColumn(
            "cost_effect",
            money(expr("profit_change - volume_effect - discount_effect")),
        )
    )


def rolling_region_metrics(orders: DataFrame, days: int = 30) -> DataFrame:
    """Compute each region's metrics over the trailing ``days``, with exact active customer counts.

    Each customer's orders are sessionized with an inactivity gap of ``days``: a session starts at its first order
    and expires ``days`` after its last. Subtracting cumulative expirations from cumulative starts gives the distinct
    customer count of every window without replicating an order into each window that covers it.
    """
    epoch_day = unix_date("order_date")
    customer_window = Window.partitionBy("region", "customer_key").orderBy(epoch_day)

    def is_session_boundary(gap: Column) -> Column:
        return coalesce(gap >= days, lit(True))

    daily_totals = (
        orders.groupBy("region", "customer_key", "order_date")
        .agg(*order_sums())
        .withColumn(
            "starts",
            is_session_boundary(epoch_day - lag(epoch_day).over(customer_window)),
        )
        .withColumn(
            "ends",
            is_session_boundary(lead(epoch_day).over(customer_window) - epoch_day),
        )
        .groupBy("region", "order_date")
        .agg(
            *rollup_sums(),
            count_if("starts").alias("starts"),
            count_if("ends").alias("ends"),
        )
    )
    region_window = Window.partitionBy("region").orderBy(epoch_day)
    started_sessions = F.sum("starts").over(
        region_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_sessions = F.sum("ends").over(
        region_window.rangeBetween(Window.unboundedPreceding, -days)
    )
    rolling_totals = daily_totals.select(
        "region",
        "order_date",
        (started_sessions - coalesce(expired_sessions, lit(0))).alias(
            "total_customers"
        ),
        *[
            F.sum(name).over(region_window.rangeBetween(1 - days, 0)).alias(name)
            for name in ADDITIVE_METRICS
        ],
    )
    return with_ratios(rolling_totals).select(
        "region",
        "order_date",
        "total_orders",
        "total_customers",
        "net_revenue_after_discount",
        "profit_margin_pct",
        "avg_discount_pct",
    )
