"""Customer retention and cumulative value analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, first, min_by, when

from marginlens.functions.calendar import month_label, month_number
from marginlens.functions.money import PERCENT, money, coalesce_zero, percent, total
from marginlens.functions.rules import first_match
from marginlens.operators.running import with_running_totals
from marginlens.operators.staging import materialize
from marginlens.orders.cleaning import get_latest_order_date

# A customer qualifies for a class if higher-ranked customers account for less than this percentage of total spending.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def build_cohorts(orders: DataFrame) -> DataFrame:
    """Group customers into cohorts by first order month and compute monthly retention."""
    monthly_activity = (
        orders.groupBy("customer_key", month_number("order_date").alias("month"))
        .agg(F.sum("net_sales").alias("net_sales"), F.sum("profit").alias("profit"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_key")))
    )
    cohort_totals = monthly_activity.groupBy(
        "cohort", (col("month") - col("cohort")).alias("months_since")
    ).agg(
        count("*").alias("active_customers"),
        total("net_sales").alias("net_revenue_after_discount"),
        total("profit").alias("total_profit"),
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    return cohort_totals.withColumn("cohort_size", cohort_size).select(
        month_label(col("cohort")).alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        percent("active_customers", "cohort_size", PERCENT).alias("retention_pct"),
        "net_revenue_after_discount",
        "total_profit",
    )


def return_by_first_discount(orders: DataFrame, follow_up_days: int = 90) -> DataFrame:
    """Compute the repeat purchase rate within ``follow_up_days``, grouped by first-order discount.

    Customers with an incomplete follow-up period are excluded, as are additional orders on the first day.
    """
    daily_totals = materialize(
        orders.groupBy("customer_key", "order_date").agg(
            min_by("discount_pct", "order_id").alias("opening_discount"),
            F.sum("net_sales").alias("net_sales"),
            F.sum("profit").alias("profit"),
        )
    )
    customer_window = Window.partitionBy("customer_key").orderBy("order_date")
    is_follow_up = datediff("order_date", "first_date").between(1, follow_up_days)
    customers = (
        daily_totals.withColumns(
            {
                "first_date": first("order_date").over(customer_window),
                "first_discount_pct": first("opening_discount").over(customer_window),
            }
        )
        .filter(
            datediff(get_latest_order_date(daily_totals), "first_date")
            >= follow_up_days
        )
        .groupBy("customer_key", "first_discount_pct")
        .agg(
            *[
                F.sum(when(is_follow_up, col(amount))).alias(amount)
                for amount in ("net_sales", "profit")
            ]
        )
    )
    return customers.groupBy("first_discount_pct").agg(
        count("*").alias("total_customers"),
        count("net_sales").alias("returned_customers"),
        percent(count("net_sales"), count("*"), PERCENT).alias("return_rate_pct"),
        coalesce_zero(F.sum("net_sales")).alias("follow_up_spending"),
        coalesce_zero(F.sum("profit")).alias("follow_up_profit"),
    )


def order_timeline(orders: DataFrame) -> DataFrame:
    """Return each order with its per-customer sequence number, previous-order metrics and running totals.

    Customers with very many orders are split across tasks to avoid skew.
    """
    output_cols = ("order_id", "customer_key", "order_date", "discount_pct")
    running_totals = with_running_totals(
        orders.select(*output_cols, "net_sales", "profit"),
        group_by=["customer_key"],
        order_by=["order_date", "order_id"],
        sums=["net_sales", "profit"],
        previous=["order_date", "discount_pct"],
    )
    return running_totals.select(
        *output_cols,
        col("position").alias("order_number"),
        datediff("order_date", "previous_order_date").alias("days_since_previous"),
        "previous_discount_pct",
        money("running_net_sales").alias("running_spending"),
        money("running_profit").alias("running_profit"),
    )


def value_concentration(orders: DataFrame) -> DataFrame:
    """Rank customers by descending spending and add their cumulative share and ABC class."""
    customers = orders.groupBy("customer_key").agg(F.sum("net_sales").alias("spending"))
    ranked = with_running_totals(
        customers, [], [-col("spending"), "customer_key"], ["spending"]
    )
    preceding_spending = money("running_spending") - col("spending")
    class_rules = {
        name: preceding_spending * 100 < money("overall_spending") * pct
        for name, pct in ABC_CLASS_THRESHOLDS.items()
    }
    return ranked.select(
        "customer_key",
        money("spending").alias("total_spending"),
        col("position").alias("spending_rank"),
        money("running_spending").alias("cumulative_spending"),
        percent("running_spending", "overall_spending", PERCENT).alias(
            "cumulative_share_pct"
        ),
        first_match(class_rules, "C").alias("value_class"),
    )
