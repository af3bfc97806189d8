"""Point-in-time customer segments.

All snapshots are scored together: orders are aggregated once per customer and period, and each snapshot uses
running totals of those aggregates. Window partitions hold at most one row per snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    size,
    sort_array,
    when,
)

from marginlens.customers import features
from marginlens.customers.segments import (
    BEHAVIOR_LABELS,
    with_behavior_labels,
    with_segments,
)
from marginlens.functions.calendar import quarter_end
from marginlens.functions.money import PERCENT, coalesce_zero, percent
from marginlens.operators.staging import materialize
from marginlens.orders.cleaning import get_latest_order_date


def segments_by_snapshot(orders: DataFrame, snapshot_date: Column) -> DataFrame:
    """Return each customer's totals and segment at every snapshot since their first order.

    ``snapshot_date`` maps an order to the date of the first snapshot that includes it.
    """
    customer_window = Window.partitionBy("customer_key").orderBy("period")
    period_totals = (
        orders.withColumn("period", snapshot_date)
        .groupBy("customer_key", "period")
        .agg(*features.order_total_aggs())
    )
    cumulative = period_totals.select(
        "customer_key",
        "period",
        lead("period").over(customer_window).alias("next_period"),
        *[
            features.TOTAL_AGGREGATES[name][0](name).over(customer_window).alias(name)
            for name in features.SCORING_TOTALS
        ],
    )
    customer_states = materialize(
        with_behavior_labels(features.with_ratios(cumulative)).select(
            "customer_key",
            "period",
            "next_period",
            "last_order_date",
            "total_orders",
            "total_spending",
            *BEHAVIOR_LABELS,
        )
    )

    # Forward-fill each state from its own period up to, but not including, the customer's next active period.
    dates = lit(customer_states.agg(sort_array(collect_set("period"))).first()[0]).cast(
        "array<date>"
    )
    start = array_position(dates, col("period"))
    stop = coalesce(array_position(dates, col("next_period")), size(dates) + 1)
    effective_dates = F.slice(dates, start.cast("int"), (stop - start).cast("int"))
    return with_segments(
        customer_states.withColumn("snapshot", explode(effective_dates)),
        within=["snapshot"],
    )


def quarterly_segment_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's quarter-end segment. Current rows have a null ``valid_to``."""
    customer_window = Window.partitionBy("customer_key").orderBy("snapshot")
    segment = col("customer_segment")
    changes = (
        segments_by_snapshot(orders, quarter_end("order_date"))
        .withColumn("changed", ~segment.eqNullSafe(lag(segment).over(customer_window)))
        .filter("changed")
    )
    valid_to = lead("snapshot").over(customer_window)
    return changes.select(
        "customer_key",
        col("snapshot").alias("valid_from"),
        valid_to.alias("valid_to"),
        segment,
    )


def compute_segment_migration(orders: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Return customer counts and spending for each segment transition over the last ``lookback_days``."""
    orders = materialize(orders.select(*features.SCORING_INPUT_COLUMNS))
    latest_date = get_latest_order_date(orders)
    cutoff = date_sub(latest_date, lookback_days)
    snapshots = segments_by_snapshot(
        orders, when(col("order_date") <= cutoff, cutoff).otherwise(latest_date)
    )

    is_current = col("snapshot") == latest_date
    spending = col("total_spending")
    transitions = snapshots.groupBy("customer_key").agg(
        F.max(when(~is_current, col("customer_segment"))).alias("from_segment"),
        F.max(when(is_current, col("customer_segment"))).alias("to_segment"),
        F.sum(when(is_current, spending).otherwise(-spending)).alias("spent"),
    )
    summary = transitions.groupBy("from_segment", "to_segment").agg(
        count("*").alias("total_customers"),
        coalesce_zero(F.sum("spent")).alias("spending_since"),
    )
    share = percent(
        "total_customers",
        F.sum("total_customers").over(Window.partitionBy("from_segment")),
        PERCENT,
    )
    return summary.select(
        "from_segment",
        "to_segment",
        "total_customers",
        share.alias("share_pct"),
        "spending_since",
    )
