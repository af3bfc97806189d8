"""Summary reports by customer segment and repeat status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from marginlens.customers import features
from marginlens.customers.segments import (
    AT_RISK,
    BEHAVIOR_LABELS,
    segment_customers,
    segment_totals,
)
from marginlens.functions.money import (
    PERCENT,
    mean,
    money,
    coalesce_zero,
    percent,
    apply_percent,
    ratio,
    total,
)
from marginlens.operators.joins import look_up, filter_by_keys
from marginlens.operators.ranking import get_first_per_group, get_max_rows
from marginlens.operators.staging import materialize, stage
from marginlens.orders.cleaning import PRODUCT_COLUMNS
from marginlens.sales import metrics

DISCOUNT_CAPS = (0, 5, 10, 15)


def by_repeat_status(customers: DataFrame) -> DataFrame:
    """Compare metrics for repeat and one-time customers."""
    return _aggregate_customer_metrics(
        customers,
        "repeat_status",
        mean("avg_discount_pct", PERCENT).alias("avg_discount_pct"),
    )


def by_segment(segments: DataFrame) -> DataFrame:
    """Summarize each segment's size, value and purchasing behavior, sorted by descending spending."""
    status = col("repeat_status")
    return _aggregate_customer_metrics(
        segments,
        "customer_segment",
        mean("avg_order_value").alias("avg_order_value"),
        mean("avg_discount_pct", PERCENT).alias("avg_discount_pct"),
        mean("discount_order_pct", PERCENT).alias("avg_discount_order_pct"),
        count_if(status == features.REPEAT).alias("repeat_customers"),
        count_if(status == features.ONE_TIME).alias("one_time_customers"),
    ).orderBy(desc("total_spending"), "customer_segment")


def top_segment(summary: DataFrame) -> DataFrame:
    """Return the highest-spending segment from :func:`by_segment`, including ties."""
    totals_df = summary.select(
        "customer_segment",
        "total_customers",
        "total_spending",
        "total_profit",
        "profit_margin_pct",
    )
    return get_max_rows(totals_df, "total_spending")


def levels_by_segment(
    orders: DataFrame, segments: DataFrame | None = None
) -> DataFrame:
    """Aggregate metrics by discount level and combination of customer labels.

    If ``segments`` is omitted, it is derived from the sums per customer and discount level, so orders are read once.
    """
    label_cols = ("customer_segment", "rfm_segment", *BEHAVIOR_LABELS)
    levels_df = _aggregate_by_customer_discount(orders)
    if segments is None:
        levels_df = stage(levels_df)
        discounted_count = when(col("discount_pct") > 0, col("total_orders")).otherwise(
            0
        )
        partial_totals = {
            "total_spending": col("net_revenue_after_discount"),
            "discounted_order_count": discounted_count,
        }
        segments = segment_totals(
            levels_df.withColumns(partial_totals)
            .groupBy("customer_key")
            .agg(*features.combined_total_aggs())
        )
    customer_levels_df = levels_df.join(
        segments.select("customer_key", *label_cols), "customer_key"
    )
    return _aggregate_discount_metrics(
        customer_levels_df, label_cols, "avg_discount_pct"
    )


def levels_by_repeat_status(orders: DataFrame) -> DataFrame:
    """Aggregate metrics by discount level for repeat and one-time customers."""
    customer_order_count = F.sum("total_orders").over(
        Window.partitionBy("customer_key")
    )
    customer_levels_df = _aggregate_by_customer_discount(orders).withColumn(
        "repeat_status", features.repeat_status(customer_order_count)
    )
    return _aggregate_discount_metrics(
        customer_levels_df, ["repeat_status"], "avg_order_value"
    )


def best_discount_levels(
    orders: DataFrame, segments: DataFrame, min_orders: int = 10
) -> DataFrame:
    """Per segment and category, return the level with the highest profit per order that meets ``min_orders``."""
    group_cols = ["customer_segment", "category"]
    levels_df = (
        _aggregate_by_segment(orders, segments, ["category", "discount_pct"])
        .filter(col("total_orders") >= min_orders)
        .withColumn("levels_compared", count("*").over(Window.partitionBy(*group_cols)))
    )
    unrounded_avg_profit = col("total_profit").cast("decimal(38,18)") / col(
        "total_orders"
    )
    return get_first_per_group(
        levels_df, group_cols, [unrounded_avg_profit.desc(), "discount_pct"]
    ).select(
        *group_cols,
        "discount_pct",
        "total_orders",
        ratio("total_profit", "total_orders").alias("avg_profit_per_order"),
        "levels_compared",
    )


def top_products(orders: DataFrame, segments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most profitable products in each segment. Ties share a rank."""
    rank = F.rank().over(
        Window.partitionBy("customer_segment").orderBy(desc("total_profit"))
    )
    ranked_df = _aggregate_by_segment(orders, segments, PRODUCT_COLUMNS).withColumn(
        "profit_rank", rank
    )
    return metrics.with_ratios(ranked_df.filter(col("profit_rank") <= top_n)).select(
        "customer_segment",
        *PRODUCT_COLUMNS,
        "profit_rank",
        "total_orders",
        "total_profit",
        "avg_discount_pct",
    )


def cap_savings(orders: DataFrame, caps: Sequence[int] = DISCOUNT_CAPS) -> DataFrame:
    """Compute the savings per segment under each discount cap, assuming purchases stay the same.

    Savings are aggregated together with the totals used for segmentation, so orders are read once.
    """
    customer_aggs = []
    for index, cap in enumerate(caps):
        excess_pct = col("discount_pct") - cap
        customer_aggs.append(count_if(excess_pct > 0).alias(f"orders_{index}"))
        customer_aggs.append(
            F.sum(when(excess_pct > 0, apply_percent("gross_sales", excess_pct))).alias(
                f"amount_{index}"
            )
        )
    cap_structs = [
        struct(
            lit(cap).alias("cap_pct"),
            F.sum(f"orders_{index}").alias("affected_orders"),
            count(f"amount_{index}").alias("affected_customers"),
            coalesce_zero(F.sum(f"amount_{index}")).alias("recovered_amount"),
        )
        for index, cap in enumerate(caps)
    ]
    recovered_amount = col("recovered_amount")
    return (
        segment_customers(orders, *customer_aggs)
        .groupBy("customer_segment")
        .agg(
            total("total_spending").alias("sales"),
            total("total_profit").alias("profit"),
            array(*cap_structs).alias("caps"),
        )
        .select("*", inline("caps"))
        .withColumn("capped_profit", money(col("profit") + recovered_amount))
        .withColumn(
            "capped_margin_pct",
            percent("capped_profit", col("sales") + recovered_amount),
        )
        .drop("sales", "profit", "caps")
    )


def retention_targets(
    orders: DataFrame, segments: DataFrame, max_per_region: int = 100
) -> DataFrame:
    """Return the most profitable at-risk customers per region, using the region of each customer's latest order.

    ``orders`` is read twice so that names and favorites are computed only for the selected customers.
    """
    candidate_cols = (
        "customer_key",
        "total_profit",
        "recency_days",
        "rfm_segment",
        "discount_behavior_segment",
    )
    profitable_df = materialize(
        features.with_recency(segments)
        .filter("total_profit > 0")
        .select(*candidate_cols)
    )
    candidates_df = profitable_df.filter(col("rfm_segment") == AT_RISK)
    order_regions_df = orders.select("customer_key", "order_date", "order_id", "region")
    latest_orders_df = get_first_per_group(
        order_regions_df, ["customer_key"], [desc("order_date"), desc("order_id")]
    )
    rank = row_number().over(
        Window.partitionBy("region").orderBy(desc("total_profit"), "customer_key")
    )
    targets_df = materialize(
        candidates_df.join(
            latest_orders_df.select("customer_key", "region"), "customer_key"
        )
        .withColumn("target_rank", rank)
        .filter(col("target_rank") <= max_per_region)
    )
    target_orders_df = filter_by_keys(orders, targets_df.select("customer_key"))
    profiles_df = features.profiles(target_orders_df).select(
        "customer_key", "customer_name", "favorite_category"
    )
    return targets_df.join(profiles_df, "customer_key").select(
        "customer_key",
        "region",
        "target_rank",
        "customer_name",
        "total_profit",
        "recency_days",
        "favorite_category",
        "discount_behavior_segment",
    )


def _aggregate_customer_metrics(
    customers: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate metrics per customer group. Means weight customers equally and use their rounded features."""
    return customers.groupBy(group_col).agg(
        count("*").alias("total_customers"),
        total("total_spending").alias("total_spending"),
        total("total_profit").alias("total_profit"),
        percent(F.sum("total_profit"), F.sum("total_spending")).alias(
            "profit_margin_pct"
        ),
        mean("total_orders").alias("avg_orders_per_customer"),
        *extra_aggs,
    )


def _aggregate_by_customer_discount(orders: DataFrame) -> DataFrame:
    """Pre-aggregate by customer and discount level, which removes hot keys and makes row counts customer counts."""
    last_order_date = F.max("order_date").alias("last_order_date")
    return orders.groupBy("customer_key", "discount_pct").agg(
        *metrics.order_sums(), last_order_date
    )


def _aggregate_discount_metrics(
    customer_levels_df: DataFrame, label_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    group_cols = (*label_cols, "discount_pct")
    totals_df = customer_levels_df.groupBy(*group_cols).agg(
        *metrics.rollup_sums(), count("*").alias("total_customers")
    )
    return metrics.with_ratios(totals_df).select(
        *group_cols,
        *metrics.VOLUME_METRICS,
        *metrics.AMOUNT_METRICS,
        "profit_margin_pct",
        *extra_cols,
    )


def _aggregate_by_segment(
    orders: DataFrame, segments: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    segment_lookup_df = materialize(segments.select("customer_key", "customer_segment"))
    return (
        look_up(orders, segment_lookup_df, ["customer_key"])
        .groupBy("customer_segment", *group_cols)
        .agg(*metrics.order_sums())
    )
