"""Evaluate a randomised voucher test.

Discount levels were randomly assigned, with level 0 as the control group. A level's uplift over the segment's control
group, scaled to the same number of offers, is therefore a causal effect rather than selection bias.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from marginlens.functions.money import money, ratio, total
from marginlens.functions.names import customer_key
from marginlens.functions.rules import first_match
from marginlens.operators.joins import look_up
from marginlens.operators.staging import ScratchSpace
from marginlens.sources.schemas import DISCOUNT_OFFER_SCHEMA
from marginlens.sources.warehouse import Warehouse

REPORT = "discount_test_report"
QUARANTINE = "unusable_offers"


def evaluate_offers(
    warehouse: Warehouse, offers: DataFrame, segments: DataFrame
) -> DataFrame:
    """Overwrite :data:`REPORT` and :data:`QUARANTINE` in one commit, and return the report.

    An offer is quarantined with a ``reason`` if any of its fields is null or its customer has no segment.
    """
    null_checks = {
        f"missing {column}": isnull(column) for column in DISCOUNT_OFFER_SCHEMA.names
    }
    reason = first_match(
        {**null_checks, "unknown customer": isnull("customer_segment")}
    )
    keyed_offers = offers.select(
        *DISCOUNT_OFFER_SCHEMA.names,
        customer_key("customer_name").alias("customer_key"),
    )
    with ScratchSpace(warehouse.spark, "vouchers") as scratch, warehouse.transaction():
        segment_lookup = scratch.stage(
            segments.select("customer_key", "customer_segment")
        )
        checked_offers = scratch.stage(
            look_up(keyed_offers, segment_lookup, ["customer_key"], "left").withColumn(
                "reason", reason
            )
        )
        warehouse.replace(
            QUARANTINE,
            checked_offers.filter("reason IS NOT NULL").select(
                *DISCOUNT_OFFER_SCHEMA.names, "reason"
            ),
        )
        report = warehouse.replace(
            REPORT, compute_uplift_by_level(checked_offers.filter("reason IS NULL"))
        )
    return report.orderBy("customer_segment", "discount_pct")


def compute_uplift_by_level(offers: DataFrame) -> DataFrame:
    """Aggregate valid offers by segment and discount level, with uplift over the control group (null if absent)."""
    level_metrics = offers.groupBy(
        "customer_segment", col("discount").alias("discount_pct")
    ).agg(
        count("*").alias("total_offers"),
        count_distinct("customer_key").alias("total_customers"),
        count_if(col("sales") > 0).alias("redeemed_offers"),
        total("discount_amount").alias("total_discount_amount"),
        total("profit").alias("total_profit"),
        total("sales").alias("revenue"),
    )

    def get_control_value(metric: str) -> Column:
        return F.max(when(col("discount_pct") == 0, col(metric))).over(
            Window.partitionBy("customer_segment")
        )

    def compute_uplift(metric: str) -> Column:
        control_size = get_control_value("total_offers")
        return ratio(
            money(metric) * control_size
            - money(get_control_value(metric)) * col("total_offers"),
            control_size,
        )

    uplift_metrics = {
        "added_orders": "redeemed_offers",
        "added_revenue": "revenue",
        "added_profit": "total_profit",
    }
    return level_metrics.withColumns(
        {column: compute_uplift(metric) for column, metric in uplift_metrics.items()}
    ).drop("revenue")
