"""Business rules that map features and scores to segments. The first matching rule in each rule set applies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, when

from marginlens.customers import features
from marginlens.customers.scores import SCORE_COLUMNS, with_scores
from marginlens.functions.rules import first_match
from marginlens.operators.staging import stage

# RFM segment labels.
CHAMPION = "Champion"
BIG_SPENDER = "Big Spender"
AT_RISK = "At Risk Customer"
RECENT = "New / Recent Customer"
REGULAR = "Regular Customer"

# Discount behavior labels.
NO_DISCOUNT = "Non Discount Buyer"
DISCOUNT_DEPENDENT = "High Discount Dependent"
DISCOUNT_SENSITIVE = "Moderate Discount Sensitive"
MIXED = "Mixed Buyer"

# Profitability labels.
HIGH_MARGIN = "High Margin Customer"
HEALTHY_MARGIN = "Healthy Margin Customer"
LOW_MARGIN = "Low Margin Customer"

# Labels that only the business segment uses.
DISCOUNT_SEEKER_LOW_MARGIN = "Discount Seeker - Low Margin"
DISCOUNT_SEEKER = "Discount Seeker"
HIGH_VALUE = "High Value / Champion"
PROFITABLE_SPENDER = "Profitable Big Spender"

BEHAVIOR_LABELS = ("discount_behavior_segment", "profitability_segment")
SEGMENT_COLUMNS = (
    *SCORE_COLUMNS,
    "rfm_score",
    "rfm_segment",
    *BEHAVIOR_LABELS,
    "customer_segment",
)


def rfm_segment(score_cols: Sequence[str] = SCORE_COLUMNS) -> Column:
    """Derive the RFM segment from the recency, frequency and monetary score columns."""
    recency, frequency, monetary = map(col, score_cols)
    is_high_value = least(frequency, monetary) >= 4
    rules = {
        CHAMPION: is_high_value & (recency >= 4),
        BIG_SPENDER: is_high_value,
        AT_RISK: (recency <= 2) & (frequency >= 3),
        RECENT: (recency >= 4) & (frequency <= 2),
    }
    return first_match(rules, REGULAR)


def with_behavior_labels(customers: DataFrame) -> DataFrame:
    """Add row-level discount behavior and profitability labels. A null margin (no spending) counts as low."""
    avg_discount_if_all_discounted = when(
        col("discount_order_pct") == 100, col("avg_discount_pct")
    )
    margin = col("profit_margin_pct")
    behavior_rules = {
        NO_DISCOUNT: col("discounted_order_count") == 0,
        DISCOUNT_DEPENDENT: avg_discount_if_all_discounted >= 15,
        DISCOUNT_SENSITIVE: avg_discount_if_all_discounted >= 10,
    }
    profitability_rules = {HIGH_MARGIN: margin >= 20, HEALTHY_MARGIN: margin >= 10}
    label_exprs = (
        first_match(behavior_rules, MIXED),
        first_match(profitability_rules, LOW_MARGIN),
    )
    return customers.withColumns(dict(zip(BEHAVIOR_LABELS, label_exprs)))


def business_segment() -> Column:
    """Combine the three labels into one segment. Low margin alone does not override a new or at-risk label."""
    rfm = col("rfm_segment")
    is_discount_dependent = col("discount_behavior_segment") == DISCOUNT_DEPENDENT
    is_low_margin = col("profitability_segment") == LOW_MARGIN
    rules = {
        DISCOUNT_SEEKER_LOW_MARGIN: is_discount_dependent & is_low_margin,
        DISCOUNT_SEEKER: is_discount_dependent,
        LOW_MARGIN: is_low_margin & ~rfm.isin(RECENT, AT_RISK),
        HIGH_VALUE: rfm == CHAMPION,
        PROFITABLE_SPENDER: rfm == BIG_SPENDER,
    }
    return first_match(rules, rfm)


def with_segments(
    labeled_df: DataFrame, within: Sequence[str] = (), tie_safe: bool = False
) -> DataFrame:
    """Score materialized customers that have behavior labels, and add the remaining :data:`SEGMENT_COLUMNS`."""
    mean_score = (
        sum(map(col, SCORE_COLUMNS)).cast("decimal(2,0)") / len(SCORE_COLUMNS)
    ).cast("decimal(3,2)")
    scored_df = with_scores(labeled_df, within, tie_safe)
    return scored_df.withColumns(
        {"rfm_score": mean_score, "rfm_segment": rfm_segment()}
    ).withColumn("customer_segment", business_segment())


def build_segment_table(feature_table: DataFrame) -> DataFrame:
    """Return each customer's features, scores and labels, given a stored or materialized feature table."""
    return with_segments(with_behavior_labels(feature_table)).select(
        *features.FEATURE_COLUMNS, *SEGMENT_COLUMNS
    )


def segment_customers(
    orders: DataFrame, *extra: Column, tie_safe: bool = False
) -> DataFrame:
    """Compute each customer's totals, ``extra`` aggregates, scores and labels.

    The segments match :func:`build_segment_table`, without the cost of computing the favorite and variety features.
    """
    return segment_totals(features.totals(orders, *extra), tie_safe)


def segment_totals(totals: DataFrame, tie_safe: bool = False) -> DataFrame:
    """Add scores and labels to customer totals, staging them so that each scoring pass reads only four columns."""
    return with_segments(
        with_behavior_labels(features.with_ratios(stage(totals))), tie_safe=tie_safe
    )


def tie_safe_scores(orders: DataFrame) -> DataFrame:
    """Compute scores that never split ties, and compare the resulting RFM segment with the standard one."""
    tie_safe_cols = [f"tie_safe_{score_col}" for score_col in SCORE_COLUMNS]
    comparison_df = segment_customers(orders, tie_safe=True).select(
        "customer_key",
        *[
            col(tie_safe_col).alias(score_col)
            for tie_safe_col, score_col in zip(tie_safe_cols, SCORE_COLUMNS)
        ],
        rfm_segment(tie_safe_cols).alias("rfm_segment"),
        col("rfm_segment").alias("standard_rfm_segment"),
    )
    return comparison_df.withColumn(
        "segment_differs", col("rfm_segment") != col("standard_rfm_segment")
    )
