"""Customer queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.customers import (
    bundles,
    features,
    history,
    identity,
    lifecycle,
    segments,
    summaries,
)
from marginlens.customers.scores import SCORE_COLUMNS
from marginlens.operators.staging import stage
from marginlens.orders.cleaning import PRODUCT_COLUMNS
from marginlens.orders.queries import read_orders
from marginlens.sources.warehouse import Warehouse


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spending, profit, discount usage, recency, variety, favourites and repeat status."""
    return features.feature_table(read_orders(spark, data_dir))


def customer_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's favourite category and payment mode, for targeting promotions."""
    return features.compute_favorites(read_orders(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deterministic recency, frequency and monetary (RFM) scores and the resulting segment."""
    customers = segments.segment_customers(read_orders(spark, data_dir))
    return customers.select("customer_key", *SCORE_COLUMNS, "rfm_score", "rfm_segment")


def tie_safe_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give tied customers equal RFM scores and flag those whose standard segment depends on tie-breaking."""
    return segments.tie_safe_scores(read_orders(spark, data_dir))


def discount_and_margin_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer by discount dependency and profitability."""
    customers = segments.with_behavior_labels(
        features.with_ratios(features.totals(read_orders(spark, data_dir)))
    )
    return customers.select(
        "customer_key",
        "discount_order_pct",
        "avg_discount_pct",
        "profit_margin_pct",
        *segments.BEHAVIOR_LABELS,
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's business segment with all features, scores and labels."""
    return segments.build_segment_table(customer_features(spark, data_dir))


def repeat_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat and one-time customers on spending, profit, margin and discount."""
    return summaries.by_repeat_status(
        features.with_ratios(features.totals(read_orders(spark, data_dir)))
    )


def discount_by_repeat_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each discount level's usage and profit between repeat and one-time customers."""
    return summaries.levels_by_repeat_status(read_orders(spark, data_dir))


def customer_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each segment's size, spending, profit, discount usage and repeat purchases."""
    return summaries.by_segment(
        segments.segment_customers(read_orders(spark, data_dir))
    )


def top_spending_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment with the highest total spending."""
    return summaries.top_segment(customer_segment_summary(spark, data_dir))


def discount_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the performance of each discount level by customer segment."""
    return summaries.levels_by_segment(read_orders(spark, data_dir))


def best_discount_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount level with the highest profit per order, by segment and category."""
    return summaries.best_discount_levels(
        *_load_orders_and_segments(spark, data_dir, "category")
    )


def top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's ten most profitable products and their discount within that segment."""
    return summaries.top_products(
        *_load_orders_and_segments(spark, data_dir, *PRODUCT_COLUMNS)
    )


def retention_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most profitable at-risk customers per region, for a win-back offer."""
    label_cols = ("customer_name", "region", "category", "sub_category", "payment_mode")
    return summaries.retention_targets(
        *_load_orders_and_segments(spark, data_dir, "order_id", *label_cols)
    )


def discount_cap_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings per segment from capping discounts at 0, 5, 10 or 15 percent."""
    return summaries.cap_savings(read_orders(spark, data_dir))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each customer's quarter-end segment history."""
    warehouse = Warehouse.for_job(spark, "segment-history")
    with warehouse.transaction():
        return warehouse.replace(
            "segment_history",
            history.quarterly_segment_history(read_orders(spark, data_dir)),
        )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer transitions between segments over the last year."""
    return history.compute_segment_migration(read_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spending for each monthly acquisition cohort."""
    return lifecycle.build_cohorts(read_orders(spark, data_dir))


def repeat_rate_by_first_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat purchase rate and follow-up profit by first-order discount."""
    return lifecycle.return_by_first_discount(read_orders(spark, data_dir))


def customer_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's orders with sequence number, days since last order, previous discount and running totals."""
    return lifecycle.order_timeline(read_orders(spark, data_dir))


def customer_value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spending and assign ABC classes to identify the top revenue contributors."""
    return lifecycle.value_concentration(read_orders(spark, data_dir))


def sub_category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of sub-categories frequently bought by the same customers."""
    return bundles.frequent_bundles(read_orders(spark, data_dir))


def shared_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer keys that may be shared by several people."""
    return identity.find_shared_names(read_orders(spark, data_dir))


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer keys split by name typos to a single identity."""
    return identity.resolve_identities(read_orders(spark, data_dir))


def _load_orders_and_segments(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return staged orders (amounts plus ``columns``) and customer segments, cleaning the orders only once."""
    required_cols = (
        *features.SCORING_INPUT_COLUMNS,
        "quantity",
        "gross_sales",
        *columns,
    )
    orders = stage(read_orders(spark, data_dir).select(*required_cols))
    return orders, segments.segment_customers(orders)
