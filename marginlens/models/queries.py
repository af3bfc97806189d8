"""Model queries over a data directory. Predictions are returned alongside actuals for the held-out period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginlens.customers.segments import segment_customers
from marginlens.models import (
    clusters,
    discount_plan,
    effects,
    forecast,
    margins,
    namesakes,
    recommendations,
    retention,
)
from marginlens.orders.queries import read_orders


def quantity_discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of order quantity to discount in each sub-category."""
    return effects.fit_quantity_response(read_orders(spark, data_dir))


def adjusted_discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of one more discount point, controlling for customer, sub-category and month."""
    return effects.estimate_adjusted_effect(read_orders(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five groups by recency, frequency, spending and discount use."""
    return clusters.cluster_customers(segment_customers(read_orders(spark, data_dir)))


def order_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's margin from its product and discount, to evaluate discounts in advance."""
    return margins.backtest_margins(read_orders(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the first order whether a new customer will order again within 180 days."""
    return retention.predict_repeat_purchase(read_orders(spark, data_dir))


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which customers will place no order in 180 days: the model-based counterpart of the at-risk label."""
    return retention.churn(read_orders(spark, data_dir))


def customer_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spending over 180 days, to target promotions by future value."""
    return retention.future_spending(read_orders(spark, data_dir))


def category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's net revenue for the latest three months from the preceding months."""
    return forecast.forecast_categories(read_orders(spark, data_dir))


def promotion_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three sub-categories each customer has not bought, for targeted offers instead of broad discounts."""
    return recommendations.recommend(read_orders(spark, data_dir))


def targeted_discount_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the per-customer discounts that maximize expected profit within a total budget."""
    return discount_plan.plan_discounts(read_orders(spark, data_dir))


def split_shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer name's orders among the distinct people who share it."""
    return namesakes.disambiguate_customers(read_orders(spark, data_dir))
