"""Repeat purchase, churn and future spending models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    expm1,
    expr,
    lead,
    lit,
    log1p,
    row_number,
    struct,
    when,
)

from marginlens.functions.money import coalesce_zero
from marginlens.models.regression import FeatureSpec, with_prediction, with_probability
from marginlens.operators.staging import materialize
from marginlens.orders.cleaning import get_latest_order_date

HORIZON_DAYS = 180

PURCHASE_COLUMNS = ("customer_key", "order_date", "discount_pct", "net_sales")
FIRST_ORDER_FEATURES = FeatureSpec(
    numbers=("discount_tens", "log_sales"), labels=("category", "payment_mode")
)

# Point-in-time customer features, derived from the totals of :func:`_aggregate_history`.
BEHAVIOUR_FEATURES = {
    "log_idle": "ln(1 + idle_days)",
    "idle_years": "idle_days / 365",
    "log_age": "ln(1 + age_days)",
    "log_orders": "ln(orders)",
    "ordered_once": "if(orders = 1, 1, 0)",
    "idle_if_once": "if(orders = 1, ln(1 + idle_days), 0)",
    "idle_by_orders": "ln(orders) * ln(1 + idle_days)",
    "log_recent_orders": "ln(1 + recent_orders)",
    "log_order_value": "ln(1 + spending / orders)",
    "discount_tens": "discount_points / orders / 10",
}


def predict_repeat_purchase(
    orders: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the probability of a repeat purchase within ``horizon`` days, using only the first order.

    The model trains on customers with a tenure of at least two horizons and scores those between one and two,
    whose outcomes are known but held out from training.
    """
    orders = materialize(
        orders.select(*PURCHASE_COLUMNS, "order_id", *FIRST_ORDER_FEATURES.labels)
    )
    customer_window = Window.partitionBy("customer_key").orderBy(
        "order_date", "order_id"
    )
    # Spark keeps only two orders per customer and task before the shuffle.
    first_orders = materialize(
        orders.withColumn("number", row_number().over(customer_window))
        .filter("number <= 2")
        .withColumn(
            "gap", datediff(lead("order_date").over(customer_window), "order_date")
        )
        .filter("number = 1")
        .select(
            "customer_key",
            "order_date",
            *FIRST_ORDER_FEATURES.labels,
            (col("discount_pct").cast("double") / 10).alias("discount_tens"),
            log1p("net_sales").alias("log_sales"),
            coalesce(col("gap") <= horizon, lit(False)).alias("repeated"),
        )
    )
    tenure_days = datediff(get_latest_order_date(orders), "order_date")
    scoring_df = first_orders.filter(tenure_days.between(horizon, 2 * horizon - 1))
    training_df = first_orders.filter(tenure_days >= 2 * horizon)
    predictions = with_probability(
        scoring_df, training_df, FIRST_ORDER_FEATURES, "repeated", "repeat_probability"
    )
    return predictions.select("customer_key", "repeated", "repeat_probability")


def churn(
    orders: DataFrame, held_out_days: int = HORIZON_DAYS, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the probability that a customer places no order within ``horizon`` days after the cutoff date.

    The cutoff is ``held_out_days`` before the latest order. Later orders are used only to populate ``churned``.
    """
    scoring_df, training_df = _build_temporal_split(orders, held_out_days, horizon)
    predictions = with_probability(
        scoring_df,
        training_df,
        FeatureSpec(list(BEHAVIOUR_FEATURES)),
        "churned",
        "churn_probability",
    )
    return predictions.select("customer_key", "churned", "churn_probability")


def future_spending(
    orders: DataFrame, held_out_days: int = HORIZON_DAYS, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each customer's spending within ``horizon`` days after the cutoff date, defined as in :func:`churn`.

    The model is fitted on a log scale, so it predicts a typical amount for ranking customers, not an expected value.
    With less than one horizon of history to train on, it falls back to spending up to the cutoff.
    """
    scoring_df, training_df = _build_temporal_split(orders, held_out_days, horizon)
    training_df = training_df.withColumn("log_spending", log1p("actual_spending"))
    predictions = with_prediction(
        scoring_df,
        training_df,
        FeatureSpec(list(BEHAVIOUR_FEATURES)),
        "log_spending",
        "log_prediction",
    )
    predicted_spending = coalesce(expm1("log_prediction"), "spending")
    return predictions.select(
        "customer_key",
        "actual_spending",
        predicted_spending.alias("predicted_spending"),
    )


def _build_temporal_split(
    orders: DataFrame, held_out_days: int, horizon: int
) -> tuple[DataFrame, DataFrame]:
    """Return features and outcomes as of the cutoff date for scoring, and as of one horizon earlier for training.

    The training outcome window ends at the cutoff.
    """
    orders = materialize(orders.select(*PURCHASE_COLUMNS))
    cutoff_date = date_sub(get_latest_order_date(orders), held_out_days)
    split_dates = {"scored": cutoff_date, "training": date_sub(cutoff_date, horizon)}
    history_aggs = [
        _aggregate_history(as_of_date, horizon).alias(split)
        for split, as_of_date in split_dates.items()
    ]
    customers = materialize(orders.groupBy("customer_key").agg(*history_aggs))
    feature_exprs = {
        name: expr(formula).cast("double")
        for name, formula in BEHAVIOUR_FEATURES.items()
    }
    scoring_df, training_df = (
        customers.select("customer_key", f"{split}.*")
        .filter("orders > 0")
        .withColumns(feature_exprs)
        for split in split_dates
    )
    return scoring_df, training_df


def _aggregate_history(as_of_date: Column, horizon: int) -> Column:
    """Aggregate a customer's totals up to ``as_of_date`` and outcomes over the following ``horizon`` days."""
    days_ago = datediff(as_of_date, "order_date")
    in_history = days_ago >= 0
    in_horizon = days_ago.between(-horizon, -1)
    return struct(
        count_if(in_history).alias("orders"),
        count_if(in_history & (days_ago < horizon)).alias("recent_orders"),
        F.min(when(in_history, days_ago)).alias("idle_days"),
        F.max(days_ago).alias("age_days"),
        F.sum(when(in_history, col("net_sales").cast("double"))).alias("spending"),
        F.sum(when(in_history, col("discount_pct").cast("double"))).alias(
            "discount_points"
        ),
        (count_if(in_horizon) == 0).alias("churned"),
        coalesce_zero(F.sum(when(in_horizon, col("net_sales")))).alias(
            "actual_spending"
        ),
    )
