"""Customer purchase features. Orders are pre-aggregated before the shuffle by customer to limit skew: a shared
guest account with a third of all orders sends its task only one row per label combination.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    datediff,
    dense_rank,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from marginlens.functions.money import PERCENT, money, percent, ratio
from marginlens.functions.names import customer_key
from marginlens.operators.joins import has_hot_key
from marginlens.operators.sizing import estimate_task_count
from marginlens.operators.staging import stage

FEATURE_COLUMNS = (
    "customer_key",
    "customer_name",
    "total_orders",
    "total_quantity",
    "gross_revenue_before_discount",
    "total_discount_amount",
    "total_spending",
    "avg_order_value",
    "total_profit",
    "profit_margin_pct",
    "avg_discount_pct",
    "discounted_order_count",
    "non_discounted_order_count",
    "discount_order_pct",
    "first_order_date",
    "last_order_date",
    "recency_days",
    "category_count",
    "sub_category_count",
    "payment_mode_count",
    "favorite_category",
    "favorite_payment_mode",
    "repeat_status",
)

REPEAT = "Repeat Customer"
ONE_TIME = "One-Time Customer"

# Customer total -> (aggregate function, per-order SQL expression). The same function also merges partial totals.
TOTAL_AGGREGATES = {
    "total_orders": (F.sum, "1L"),
    "total_quantity": (F.sum, "quantity"),
    "gross_revenue_before_discount": (F.sum, "gross_sales"),
    "total_spending": (F.sum, "net_sales"),
    "total_profit": (F.sum, "profit"),
    "discount_points": (F.sum, "discount_pct"),
    "discounted_order_count": (F.sum, "IF(discount_pct > 0, 1L, 0L)"),
    "first_order_date": (F.min, "order_date"),
    "last_order_date": (F.max, "order_date"),
}

# The totals used for scores and labels, and the order columns needed to compute them.
SCORING_TOTALS = (
    "total_orders",
    "total_spending",
    "total_profit",
    "discount_points",
    "discounted_order_count",
    "last_order_date",
)
SCORING_INPUT_COLUMNS = (
    "customer_key",
    "order_date",
    "discount_pct",
    "net_sales",
    "profit",
)

# Label columns used for a customer's distinct counts and favourites.
PROFILE_LABELS = ("category", "sub_category", "payment_mode")


def order_total_aggs(names: tuple[str, ...] = SCORING_TOTALS) -> list[Column]:
    """Return expressions that compute the named :data:`TOTAL_AGGREGATES` from clean orders."""
    return [
        TOTAL_AGGREGATES[name][0](F.expr(TOTAL_AGGREGATES[name][1])).alias(name)
        for name in names
    ]


def combined_total_aggs(names: tuple[str, ...] = SCORING_TOTALS) -> list[Column]:
    """Return expressions that merge partial results of the named :data:`TOTAL_AGGREGATES`."""
    return [TOTAL_AGGREGATES[name][0](name).alias(name) for name in names]


def totals(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the :data:`SCORING_TOTALS` needed for segmentation, plus any ``extra_aggs``, per customer."""
    return orders.groupBy("customer_key").agg(*order_total_aggs(), *extra_aggs)


def repeat_status(order_count: Column) -> Column:
    return when(order_count > 1, REPEAT).otherwise(ONE_TIME)


def with_ratios(customers: DataFrame) -> DataFrame:
    """Add the features derived from each customer's totals. Labelling rules use these rounded values."""
    order_count = col("total_orders")
    return customers.withColumns(
        {
            "total_spending": money("total_spending"),
            "total_profit": money("total_profit"),
            "avg_order_value": ratio("total_spending", order_count),
            "profit_margin_pct": percent("total_profit", "total_spending"),
            "avg_discount_pct": ratio("discount_points", order_count, PERCENT),
            "non_discounted_order_count": order_count - col("discounted_order_count"),
            "discount_order_pct": percent(
                "discounted_order_count", order_count, PERCENT
            ),
            "repeat_status": repeat_status(order_count),
        }
    )


def with_recency(customers: DataFrame, latest_date: Column | None = None) -> DataFrame:
    """Add the number of days from each customer's last order to the day after ``latest_date``.

    ``latest_date`` is the latest order date across all customers. If it is omitted, ``customers`` is scanned twice.
    """
    latest_date = (
        customers.agg(F.max("last_order_date")).scalar()
        if latest_date is None
        else latest_date
    )
    return customers.withColumn(
        "recency_days", datediff(latest_date, "last_order_date") + 1
    )


def profiles(orders: DataFrame) -> DataFrame:
    """Compute each customer's totals, distinct label counts and favourites in two shuffles, without a join.

    A null label can be a favourite but is excluded from distinct counts. Ties are broken by ascending label,
    nulls last; category ties are broken by higher sales first.
    """
    partial_totals = orders.groupBy(
        "customer_key", "customer_name", *PROFILE_LABELS
    ).agg(*order_total_aggs(tuple(TOTAL_AGGREGATES)))
    return _aggregate_profiles(partial_totals)


def profiles_of_stored(orders: DataFrame) -> DataFrame:
    """Compute :func:`profiles` in one shuffle, for orders that can be rescanned.

    Only orders with hot customer keys are pre-aggregated. The key is derived from the name rather than shuffled.
    """
    is_hot_key = has_hot_key(orders, "customer_key")
    key = customer_key("customer_name")
    group_cols = ("customer_name", *PROFILE_LABELS)
    non_hot_rows = orders.filter(~is_hot_key).selectExpr(
        *group_cols,
        *[f"{expr} AS {name}" for name, (_, expr) in TOTAL_AGGREGATES.items()],
    )
    partial_totals = non_hot_rows.unionByName(
        orders.filter(is_hot_key)
        .groupBy(*group_cols)
        .agg(*order_total_aggs(tuple(TOTAL_AGGREGATES)))
    )
    return _aggregate_profiles(
        partial_totals.repartition(estimate_task_count(orders), key).withColumn(
            "customer_key", key
        )
    )


def _aggregate_profiles(partial_totals: DataFrame) -> DataFrame:
    """Merge partial totals into one profile per customer.

    Each input row holds :data:`TOTAL_AGGREGATES` for some orders with the same name and :data:`PROFILE_LABELS`.
    """

    def label_window(label: str) -> WindowSpec:
        return Window.partitionBy("customer_key").orderBy(asc_nulls_last(label))

    def build_sort_key(label: str, *sum_cols: str) -> Column:
        peer_window = label_window(label).rangeBetween(
            Window.currentRow, Window.currentRow
        )
        negated_sums = [
            (-F.sum(name).over(peer_window)).alias(f"minus_{name}") for name in sum_cols
        ]
        return struct(
            *negated_sums, isnull(label).alias("missing"), col(label).alias("label")
        )

    label_ranks = {
        f"{label}_count": when(isnotnull(label), dense_rank().over(label_window(label)))
        for label in PROFILE_LABELS
    }
    sort_keys = {
        "by_category": build_sort_key("category", "total_orders", "total_spending"),
        "by_mode": build_sort_key("payment_mode", "total_orders"),
    }
    ranked = partial_totals.withColumns(label_ranks | sort_keys)
    top_category = F.min("by_category")
    top_payment_mode = F.min("by_mode")
    customers = ranked.groupBy("customer_key").agg(
        F.min("customer_name").alias("customer_name"),
        *combined_total_aggs(tuple(TOTAL_AGGREGATES)),
        money(F.sum("gross_revenue_before_discount") - F.sum("total_spending")).alias(
            "total_discount_amount"
        ),
        *[
            coalesce(F.max(name), lit(0)).cast("long").alias(name)
            for name in label_ranks
        ],
        top_category["label"].alias("favorite_category"),
        (-top_category["minus_total_orders"]).alias("category_orders"),
        money(-top_category["minus_total_spending"]).alias("category_sales"),
        top_payment_mode["label"].alias("favorite_payment_mode"),
        (-top_payment_mode["minus_total_orders"]).alias("payment_orders"),
    )
    return with_ratios(customers)


def feature_table(orders: DataFrame) -> DataFrame:
    """Return one row of :data:`FEATURE_COLUMNS` per customer. Profiles are staged so ``orders`` is evaluated once."""
    return with_recency(stage(without_recency(profiles(orders)))).select(
        *FEATURE_COLUMNS
    )


def build_features_from_stored(
    orders: DataFrame, build_profiles: Callable[[DataFrame], DataFrame] = profiles
) -> DataFrame:
    """Build :func:`feature_table` without staging, since the latest date of stored orders is a single-column scan."""
    return with_recency(
        build_profiles(orders), orders.agg(F.max("order_date")).scalar()
    ).select(*FEATURE_COLUMNS)


def without_recency(customers: DataFrame) -> DataFrame:
    """Select all features except recency, the only one that depends on other customers."""
    return customers.select(
        *[column for column in FEATURE_COLUMNS if column != "recency_days"]
    )


def compute_favorites(orders: DataFrame) -> DataFrame:
    """Return each customer's favourite category and payment mode, with their order counts and category sales."""
    return profiles(orders).select(
        "customer_key",
        "total_orders",
        "favorite_category",
        "category_orders",
        "category_sales",
        "favorite_payment_mode",
        "payment_orders",
    )
