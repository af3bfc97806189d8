"""Precomputed dashboard metrics. Distinct customer counts are not additive, so a dashboard cannot roll them up."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    lag,
    lit,
    row_number,
    when,
)

from marginlens.functions.money import coalesce_zero, percent, total
from marginlens.functions.names import customer_key
from marginlens.operators.joins import look_up
from marginlens.operators.sizing import estimate_task_count
from marginlens.operators.staging import stage
from marginlens.orders.lookup import is_in_date_range

DRILL_DOWN_DIMENSIONS = ("region", "category", "discount_pct", "order_month_year")

# Order columns on which a saved filter can set an equality predicate.
EQUALITY_FILTER_COLUMNS = (
    "order_id",
    "customer_key",
    "region",
    "category",
    "discount_pct",
)


def cube(
    orders: DataFrame, dimensions: Sequence[str] = DRILL_DOWN_DIMENSIONS
) -> DataFrame:
    """Compute orders, exact distinct customers, revenue and profit for every grouping set of ``dimensions``.

    A distinct count under ``DataFrame.cube`` would shuffle every customer once per grouping set. Instead, orders are
    pre-aggregated by customer and dimensions, and only each customer's first row in a group is counted. This makes
    customer counts additive, so only totals are cubed. A task buffers its rows once per sort, so the pre-aggregated
    rows are staged and counted, and the number of tasks scales with the row count.
    """
    # Ordered by ``grouping_id``, which sets a bit for each excluded dimension.
    grouping_sets = [
        tuple(
            name
            for name, bit in zip(dimensions, f"{grouping_id:0{len(dimensions)}b}")
            if bit == "0"
        )
        for grouping_id in range(2 ** len(dimensions))
    ]
    first_flags = _first_occurrence_flags(dimensions)
    customer_flags = {
        f"customers_{i}": first_flags[frozenset(keys)].cast("int")
        for i, keys in enumerate(grouping_sets)
    }
    agg_exprs = (
        count("*").alias("orders"),
        F.sum("net_sales").alias("net_sales"),
        F.sum("profit").alias("profit"),
    )
    customer_totals = stage(orders.groupBy("customer_key", *dimensions).agg(*agg_exprs))
    base_totals = (
        customer_totals.repartition(
            estimate_task_count(customer_totals), "customer_key"
        )
        .withColumns(customer_flags)
        .groupBy(*dimensions)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("orders", "net_sales", "profit", *customer_flags)
            ]
        )
    )
    grouping_id = F.grouping_id().cast("int")
    totals = base_totals.cube(*dimensions).agg(
        get(
            lit([",".join(keys) or "all" for keys in grouping_sets]), grouping_id
        ).alias("grouped_by"),
        F.sum("orders").alias("total_orders"),
        get(array(*map(F.sum, customer_flags)), grouping_id).alias("total_customers"),
        total("net_sales").alias("net_revenue_after_discount"),
        total("profit").alias("total_profit"),
    )
    return _with_margin(
        totals.select(
            "grouped_by", *[name for name in totals.columns if name != "grouped_by"]
        )
    )


def compute_filter_metrics(orders: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute metrics for every saved filter in a single pass over the orders.

    A null filter field is a wildcard, which no single join key can express. However, filters that constrain the same
    columns share a join key, so each order is replicated once per column subset in use, at most 32 times.
    """
    normalized_filters = filters.withColumns(
        {"customer_key": customer_key("customer_name"), "discount_pct": col("discount")}
    )
    bitmask = sum(
        col(name).isNotNull().cast("int") * 2**bit
        for bit, name in enumerate(EQUALITY_FILTER_COLUMNS)
    )
    keyed_filters = normalized_filters.select(
        "filter_id",
        "date_from",
        "date_to",
        bitmask.alias("subset"),
        *[col(c).alias(f"_{c}") for c in EQUALITY_FILTER_COLUMNS],
    )
    used_bitmasks = sorted(
        row.subset for row in keyed_filters.select("subset").distinct().collect()
    )

    expanded_orders = _expand_grouping_sets(
        orders, EQUALITY_FILTER_COLUMNS, used_bitmasks
    )
    matches = look_up(
        expanded_orders,
        keyed_filters,
        ["subset", *[f"_{name}" for name in EQUALITY_FILTER_COLUMNS]],
    )
    metrics = (
        matches.filter(is_in_date_range(col("date_from"), col("date_to")))
        .groupBy("filter_id")
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_key").alias("customers"),
            F.sum("net_sales").alias("net_sales"),
            F.sum("profit").alias("profit"),
        )
    )
    return _with_margin(
        filters.join(metrics, "filter_id", "left").select(
            "filter_id",
            coalesce("orders", lit(0)).alias("total_orders"),
            coalesce("customers", lit(0)).alias("total_customers"),
            coalesce_zero("net_sales").alias("net_revenue_after_discount"),
            coalesce_zero("profit").alias("total_profit"),
        )
    )


def _first_occurrence_flags(dimensions: Sequence[str]) -> dict[frozenset[str], Column]:
    """Map each subset of ``dimensions`` to a flag marking a customer's first row in each group.

    One sort covers every prefix of its sort keys, so six sorts cover the sixteen subsets of four dimensions.
    """
    flags: dict[frozenset[str], Column] = {}

    def get_uncovered_prefixes(keys: Sequence[str]) -> list[Sequence[str]]:
        return [
            keys[:length]
            for length in range(len(keys) + 1)
            if frozenset(keys[:length]) not in flags
        ]

    while len(flags) < 2 ** len(dimensions):
        sort_keys = max(
            permutations(dimensions), key=lambda keys: len(get_uncovered_prefixes(keys))
        )
        customer_window = Window.partitionBy("customer_key").orderBy(*sort_keys)
        for prefix in get_uncovered_prefixes(sort_keys):
            is_first = row_number().over(customer_window) == 1
            for name in prefix:
                is_first |= ~lag(name).over(customer_window).eqNullSafe(col(name))
            flags[frozenset(prefix)] = is_first
    return flags


def _expand_grouping_sets(
    df: DataFrame, columns: Sequence[str], bitmasks: Sequence[int]
) -> DataFrame:
    """Replicate each row per ``subset`` bitmask, adding ``_<column>`` copies that are null if their bit is unset."""

    def mask_column(bit: int, name: str) -> Column:
        return when(col("subset").bitwiseAND(2**bit) != 0, col(name))

    exploded = df.withColumn("subset", explode(lit(list(bitmasks)).cast("array<int>")))
    return exploded.withColumns(
        {f"_{name}": mask_column(bit, name) for bit, name in enumerate(columns)}
    )


def _with_margin(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn(
        "profit_margin_pct", percent("total_profit", "net_revenue_after_discount")
    )
