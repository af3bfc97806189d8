"""Reports maintained incrementally by an :class:`~marginlens.plans.order_store.OrderStore`.

A late-arriving record can supersede a stored order, so changes retract values as well as adding them. Sums are updated
with signed deltas; non-invertible aggregates, such as a latest date, are recomputed for the affected groups.
Each public function writes the table of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from marginlens.customers import features
from marginlens.operators.sieves import split_by_candidate_keys
from marginlens.operators.staging import stage
from marginlens.plans.increments import merge_deltas
from marginlens.plans.order_store import OrderChanges, OrderStore
from marginlens.sales import metrics, reports


def monthly_sales_trend(store: OrderStore, changes: OrderChanges) -> None:
    """Recompute the months with added or removed orders. A store partitioned by month reads only those months."""
    table = "monthly_sales_trend"
    warehouse = store.warehouse
    if table not in warehouse:
        warehouse.replace(table, reports.by_month(store.orders()))
        return
    year_month = col("order_year") * 100 + col("order_month")
    affected_months = dict(changes.touched("order_month_year", year_month).collect())
    recomputed = reports.by_month(
        store.orders().filter(year_month.isin(list(affected_months.values())))
    )
    affected_keys = warehouse.spark.range(1).select(
        explode(lit(list(affected_months)).cast("array<string>")).alias(
            "order_month_year"
        )
    )
    _replace_by_key(store, table, affected_keys, recomputed)


def customer_features(store: OrderStore, changes: OrderChanges) -> None:
    """Recompute features for affected customers and update every customer's recency against the new latest date.

    Orders and stored features are split by the same approximate key filter. Its few false positives are also
    recomputed from their full order history, and the remaining customers are not shuffled.
    """
    table = "customer_features"
    warehouse = store.warehouse
    if table not in warehouse:
        warehouse.replace(
            table,
            features.build_features_from_stored(
                store.orders(), features.profiles_of_stored
            ),
        )
        return
    affected_keys = stage(changes.touched("customer_key"))
    candidate_orders, _ = split_by_candidate_keys(store.orders(), affected_keys)
    _, unaffected = split_by_candidate_keys(
        features.without_recency(warehouse.read(table)), affected_keys
    )
    recomputed = stage(
        features.without_recency(features.profiles_of_stored(candidate_orders))
    )
    warehouse.replace(
        table,
        features.with_recency(unaffected.union(recomputed)).select(
            *features.FEATURE_COLUMNS
        ),
    )


def daily_sales(store: OrderStore, changes: OrderChanges) -> None:
    """Update order counts, revenue, discount and profit by day and region."""
    deltas = metrics.aggregate_signed_daily_sales(
        _get_signed_orders(store, changes, "daily_sales")
    )
    merge_deltas(
        store.warehouse, "daily_sales", metrics.DAILY_KEYS, deltas, count="total_orders"
    )


def discount_levels(store: OrderStore, changes: OrderChanges) -> None:
    """Update the report by discount level, using a state table to track the distinct customers in each level."""
    warehouse = store.warehouse
    totals_table = "discount_level_totals"
    key_columns = ["discount_pct", "customer_key"]
    customer_deltas = metrics.aggregate_signed_orders(
        _get_signed_orders(store, changes, totals_table), key_columns
    )
    applied_deltas = merge_deltas(
        warehouse,
        f"{totals_table}_customers",
        key_columns,
        customer_deltas,
        "total_orders",
    )
    level_deltas = applied_deltas.groupBy("discount_pct").agg(
        *metrics.rollup_sums(), F.sum("presence").alias("total_customers")
    )
    merge_deltas(
        warehouse, totals_table, ["discount_pct"], level_deltas, "total_orders"
    )
    warehouse.replace(
        "discount_levels", reports.level_report(warehouse.read(totals_table))
    )


def _replace_by_key(
    store: OrderStore, table: str, affected_keys: DataFrame, recomputed: DataFrame
) -> None:
    """Upsert the ``recomputed`` rows for ``affected_keys``, deleting any key without a recomputed row."""
    updates = affected_keys.join(recomputed, affected_keys.columns, "left")
    store.warehouse.merge(
        table, affected_keys.columns, updates, deleted=col("total_orders").isNull()
    )


def _get_signed_orders(
    store: OrderStore, changes: OrderChanges, table: str
) -> DataFrame:
    """Return changed orders with a ``sign`` (1 added, -1 removed), or all orders as added if ``table`` is missing."""
    if table not in store.warehouse:
        return store.orders().withColumn("sign", lit(1))
    return (
        changes.added()
        .withColumn("sign", lit(1))
        .union(changes.removed().withColumn("sign", lit(-1)))
    )
