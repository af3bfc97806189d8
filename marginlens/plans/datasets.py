"""Build the fourteen analysis datasets in dependency order from one snapshot of the raw records.

Clean orders and customer features are materialized before downstream reads, and customers are ranked once regardless
of the number of reports. Orders and features are bucketed identically by customer: nearly every report counts,
aggregates or joins on customers, so they all share a single shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from marginlens.customers import features, segments, summaries
from marginlens.functions.money import money, total
from marginlens.functions.names import customer_key
from marginlens.operators.concurrency import run_concurrently
from marginlens.operators.sizing import estimate_task_count
from marginlens.orders import audits, cleaning
from marginlens.sales import reports
from marginlens.sources.warehouse import TableLayout, Warehouse

log = logging.getLogger(__name__)

Builder = Callable[..., DataFrame]

ORDERS = "clean_orders"
FEATURES = "customer_features"
SEGMENTS = "customer_segments"
OVERALL = "overall_summary"

# Built from the clean orders.
ORDER_REPORTS = {
    "sales_formula_check": audits.formula_check,
    "category_performance": reports.by_sub_category,
    "discount_by_level": reports.by_level,
    "discount_by_category": reports.by_category_and_level,
    "discount_by_product": reports.by_product,
    "monthly_sales_trend": reports.by_month,
    "payment_mode_analysis": reports.by_payment_mode,
    "region_performance": reports.by_city,
}

# Built from the segments.
CUSTOMER_REPORTS = {
    "repeat_customer_summary": summaries.by_repeat_status,
    "customer_segment_summary": summaries.by_segment,
}

# Built from the clean orders, joined with their customers' segments.
JOINED_REPORTS = {"discount_by_customer_segment": summaries.levels_by_segment}

SEGMENT_REPORTS = (*CUSTOMER_REPORTS, *JOINED_REPORTS)
DATASETS = (ORDERS, *ORDER_REPORTS, FEATURES, SEGMENTS, *SEGMENT_REPORTS)

# Small tables for manually validating a build, mapped to their sort order.
VALIDATION_REPORTS = {
    OVERALL: (),
    "sales_formula_check": (),
    "discount_by_level": ("discount_pct", True),
    "customer_segment_summary": ("total_spending", False),
}

NET_COLUMNS = ("net_sales", "net_revenue_after_discount", "total_spending")
PROFIT_COLUMNS = ("profit", "total_profit")


def build(
    warehouse: Warehouse, records: DataFrame, names: Iterable[str] = DATASETS
) -> None:
    """Overwrite the named datasets and their dependencies in one commit. ``records`` should be read from storage."""
    build_from_deduplicated(
        warehouse,
        cleaning.deduplicate_stored_records(records),
        estimate_task_count(records),
        names,
    )


def build_from_deduplicated(
    warehouse: Warehouse,
    records: DataFrame,
    num_buckets: int,
    names: Iterable[str] = DATASETS,
) -> None:
    """Like :func:`build`, but take one valid record per order and write the orders to ``num_buckets`` buckets."""
    requested = set(names)
    unknown = requested - {*DATASETS, OVERALL}
    if unknown:
        raise ValueError(f"Unknown datasets: {sorted(unknown)}")
    customer_layout = TableLayout(bucket_by="customer_key", buckets=num_buckets)

    def write_dataset(name: str, builder: Builder, *inputs: DataFrame) -> DataFrame:
        return warehouse.replace(name, builder(*inputs))

    def make_write_steps(
        builders: Mapping[str, Builder], *inputs: DataFrame
    ) -> list[Callable[[], object]]:
        return [
            partial(write_dataset, name, builder, *inputs)
            for name, builder in builders.items()
            if name in requested
        ]

    def build_customer_datasets(orders: DataFrame) -> None:
        warehouse.replace(
            FEATURES, features.build_features_from_stored(orders), customer_layout
        )
        bucketed_segments = segments.build_segment_table(
            warehouse.read_bucketed(FEATURES)
        )
        stored_segments = warehouse.replace(SEGMENTS, bucketed_segments)
        # Unlike the stored copy, bucketed_segments is still co-partitioned with the orders.
        steps = make_write_steps(
            JOINED_REPORTS, orders, bucketed_segments
        ) + make_write_steps(CUSTOMER_REPORTS, stored_segments)
        run_concurrently(warehouse.spark, steps)

    with warehouse.transaction():
        orders = _write_bucketed_by_customer(warehouse, records, customer_layout)
        steps = make_write_steps({**ORDER_REPORTS, OVERALL: reports.overall}, orders)
        if requested & {FEATURES, SEGMENTS, *SEGMENT_REPORTS}:
            steps.insert(0, partial(build_customer_datasets, orders))
        run_concurrently(warehouse.spark, steps)


def rebuild_all(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Overwrite all datasets, log the validation reports and return the result of :func:`build_inventory`."""
    build(warehouse, records, [*DATASETS, OVERALL])
    log_validation_reports(warehouse, list(VALIDATION_REPORTS))
    return build_inventory(warehouse)


def read_sorted(warehouse: Warehouse, name: str) -> DataFrame:
    """Read one of the :data:`VALIDATION_REPORTS` in its configured sort order."""
    if not VALIDATION_REPORTS[name]:
        return warehouse.read(name)
    column, ascending = VALIDATION_REPORTS[name]
    return warehouse.read(name).orderBy(column, ascending=ascending)


def log_validation_reports(warehouse: Warehouse, names: Sequence[str]) -> None:
    """Collect and log the named :data:`VALIDATION_REPORTS`. The largest has only one row per discount level."""
    tables = run_concurrently(
        warehouse.spark, [read_sorted(warehouse, name).toPandas for name in names]
    )
    for name, table in zip(names, tables):
        log.info("%s\n%s", name, table.to_string(index=False))


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return each stored dataset's row count, net sales and profit. Monetary totals, where present, must all match."""

    def summarize(name: str) -> DataFrame:
        df = warehouse.read(name)
        return df.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            _sum_first_available_column(df, NET_COLUMNS).alias("net_total"),
            _sum_first_available_column(df, PROFIT_COLUMNS).alias("profit_total"),
        )

    return reduce(DataFrame.unionByName, map(summarize, DATASETS))


def _write_bucketed_by_customer(
    warehouse: Warehouse, records: DataFrame, layout: TableLayout
) -> DataFrame:
    """Write clean orders, rebalancing by bucket before deriving columns. Large buckets are split across tasks."""
    bucket = pmod(F.hash(customer_key("customer_name")), lit(layout.buckets))
    rebalanced = records.withColumn("bucket", bucket).hint("rebalance", col("bucket"))
    warehouse.replace(ORDERS, cleaning.derive_orders(rebalanced), layout)
    return warehouse.read_bucketed(ORDERS)


def _sum_first_available_column(df: DataFrame, candidates: Sequence[str]) -> Column:
    available = [column for column in candidates if column in df.columns]
    return total(available[0]) if available else money(lit(None))
