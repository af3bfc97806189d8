"""Consolidate all order sources into one clean table and reconcile each month against its previous figures.

An order has three states: *previous* (raw records only), *delivered* (after deduplicating the raw records, CSV exports
and feed with equal source priority), and *final* (after applying its latest valid correction).
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from marginlens.functions.money import money, coalesce_zero
from marginlens.operators.sieves import split_candidate_duplicates
from marginlens.operators.sizing import estimate_task_count
from marginlens.operators.staging import ScratchSpace
from marginlens.orders.cleaning import (
    ORDER_FIELDS,
    dedup_sort_key,
    filter_valid_corrections,
    filter_valid_records,
)
from marginlens.plans import datasets
from marginlens.plans.ingest import REJECTED
from marginlens.sources import csv_lines
from marginlens.sources.schemas import RECORD_COLUMNS
from marginlens.sources.warehouse import Warehouse

RECONCILIATION = "monthly_reconciliation"


def consolidate(
    warehouse: Warehouse,
    records: DataFrame,
    parsed_lines: DataFrame,
    feed: DataFrame,
    corrections: DataFrame,
) -> DataFrame:
    """Overwrite all datasets, the CSV quarantine table and :data:`RECONCILIATION` in one commit.

    Returns the reconciliation, where each month's previous revenue plus its delivery and correction changes equals
    its final revenue. Logs the totals and the formula check for the final orders.
    """
    with ScratchSpace(warehouse.spark, "close") as scratch, warehouse.transaction():
        csv_records = scratch.stage(csv_lines.get_valid_records(parsed_lines))
        states = scratch.stage(
            _build_order_states(records, [csv_records, feed], corrections)
        )
        final_records = (
            states.filter("final IS NOT NULL")
            .select("order_id", "final.*")
            .select(*RECORD_COLUMNS)
        )
        datasets.build_from_deduplicated(
            warehouse,
            final_records,
            estimate_task_count(states),
            [*datasets.DATASETS, datasets.OVERALL],
        )
        warehouse.replace(REJECTED, csv_lines.get_rejected_lines(parsed_lines))
        warehouse.replace(
            RECONCILIATION, _reconcile(states, warehouse.read("monthly_sales_trend"))
        )
    datasets.log_validation_reports(
        warehouse, [datasets.OVERALL, "sales_formula_check"]
    )
    return warehouse.read(RECONCILIATION).orderBy("order_month_year")


def _build_order_states(
    records: DataFrame, batches: list[DataFrame], corrections: DataFrame
) -> DataFrame:
    """Return each order's previous, delivered and final state. A state is null if the order is absent from it.

    Most orders appear only once across all sources, so only candidate duplicates are shuffled, after partial
    aggregation.
    """

    def prepare_source(source: DataFrame, is_previous: bool) -> DataFrame:
        return filter_valid_records(source).select(
            "order_id", dedup_sort_key().alias("record"), lit(is_previous).alias("raw")
        )

    def date_and_sales(record: Column) -> Column:
        return struct(
            record["order_date"].alias("order_date"), record["sales"].alias("sales")
        )

    def build_state_columns(
        previous: Column, delivered: Column, change: Column
    ) -> list[Column]:
        final = when(change.isNull(), delivered).otherwise(change["record"])
        return [
            date_and_sales(previous).alias("previous"),
            date_and_sales(delivered).alias("delivered"),
            final.alias("final"),
        ]

    replacement = when(col("change_type") == "replace", dedup_sort_key()).alias(
        "record"
    )
    changes = filter_valid_corrections(corrections).select(
        "order_id", struct("changed_at", "change_id", replacement).alias("change")
    )
    sources = [
        prepare_source(records, True),
        *(prepare_source(batch, False) for batch in batches),
        changes,
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    candidate_duplicates, unique_rows = split_candidate_duplicates(combined, "order_id")
    raw_record = when(col("raw"), col("record"))
    record = col("record")
    change = col("change")
    deduplicated = candidate_duplicates.groupBy("order_id").agg(
        *build_state_columns(F.min(raw_record), F.min(record), F.max(change))
    )
    return unique_rows.select(
        "order_id", *build_state_columns(raw_record, record, change)
    ).union(deduplicated)


def _reconcile(states: DataFrame, trend: DataFrame) -> DataFrame:
    def select_month_and_sales(state: str) -> DataFrame:
        orders = states.select(f"{state}.*").dropna()
        return orders.selectExpr(
            f"{ORDER_FIELDS['order_month_year']} AS order_month_year",
            f"sales AS {state}",
        )

    revenue_columns = ("previous", "delivered", "net_revenue_after_discount")
    previous, delivered, final = (
        coalesce_zero(F.sum(column)) for column in revenue_columns
    )
    inputs = [
        select_month_and_sales("previous"),
        select_month_and_sales("delivered"),
        trend,
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), inputs)
        .groupBy("order_month_year")
        .agg(
            count("previous").alias("previous_orders"),
            previous.alias("previous_revenue"),
            money(delivered - previous).alias("delivery_change"),
            money(final - delivered).alias("correction_change"),
            *[
                coalesce(F.sum(column), lit(0)).alias(column)
                for column in ("total_orders", "total_customers")
            ],
            final.alias("net_revenue_after_discount"),
            coalesce_zero(F.sum("total_profit")).alias("total_profit"),
        )
    )
