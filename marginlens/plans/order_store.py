"""A clean orders table that merges new records and corrections incrementally.

Each batch scans the table and writes only the changed orders. Stored rows are not shuffled as long as few of them
match the batch. Merges are idempotent, and the result does not depend on batch order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, struct, trim, when

from marginlens.operators.concurrency import run_concurrently
from marginlens.operators.joins import fits_broadcast, filter_by_keys
from marginlens.operators.ranking import get_first_per_group
from marginlens.operators.staging import materialize
from marginlens.orders.cleaning import (
    ORDER_COLUMNS,
    derive_orders,
    deduplicate_stored_records,
    deduplicate_records,
    dedup_sort_key,
    filter_valid_corrections,
)
from marginlens.sources.schemas import TEXT_COLUMNS
from marginlens.sources.warehouse import DEFAULT_LAYOUT, TableLayout, Warehouse

ORDERS = "current_orders"
CORRECTIONS = "applied_corrections"


@dataclass(frozen=True)
class OrderChanges:
    """A batch's change set: ``order_id`` and the clean row's ``before`` and ``after`` images, null if absent."""

    rows: DataFrame

    def added(self) -> DataFrame:
        return self.rows.filter("after IS NOT NULL").select("after.*")

    def removed(self) -> DataFrame:
        return self.rows.filter("before IS NOT NULL").select("before.*")

    def touched(self, *columns: Column | str) -> DataFrame:
        """Return the distinct values of ``columns`` across added and removed orders."""
        return self.added().union(self.removed()).select(*columns).distinct()


# Updates a stored report within the transaction that changed the orders.
ReportUpdater = Callable[["OrderStore", OrderChanges], None]


class OrderStore:
    """Maintains a warehouse's clean orders and updates ``reports`` in the same commit.

    Always open a warehouse with the same reports, starting from its first batch; omitted reports become stale.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        reports: Sequence[ReportUpdater] = (),
        layout: TableLayout = DEFAULT_LAYOUT,
    ) -> None:
        self.warehouse = warehouse
        self._reports = reports
        self._layout = layout

    def orders(self, *extra_columns: str) -> DataFrame:
        """Read the clean orders. Pass ``change_id`` to include the ID of the replacement applied to each, if any."""
        return self.warehouse.read(ORDERS).select(*ORDER_COLUMNS, *extra_columns)

    def merge(self, records: DataFrame) -> OrderChanges:
        """Upsert raw records with the same result as a full rebuild. Corrected orders are left unchanged."""
        null_change_id = {"change_id": lit(None).cast("long")}
        with self.warehouse.transaction():
            if ORDERS not in self.warehouse:
                return self._start_with(
                    deduplicate_stored_records(records).withColumns(null_change_id)
                )
            incoming = deduplicate_records(records).withColumns(null_change_id)
            if CORRECTIONS in self.warehouse:
                incoming = incoming.join(
                    self.warehouse.read(CORRECTIONS), "order_id", "left_anti"
                )
            joined = self._beside_stored(materialize(incoming))
            upserts = joined.filter(isnull("before") | (dedup_sort_key() < col("held")))
            return self._apply(upserts, cancelled=lit(False))

    def correct(self, corrections: DataFrame) -> OrderChanges:
        """Apply each order's latest valid ``replace`` or ``cancel``, unless a later one has already been applied."""
        valid_corrections = filter_valid_corrections(corrections)
        latest = get_first_per_group(
            valid_corrections, ["order_id"], [desc("changed_at"), desc("change_id")]
        )
        version = struct("changed_at", "change_id")
        with self.warehouse.transaction():
            if ORDERS not in self.warehouse:
                self._start_with(corrections.limit(0))
            if CORRECTIONS in self.warehouse:
                applied_versions = self.warehouse.read(CORRECTIONS).select(
                    "order_id", version.alias("in_force")
                )
                latest = latest.join(applied_versions, "order_id", "left").filter(
                    col("in_force").isNull() | (version > col("in_force"))
                )
            latest = materialize(latest)
            self.warehouse.merge(
                CORRECTIONS,
                ["order_id"],
                latest.select("order_id", "changed_at", "change_id"),
            )
            return self._apply(
                self._beside_stored(latest), cancelled=col("change_type") == "cancel"
            )

    def _beside_stored(self, records: DataFrame) -> DataFrame:
        """Left join the stored order as ``before`` and its source record's deduplication sort key as ``held``."""
        stored = self.warehouse.read(ORDERS)
        order_ids = records.select("order_id")
        if not fits_broadcast(order_ids):
            # Most orders in a batch are new, so shuffle only the IDs to find the few that already exist.
            order_ids = materialize(order_ids.join(stored, "order_id", "left_semi"))
        original_text = {
            column: coalesce(col("untrimmed")[column], column)
            for column in TEXT_COLUMNS
        }
        existing = (
            filter_by_keys(stored, order_ids)
            .withColumn("before", struct(*ORDER_COLUMNS))
            .withColumns(
                {
                    **original_text,
                    "discount": col("discount_pct"),
                    "sales": col("net_sales"),
                }
            )
            .select("order_id", "before", dedup_sort_key().alias("held"))
        )
        return records.join(existing, "order_id", "left")

    def _apply(self, updates: DataFrame, cancelled: Column) -> OrderChanges:
        changed_rows = materialize(
            _to_storage_rows(
                updates.withColumn("cancelled", cancelled), "before", "cancelled"
            )
        )
        self.warehouse.merge(
            ORDERS,
            ["order_id"],
            changed_rows,
            deleted=col("cancelled"),
            new=isnull("before"),
        )
        after = when(~col("cancelled"), struct(*ORDER_COLUMNS))
        return self._update_reports(changed_rows.withColumn("after", after))

    def _start_with(self, records: DataFrame) -> OrderChanges:
        stored = self.warehouse.replace(ORDERS, _to_storage_rows(records), self._layout)
        order_struct = struct(*ORDER_COLUMNS)
        return self._update_reports(
            stored.withColumns(
                {"before": when(lit(False), order_struct), "after": order_struct}
            )
        )

    def _update_reports(self, changed_rows: DataFrame) -> OrderChanges:
        changes = OrderChanges(changed_rows.select("order_id", "before", "after"))
        run_concurrently(
            self.warehouse.spark,
            [partial(updater, self, changes) for updater in self._reports],
        )
        return changes


def _to_storage_rows(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive clean rows, keeping the original of any trimmed text because later records are deduplicated against it."""
    untrimmed_columns = [
        when(trim(column) != col(column), col(column)).alias(column)
        for column in TEXT_COLUMNS
    ]
    return derive_orders(
        records.withColumn("untrimmed", struct(*untrimmed_columns)),
        "change_id",
        "untrimmed",
        *extra_columns,
    )
