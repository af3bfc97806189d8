"""Stateful operators that emit retractions for replaced rows, which streaming aggregations do not provide.

A late message can supersede an order's record, and every report must then retract the old record's contribution.
Both operators use Spark's state store, so a micro-batch only accesses the state entries for its own keys.
Both also pre-aggregate each Arrow batch before the shuffle to limit skew from hot orders or customers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    from_json,
    lit,
    pmod,
    shiftright,
    to_json,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marginlens.functions.money import MONEY, money
from marginlens.orders.cleaning import (
    derive_orders,
    dedup_sort_key,
    filter_valid_records,
)

# Accessing a state entry costs as much as processing hundreds of rows, so keys are hashed into at most this many buckets.
# This value must not change when resuming from an existing checkpoint.
STATE_ENTRIES = 2**16
# Orders whose IDs differ only in this many low bits share a state bucket, because they tend to arrive together.
BLOCK_BITS = 5
# Sums are stored as integers scaled by 100.
HUNDREDTHS_TYPE = "decimal(38,0)"


def order_changes(feed: DataFrame) -> DataFrame:
    """Return a changelog of clean orders, with ``sign`` 1 for a new current record and -1 for a superseded one."""
    record = dedup_sort_key().withField("order_date", unix_date("order_date"))
    record_schema = feed.select(record).schema[0].dataType

    def upsert_records(best_records: dict[int, str], candidates: pd.DataFrame) -> None:
        def parse_sort_key(payload: str) -> list:
            return list(json.loads(payload, parse_float=Decimal).values())

        for order_id, candidate in zip(
            candidates["order_id"].tolist(), candidates["record"]
        ):
            current = best_records.setdefault(order_id, candidate)
            if candidate != current and parse_sort_key(candidate) < parse_sort_key(
                current
            ):
                best_records[order_id] = candidate

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            upsert_records(best_records := {}, batch)
            yield pd.DataFrame(
                {"order_id": best_records.keys(), "record": best_records.values()}
            )

    def update_state(
        bucket_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before = dict(zip(*state.get)) if state.exists else {}
        after = dict(before)
        for batch in batches:
            upsert_records(after, batch)
        added = [
            (order_id, payload, 1)
            for order_id, payload in after.items()
            if payload != before.get(order_id)
        ]
        if added:
            state.update((list(after), list(after.values())))
            retracted = [
                (order_id, before[order_id], -1)
                for order_id, _, _ in added
                if order_id in before
            ]
            yield pd.DataFrame(
                added + retracted, columns=["order_id", "record", "sign"]
            )

    changes = (
        filter_valid_records(feed)
        .select(
            "order_id", to_json(record, {"ignoreNullFields": "false"}).alias("record")
        )
        .mapInPandas(deduplicate_batches, "order_id long, record string")
        .withColumn("block", _get_state_bucket(shiftright("order_id", BLOCK_BITS)))
        .groupBy("block")
        .applyInPandasWithState(
            update_state,
            outputStructType="order_id long, record string, sign int",
            stateStructType="order_ids array<long>, records array<string>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    records = changes.withColumn("record", from_json("record", record_schema)).select(
        "order_id", "record.*", "sign"
    )
    return derive_orders(
        records.withColumn("order_date", date_from_unix_date("order_date")), "sign"
    )


def track_customer_sums(
    changes: DataFrame,
    cell: Column,
    amounts: dict[str, Column],
    segments: DataFrame | None = None,
) -> DataFrame:
    """Maintain running sums of ``amounts`` per customer and ``cell``.

    ``cell`` is a low-cardinality integer grouping key, such as a day or a discount level.
    For each customer changed by a micro-batch of :func:`order_changes`, emit the previous cells with ``sign`` -1 and
    the updated cells with ``sign`` 1. The first amount must be the order count: cells with no orders are dropped.
    ``segments`` is a stream of ``customer_key`` and ``customer_segment`` that arrives in full in the first micro-batch.
    """
    keys = ["customer_key", "customer_segment", "cell"]
    amount_names = list(amounts)
    signed_amounts = [
        (money(amount) * col("sign") * 100).cast(HUNDREDTHS_TYPE).alias(name)
        for name, amount in amounts.items()
    ]
    null_segment = lit(None).cast("string").alias("customer_segment")
    deltas = changes.select(
        "customer_key", null_segment, cell.cast("string").alias("cell"), *signed_amounts
    )
    if segments is not None:
        deltas = deltas.unionByName(segments, allowMissingColumns=True)

    def preaggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "sum") for name in amount_names])
            )
            yield from sums.rename_columns([*keys, *amount_names]).to_batches()

    def update_state(
        bucket_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        segment_by_customer, cells_by_customer = (
            map(json.loads, state.get) if state.exists else ({}, {})
        )
        updated_cells = {}
        zero_sums = [0] * len(amount_names)
        for batch in batches:
            for customer, segment, cell_key, *increments in json.loads(
                f"[{','.join(batch['delta'].tolist())}]"
            ):
                if cell_key is None:
                    segment_by_customer[customer] = segment
                    continue
                if customer not in updated_cells:
                    updated_cells[customer] = (
                        json.loads(cells_by_customer[customer])
                        if customer in cells_by_customer
                        else {}
                    )
                cells = updated_cells[customer]
                cells[cell_key] = [
                    total + int(increment)
                    for total, increment in zip(
                        cells.get(cell_key, zero_sums), increments
                    )
                ]
        changelog = []
        for customer, cells in updated_cells.items():
            segment, before = segment_by_customer.get(customer), cells_by_customer.get(
                customer, "{}"
            )
            after = cells_by_customer[customer] = json.dumps(
                {cell_key: sums for cell_key, sums in cells.items() if sums[0]}
            )
            if after != before:
                changelog += [
                    (customer, segment, *change)
                    for change in ((-1, before), (1, after))
                    if change[1] != "{}"
                ]
        state.update((json.dumps(segment_by_customer), json.dumps(cells_by_customer)))
        if changelog:
            yield pd.DataFrame(
                changelog, columns=["customer_key", "customer_segment", "sign", "cells"]
            )

    # Pack the fields into one JSON column, because Spark converts every column to pandas separately for each bucket.
    delta = to_json(
        array(*[col(name).cast("string") for name in (*keys, *amount_names)])
    )
    updated = (
        deltas.mapInArrow(preaggregate_batches, deltas.schema.toNullable())
        .select(
            _get_state_bucket(col("customer_key")).alias("entry"), delta.alias("delta")
        )
        .groupBy("entry")
        .applyInPandasWithState(
            update_state,
            outputStructType="customer_key string, customer_segment string, sign int, cells string",
            stateStructType="segments string, cells string",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    cells = explode(from_json("cells", f"map<string, array<{HUNDREDTHS_TYPE}>>")).alias(
        "cell", "sums"
    )
    output_types = [
        MONEY if dtype.startswith("decimal") else "long"
        for _, dtype in changes.select(*amounts.values()).dtypes
    ]
    sums = [
        (col("sums")[i] / 100).cast(output_types[i]).alias(name)
        for i, name in enumerate(amount_names)
    ]
    return updated.select("*", cells).select(
        *keys[:2], "sign", col("cell").cast("int").alias("cell"), *sums
    )


def _get_state_bucket(key: Column) -> Column:
    return pmod(xxhash64(key), lit(STATE_ENTRIES))
