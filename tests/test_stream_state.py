"""Streaming state is bounded by the number of buckets, and keys in the same bucket are tracked independently."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from marginlens.sources.schemas import FEED_MESSAGE_SCHEMA
from marginlens.sources.tables import stream_table
from marginlens.streaming import orders, sql, state
from tests.builders import make_arrow_table, make_message
from tests.comparison import assert_matches_sql

NUM_STATE_BUCKETS = 3


@pytest.fixture
def entries_after(spark, tmp_path, monkeypatch, configure):
    """Return a runner that sends 40 customers' orders, reassigns 10 to the first, and returns peak state rows per query."""
    configure({"spark.sql.shuffle.partitions": 1})
    monkeypatch.setattr(state, "STATE_ENTRIES", NUM_STATE_BUCKETS, raising=False)
    initial = [
        make_message(n, "2025-01-01", n * 1_000, customer_name=f"c{n}", discount="5")
        for n in range(40)
    ]
    updates = [
        make_message(
            -n, "2025-01-02", n * 1_000, customer_name="c0", order_date="2023-01-01"
        )
        for n in range(30, 40)
    ]
    (tmp_path / "order_feed.parquet").mkdir()

    def run(build_job) -> list[int]:
        running_job = build_job(
            stream_table(spark, str(tmp_path), "order_feed")
        ).follow("100 milliseconds")
        try:
            for file_index, messages in enumerate((initial, updates)):
                pq.write_table(
                    make_arrow_table(messages, FEED_MESSAGE_SCHEMA), tmp_path / "upload"
                )
                (tmp_path / "upload").rename(
                    tmp_path / "order_feed.parquet" / f"{file_index}.parquet"
                )
                running_job.processAllAvailable()
            return [
                max(
                    operator.numRowsTotal
                    for progress in query.recentProgress
                    for operator in progress.stateOperators
                )
                for query in running_job.queries
            ]
        finally:
            running_job.stop()

    return run


def test_segment_sales_state_is_bucketed(spark, warehouse, entries_after):
    customer_key = expr("md5('c' || id) AS customer_key")
    segments_df = spark.range(1, 500).select(
        customer_key, expr("IF(id < 20, 'early', 'late') AS customer_segment")
    )
    assert (
        entries_after(
            lambda feed_df: orders.segment_sales(
                warehouse, feed_df, lambda: segments_df
            )
        )[1]
        == NUM_STATE_BUCKETS
    )
    assert {row[:4] for row in warehouse.read("segment_sales").collect()} == {
        (None, 0, 10, 1),
        (None, 5, 1, 1),
        ("early", 5, 19, 19),
        ("late", 5, 10, 10),
    }


def test_sparse_order_ids_share_state_buckets(warehouse, entries_after, tmp_path):
    assert (
        entries_after(
            lambda feed_df: orders.build_live_reports_chain(
                warehouse, feed_df, [orders.discount_levels]
            )
        )
        == [NUM_STATE_BUCKETS] * 2
    )
    assert_matches_sql(
        warehouse.read("discount_levels"), sql.LIVE_LEVELS, str(tmp_path)
    )


def test_customers_in_same_bucket_are_labeled_independently(
    warehouse, entries_after, tmp_path
):
    assert (
        entries_after(
            lambda feed_df: orders.build_live_reports_chain(
                warehouse, feed_df, [orders.customer_labels]
            )
        )[1]
        == NUM_STATE_BUCKETS
    )
    assert_matches_sql(
        warehouse.read("customer_labels"), sql.CUSTOMER_LABELS, str(tmp_path)
    )


@pytest.mark.parametrize("report", [orders.customer_labels, orders.discount_levels])
def test_customer_state_update_receives_amounts_in_single_column(
    spark, warehouse, tmp_path, report
):
    pq.write_table(
        make_arrow_table([make_message(1, "2025-01-01", 1)], FEED_MESSAGE_SCHEMA),
        tmp_path / "order_feed.parquet",
    )
    job = orders.build_live_reports_chain(
        warehouse, stream_table(spark, str(tmp_path), "order_feed"), [report]
    ).jobs[-1]
    plan = job.stream._jdf.queryExecution().analyzed().toString()
    (input_columns,) = re.findall(
        r"FlatMapGroupsInPandasWithState update\((.*?)\)", plan
    )
    assert re.findall(r"(\w+)#", input_columns) == ["entry", "delta"]
