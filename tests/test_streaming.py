"""Streaming output is independent of arrival order, batch boundaries, redeliveries and restarts."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marginlens.customers.segments import segment_customers
from marginlens.orders.queries import read_orders
from marginlens.sources.filesystem import Folder
from marginlens.sources.schemas import CORRECTION_SCHEMA, FEED_MESSAGE_SCHEMA
from marginlens.sources.tables import stream_table
from marginlens.sources.warehouse import Warehouse
from marginlens.streaming import monitors, orders, sql
from marginlens.streaming.job import JobChain
from tests.builders import make_arrow_table, make_correction, make_message
from tests.comparison import assert_matches_sql

NUM_DELIVERIES = 3


class StreamInputFolder:
    """A streaming input directory that receives the feed and corrections out of order, in several deliveries."""

    def __init__(self, spark, source: str, folder) -> None:
        self.spark = spark
        self.source = source
        self.folder = folder
        self.path = str(folder)
        for table in ("order_feed", "order_corrections"):
            (folder / f"{table}.parquet").mkdir(parents=True)
        (folder / "order_records.parquet").symlink_to(f"{source}/order_records.parquet")

    def deliver(self, delivery_index: int) -> None:
        for table in ("order_feed", "order_corrections"):
            rows = pq.read_table(f"{self.source}/{table}.parquet")
            delivery_indices = np.random.default_rng(0).integers(
                NUM_DELIVERIES, size=len(rows)
            )
            self.put(
                table, delivery_index, rows.filter(delivery_indices == delivery_index)
            )

    def put(self, table: str, file_index: int, rows: pa.Table) -> None:
        pq.write_table(rows, self.folder / "upload")
        (self.folder / "upload").rename(
            self.folder / f"{table}.parquet" / f"{file_index}.parquet"
        )

    def stream(self, table: str = "order_feed"):
        return stream_table(self.spark, self.path, table)


@pytest.fixture
def inbox(spark, awkward_dir, tmp_path):
    return StreamInputFolder(spark, awkward_dir, tmp_path / "data")


@pytest.fixture
def run_with_stops(inbox, monkeypatch):
    """Run a job after each delivery, failing and retrying one batch just before its commit and another just after."""
    original_publish = Folder.publish_text

    def fail_before_commit(*_):
        raise RuntimeError("stopped by the test")

    def fail_after_commit(*args):
        original_publish(*args)
        fail_before_commit()

    def run(job) -> None:
        for delivery_index, failing_publish in enumerate(
            (None, fail_before_commit, fail_after_commit)
        ):
            inbox.deliver(delivery_index)
            if failing_publish:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped by"
                ):
                    patch.setattr(Folder, "publish_text", failing_publish)
                    job.catch_up()
            job.catch_up()

    return run


def test_clean_orders(warehouse, inbox, run_with_stops):
    job = orders.clean_orders(warehouse, inbox.stream())
    run_with_stops(job)
    # The state must include the replayed batch, even though its output was not written again.
    inbox.put(
        "order_feed",
        NUM_DELIVERIES,
        pq.read_table(inbox.folder / "order_feed.parquet" / "0.parquet"),
    )
    assert_matches_sql(
        job.catch_up().read(orders.LIVE_ORDERS_TABLE), sql.LIVE_ORDERS, inbox.path
    )


def test_discount_levels_and_customer_labels(warehouse, inbox, run_with_stops):
    reports = [orders.discount_levels, orders.customer_labels]
    run_with_stops(orders.build_live_reports_chain(warehouse, inbox.stream(), reports))
    assert_matches_sql(warehouse.read("discount_levels"), sql.LIVE_LEVELS, inbox.path)
    assert_matches_sql(
        warehouse.read("customer_labels"), sql.CUSTOMER_LABELS, inbox.path
    )


def test_segment_sales(spark, warehouse, inbox, run_with_stops):
    job = orders.segment_sales(
        warehouse,
        inbox.stream(),
        lambda: segment_customers(read_orders(spark, inbox.path)),
    )
    run_with_stops(job)
    assert_matches_sql(warehouse.read("segment_sales"), sql.SEGMENT_SALES, inbox.path)


def test_daily_sales(warehouse, inbox, run_with_stops):
    run_with_stops(orders.daily_sales(warehouse, inbox.stream()))
    assert_matches_sql(warehouse.read("daily_sales"), sql.DAILY_SALES, inbox.path)
    assert_matches_sql(
        warehouse.read(orders.LATE_MESSAGES_TABLE), sql.LATE_MESSAGES, inbox.path
    )


def test_quality_monitor(warehouse, inbox, run_with_stops):
    run_with_stops(monitors.build_quality_monitor_job(warehouse, inbox.stream()))
    assert_matches_sql(
        monitors.read_hourly_quality(warehouse), sql.HOURLY_QUALITY, inbox.path
    )


def test_corrected_orders(warehouse, inbox, run_with_stops):
    run_with_stops(
        monitors.build_corrected_orders_job(
            warehouse, inbox.stream(), inbox.stream("order_corrections")
        )
    )
    assert_matches_sql(
        warehouse.read(monitors.CORRECTED_ORDERS_TABLE),
        sql.CORRECTED_ORDERS,
        inbox.path,
    )


def test_running_stream_retracts_superseded_order(warehouse, inbox):
    messages = [
        make_message(1, "2025-01-01", 7, discount="20"),
        make_message(2, "2025-06-01", 7, order_date="2023-01-01"),
    ]
    running_job = orders.build_live_reports_chain(
        warehouse, inbox.stream(), [orders.discount_levels]
    ).follow("100 milliseconds")
    try:
        for index, expected_pct in enumerate((20, 0)):
            inbox.put(
                "order_feed",
                index,
                make_arrow_table([messages[index]], FEED_MESSAGE_SCHEMA),
            )
            running_job.processAllAvailable()
            assert warehouse.read("discount_levels").select(
                "discount_pct", "total_customers"
            ).collect() == [(expected_pct, 1)]
    finally:
        running_job.stop()


@pytest.fixture
def rows_handled(spark, monkeypatch):
    """Return a function that totals the active streams' input rows, updated state rows and table rows read or written."""
    io_row_counts = []
    original_paths = Warehouse._paths
    original_write = Warehouse._write

    def counting_paths(warehouse, folders):
        io_row_counts.extend(
            ds.dataset(path).count_rows() for path in original_paths(warehouse, folders)
        )
        return original_paths(warehouse, folders)

    def counting_write(warehouse, *args):
        counting_paths(warehouse, [folder := original_write(warehouse, *args)])
        return folder

    def count_processed_rows() -> int:
        batches = [
            progress
            for query in spark.streams.active
            for progress in query.recentProgress
        ]
        updated_state_rows = sum(
            operator.numRowsUpdated
            for batch in batches
            for operator in batch.stateOperators
        )
        return (
            sum(io_row_counts)
            + sum(batch.numInputRows for batch in batches)
            + updated_state_rows
        )

    monkeypatch.setattr(Warehouse, "_paths", counting_paths)
    monkeypatch.setattr(Warehouse, "_write", counting_write)
    return count_processed_rows


def test_late_redelivery_does_not_reread_earlier_messages(
    warehouse, inbox, rows_handled
):
    def send_batch(file_index: int, ids) -> None:
        inbox.put(
            "order_feed",
            file_index,
            make_arrow_table(
                [make_message(n, "2024-03-02", n) for n in ids], FEED_MESSAGE_SCHEMA
            ),
        )
        running_job.processAllAvailable()

    running_job = monitors.build_quality_monitor_job(warehouse, inbox.stream()).follow(
        "100 milliseconds"
    )
    try:
        send_batch(0, range(2_000))
        baseline_count = rows_handled()
        send_batch(1, [0, 2_000])
        assert rows_handled() - baseline_count < 20
    finally:
        running_job.stop()
    assert monitors.read_hourly_quality(warehouse).select(
        "deliveries", "messages"
    ).collect() == [(2_002, 2_001)]


def test_small_batch_cost_is_independent_of_history_size(
    spark, small_dir, tmp_path, rows_handled, configure
):
    configure({"spark.sql.shuffle.partitions": 1})
    segments_df = segment_customers(read_orders(spark, small_dir))

    def measure_rows_per_batch(history_size: int, num_batches: int) -> float:
        inbox = StreamInputFolder(spark, small_dir, tmp_path / str(history_size))
        id_counter = count()
        warehouses = (
            Warehouse(spark, f"{inbox.path}/job{job_index}") for job_index in count()
        )
        jobs = [
            orders.clean_orders(next(warehouses), inbox.stream()),
            orders.build_live_reports_chain(
                next(warehouses),
                inbox.stream(),
                [orders.discount_levels, orders.customer_labels],
            ),
            orders.daily_sales(next(warehouses), inbox.stream()),
            orders.segment_sales(next(warehouses), inbox.stream(), lambda: segments_df),
            monitors.build_corrected_orders_job(
                next(warehouses), inbox.stream(), inbox.stream("order_corrections")
            ),
        ]

        def send_batch(batch_size: int) -> None:
            new_ids = [next(id_counter) for _ in range(batch_size)]
            messages = [
                make_message(
                    n, "2024-03-02", n, customer_name=f"c{n}" if n % 3 else "Guest"
                )
                for n in new_ids
            ]
            cancellations = [
                make_correction(n, "2024-03-03", "cancel", n) for n in new_ids
            ]
            inbox.put(
                "order_feed",
                new_ids[0],
                make_arrow_table(messages, FEED_MESSAGE_SCHEMA),
            )
            inbox.put(
                "order_corrections",
                new_ids[0],
                make_arrow_table(cancellations, CORRECTION_SCHEMA),
            )
            running_job.processAllAvailable()

        running_job = JobChain(jobs).follow("200 milliseconds")
        try:
            send_batch(history_size)
            baseline_count = rows_handled()
            for _ in range(num_batches):
                send_batch(6)
            return (rows_handled() - baseline_count) / num_batches
        finally:
            running_job.stop()

    # Over many batches, compaction also rewrites each new row once or twice, but never the historical rows.
    assert measure_rows_per_batch(
        history_size=4_000, num_batches=17
    ) <= 1.6 * measure_rows_per_batch(history_size=400, num_batches=1)
