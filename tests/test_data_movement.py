"""Tests for the shuffle volume and output of write jobs, and for the partition sizing of sorts."""

import gzip
import re

import pyarrow.parquet as pq
import pytest

from marginlens.customers import features, summaries
from marginlens.models import namesakes
from marginlens.operators import joins, sieves, sizing, staging
from marginlens.orders.cleaning import clean_records
from marginlens.plans import consolidation, datasets, export, maintained, queries, sql
from marginlens.plans.order_store import OrderStore
from marginlens.sales import dashboard
from marginlens.sources.csv_lines import parse_csv_lines
from marginlens.sources.schemas import (
    CORRECTION_SCHEMA,
    CSV_LINE_SCHEMA,
    FEED_MESSAGE_SCHEMA,
)
from marginlens.sources.warehouse import Warehouse
from tests.builders import (
    make_arrow_table,
    make_correction,
    make_dataframe,
    make_message,
    make_clean_orders,
    make_record,
)
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan

RECORDS = [
    make_record(n, customer_name=f"c{n % 50}" if n % 3 else "Guest", discount=n % 4 * 5)
    for n in range(200)
]


def count_shuffled_rows(df, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().catalogString()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each table, keyed by table name."""
    captured_writes = {}
    original_write = Warehouse._write

    def spy_write(warehouse, name, rows, layout):
        captured_writes[name] = rows
        return original_write(warehouse, name, rows, layout)

    monkeypatch.setattr(Warehouse, "_write", spy_write)
    return captured_writes


def test_export_avoids_shuffling_stored_orders_and_compresses_large_extracts(
    spark, warehouse, written, as_if_large, configure, tmp_path
):
    configure({export.PLAIN_ROWS_SETTING: 100})
    datasets.build(
        warehouse,
        make_dataframe(
            spark,
            [*RECORDS, make_record(200, city="", region=None, product_name='é,"\n"')],
        ),
    )
    for name in (*datasets.ORDER_REPORTS, datasets.FEATURES):
        assert not re.search(
            "Exchange .*customer_key", get_physical_plan(written[name])
        ), name
    orders = warehouse.read_bucketed(datasets.ORDERS)
    segments = warehouse.read(datasets.SEGMENTS).select(
        "customer_key", "repeat_status", "customer_segment"
    )
    assert (
        count_shuffled_rows(export.build_order_extract(orders, segments), "order_id")
        == 0
    )

    extract = export.export_extracts(warehouse, f"{tmp_path}/out")
    assert_same_rows(
        extract,
        warehouse.read(datasets.ORDERS)
        .join(segments, "customer_key")
        .select(extract.columns),
    )
    files = list((tmp_path / "out" / export.ORDER_EXTRACT).glob("part-*"))
    assert files and all(
        gzip.decompress(file.read_bytes()).startswith(b"order_id,") for file in files
    )
    assert list((tmp_path / "out" / datasets.SEGMENTS).glob("*.csv"))
    assert spark.sql("SHOW TABLES LIKE 'marginlens_*'").isEmpty()


def test_cube_sort_partitions_scale_with_cell_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 5)
    for num_customers in (30, 60):
        cube = dashboard.cube(
            make_clean_orders(
                spark, [{"customer_name": f"c{n}"} for n in range(num_customers)]
            )
        )
        assert re.search(
            rf"hashpartitioning\(customer_key#\d+, {num_customers // 5}\), REPARTITION_BY_NUM",
            get_physical_plan(cube),
        )


def test_consolidation_shuffles_only_conflicting_orders(spark, warehouse, monkeypatch):
    shuffle_counts = []
    original_through_table = staging._through_table

    def spy_through_table(rows, folder):
        shuffle_counts.append(count_shuffled_rows(rows, "product_name"))
        return original_through_table(rows, folder)

    monkeypatch.setattr(staging, "_through_table", spy_through_table)
    feed = make_dataframe(spark, [make_record(1, quantity=2), make_record(900)])
    lines = parse_csv_lines(make_dataframe(spark, [], CSV_LINE_SCHEMA))
    corrections = make_dataframe(
        spark,
        [make_correction(n, "2025-01-01", "cancel", n) for n in (2, 901)],
        CORRECTION_SCHEMA,
    )
    monthly_summary = consolidation.consolidate(
        warehouse, make_dataframe(spark, RECORDS), lines, feed, corrections
    )
    assert [row[:6] for row in monthly_summary.collect()] == [
        ("2024-03", 200, 20_000, 100, -100, 200)
    ]
    assert sum(shuffle_counts) == 4


def test_refresh_shuffles_each_order_at_most_once(
    spark, warehouse, written, as_if_large, monkeypatch
):
    # A filter this small yields false positives: customers unaffected by the batch also pass.
    monkeypatch.setattr(sieves, "FILTER_WORDS", 1)
    store = OrderStore(warehouse, [maintained.customer_features])
    store.merge(make_dataframe(spark, RECORDS))
    assert count_shuffled_rows(written["customer_features"], "customer_key") == 0
    assert count_shuffled_rows(written["customer_features"], "payment_mode") < len(
        RECORDS
    )

    late_records = [
        make_record(n, customer_name=f"new{n}", order_date="2023-01-01")
        for n in range(190, 210)
    ]
    store.merge(make_dataframe(spark, late_records))
    assert count_shuffled_rows(written["customer_features"], "favorite_category") == 0
    assert_same_rows(
        warehouse.read("customer_features"),
        features.feature_table(
            clean_records(make_dataframe(spark, RECORDS + late_records))
        ),
    )


def test_build_shuffles_only_duplicate_records_twice(spark, warehouse, written):
    records = make_dataframe(spark, [*RECORDS, make_record(1, order_date="2023-01-01")])
    datasets.build(warehouse, records, [datasets.ORDERS])
    assert (
        count_shuffled_rows(written[datasets.ORDERS], "product_name")
        <= len(RECORDS) + 2
    )
    assert_same_rows(warehouse.read_bucketed(datasets.ORDERS), clean_records(records))


def test_build_joins_orders_with_segments_without_shuffle_or_broadcast(
    spark, warehouse, written, as_if_large
):
    table_name = "discount_by_customer_segment"
    records = make_dataframe(spark, RECORDS)
    datasets.build(warehouse, records, [table_name])
    assert count_shuffled_rows(written[table_name], "customer_key") == 0
    assert "BroadcastExchange" not in get_physical_plan(written[table_name])
    assert_same_rows(
        warehouse.read(table_name), summaries.levels_by_segment(clean_records(records))
    )


def test_disambiguation_partitions_scale_with_city_count(spark, monkeypatch):
    plans = []
    original_connected_components = namesakes.connected_components

    def spy_connected_components(edges):
        plans.append(get_physical_plan(edges))
        return original_connected_components(edges)

    monkeypatch.setattr(namesakes, "connected_components", spy_connected_components)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2 * namesakes.CITY_ROW_WEIGHT)
    assert (
        namesakes.disambiguate_customers(
            make_clean_orders(spark, [{"city": f"town {n}"} for n in range(14)])
        ).count()
        == 14
    )
    assert re.search(
        r"hashpartitioning\(customer_key#\d+, 7\), REPARTITION_BY_NUM", plans[0]
    )


def test_merge_labels_orders_without_shuffling_unchanged_rows(
    spark, tmp_path, configure
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, joins.BROADCAST_SETTING: 500}
    )
    feed = [
        make_message(n, "2025-01-01", n, order_date="2023-01-01")
        for n in range(198, 228)
    ]
    pq.write_table(make_arrow_table(RECORDS), tmp_path / "order_records.parquet")
    pq.write_table(
        make_arrow_table(feed, FEED_MESSAGE_SCHEMA), tmp_path / "order_feed.parquet"
    )
    merged_df = queries.merge_feed_into_clean_orders(spark, str(tmp_path))
    assert count_shuffled_rows(merged_df, "product_name") == len(feed)
    assert_matches_sql(merged_df, sql.MERGED_ORDERS, str(tmp_path))
