"""Test that commits are atomic and that incrementally maintained tables match a full rebuild."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5

from marginlens.customers import features
from marginlens.operators.joins import BROADCAST_SETTING
from marginlens.orders.cleaning import clean_records
from marginlens.orders.lookup import MONTHLY_LAYOUT
from marginlens.orders.queries import STORED_ORDERS_SETTING, clean_orders
from marginlens.plans import (
    consolidation,
    datasets,
    export,
    ingest,
    maintained,
    vouchers,
)
from marginlens.plans.order_store import OrderStore
from marginlens.sales import reports
from marginlens.sales.queries import overall_summary
from marginlens.sources import warehouse as warehouse_module
from marginlens.sources.csv_lines import parse_csv_lines
from marginlens.sources.filesystem import Folder
from marginlens.sources.schemas import (
    CORRECTION_SCHEMA,
    CSV_LINE_SCHEMA,
    DISCOUNT_OFFER_SCHEMA,
)
from marginlens.sources.warehouse import Warehouse
from marginlens.streaming.queries import stream_daily_sales
from tests.builders import make_correction, make_csv_line, make_dataframe, make_record
from tests.comparison import assert_same_rows, get_physical_plan


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_):
    raise Stopped


def test_failed_transaction_rolls_back(spark, warehouse):
    with warehouse.transaction():
        warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Stopped), warehouse.transaction():
        warehouse.append("numbers", spark.range(2))
        warehouse.replace("others", spark.range(1))
        assert warehouse.read("numbers").count() == 5
        assert Warehouse(spark, warehouse.root).read("numbers").count() == 3
        stop()
    assert warehouse.names() == ["numbers"]
    assert warehouse.read("numbers").count() == 3
    assert len(warehouse.unused_folders()) == 2


def test_rerun_overwrites_or_resumes_when_warehouse_home_is_set(
    spark, small_dir, tmp_path, configure
):
    configure({warehouse_module.HOME_CONFIG_KEY: str(tmp_path)})
    for query in (clean_orders, stream_daily_sales):
        assert_same_rows(query(spark, small_dir), query(spark, small_dir))
    assert len(Warehouse(spark, f"{tmp_path}/clean-orders").unused_folders()) == 1
    assert Warehouse(spark, f"{tmp_path}/live-days").unused_folders() == []


def test_concurrent_write_conflict_fails_second_commit(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    with pytest.raises(FileExistsError), warehouse.transaction():
        warehouse.replace("numbers", spark.range(1))
        with concurrent_writer.transaction():
            concurrent_writer.replace("numbers", spark.range(2))
    assert warehouse.read("numbers").count() == 2


def test_claim_batch_skips_replay_and_rejects_checkpoint_reset(warehouse):
    with warehouse.transaction():
        assert [warehouse.claim_batch("feed", batch_id) for batch_id in (0, 1, 1)] == [
            True,
            True,
            False,
        ]
    with pytest.raises(RuntimeError, match="checkpoint"), warehouse.transaction():
        warehouse.claim_batch("feed", 0)


def test_large_batch_of_mostly_inserts_does_not_shuffle_stored_orders(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_SETTING: 500})
    first_batch = [make_record(order_id) for order_id in range(50)]
    second_batch = [
        make_record(order_id, order_date="2023-01-01") for order_id in range(48, 150)
    ]
    store = OrderStore(warehouse)
    for batch in (first_batch, second_batch):
        store.merge(make_dataframe(spark, batch))
    assert_same_rows(
        store.orders(), clean_records(make_dataframe(spark, first_batch + second_batch))
    )
    assert "hashpartitioning" not in get_physical_plan(store.orders())


def test_merge_applies_upserts_and_deletes_across_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FOLDED_AT_ONCE", 4)
    expected = {}
    for batch in (
        {"a": 1, None: 2},
        {None: 3, "b": 4},
        {"a": 0, "b": 5},
        {"a": 6, None: 0},
    ):
        batch_df = spark.createDataFrame(list(batch.items()), "key string, value int")
        with warehouse.transaction():
            warehouse.merge("values", ["key"], batch_df, deleted=col("value") == 0)
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert_same_rows(
            warehouse.read("values"),
            spark.createDataFrame(list(expected.items()), batch_df.schema),
        )
    assert len(warehouse.folders("values")) == 1


def test_small_deltas_are_compacted_without_rewriting_large_base(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FOLDED_AT_ONCE", 2)
    base_df = spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value")
    with warehouse.transaction():
        warehouse.replace("merged", base_df)
        warehouse.append("appended", base_df)
    base_dirs = {name: warehouse.folders(name)[0] for name in warehouse.names()}
    # Key 1 is deleted and then reinserted as new, which must not restore its original row.
    for key, value, is_new in (
        (1, 0, False),
        (1, 7, True),
        (-2, 8, True),
        (3, 0, False),
    ):
        delta_df = spark.range(1).selectExpr(f"{key}L AS key", f"{value}L AS value")
        with warehouse.transaction():
            warehouse.merge(
                "merged", ["key"], delta_df, deleted=col("value") == 0, new=is_new
            )
            warehouse.append("appended", delta_df)
    assert sorted(warehouse.read("merged").filter("key IN (1, -2, 3)").collect()) == [
        (-2, 8),
        (1, 7),
    ]
    assert [warehouse.read(name).count() for name in ("merged", "appended")] == [
        20_000,
        20_004,
    ]
    assert all(
        warehouse.folders(name)[0] == base_dir and len(warehouse.folders(name)) < 5
        for name, base_dir in base_dirs.items()
    )


def test_queries_read_stored_orders_when_configured(spark, warehouse, configure):
    datasets.build(
        warehouse,
        make_dataframe(spark, [make_record(1), make_record(2)]),
        [datasets.ORDERS],
    )
    configure({STORED_ORDERS_SETTING: warehouse.root})
    summary = overall_summary(spark, "no raw table is read")
    assert "Window" not in get_physical_plan(summary)
    assert summary.first().cleaned_orders == 2


def test_export_overwrites_previous_output_and_rolls_back_on_failure(
    spark, warehouse, monkeypatch, tmp_path
):
    def count_exported_rows() -> list[int]:
        names = (export.ORDER_EXTRACT, datasets.ORDERS, datasets.SEGMENTS)
        reader = spark.read.options(header=True, recursiveFileLookup=True)
        return [reader.csv(f"{tmp_path}/out/{name}").count() for name in names]

    def build_datasets(num_orders: int) -> None:
        datasets.build(
            warehouse,
            make_dataframe(
                spark,
                [make_record(n, customer_name=f"c{n}") for n in range(num_orders)],
            ),
        )

    def move_with_injected_failure(
        source: Folder, name: str, target: Folder, original_move=Folder.move
    ) -> None:
        (
            stop
            if name == datasets.SEGMENTS and "_drafts" in str(source)
            else original_move
        )(source, name, target)

    build_datasets(3)
    export.export_extracts(warehouse, f"{tmp_path}/out")
    build_datasets(2)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "move", move_with_injected_failure)
        export.export_extracts(warehouse, f"{tmp_path}/out")
    assert count_exported_rows() == [3, 3, 3]
    export.export_extracts(warehouse, f"{tmp_path}/out")
    assert count_exported_rows() == [2, 2, 2]


def test_consolidation_reconciles_each_month_and_is_idempotent(spark, warehouse):
    records = make_dataframe(spark, [make_record(1), make_record(2), make_record(3)])
    raw_lines = [
        "header",
        make_csv_line(1, order_date="2024-02-01", sales=40),
        "broken",
    ]
    lines_df = make_dataframe(
        spark,
        [
            {"file_name": "f", "line_no": n, "line": line}
            for n, line in enumerate(raw_lines, 1)
        ],
        CSV_LINE_SCHEMA,
    )
    feed = make_dataframe(spark, [make_record(4, sales=7, customer_name="Bo")] * 2)
    insert_correction = make_correction(
        2, "2025-01-01", "replace", 9, order_date="2024-04-01"
    )
    corrections = make_dataframe(
        spark,
        [make_correction(1, "2025-01-01", "cancel", 2), insert_correction],
        CORRECTION_SCHEMA,
    )
    for _ in range(2):
        reconciliation_df = consolidation.consolidate(
            warehouse, records, parse_csv_lines(lines_df), feed, corrections
        )
        assert reconciliation_df.collect() == [
            ("2024-02", 0, 0, 40, 0, 1, 1, 40, 15),
            ("2024-03", 3, 300, -93, -100, 2, 2, 107, 30),
            ("2024-04", 0, 0, 0, 100, 1, 1, 100, 15),
        ]
    assert set(warehouse.names()) > set(datasets.DATASETS)
    assert warehouse.read(ingest.REJECTED).collect() == [("f", 3, "broken", "shape")]


def test_vouchers_are_compared_to_control_group_or_quarantined(spark, warehouse):
    offers = [
        ("ann", 0, 10),
        ("ANN ", 0, 0),
        ("Ann", 0, 0),
        ("Ann", 5, 20),
        ("Bo", 5, 9),
        ("Cy", 5, 1),
        ("Ann", 5, None),
    ]
    rows = [
        dict(zip(DISCOUNT_OFFER_SCHEMA.names, (n, 1, *offer, 1, offer[2])))
        for n, offer in enumerate(offers)
    ]
    names = spark.createDataFrame([("ann",), ("bo",)], "customer_segment string")
    segments = names.withColumn("customer_key", md5("customer_segment"))
    assert vouchers.evaluate_offers(
        warehouse, make_dataframe(spark, rows, DISCOUNT_OFFER_SCHEMA), segments
    ).collect() == [
        ("ann", 0, 3, 1, 1, 3, 10, 0, 0, 0),
        ("ann", 5, 1, 1, 1, 1, 20, Decimal("0.67"), Decimal("16.67"), Decimal("16.67")),
        ("bo", 5, 1, 1, 1, 1, 9, None, None, None),
    ]
    reasons = warehouse.read(vouchers.QUARANTINE).select("offer_id", "reason")
    assert dict(reasons.collect()) == {5: "unknown customer", 6: "missing sales"}


def test_failed_build_publishes_nothing_and_rebuild_publishes_all_datasets(
    spark, warehouse, monkeypatch, tmp_path
):
    records = make_dataframe(
        spark,
        [
            make_record(order_id, customer_name=f"c{order_id % 3}")
            for order_id in range(5)
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setitem(datasets.ORDER_REPORTS, "region_performance", stop)
        datasets.build(warehouse, records, ["discount_by_level", "region_performance"])
    assert warehouse.names() == []

    inventory = datasets.rebuild_all(warehouse, records).collect()
    assert len(inventory) == 14
    assert {(row.net_total, row.profit_total) for row in inventory} == {
        (500, 75),
        (None, None),
    }

    assert [
        export.export_extracts(warehouse, f"{tmp_path}/extracts").count()
        for _ in range(2)
    ] == [5, 5]
    (csv_path,) = (tmp_path / "extracts" / "sales_formula_check").glob("*.csv")
    assert csv_path.read_text() == "total_rows,mismatch_rows,avg_difference\n5,0,0.00\n"


def test_incremental_reports_match_full_rebuild_after_each_batch(spark, warehouse):
    rebuild_by_report = {
        maintained.monthly_sales_trend: reports.by_month,
        maintained.customer_features: features.feature_table,
        maintained.discount_levels: reports.by_level,
    }
    store = OrderStore(warehouse, list(rebuild_by_report), MONTHLY_LAYOUT)
    first_batch = [
        make_record(1, customer_name="Leaves", order_date="2024-05-05", discount="20"),
        make_record(2, customer_name=" Zoe"),
    ]
    # Updating order 1 removes a customer, a month and a discount level. Order 2 is unchanged because a space sorts before a letter.
    second_batch = [
        make_record(1, order_date="2024-01-01"),
        make_record(2, customer_name="Al"),
        make_record(3),
        make_record(4, quantity=0),
    ]
    ingested_records = []
    for batch, expected_change_count in (
        (first_batch, 2),
        (second_batch, 2),
        (second_batch, 0),
    ):
        ingested_records += batch
        assert (
            store.merge(make_dataframe(spark, batch)).rows.count()
            == expected_change_count
        )
        orders = clean_records(make_dataframe(spark, ingested_records))
        assert_same_rows(store.orders(), orders)
        for report, rebuild in rebuild_by_report.items():
            assert_same_rows(warehouse.read(report.__name__), rebuild(orders))


def test_latest_corrections_take_precedence_over_late_arriving_data(spark, warehouse):
    store = OrderStore(warehouse, [maintained.daily_sales])
    newer_corrections = [
        make_correction(3, "2025-01-02", "cancel", 1),
        make_correction(4, "2025-01-02", "replace", 2, sales="7"),
    ]
    older_corrections = [
        make_correction(1, "2025-01-01", "replace", 1),
        make_correction(2, "2025-01-01", "cancel", 2),
    ]
    store.correct(make_dataframe(spark, newer_corrections, CORRECTION_SCHEMA))
    store.merge(
        make_dataframe(
            spark,
            [make_record(order_id, order_date="2020-01-01") for order_id in (1, 2, 3)],
        )
    )
    assert store.correct(
        make_dataframe(spark, older_corrections + newer_corrections, CORRECTION_SCHEMA)
    ).rows.isEmpty()

    orders = store.orders("change_id").select("order_id", "net_sales", "change_id")
    assert sorted(orders.collect()) == [(2, 7, 4), (3, 100, None)]
    assert (
        warehouse.read("daily_sales")
        .agg(F.sum("net_revenue_after_discount"))
        .first()[0]
        == 107
    )


def test_highly_compressed_base_is_not_compacted_with_small_deltas(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FOLDED_AT_ONCE", 4)
    with warehouse.transaction():
        warehouse.append("ones", spark.range(0).selectExpr("1 AS one"))
        warehouse.append(
            "ones", spark.range(5_000, numPartitions=1).selectExpr("1 AS one")
        )
        _, base_dir = warehouse.folders("ones")
        for _ in range(3):
            warehouse.append("ones", spark.range(1).selectExpr("1 AS one"))
    assert base_dir in warehouse.folders("ones")
    assert warehouse.read("ones").count() == 5_003
