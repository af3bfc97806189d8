"""Test the physical plan properties that determine whether a query scales to large data."""

import re

import pytest

from marginlens.customers import queries as customers
from marginlens.operators import staging
from marginlens.orders import queries as orders
from marginlens.plans import queries as plans
from marginlens.sales import queries as sales
from tests.comparison import get_physical_plan

SHUFFLE_COUNTS = {
    orders.valid_orders: 0,
    orders.csv_rejected_lines: 0,
    orders.read_orders: 1,
    sales.category_performance: 3,
    sales.discount_by_product: 3,
    sales.monthly_sales_trend: 3,
    customers.discount_and_margin_labels: 2,
    customers.customer_favorites: 3,
}


@pytest.mark.parametrize("query", SHUFFLE_COUNTS)
def test_plan_has_only_expected_hash_partitioned_shuffles(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert (
        re.findall(r"Exchange (\w+)", plan)
        == ["hashpartitioning"] * SHUFFLE_COUNTS[query]
    )
    assert not re.search("Expand|Join|Python", plan)


@pytest.fixture
def staged_plans(monkeypatch, spark):
    """Capture the physical plan of each table staged during a test. Checkpointing raises, since it would hide the plan."""
    captured_plans = []
    original_through_table = staging._through_table

    def capture_plan(df, folder):
        captured_plans.append(get_physical_plan(df))
        return original_through_table(df, folder)

    monkeypatch.setattr(staging, "_through_table", capture_plan)
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    return captured_plans


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (customers.customer_features, [3]),
        (customers.customer_segments, [3]),
        (customers.rfm_scores, [2]),
        (customers.discount_by_customer_segment, [2, 1]),
        (plans.rebuild_all_datasets, []),
    ],
)
def test_staged_plans_have_expected_shuffle_counts(
    spark, small_dir, staged_plans, query, shuffles
):
    query(spark, small_dir)
    assert [
        plan.count("Exchange hashpartitioning") for plan in staged_plans
    ] == shuffles
    assert not re.search("Expand|Join|Python|SinglePartition", "".join(staged_plans))


def test_validation_is_pushed_down_and_partial_deduplication_precedes_shuffle(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    pre_shuffle_plan = get_physical_plan(orders.read_orders(spark, small_dir)).split(
        "Exchange"
    )[1]
    assert re.search(r"WindowGroupLimit .*Partial", pre_shuffle_plan)
    assert re.search(r"PushedFilters: \[.*GreaterThan\(quantity,0\)", pre_shuffle_plan)


def test_rfm_scoring_does_not_sort_or_shuffle_customers(spark, small_dir):
    assert not re.search(
        "Exchange|Sort|Window",
        get_physical_plan(customers.rfm_scores(spark, small_dir)),
    )


def test_cube_expands_aggregates_instead_of_customer_rows(spark, small_dir):
    (expand_node,) = re.findall(
        "Expand .*", get_physical_plan(sales.dashboard_cube(spark, small_dir))
    )
    assert "customer_key" not in expand_node


def test_date_range_filter_prunes_month_partitions(spark, small_dir):
    assert re.search(
        r"PartitionFilters: \[[^]]*order_month",
        get_physical_plan(orders.clean_date_slice(spark, small_dir)),
    )


def test_lookup_predicates_are_pushed_down_to_scan(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    plan = get_physical_plan(orders.raw_record_lookup(spark, small_dir))
    assert "In(order_id" in plan and "In(customer_name" in plan
