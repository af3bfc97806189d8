"""Test queries expressible in SQL, whose results must match DuckDB exactly."""

import pytest

from marginlens.customers import queries as customers
from marginlens.orders import queries as orders
from marginlens.plans import queries as plans
from marginlens.sales import queries as sales
from marginlens.streaming import queries as streaming

# These queries salt hot keys or carry running totals across partitions only on large inputs.
SIZE_DEPENDENT_QUERIES = [
    orders.raw_record_lookup,
    orders.invalid_order_records,
    orders.duplicate_order_audit,
    orders.unit_price_outliers,
    sales.dashboard_filter_kpis,
    customers.top_products_by_segment,
    customers.customer_order_timeline,
    customers.customer_value_concentration,
    customers.shared_name_audit,
    customers.resolve_customer_identities,
    plans.refresh_customer_features,
    streaming.stream_corrected_orders,
]


def test_summary_reports_are_sorted(spark, small_dir):
    levels = [
        row.discount_pct for row in sales.discount_by_level(spark, small_dir).collect()
    ]
    spending = [
        row.total_spending
        for row in customers.customer_segment_summary(spark, small_dir).collect()
    ]
    assert levels == sorted(levels)
    assert spending == sorted(spending, reverse=True)
