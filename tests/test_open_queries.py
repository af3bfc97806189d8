"""Test that estimates and models, which have no exact answer, return complete and finite results on edge-case input."""

import math

import pyarrow.parquet as pq
import pytest

from marginlens.cli import QUERIES
from marginlens.estimates import queries as estimates
from marginlens.models import queries as models
from marginlens.orders.queries import read_orders
from tests.awkward_rows import RECORDS
from tests.builders import make_arrow_table

# Columns that uniquely identify a row in each query's result.
KEY_COLUMNS_BY_QUERY = {
    estimates.approx_customer_reach: ("category", "period"),
    estimates.approx_rfm_scores: ("customer_key",),
    estimates.approx_margin_percentiles: ("category", "discount_pct"),
    estimates.approx_heavy_hitters: ("dimension", "label"),
    estimates.stratified_order_sample: ("order_id",),
    estimates.margin_confidence_intervals: ("discount_pct",),
    models.adjusted_discount_effect: ("outcome",),
    models.customer_clusters: ("customer_key",),
    models.order_margin_model: ("order_id",),
    models.repeat_purchase_model: ("customer_key",),
    models.customer_churn_model: ("customer_key",),
    models.customer_value_model: ("customer_key",),
    models.category_sales_forecast: ("category", "order_month_year"),
    models.promotion_recommendations: ("customer_key", "offer_rank"),
    models.targeted_discount_plan: ("customer_key",),
    models.split_shared_names: ("order_id",),
}


@pytest.mark.parametrize("query", KEY_COLUMNS_BY_QUERY)
def test_handles_edge_case_records(spark, tmp_path, query):
    pq.write_table(make_arrow_table(RECORDS), tmp_path / "order_records.parquet")
    rows = query(spark, str(tmp_path)).collect()
    assert rows or query is estimates.margin_confidence_intervals
    assert len(
        {tuple(row[column] for column in KEY_COLUMNS_BY_QUERY[query]) for row in rows}
    ) == len(rows)
    for row in rows:
        required_values = [
            value
            for column, value in row.asDict().items()
            if column not in ("region", "category")
        ]
        assert None not in required_values
        assert all(
            math.isfinite(value)
            for value in required_values
            if isinstance(value, float)
        )


@pytest.mark.parametrize("query", KEY_COLUMNS_BY_QUERY)
def test_handles_empty_tables(spark, empty_dir, query):
    null_effect_rows = [
        (outcome, 0, None, None) for outcome in ("quantity", "net_sales", "profit")
    ]
    assert query(spark, empty_dir).collect() == (
        null_effect_rows if query is models.adjusted_discount_effect else []
    )
