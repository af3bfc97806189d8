"""Tests that each estimate is within its documented error bound of the exact result."""

import math

import numpy as np
import pandas as pd
import pytest

from marginlens.customers.scores import SCORE_COLUMNS
from marginlens.estimates import queries, sampling, sketches
from marginlens.orders.queries import read_orders
from tests.builders import make_clean_orders
from tests.comparison import assert_same_rows, group_rows


def test_approx_customer_reach_is_within_five_percent(spark, medium_dir, known_orders):
    year = known_orders.order_year.astype(str)
    periods = (
        known_orders.order_month_year,
        year + "-Q" + known_orders.order_date.dt.quarter.astype(str),
        year,
        "all",
    )
    orders_by_group = group_rows(
        pd.concat([known_orders.assign(period=period) for period in periods]),
        "category",
        "period",
    )
    estimates = queries.approx_customer_reach(spark, medium_dir).collect()
    assert len(estimates) == len(orders_by_group)
    for row in estimates:
        orders = orders_by_group[row.category, row.period]
        assert row.total_orders == len(orders)
        assert row.approx_customers == pytest.approx(
            orders.customer_key.nunique(), rel=0.05, abs=2
        )


def test_approx_rfm_scores_are_within_one_percent_of_their_quintile(
    spark, medium_dir, known_orders
):
    scored_pdf = (
        queries.approx_rfm_scores(spark, medium_dir)
        .toPandas()
        .set_index("customer_key")
    )
    customers = known_orders.groupby("customer_key")
    assert len(scored_pdf) == customers.ngroups
    measures = (
        customers.order_date.max(),
        customers.size(),
        customers.net_sales.sum().round(2),
    )
    for column, measure in zip(SCORE_COLUMNS, measures):
        score = scored_pdf[column][measure.index]
        assert ((measure.rank(method="min") - 1) / len(score) <= score / 5 + 0.01).all()
        assert (measure.rank(method="max") / len(score) >= (score - 1) / 5 - 0.01).all()
        assert score.groupby(measure).nunique().max() == 1
        assert score.groupby(measure).first().is_monotonic_increasing


def test_margin_percentiles_are_within_one_percent_by_rank(
    spark, medium_dir, known_orders
):
    orders_by_group = group_rows(
        known_orders.dropna(subset="profit_margin_pct"), "category", "discount_pct"
    )
    estimates = queries.approx_margin_percentiles(spark, medium_dir).collect()
    assert len(estimates) == len(orders_by_group)
    for row in estimates:
        margins = orders_by_group[
            row.category, float(row.discount_pct)
        ].profit_margin_pct.round(2)
        assert row.total_orders == len(margins)
        for quantile, estimate in zip(
            (0.05, 0.5, 0.95), map(float, (row.p05, row.p50, row.p95))
        ):
            assert (margins == estimate).any()
            assert (
                (margins < estimate).mean() - 0.01
                <= quantile
                <= (margins <= estimate).mean() + 0.01
            )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, as_if_large):
    orders = spark.range(0, 200_000, numPartitions=8).selectExpr(
        """CASE WHEN id % 1000 = 1 THEN 'just heavy' WHEN id % 2500 = 3 THEN 'too light'
                WHEN id % 2 = 0 THEN 'guest' ELSE string(id) END AS customer_key""",
        "CASE WHEN id < 200 THEN '' WHEN id % 2 = 0 THEN string(id) END AS product_name",
    )
    approx_counts = {
        (row.dimension, row.label): row.approx_orders
        for row in sketches.heavy_hitters(orders).collect()
    }
    exact_counts = {
        ("customer", "guest"): 100_000,
        ("customer", "just heavy"): 200,
        ("product", ""): 200,
    }
    assert approx_counts == pytest.approx(exact_counts, abs=100)


def test_stratified_sample_is_uniform_within_strata_and_deterministic(
    spark, medium_dir, known_orders
):
    sample = queries.stratified_order_sample(spark, medium_dir)
    weights = dict(sample.select("order_id", "sample_weight").collect())
    for stratum in group_rows(known_orders, "region", "discount_pct").values():
        is_sampled, stratum_size = stratum.order_id.isin(weights), len(stratum)
        sample_size = min(stratum_size, max(30, math.ceil(stratum_size / 100)))
        assert [weights[order_id] for order_id in stratum.order_id[is_sampled]] == [
            stratum_size / sample_size
        ] * sample_size
        for column in ("order_id", "order_date", "net_sales"):
            percentile_ranks = (stratum[column].rank() - 0.5) / stratum_size
            assert percentile_ranks[is_sampled].mean() == pytest.approx(
                0.5, abs=1.5 / math.sqrt(sample_size)
            )
    assert_same_rows(
        sampling.stratified_sample(read_orders(spark, medium_dir).repartition(7)),
        sample,
    )


def test_confidence_intervals_match_order_level_bootstrap(
    spark, medium_dir, known_orders
):
    intervals = {
        float(row.discount_pct): row
        for row in queries.margin_confidence_intervals(spark, medium_dir).collect()
    }
    orders_by_discount = {
        discount: rows
        for discount, rows in known_orders.groupby("discount_pct")
        if (rows.net_sales > 0).sum() >= 100
    }
    assert intervals.keys() == orders_by_discount.keys()
    rng = np.random.default_rng(5)
    for discount, orders in orders_by_discount.items():
        profit, sales = orders.profit.to_numpy(), orders.net_sales.to_numpy()
        resamples = (rng.integers(len(orders), size=len(orders)) for _ in range(4_000))
        margins = np.array(
            [
                100 * profit[indices].sum() / sales[indices].sum()
                for indices in resamples
            ]
        )
        assert intervals[discount].total_orders == len(orders)
        assert 0.005 <= (margins <= intervals[discount].margin_low).mean() <= 0.06
        assert 0.94 <= (margins <= intervals[discount].margin_high).mean() <= 0.995


def test_constant_margin_gives_zero_width_interval_and_min_sample_size_excludes_zero_sales(
    spark,
):
    constant_margin_rows = [
        {"sales": 10 * amount, "profit": amount} for amount in range(1, 101)
    ]
    below_threshold_rows = [{"discount": "5", "sales": amount} for amount in range(100)]
    (interval,) = sampling.margin_intervals(
        make_clean_orders(spark, constant_margin_rows + below_threshold_rows)
    ).collect()
    assert interval == (0, 100, 10, pytest.approx(10), pytest.approx(10))
