"""Test sales reports on small inputs with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

from marginlens.sales import dashboard, discounts, reports, trends
from tests.builders import make_clean_orders


def test_zero_revenue_discount_level_has_null_margin_and_is_not_ranked_best(spark):
    rows = [
        {"discount": "0", "sales": "100", "profit": "30"},
        {"discount": "5", "sales": "300", "profit": "90"},
        {"discount": "100", "sales": "0", "profit": "-60"},
    ]
    levels_df = reports.by_level(make_clean_orders(spark, rows))
    percentages = levels_df.select(
        "profit_margin_pct", "revenue_share_pct", "profit_share_pct"
    ).collect()
    assert percentages == [(30, 25, 50), (30, 75, 150), (None, 0, -100)]
    assert sorted(
        row.discount_pct for row in reports.best_margin(levels_df).collect()
    ) == [0, 5]


def test_cube_counts_distinct_customers_and_separates_null_group_from_total(spark):
    rows = [
        {"region": None},
        {"region": "North"},
        {"region": "North"},
        {"region": "North", "customer_name": "Bo"},
    ]
    cells = dashboard.cube(make_clean_orders(spark, rows), ["region"]).collect()
    assert {row[:2]: row[2:4] for row in cells} == {
        ("all", None): (4, 2),
        ("region", None): (1, 1),
        ("region", "North"): (3, 2),
    }


def test_rolling_metrics_count_customer_as_active_for_30_days(spark):
    visits = [("Ann", 0), ("Bo", 29), ("Bo", 30), ("Ann", 31)]
    rows = [
        {"customer_name": name, "order_date": date(2024, 1, 1) + timedelta(days)}
        for name, days in visits
    ]
    rolling_df = trends.rolling_region_metrics(make_clean_orders(spark, rows)).orderBy(
        "order_date"
    )
    assert rolling_df.select("total_orders", "total_customers").collect() == [
        (1, 1),
        (2, 2),
        (2, 1),
        (3, 2),
    ]


def test_profit_bridge_separates_volume_discount_and_cost_effects(spark):
    rows = [
        {"order_date": "2020-06-01"},
        {
            "order_date": "2023-06-01",
            "quantity": 1,
            "discount": "10",
            "sales": "90",
            "profit": "30",
        },
        {
            "order_date": "2024-06-01",
            "quantity": 2,
            "discount": "20",
            "sales": "160",
            "profit": "45",
        },
    ]
    assert sorted(trends.profit_bridge(make_clean_orders(spark, rows)).collect()) == [
        ("Books", 2021, 0, -15, -15, 0, 0),
        ("Books", 2023, 30, 30, 30, 0, 0),
        ("Books", 2024, 45, 15, 30, -20, 5),
    ]


def test_profit_bridge_reconciles_to_total_when_categories_have_missing_years(spark):
    profits = {
        "Stays": (10, 20, 25),
        "Stops": (500, None, None),
        "Starts": (None, 70, 60),
        None: (3, None, 8),
    }
    rows = [
        {"category": category, "order_date": f"{year}-06-01", "profit": profit}
        for category, yearly_profits in profits.items()
        for year, profit in zip((2022, 2023, 2024), yearly_profits)
        if profit
    ]
    changes = (
        trends.profit_bridge(make_clean_orders(spark, rows))
        .groupBy("order_year")
        .sum("profit_change")
    )
    assert dict(changes.collect()) == {2023: 90 - 513, 2024: 93 - 90}


def test_profit_difference_with_zero_variance_is_not_significant(spark):
    rows = [
        {"discount": "0", "profit": "0.10"},
        {"discount": "5", "profit": "0.30"},
    ] * 30
    (result,) = discounts.compute_profit_significance(
        make_clean_orders(spark, rows).repartition(7)
    ).collect()
    assert result == ("Books", Decimal(5), 30, 30, 0.2, 0.0, None, False)
