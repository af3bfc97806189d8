"""Test models against brute-force solutions where an exact answer exists, and simple baselines on held-out orders."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from marginlens.customers.segments import segment_customers
from marginlens.models import (
    clusters,
    discount_plan,
    effects,
    forecast,
    namesakes,
    queries,
    recommendations,
    retention,
)
from marginlens.models.margins import backtest_margins
from marginlens.operators.staging import stage
from marginlens.orders.cleaning import get_latest_order_date
from marginlens.orders.queries import read_orders
from marginlens.sales.sql import CATEGORY_GROWTH
from tests.builders import make_clean_orders
from tests.comparison import assert_same_rows, connect_duckdb


def compute_roc_auc(outcome: pd.Series, score: pd.Series) -> float:
    n_pos = outcome.sum()
    return (score.rank()[outcome].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(outcome) - n_pos)
    )


def compute_mse(predicted, actual: pd.Series) -> float:
    return ((predicted - actual.astype(float)) ** 2).mean()


def collect_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("customer_key").sort_index()


@pytest.mark.parametrize(
    ("size", "items"),
    [(400, 1), (7_000, 2_400)],
    ids=["few terms", "thousands of terms"],
)
def test_adjusted_effect_matches_dummy_variable_regression(spark, size, items):
    rng = random.Random(2)
    rows = [
        {
            "customer_name": rng.choice(
                ["Guest", f"c{rng.randrange(8)}", f"alone{i % 400}"]
            ),
            "sub_category": rng.choice([None, "", *map(str, range(items))]),
            "order_date": f"2024-0{rng.randint(1, 3)}-15",
            "discount": rng.choice([0, 5, 20]),
            "quantity": rng.randint(1, 9),
            "sales": rng.randint(0, 500),
            "profit": rng.randint(-50, 90),
        }
        for i in range(size)
    ]
    orders = make_clean_orders(spark, rows)
    orders_pdf = orders.toPandas()
    dummies = pd.get_dummies(
        orders_pdf[["customer_key", "sub_category", "order_month_year"]], dummy_na=True
    )
    discount = orders_pdf.discount_pct.astype(float)
    outcomes = orders_pdf[list(effects.OUTCOMES)].astype(float)
    result = effects.estimate_adjusted_effect(orders).toPandas()
    assert list(result.outcome) == list(outcomes)
    assert list(result.raw_slope) == pytest.approx(np.polyfit(discount, outcomes, 1)[0])
    assert list(result.adjusted_slope) == pytest.approx(
        np.linalg.lstsq(np.c_[discount, dummies], outcomes)[0][0]
    )


def test_adjusted_effect_is_null_when_discount_is_collinear_with_customer(spark):
    rows = [
        {"customer_name": f"c{n % 3}", "discount": n % 3 * 5, "quantity": 1 + n % 3}
        for n in range(12)
    ]
    assert effects.estimate_adjusted_effect(make_clean_orders(spark, rows)).first() == (
        "quantity",
        12,
        pytest.approx(0.2),
        None,
    )


def test_clusters_converge_with_inertia_close_to_best_restart(
    spark, medium_dir, known_orders
):
    grouped = known_orders.groupby("customer_key")
    features = [
        np.log(grouped.age.min() + 1),
        np.log(grouped.size()),
        np.log1p(grouped.net_sales.sum()),
        grouped.discount_pct.mean(),
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features]
    )

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
                for k in set(labels)
            ]
        )

    def compute_kmeans_inertia(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(40):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    cluster_ids = collect_by_customer(
        queries.customer_clusters(spark, medium_dir)
    ).cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(5))
    assert (
        compute_squared_distances(cluster_ids).argmin(axis=1) == cluster_ids
    ).mean() >= 0.95
    assert compute_squared_distances(cluster_ids)[
        np.arange(len(cluster_ids)), cluster_ids
    ].sum() <= 1.1 * min(map(compute_kmeans_inertia, range(10)))


def test_few_distinct_feature_vectors_get_one_cluster_each(spark):
    rows = [{"customer_name": f"c{i}", "discount": i % 3} for i in range(9)]
    result = clusters.cluster_customers(
        segment_customers(make_clean_orders(spark, rows))
    )
    assert sorted(result.groupBy("cluster_id").count().collect()) == [
        (0, 3),
        (1, 3),
        (2, 3),
    ]


def test_margin_model_beats_median_baseline(spark, medium_dir, known_orders):
    predicted = queries.order_margin_model(spark, medium_dir).toPandas()
    actual = predicted.profit_margin_pct.astype(float)
    margins = known_orders.profit_margin_pct
    assert len(predicted) == margins[known_orders.age < 180].count()
    assert np.isfinite(predicted.predicted_margin_pct).all()
    baseline_error = (actual - margins[known_orders.age >= 180].median()).abs().median()
    assert (
        actual - predicted.predicted_margin_pct
    ).abs().median() <= 0.7 * baseline_error


def test_repeat_purchase_model_beats_category_baseline(spark, medium_dir, known_orders):
    grouped = (
        known_orders.sort_values(["order_date", "order_id"])
        .fillna({"category": "(none)"})
        .groupby("customer_key")
    )
    first_orders, second_orders = (
        grouped.nth(i).set_index("customer_key").sort_index() for i in (0, 1)
    )
    first_orders["repeated"] = first_orders.age - second_orders.age <= 180
    training = first_orders[first_orders.age >= 360]
    held_out = first_orders[first_orders.age.between(180, 359)]
    base_rate = training.repeated.mean()
    category_baseline = held_out.category.map(
        training.groupby("category").repeated.mean()
    ).fillna(base_rate)

    predicted = collect_by_customer(queries.repeat_purchase_model(spark, medium_dir))
    probability = predicted.repeat_probability
    repeated = held_out.repeated
    assert predicted.repeated.to_dict() == repeated.to_dict()
    assert compute_mse(probability, repeated) < compute_mse(base_rate, repeated)
    assert compute_roc_auc(repeated, probability) > compute_roc_auc(
        repeated, category_baseline
    )


def test_churn_model_beats_constant_baseline(spark, medium_dir, known_orders):
    recency = known_orders[known_orders.age >= 180].groupby("customer_key").age.min()
    churned = known_orders.groupby("customer_key").age.min()[recency.index] >= 180
    predicted = collect_by_customer(queries.customer_churn_model(spark, medium_dir))
    assert predicted.churned.to_dict() == churned.to_dict()
    assert compute_mse(predicted.churn_probability, churned) <= 0.85 * compute_mse(
        churned.mean(), churned
    )
    assert (
        compute_roc_auc(churned, predicted.churn_probability)
        >= compute_roc_auc(churned, recency) - 0.02
    )


def test_spending_model_beats_zero_and_previous_period_baselines(
    spark, medium_dir, known_orders
):
    predicted = collect_by_customer(queries.customer_value_model(spark, medium_dir))

    def compute_log_spending(min_age: int, max_age: int) -> pd.Series:
        spending = (
            known_orders[known_orders.age.between(min_age, max_age)]
            .groupby("customer_key")
            .net_sales.sum()
        )
        return np.log1p(spending.reindex(predicted.index, fill_value=0))

    actual = compute_log_spending(0, 179)
    np.testing.assert_allclose(
        np.log1p(predicted.actual_spending.astype(float)), actual
    )
    assert (predicted.predicted_spending >= 0).all()
    baseline_mse = min(
        compute_mse(0, actual), compute_mse(compute_log_spending(180, 359), actual)
    )
    assert (
        compute_mse(np.log1p(predicted.predicted_spending), actual)
        <= 0.9**2 * baseline_mse
    )


@pytest.mark.parametrize(
    "model", [retention.churn, retention.future_spending, backtest_margins]
)
def test_held_out_orders_do_not_leak_into_predictions(spark, small_dir, model):
    orders = read_orders(spark, small_dir)
    is_held_out = col("order_date") > orders.agg(F.max("order_date")).first()[
        0
    ] - timedelta(180)
    overrides = {
        "customer_key": lit("nobody"),
        "net_sales": lit(1),
        "profit_margin_pct": -col("profit_margin_pct"),
    }
    altered = orders.withColumns(
        {
            name: when(is_held_out, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    expected, actual = (
        result.drop(result.columns[1]) for result in map(model, (orders, altered))
    )
    assert_same_rows(actual, expected)


def test_forecast_beats_previous_quarter_mean(spark, large_dir):
    predicted = queries.category_sales_forecast(spark, large_dir).toPandas()
    with connect_duckdb(large_dir) as connection:
        monthly = (
            connection.sql(CATEGORY_GROWTH)
            .df()
            .rename(columns={"net_revenue_after_discount": "revenue"})
        )
    months = sorted(set(monthly.order_month_year))
    previous_quarter = monthly[monthly.order_month_year.isin(months[-6:-3])]
    baseline = (
        previous_quarter.groupby("category", dropna=False)
        .revenue.mean()
        .rename("baseline")
        .reset_index()
    )
    comparison = predicted.merge(monthly, on=["category", "order_month_year"]).merge(
        baseline, on="category"
    )

    assert sorted(set(comparison.order_month_year)) == months[-3:]
    np.testing.assert_allclose(
        comparison.actual_revenue.astype(float), comparison.revenue
    )
    errors = (
        comparison[["forecast_revenue", "baseline"]]
        .sub(comparison.revenue, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_revenue <= 0.75 * errors.baseline


def test_forecast_extrapolates_seasonality_and_growth(spark):
    rows = [
        {
            "order_date": f"{year}-{month:02}-01",
            "category": None,
            "sales": level * (3 if month == 2 else 1),
        }
        for year, level in ((2023, 100), (2024, 120))
        for month in range(1, 13)
    ]
    predicted = forecast.forecast_categories(
        make_clean_orders(spark, rows), months_ahead=2, held_out_months=0
    ).collect()
    revenues = {row.order_month_year: row.forecast_revenue for row in predicted}
    assert revenues == pytest.approx({"2025-01": 144, "2025-02": 432})


def test_recommendation_hit_rate_beats_popularity_baseline(
    spark, medium_dir, known_orders
):
    categorized = known_orders.dropna(subset="sub_category")
    history = categorized[categorized.age >= 180]
    held_out = categorized[categorized.age < 180]
    past_items, future_items = (
        pdf.groupby("customer_key").sub_category.apply(set).to_dict()
        for pdf in (history, held_out)
    )
    buyer_counts = history.groupby("sub_category").customer_key.nunique()
    popular_items = sorted(
        buyer_counts.index, key=lambda item: (-buyer_counts[item], item)
    )
    offers = queries.promotion_recommendations(spark, medium_dir).toPandas()
    recommended = offers.groupby("customer_key").sub_category.apply(set).to_dict()

    assert {
        customer: len(items - past_items[customer])
        for customer, items in recommended.items()
    } == dict.fromkeys(past_items, 3)
    returning = past_items.keys() & future_items.keys()
    best_sellers = {
        customer: [item for item in popular_items if item not in past_items[customer]][
            :3
        ]
        for customer in returning
    }
    model_hits, baseline_hits = (
        sum(not future_items[c].isdisjoint(top_items[c]) for c in returning)
        for top_items in (recommended, best_sellers)
    )
    assert model_hits > baseline_hits


def test_rare_co_purchased_item_outranks_thousands_of_more_popular_items(spark):
    unrelated = spark.range(2_100 * 35).selectExpr(
        "string(id) AS customer_key", "string(id % 2100) AS sub_category"
    )
    co_purchases = [
        (f"camper {i}", item) for i in range(30) for item in ("tent", "peg")
    ]
    purchases = unrelated.union(
        spark.createDataFrame([*co_purchases, ("novice", "tent")])
    )
    offers = recommendations.recommend(
        purchases.withColumn("order_date", lit(date(2024, 1, 1))), held_out_days=0
    )
    recommended = sorted(offers.where("customer_key = 'novice'").collect())
    assert [row.sub_category for row in recommended] == ["peg", "0", "1"]


@pytest.mark.parametrize(
    "items_per_part",
    [recommendations.ITEMS_PER_PART, 2],
    ids=["whole baskets", "in parts"],
)
def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(
    spark, monkeypatch, items_per_part
):
    monkeypatch.setattr(recommendations, "ITEMS_PER_PART", items_per_part)
    baskets = {"p": "abcde", "q": "abc", "r": "ae", "s": "b", "t": [None]}
    rows = [
        {"customer_name": name, "sub_category": item}
        for name, items in baskets.items()
        for item in items
    ]
    orders = make_clean_orders(spark, rows).withColumn(
        "customer_key", col("customer_name")
    )
    offers = sorted(recommendations.recommend(orders, held_out_days=0).collect())
    assert [row[:2] for row in offers] == [
        *product("q", (1, 2)),
        *product("rs", (1, 2, 3)),
    ]
    assert len(
        {(name, item) for name, _, item in offers if item not in baskets[name]}
    ) == len(offers)


@pytest.mark.parametrize("budget", [0, 60, 10_000])
def test_plan_is_within_budget_and_optimal_for_its_cost(spark, budget):
    rng = random.Random(4)
    choices = [
        [
            (0, 0),
            *zip(sorted(rng.sample(range(1, 40), 2)), rng.sample(range(-10, 30), 2)),
        ]
        for _ in range(7)
    ]
    rows = [
        (f"c{n}", *map(Decimal, (0, *low, *high)))
        for n, (_, low, high) in enumerate(choices)
    ]
    options = spark.createDataFrame(
        rows,
        ["customer_key", "baseline_profit", "cost_5", "gain_5", "cost_10", "gain_10"],
    )
    plan = discount_plan.allocate_budget(options, Decimal(budget), (5, 10)).collect()
    total_cost = sum(row.expected_discount_amount for row in plan)
    total_gain = sum(row.expected_added_profit for row in plan)

    def compute_max_gain(max_cost: int) -> int:
        totals = (map(sum, zip(*allocation)) for allocation in product(*choices))
        return max(gain for cost, gain in totals if cost <= max_cost)

    assert len(plan) == len(choices) and total_cost <= budget
    assert total_gain == compute_max_gain(total_cost)
    assert total_gain > compute_max_gain(budget) - max(
        gain for levels in choices for _, gain in levels
    )


def test_constrained_budget_prioritizes_highest_roi_discounts(spark, large_dir):
    orders = read_orders(spark, large_dir)

    def collect_offers(budget: Decimal) -> pd.DataFrame:
        return (
            discount_plan.plan_discounts(orders, budget)
            .where("discount_pct > 0")
            .toPandas()
        )

    unconstrained = collect_offers(Decimal(10**9))
    budget = unconstrained.expected_discount_amount.sum() / 2
    constrained = collect_offers(budget)
    assert (
        budget - unconstrained.expected_discount_amount.max()
        <= constrained.expected_discount_amount.sum()
        <= budget
    )
    assert set(constrained.customer_key) < set(unconstrained.customer_key)
    rois = [
        plan.expected_added_profit.sum() / plan.expected_discount_amount.sum()
        for plan in (constrained, unconstrained)
    ]
    assert rois[0] > rois[1] > 0


def test_expected_profits_match_held_out_orders(spark, large_dir):
    orders = stage(read_orders(spark, large_dir))
    orders = orders.withColumn(
        "age",
        datediff(get_latest_order_date(orders), "order_date")
        - discount_plan.HORIZON_DAYS,
    )
    options = discount_plan.estimate_discount_options(
        orders.where("age >= 0"), discount_plan.LEVELS
    )
    expected = options.drop("customer_key").toPandas().astype(float).sum()
    held_out = orders.where("age < 0").join(options, "customer_key", "left_semi")
    held_out = held_out.select("discount_pct", "profit").toPandas().astype(float)
    mean_profit_by_level = held_out.groupby("discount_pct").profit.mean()

    # Assume that if all held-out orders of these customers had one discount level, each would earn its mean profit.
    assert expected.baseline_profit == pytest.approx(
        len(held_out) * mean_profit_by_level[0], rel=0.15
    )
    for level in discount_plan.LEVELS:
        gain = len(held_out) * (mean_profit_by_level[level] - mean_profit_by_level[0])
        assert expected[f"gain_{level}"] == pytest.approx(
            gain, abs=0.1 * expected.baseline_profit
        )


def test_discounts_target_buyers_of_price_elastic_products(spark):
    def make_order(name: str, discount: int, quantity: int) -> dict:
        amounts = {
            "sales": quantity * (100 - discount),
            "profit": quantity * (50 - discount),
        }
        return {
            "customer_name": name,
            "sub_category": name,
            "discount": discount,
            "quantity": quantity,
            **amounts,
        }

    rows = [
        make_order("keen", 0, 1),
        make_order("keen", 20, 4),
        make_order("unmoved", 0, 2),
        make_order("unmoved", 20, 2),
    ] * 100
    orders = make_clean_orders(spark, rows).withColumn(
        "customer_key", col("customer_name")
    )
    plan = discount_plan.plan_discounts(orders, Decimal(10**6))
    assert dict(plan.select("customer_key", "discount_pct").collect()) == {
        "keen": 20,
        "unmoved": 0,
    }


def test_disambiguates_five_same_name_customers_with_one_out_of_town_order_each(spark):
    # Synthetic customers: each orders from their home city all year, and once from another city.
    visits = [*[("home", month) for month in range(1, 13, 2)], ("away", 6)]
    rows = [
        {
            "city": f"{location} {person}",
            "order_date": date(2024, month, 1),
            "payment_mode": f"mode {person}",
            "category": f"category {person}",
        }
        for person in range(5)
        for location, month in visits
    ]
    result = namesakes.disambiguate_customers(make_clean_orders(spark, rows)).collect()
    assert {row.people for row in result} == {5}
    assert len({(row.order_id // len(visits), row.person_key) for row in result}) == 5


def test_disambiguation_beats_name_and_city_baselines(spark):
    # Synthetic customers provide a known ground truth: every other name is shared by two people.
    rng, rows, true_labels = random.Random(6), [], []
    for name in range(200):
        for person in range(1 + name % 2):
            home_city = rng.randrange(40)
            preferred_mode = rng.randrange(6)
            preferred_category = rng.randrange(10)
            for _ in range(rng.randint(3, 8)):
                city = home_city if rng.random() < 0.9 else rng.randrange(40)
                true_labels.append((name, person))
                rows.append(
                    {
                        "customer_name": f"name {name}",
                        "order_date": date(2024, 1, 1) + timedelta(rng.randrange(365)),
                        "region": f"region {city % 4}",
                        "city": f"city {city}" if rng.random() < 0.99 else None,
                        "payment_mode": f"mode {preferred_mode if rng.random() < 0.8 else rng.randrange(6)}",
                        "category": f"category {preferred_category if rng.random() < 0.6 else rng.randrange(10)}",
                    }
                )
    result = (
        namesakes.disambiguate_customers(make_clean_orders(spark, rows))
        .orderBy("order_id")
        .toPandas()
    )

    def compute_pairwise_f1(predicted_labels: list) -> float:
        """Return the F1 score over pairs of orders assigned to the same person."""
        pair_counts = [
            (pd.Series(labels).value_counts() ** 2).sum() - len(true_labels)
            for labels in (predicted_labels, true_labels)
        ]
        true_positives = (
            pd.Series(list(zip(predicted_labels, true_labels))).value_counts() ** 2
        ).sum() - len(true_labels)
        return 2 * true_positives / sum(pair_counts)

    name_baseline = list(result.customer_key)
    city_baseline = [(row["customer_name"], row["city"]) for row in rows]
    assert len(result) == len(rows)
    assert compute_pairwise_f1(list(result.person_key)) > max(
        0.9, compute_pairwise_f1(name_baseline), compute_pairwise_f1(city_baseline)
    )
