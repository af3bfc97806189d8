"""Tests for customer favorites, RFM scores, segmentation and identity resolution, using small hand-computed cases."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import collect_set, ntile

from marginlens.customers import bundles, features, identity, segments
from marginlens.customers.scores import SCORE_COLUMNS
from marginlens.operators import selection
from tests.builders import make_clean_orders
from tests.comparison import assert_same_rows


def test_favorites_are_ranked_by_orders_then_sales_then_label(spark):
    purchases_by_customer = {
        "by orders": [("Toys", 1), ("Toys", 1), ("Art", 900)],
        "by sales": [("Toys", 2), ("Art", 1)],
        "by label": [(None, 1), ("Toys", 1), ("Art", 1)],
        "unlabelled": [(None, 1), (None, 1), ("Art", 1)],
    }
    rows = [
        {
            "customer_name": name,
            "category": label,
            "payment_mode": label,
            "sub_category": None,
            "sales": sales,
        }
        for name, purchases in purchases_by_customer.items()
        for label, sales in purchases
    ]
    feature_columns = (
        "favorite_category",
        "favorite_payment_mode",
        "category_count",
        "sub_category_count",
    )
    features_df = features.feature_table(make_clean_orders(spark, rows)).select(
        "customer_name", *feature_columns
    )
    assert {name: tuple(values) for name, *values in features_df.collect()} == {
        "by orders": ("Toys", "Toys", 2, 0),
        "by sales": ("Toys", "Art", 2, 0),
        "by label": ("Art", "Art", 2, 0),
        "unlabelled": (None, None, 1, 0),
    }


@pytest.mark.parametrize("count", [1, 4, 7, 503])
def test_scores_equal_ntile_over_all_customers(spark, monkeypatch, count):
    monkeypatch.setattr(selection, "SORTABLE_ROWS", 2)
    rows = [
        {
            "customer_name": f"c{n % count}",
            "order_date": f"{1968 + n % 4}-01-01",
            "sales": 10 ** (n % 6) / 100,
        }
        for n in range(count * 4 // 3)
    ]
    scored_df = segments.segment_customers(make_clean_orders(spark, rows))
    ntiles = [
        ntile(5).over(Window.orderBy(measure, "customer_key")).alias(score)
        for score, measure in zip(
            SCORE_COLUMNS, ("last_order_date", "total_orders", "total_spending")
        )
    ]
    assert_same_rows(
        scored_df.select("customer_key", *SCORE_COLUMNS),
        scored_df.select("customer_key", *ntiles),
    )


def test_every_combination_of_scores_has_a_segment(spark):
    score_combinations = spark.createDataFrame(
        list(product(range(1, 6), repeat=3)), list(SCORE_COLUMNS)
    )
    counts = Counter(
        row[0] for row in score_combinations.select(segments.rfm_segment()).collect()
    )
    assert counts == {
        "Champion": 8,
        "Big Spender": 12,
        "At Risk Customer": 22,
        "New / Recent Customer": 20,
        "Regular Customer": 63,
    }


def test_business_segment_for_each_label_combination(spark):
    low = "Low Margin Customer"
    healthy = "Healthy Margin Customer"
    expected_by_rfm_segment = {
        "Champion": (low, "High Value / Champion"),
        "Big Spender": (low, "Profitable Big Spender"),
        "Regular Customer": (low, "Regular Customer"),
        "At Risk Customer": ("At Risk Customer", "At Risk Customer"),
        "New / Recent Customer": ("New / Recent Customer", "New / Recent Customer"),
    }
    cases = []
    for rfm, expected_segments in expected_by_rfm_segment.items():
        cases += [
            (rfm, "Mixed Buyer", margin, expected)
            for margin, expected in zip((low, healthy), expected_segments)
        ]
        cases += [(rfm, "High Discount Dependent", low, "Discount Seeker - Low Margin")]
        cases += [(rfm, "High Discount Dependent", healthy, "Discount Seeker")]
    labeled_df = spark.createDataFrame(
        cases, ["rfm_segment", *segments.BEHAVIOR_LABELS, "expected"]
    )
    for row in labeled_df.withColumn("actual", segments.business_segment()).collect():
        assert row.actual == row.expected


def test_behavior_labels_use_rounded_features(spark):
    customers = {
        "just over": (
            ("14.99", "15"),
            "199.95",
            ("High Discount Dependent", "High Margin Customer"),
        ),
        "just under": (
            ("14.98", "15"),
            "199.94",
            ("Moderate Discount Sensitive", "Healthy Margin Customer"),
        ),
        "lower bounds": (
            ("9.99", "10"),
            "99.95",
            ("Moderate Discount Sensitive", "Healthy Margin Customer"),
        ),
        "below those": (
            ("9.98", "10"),
            "99.94",
            ("Mixed Buyer", "Low Margin Customer"),
        ),
        "not always": (("0", "90"), "0", ("Mixed Buyer", "Low Margin Customer")),
    }
    rows = [
        {"customer_name": name, "discount": discount, "sales": "1000", "profit": profit}
        for name, (discounts, profit, _) in customers.items()
        for discount in discounts
    ]
    orders = make_clean_orders(
        spark, [*rows, {"customer_name": "no margin", "sales": "0"}]
    )
    labeled_df = segments.with_behavior_labels(features.profiles(orders)).select(
        "customer_name", *segments.BEHAVIOR_LABELS
    )
    expected = {name: labels for name, (_, _, labels) in customers.items()}
    expected["no margin"] = ("Non Discount Buyer", "Low Margin Customer")
    assert {name: tuple(labels) for name, *labels in labeled_df.collect()} == expected


def test_identity_resolution_transitively_links_names_one_edit_apart_within_a_city(
    spark,
):
    groups = [
        {"anna", "ana", "aña", "añ", "anny"},
        {"", "x", "😀"},
        {"mell", "meal"},
        {"john"},
        {"jhon"},
    ]
    unmatched_customers = [
        ("annä", "Brill"),
        ("joan", None),
        ("joana", None),
        ("johny", "arden"),
    ]
    rows = [{"customer_name": name} for group in groups for name in group]
    orders = make_clean_orders(
        spark,
        rows
        + [{"customer_name": name, "city": city} for name, city in unmatched_customers],
    )
    resolved_df = identity.resolve_identities(orders).join(orders, "customer_key")
    identities_df = resolved_df.groupBy("identity_key", "identity_size").agg(
        collect_set("customer_name").alias("names")
    )
    expected = groups + [{name} for name, _ in unmatched_customers]
    assert {
        frozenset(row.names): row.identity_size for row in identities_df.collect()
    } == {frozenset(group): len(group) for group in expected}


def test_bundles_count_distinct_customers(spark):
    baskets = {"p": "aabc", "q": "abc", "r": "ab", "s": "d", "t": [None]}
    rows = [
        {"customer_name": name, "sub_category": item}
        for name, items in baskets.items()
        for item in items
    ]
    actual = {
        row[:3]: row[3:]
        for row in bundles.frequent_bundles(make_clean_orders(spark, rows)).collect()
    }
    assert actual == {
        ("a", "b", None): (3, pytest.approx(4 / 3)),
        ("a", "c", None): (2, pytest.approx(4 / 3)),
        ("b", "c", None): (2, pytest.approx(4 / 3)),
        ("a", "b", "c"): (2, pytest.approx(16 / 9)),
    }
