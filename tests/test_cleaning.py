"""Tests for exact monetary arithmetic, record validation and deduplication."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from hashlib import md5

from pyspark.sql.functions import lit

from marginlens.functions import money
from marginlens.orders import audits, cleaning
from tests.builders import make_dataframe, make_clean_orders, make_record
from tests.comparison import assert_same_rows


def round_to_cents(value: Fraction) -> Fraction:
    return Fraction(int(abs(value) * 100 + Fraction(1, 2)), 100 if value > 0 else -100)


def test_quotients_are_rounded_once_half_away_from_zero(spark):
    rng = random.Random(1)
    cents = [
        (rng.randint(-(10**digits), 10**digits), rng.randint(1, 10**digits))
        for digits in [2, 5, 24] * 100
    ]
    boundary_cases = [
        (sign * (10**20 + offset), 2 * 10**22)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    pairs = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in [*cents, *boundary_cases]
    ]
    amounts = spark.createDataFrame(pairs, "top decimal(38,2), bottom decimal(38,2)")
    quotients = amounts.select(
        "*", money.ratio("top", "bottom"), money.percent("top", "bottom")
    )
    for numerator, denominator, ratio, percent in quotients.collect():
        assert ratio == round_to_cents(Fraction(numerator) / Fraction(denominator))
        assert percent == round_to_cents(
            100 * Fraction(numerator) / Fraction(denominator)
        )


def test_division_by_zero_returns_null(spark):
    assert spark.range(1).select(
        money.ratio(lit(1), "id"), money.percent(lit(0), "id")
    ).first() == (None, None)


def test_mean_just_below_half_a_cent_rounds_to_zero(spark):
    amounts = spark.range(20_001).selectExpr(
        "cast(if(id = 0, 100, 0) AS decimal(5,2)) AS amount"
    )
    assert amounts.agg(money.mean("amount")).first()[0] == 0


def test_validation_accepts_boundary_values_and_rejects_invalid_records(spark):
    valid_cases = [
        {"discount": "100"},
        {"unit_price": "0"},
        {"sales": "0"},
        {"profit": "-1"},
        {"customer_name": ""},
    ]
    valid_cases += [{label: None} for label in cleaning.LABEL_COLUMNS]
    invalid_cases = [
        {"quantity": 0},
        {"discount": "100.01"},
        *[{c: "-0.01"} for c in ("unit_price", "discount", "sales")],
    ]
    invalid_cases += [{column: None} for column in cleaning.FIELD_RULES]
    records = make_dataframe(
        spark,
        [
            make_record(order_id) | fields
            for order_id, fields in enumerate(valid_cases + invalid_cases)
        ],
    )
    assert sorted(
        row.order_id for row in cleaning.filter_valid_records(records).collect()
    ) == list(range(len(valid_cases)))
    failed_columns = [
        row.failed_columns for row in audits.find_invalid_records(records).collect()
    ]
    assert sorted(failed_columns) == sorted(map(list, invalid_cases))


def test_deduplication_keeps_first_valid_record_ordered_by_untrimmed_values(spark):
    rows = [
        make_record(1, order_date="2020-01-01", quantity=0),
        make_record(1, order_date="2024-02-01", product_name="kept"),
        make_record(1, order_date="2024-02-02", customer_name="A"),
        make_record(2, customer_name="Al"),
        make_record(2, customer_name=" Zoe", product_name="kept"),
        make_record(3, city=None),
        make_record(3, city="Zell", product_name="kept"),
    ]
    orders = cleaning.clean_records(make_dataframe(spark, rows))
    assert [row.product_name for row in orders.collect()] == ["kept"] * 3
    assert_same_rows(
        cleaning.clean_records(make_dataframe(spark, rows[::-1] * 2).repartition(3)),
        orders,
    )


def test_derived_columns(spark):
    fields = {
        "customer_name": " ÉVA\t ",
        "city": " Arden ",
        "quantity": 3,
        "sales": "320",
        "profit": "-0.40",
    }
    order = make_clean_orders(spark, [fields]).first()
    assert (order.customer_name, order.city) == ("ÉVA\t", "Arden")
    assert order.customer_key == md5("éva\t".encode()).hexdigest()
    assert (order.gross_sales, order.discount_amount, order.profit_margin_pct) == (
        300,
        -20,
        Decimal("-0.13"),
    )
    assert (order.order_date, order.order_year, order.order_month) == (
        date(2024, 3, 1),
        2024,
        3,
    )
    assert order.order_month_year == "2024-03"


def test_sales_formula_check_has_one_cent_tolerance(spark):
    orders = make_clean_orders(
        spark,
        [
            {"discount": "10", "sales": sales}
            for sales in ("90", "90.01", "89.98", "91")
        ],
    )
    assert audits.formula_check(orders).first() == (4, 2, Decimal("0.26"))
