"""Check every column of the main reports against hand-calculated values for fifteen synthetic records."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from marginlens.customers import queries as customers
from marginlens.orders import queries as orders
from marginlens.sales import queries as sales
from marginlens.sources.schemas import RECORD_COLUMNS
from tests.builders import make_arrow_table

PAPERBACK = ("Books", "Novels", "Paperback")
HARDBACK = ("Books", "Novels", "Hardback")
CHESS = ("Toys", "Games", "Chess")
GIFT = (None, None, "Gift")

RECORDS = [
    (1, "2024-01-05", "Ann", "North", "Arden", *PAPERBACK, 1, 100, 0, 100, 30, "Card"),
    (
        2,
        "2024-01-20",
        " ann ",
        "North ",
        "Arden",
        *PAPERBACK,
        2,
        100,
        10,
        180,
        36,
        "Cash",
    ),
    (3, "2024-03-10", "ANN", "North", "Arden", *CHESS, 1, 200, 0, 200, 50, "Card"),
    (4, "2024-01-05", "Bo", "South", "Arden", *CHESS, 2, 200, 20, 320, 16, "Cash"),
    (5, "2024-02-14", "Bo", "South", "Arden", *HARDBACK, 1, 50, 20, 40, -4, "Cash"),
    (6, "2024-02-01", "Cy", None, None, *GIFT, 3, 10, 100, 0, -12, None),
    (7, "2024-03-10", "Di", "North", "Brill", *PAPERBACK, 1, 100, 10, 90, 10, "Card"),
    (8, "2024-02-14", "Ed", "North", "Brill", *CHESS, 1, 200, 20, 150, 45, "Card"),
    # Duplicates: an exact copy, a later date, and the same date with a name that sorts later.
    (1, "2024-01-05", "Ann", "North", "Arden", *PAPERBACK, 1, 100, 0, 100, 30, "Card"),
    (2, "2024-01-21", "Ann", "North", "Arden", *PAPERBACK, 2, 100, 10, 999, 36, "Cash"),
    (4, "2024-01-05", "Zed", "South", "Arden", *CHESS, 2, 200, 20, 1, 16, "Cash"),
    # Invalid: an earlier record with zero quantity, a null order ID, a discount above 100%, and an all-null row.
    (7, "2024-01-01", "Di", "North", "Brill", *PAPERBACK, 0, 100, 10, 5, 10, "Card"),
    (
        None,
        "2024-01-01",
        "Di",
        "North",
        "Brill",
        *PAPERBACK,
        1,
        100,
        10,
        20,
        10,
        "Card",
    ),
    (9, "2024-01-01", "Di", "North", "Brill", *PAPERBACK, 1, 100, 101, 30, 10, "Card"),
    (None,) * 14,
]

# Business segment, RFM segment, discount behaviour and profitability.
ANN = ("High Value / Champion", "Champion", "Mixed Buyer", "High Margin Customer")
BO_LABELS = (
    "Discount Seeker - Low Margin",
    "Big Spender",
    "High Discount Dependent",
    "Low Margin Customer",
)
CY_LABELS = (
    "Discount Seeker - Low Margin",
    "Regular Customer",
    "High Discount Dependent",
    "Low Margin Customer",
)
DI_LABELS = (
    "New / Recent Customer",
    "New / Recent Customer",
    "Moderate Discount Sensitive",
    "Healthy Margin Customer",
)
ED_LABELS = (
    "Discount Seeker",
    "Regular Customer",
    "High Discount Dependent",
    "High Margin Customer",
)

VOLUME_COLUMNS = "total_orders total_customers total_quantity"
AMOUNT_COLUMNS = "gross_revenue_before_discount total_discount_amount net_revenue_after_discount total_profit"
PROFITABILITY_COLUMNS = "net_revenue_after_discount total_profit profit_margin_pct"
SPENDING_COLUMNS = "total_customers total_spending total_profit profit_margin_pct"

EXPECTED = {
    orders.cleaning_funnel: (
        "outcome total_records record_share_pct total_sales",
        [
            ("kept", 8, 53.33, 1080),
            ("repeated", 3, 20, 1100),
            ("invalid", 4, 26.67, 55),
        ],
    ),
    orders.sales_formula_check: (
        "total_rows mismatch_rows avg_difference",
        [(8, 1, 1.25)],
    ),
    sales.overall_summary: (
        "cleaned_orders unique_customers total_net_sales total_profit overall_profit_margin_pct"
        " first_order_date last_order_date",
        [(8, 5, 1080, 171, 15.83, "2024-01-05", "2024-03-10")],
    ),
    sales.dataset_profile: (
        "total_orders region_count category_count discount_levels",
        [(8, 2, 2, (0, 10, 20, 100))],
    ),
    sales.category_performance: (
        f"category sub_category {VOLUME_COLUMNS} {PROFITABILITY_COLUMNS} avg_discount_pct total_discount_amount",
        [
            ("Books", "Novels", 4, 3, 5, 410, 72, 17.56, 10, 40),
            ("Toys", "Games", 3, 3, 4, 670, 111, 16.57, 13.33, 130),
            (None, None, 1, 1, 3, 0, -12, None, 100, 30),
        ],
    ),
    sales.discount_by_category: (
        f"category discount_pct {VOLUME_COLUMNS} {AMOUNT_COLUMNS} profit_margin_pct avg_discount_pct avg_order_value",
        [
            ("Books", 0, 1, 1, 1, 100, 0, 100, 30, 30, 0, 100),
            ("Books", 10, 2, 2, 3, 300, 30, 270, 46, 17.04, 10, 135),
            ("Books", 20, 1, 1, 1, 50, 10, 40, -4, -10, 20, 40),
            ("Toys", 0, 1, 1, 1, 200, 0, 200, 50, 25, 0, 200),
            ("Toys", 20, 2, 2, 3, 600, 130, 470, 61, 12.98, 20, 235),
            (None, 100, 1, 1, 3, 30, 30, 0, -12, None, 100, 0),
        ],
    ),
    sales.discount_by_product: (
        f"category sub_category product_name {VOLUME_COLUMNS} avg_discount_pct {AMOUNT_COLUMNS} profit_margin_pct",
        [
            (*PAPERBACK, 3, 2, 4, 6.67, 400, 30, 370, 76, 20.54),
            (*HARDBACK, 1, 1, 1, 20, 50, 10, 40, -4, -10),
            (*CHESS, 3, 3, 4, 13.33, 800, 130, 670, 111, 16.57),
            (*GIFT, 1, 1, 3, 100, 30, 30, 0, -12, None),
        ],
    ),
    sales.monthly_sales_trend: (
        f"order_month_year month_start_date {VOLUME_COLUMNS} {AMOUNT_COLUMNS} profit_margin_pct avg_discount_pct",
        [
            ("2024-01", "2024-01-05", 3, 2, 5, 700, 100, 600, 82, 13.67, 10),
            ("2024-02", "2024-02-01", 3, 3, 5, 280, 90, 190, 29, 15.26, 46.67),
            ("2024-03", "2024-03-10", 2, 2, 2, 300, 10, 290, 60, 20.69, 5),
        ],
    ),
    sales.payment_mode_analysis: (
        f"payment_mode {VOLUME_COLUMNS} {PROFITABILITY_COLUMNS} avg_discount_pct",
        [
            ("Card", 4, 3, 4, 540, 135, 25, 7.5),
            ("Cash", 3, 2, 5, 540, 48, 8.89, 16.67),
            (None, 1, 1, 3, 0, -12, None, 100),
        ],
    ),
    sales.region_performance: (
        f"region city {VOLUME_COLUMNS} {PROFITABILITY_COLUMNS} avg_discount_pct total_discount_amount",
        [
            ("North", "Arden", 3, 1, 4, 480, 116, 24.17, 3.33, 20),
            ("South", "Arden", 2, 1, 3, 360, 12, 3.33, 20, 90),
            ("North", "Brill", 2, 2, 2, 240, 55, 22.92, 15, 60),
            (None, None, 1, 1, 3, 0, -12, None, 100, 30),
        ],
    ),
    sales.discount_extremes: (
        "extreme discount_pct total_orders net_revenue_after_discount avg_order_value profit_margin_pct",
        [("lowest", 0, 2, 300, 150, 26.67), ("highest", 100, 1, 0, 0, None)],
    ),
    sales.top_payment_mode: (
        "payment_mode total_orders net_revenue_after_discount",
        [("Card", 4, 540), ("Cash", 3, 540)],
    ),
    customers.repeat_customer_summary: (
        f"repeat_status {SPENDING_COLUMNS} avg_orders_per_customer avg_discount_pct",
        [
            ("Repeat Customer", 2, 840, 128, 15.24, 2.5, 11.67),
            ("One-Time Customer", 3, 240, 43, 17.92, 1, 43.33),
        ],
    ),
    customers.customer_segment_summary: (
        f"customer_segment {SPENDING_COLUMNS} avg_orders_per_customer avg_order_value avg_discount_pct"
        " avg_discount_order_pct repeat_customers one_time_customers",
        [
            ("High Value / Champion", 1, 480, 116, 24.17, 3, 160, 3.33, 33.33, 1, 0),
            ("Discount Seeker - Low Margin", 2, 360, 0, 0, 1.5, 90, 60, 100, 1, 1),
            ("Discount Seeker", 1, 150, 45, 30, 1, 150, 20, 100, 0, 1),
            ("New / Recent Customer", 1, 90, 10, 11.11, 1, 90, 10, 100, 0, 1),
        ],
    ),
    customers.top_spending_segment: (
        f"customer_segment {SPENDING_COLUMNS}",
        [("High Value / Champion", 1, 480, 116, 24.17)],
    ),
    customers.discount_by_customer_segment: (
        "customer_segment rfm_segment discount_behavior_segment profitability_segment discount_pct"
        f" {VOLUME_COLUMNS} {AMOUNT_COLUMNS} profit_margin_pct avg_discount_pct",
        [
            (*ANN, 0, 2, 1, 2, 300, 0, 300, 80, 26.67, 0),
            (*ANN, 10, 1, 1, 2, 200, 20, 180, 36, 20, 10),
            (*BO_LABELS, 20, 2, 1, 3, 450, 90, 360, 12, 3.33, 20),
            (*CY_LABELS, 100, 1, 1, 3, 30, 30, 0, -12, None, 100),
            (*DI_LABELS, 10, 1, 1, 1, 100, 10, 90, 10, 11.11, 10),
            (*ED_LABELS, 20, 1, 1, 1, 200, 50, 150, 45, 30, 20),
        ],
    ),
    customers.discount_by_repeat_status: (
        f"repeat_status discount_pct {VOLUME_COLUMNS} {AMOUNT_COLUMNS} profit_margin_pct avg_order_value",
        [
            ("Repeat Customer", 0, 2, 1, 2, 300, 0, 300, 80, 26.67, 150),
            ("Repeat Customer", 10, 1, 1, 2, 200, 20, 180, 36, 20, 180),
            ("Repeat Customer", 20, 2, 1, 3, 450, 90, 360, 12, 3.33, 180),
            ("One-Time Customer", 10, 1, 1, 1, 100, 10, 90, 10, 11.11, 90),
            ("One-Time Customer", 20, 1, 1, 1, 200, 50, 150, 45, 30, 150),
            ("One-Time Customer", 100, 1, 1, 3, 30, 30, 0, -12, None, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    pq.write_table(
        make_arrow_table(dict(zip(RECORD_COLUMNS, row)) for row in RECORDS),
        data_dir / "order_records.parquet",
    )
    return str(data_dir)


def as_written(value):
    """Normalize a result to the tuples, ISO date strings and floats used in the expected values."""
    if isinstance(value, (list, tuple)):
        return tuple(map(as_written, value))
    if isinstance(value, date):
        return value.isoformat()
    return float(value) if isinstance(value, Decimal) else value


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_output(spark, worked_dir, query):
    (expected_columns, expected_rows), result_df = EXPECTED[query], query(
        spark, worked_dir
    )
    actual_rows = as_written(result_df.collect())
    assert result_df.columns == expected_columns.split()
    assert (set(actual_rows), len(actual_rows)) == (
        set(expected_rows),
        len(expected_rows),
    )


def test_recency_and_rfm_scores(spark, worked_dir):
    columns = (
        "customer_name",
        "recency_days",
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_score",
    )
    # Ties are broken by customer key, which orders the customers as Cy, Di, Ann, Bo, Ed.
    assert sorted(
        as_written(
            customers.customer_segments(spark, worked_dir).select(*columns).collect()
        )
    ) == [
        ("ANN", 1, 5, 5, 5, 5),
        ("Bo", 26, 2, 4, 4, 3.33),
        ("Cy", 39, 1, 1, 1, 1),
        ("Di", 1, 4, 2, 2, 2.67),
        ("Ed", 26, 3, 3, 3, 3),
    ]
