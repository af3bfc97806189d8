"""From raw records to the clean order table that every analysis reads.

A *record* is a raw row. An *order* is a clean row: the first valid record of its ``order_id``, trimmed, with
a customer key and derived amounts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_from_unix_date,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
)

from marginlens.functions.money import MONEY, apply_percent
from marginlens.functions.names import customer_key
from marginlens.operators.ranking import get_first_per_group
from marginlens.operators.sieves import split_candidate_duplicates
from marginlens.sources.schemas import RECORD_COLUMNS

# What a valid record satisfies, by column in table order. A null fails every rule.
FIELD_RULES = {
    "order_id": "order_id IS NOT NULL",
    "order_date": "order_date IS NOT NULL",
    "customer_name": "customer_name IS NOT NULL",
    "quantity": "quantity > 0",
    "unit_price": "unit_price >= 0",
    "discount": "discount >= 0 AND discount <= 100",
    "sales": "sales >= 0",
    "profit": "profit IS NOT NULL",
}
VALID_RECORD_PREDICATE = " AND ".join(FIELD_RULES.values())

# Among the valid records of an order the least by these untrimmed columns is kept, nulls last. Every column
# takes part, so the choice depends neither on row order nor on partitioning.
DEDUP_SORT_COLUMNS = tuple(column for column in RECORD_COLUMNS if column != "order_id")

LABEL_COLUMNS = (
    "region",
    "city",
    "category",
    "sub_category",
    "product_name",
    "payment_mode",
)
PRODUCT_COLUMNS = ("category", "sub_category", "product_name")

# The columns of a clean order, and how each follows from the kept record and its customer key.
ORDER_FIELDS = {
    "order_id": "order_id",
    "order_date": "order_date",
    "customer_key": "customer_key",
    **{text: f"trim({text})" for text in ("customer_name", *LABEL_COLUMNS)},
    "quantity": "quantity",
    "unit_price": "unit_price",
    "discount_pct": "discount",
    "gross_sales": f"cast(quantity * unit_price AS {MONEY})",
    "discount_amount": f"cast(quantity * unit_price - sales AS {MONEY})",
    "net_sales": "sales",
    "profit": "profit",
    # These narrow types divide to 18 places, enough for the rounding to be exact.
    "profit_margin_pct": f"cast(try_divide(profit * 100, sales) AS {MONEY})",
    "order_year": "year(order_date)",
    "order_month": "month(order_date)",
    "order_month_year": "date_format(order_date, 'yyyy-MM')",
}
ORDER_COLUMNS = tuple(ORDER_FIELDS)

# Recorded sales may miss the price formula by this much before they count as wrong.
SALES_TOLERANCE = Decimal("0.01")


def is_valid() -> Column:
    """Whether a record passes every rule; never null."""
    return expr(f"coalesce({VALID_RECORD_PREDICATE}, false)")


def filter_valid_records(records: DataFrame) -> DataFrame:
    """The records that pass every rule. The rules reach the file scan."""
    return records.filter(VALID_RECORD_PREDICATE)


def filter_valid_corrections(corrections: DataFrame) -> DataFrame:
    """The cancellations that name an order, and the replacements whose new record is valid."""
    kind = col("change_type")
    return corrections.filter(
        ((kind == "cancel") & isnotnull("order_id"))
        | ((kind == "replace") & is_valid())
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """One untrimmed record per order. Invalid records go first, so they cannot push out a valid one."""
    return get_first_per_group(
        filter_valid_records(records),
        ["order_id"],
        [asc_nulls_last(c) for c in DEDUP_SORT_COLUMNS],
    )


def deduplicate_stored_records(records: DataFrame) -> DataFrame:
    """:func:`kept_records` of records that can be read again. Only those whose id may repeat are shuffled whole."""
    rivals, alone = split_candidate_duplicates(
        filter_valid_records(records), "order_id"
    )
    return alone.union(deduplicate_records(rivals))


def dedup_sort_key() -> Column:
    """A valid record as one value that compares by :data:`PRECEDENCE`; its fields include those columns."""
    fields = []
    for column in DEDUP_SORT_COLUMNS:
        if column not in FIELD_RULES:
            fields.append(isnull(column).alias(f"no_{column}"))
        fields.append(col(column))
    return struct(*fields)


def derive_orders(kept: DataFrame, *extra: str) -> DataFrame:
    """Turn kept records into :data:`ORDER_FIELDS`, followed by their ``extra`` columns."""
    fields = [f"{source} AS {name}" for name, source in ORDER_FIELDS.items()]
    return kept.withColumn("customer_key", customer_key("customer_name")).selectExpr(
        *fields, *extra
    )


def clean_records(records: DataFrame) -> DataFrame:
    """The clean order table, in one shuffle."""
    return derive_orders(deduplicate_records(records))


def get_latest_order_date(orders: DataFrame) -> Column:
    """The latest ``order_date`` as a constant, null without orders. Runs a job over ``orders``."""
    day = orders.agg(F.max(unix_date("order_date"))).first()[0]
    return date_from_unix_date(lit(day).cast("int"))


def expected_sales(
    gross: Column | str = "gross_sales", discount: str = "discount_pct"
) -> Column:
    """What the price formula gives: the gross value less the discount, to the cent."""
    return apply_percent(gross, 100 - col(discount))
