"""Table layouts that speed up repeated reads through data skipping instead of indexes, and the lookups that use them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, year

from marginlens.operators.joins import look_up
from marginlens.sources.schemas import RECORD_COLUMNS
from marginlens.sources.warehouse import TableLayout, Warehouse

MONTHLY_LAYOUT = TableLayout(partition_by=("order_year", "order_month"), rebalance=True)

# Partitioning prunes by date, sorting limits category and discount filters to a few row groups, and Bloom filters
# skip row groups that do not contain the requested order ID or customer name.
LOOKUP_LAYOUT = TableLayout(
    partition_by=("order_year",),
    sort_by=("category", "discount", "order_date"),
    write_options={
        "parquet.bloom.filter.enabled#order_id": "true",
        "parquet.bloom.filter.enabled#customer_name": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    },
)

# Maximum number of lookup values pushed down to the file scan; larger sets are filtered by the join alone.
MAX_PUSHDOWN_VALUES = 1_000


def filter_by_date_range(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return orders in the inclusive date range. With :data:`MONTHLY_LAYOUT`, other months' partitions are pruned."""
    year_month = col("order_year") * 100 + col("order_month")
    partition_filter = year_month.between(
        start_date.year * 100 + start_date.month, end_date.year * 100 + end_date.month
    )
    return orders.filter(
        partition_filter & col("order_date").between(start_date, end_date)
    )


def store_for_lookup(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Write all raw records, unmodified, using :data:`LOOKUP_LAYOUT`."""
    with warehouse.transaction():
        return warehouse.replace(
            "record_lookup",
            records.withColumn("order_year", year("order_date")),
            LOOKUP_LAYOUT,
        )


def find_records(records: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the raw records matching each filter that specifies an order or a customer. Text must match exactly."""
    filters_df = filters.select("filter_id", struct(*filters.columns).alias("wanted"))
    order_filters_df = filters_df.filter("wanted.order_id IS NOT NULL")
    customer_filters_df = filters_df.filter(
        "wanted.order_id IS NULL AND wanted.customer_name IS NOT NULL"
    )
    matched_df = _look_up_by_column(records, order_filters_df, "order_id").unionByName(
        _look_up_by_column(records, customer_filters_df, "customer_name")
    )
    for column in ("customer_name", "region", "category", "discount"):
        filter_value = col("wanted")[column]
        matched_df = matched_df.filter(
            filter_value.isNull() | (filter_value == col(column))
        )
    return matched_df.filter(
        is_in_date_range(col("wanted.date_from"), col("wanted.date_to"))
    ).select("filter_id", *RECORD_COLUMNS)


def is_in_date_range(start_date: Column, end_date: Column) -> Column:
    """Return whether ``order_date`` is in the inclusive date range. A null bound is treated as unbounded."""
    order_date = col("order_date")
    return (start_date.isNull() | (order_date >= start_date)) & (
        end_date.isNull() | (order_date <= end_date)
    )


def _look_up_by_column(
    records: DataFrame, filters_df: DataFrame, column: str
) -> DataFrame:
    filter_value = col("wanted")[column]
    values = [
        row[0] for row in filters_df.select(filter_value).take(MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) <= MAX_PUSHDOWN_VALUES:
        records = records.filter(_chunked_isin(column, sorted(set(values))))
    return look_up(records, filters_df.withColumn(column, filter_value), [column])


def _chunked_isin(column: str, values: list) -> Column:
    """Build a balanced OR tree of short ``isin`` lists, which Parquet can check against its Bloom filters."""
    if len(values) <= 10:
        return col(column).isin(values)
    middle = len(values) // 2
    return _chunked_isin(column, values[:middle]) | _chunked_isin(
        column, values[middle:]
    )
