"""Test data builders that let a test specify only the relevant fields. All names and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from marginlens.orders.cleaning import clean_records
from marginlens.sources.schemas import ORDER_RECORD_SCHEMA, RECORD_COLUMNS

DEFAULT_RECORD = {
    "order_date": "2024-03-01",
    "customer_name": "Ann Lee",
    "region": "North",
    "city": "Arden",
    "category": "Books",
    "sub_category": "Novels",
    "product_name": "Paperback",
    "quantity": 1,
    "unit_price": "100",
    "discount": "0",
    "sales": "100",
    "profit": "15",
    "payment_mode": "Card",
}

_PARSERS_BY_TYPE = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampType: lambda text: datetime.fromisoformat(text).replace(
        tzinfo=timezone.utc
    ),
}


def make_record(order_id: int | str | None, **overrides: object) -> dict:
    """Build an order record from valid defaults, with ``overrides`` applied."""
    return {"order_id": order_id, **DEFAULT_RECORD, **overrides}


def make_message(
    message_id: int, received_at: str, order_id: int | None, **overrides: object
) -> dict:
    return make_record(
        order_id, message_id=message_id, received_at=received_at, **overrides
    )


def make_correction(
    change_id: int,
    changed_at: str,
    change_type: str,
    order_id: int | None,
    **overrides: object,
) -> dict:
    return make_record(
        order_id,
        change_id=change_id,
        changed_at=changed_at,
        change_type=change_type,
        **overrides,
    )


def make_csv_line(order_id: int | str, **overrides: object) -> str:
    """Format a record as a CSV export line. Values are written as is, without quoting."""
    record = make_record(order_id, **overrides)
    return ",".join(str(record[column]) for column in RECORD_COLUMNS)


def make_arrow_table(
    rows: Iterable[dict], schema: StructType = ORDER_RECORD_SCHEMA
) -> pa.Table:
    """Build an Arrow table, parsing decimals, dates and UTC timestamps from strings. Missing fields are null."""

    def parse_value(row: dict, field: StructField) -> object:
        raw_value = row.get(field.name)
        parser = _PARSERS_BY_TYPE.get(type(field.dataType))
        return (
            raw_value if raw_value is None or parser is None else parser(str(raw_value))
        )

    typed_rows = [
        {field.name: parse_value(row, field) for field in schema} for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = ORDER_RECORD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_clean_orders(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build clean orders with IDs starting at 0, applying each row as overrides to the default record."""
    return clean_records(
        make_dataframe(
            spark, [make_record(i, **overrides) for i, overrides in enumerate(rows)]
        )
    )
