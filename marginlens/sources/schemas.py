"""Explicit schemas for the input tables. All fields are nullable, and schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ORDER_RECORD_SCHEMA = (
    StructType()
    .add("order_id", LongType())
    .add("order_date", DateType())
    .add("customer_name", StringType())
    .add("region", StringType())
    .add("city", StringType())
    .add("category", StringType())
    .add("sub_category", StringType())
    .add("product_name", StringType())
    .add("quantity", IntegerType())
    .add("unit_price", DecimalType(14, 2))
    .add("discount", DecimalType(5, 2))
    .add("sales", DecimalType(16, 2))
    .add("profit", DecimalType(16, 2))
    .add("payment_mode", StringType())
)
RECORD_COLUMNS = tuple(ORDER_RECORD_SCHEMA.names)
TEXT_COLUMNS = tuple(
    field.name for field in ORDER_RECORD_SCHEMA if field.dataType == StringType()
)

# The header row of a CSV export, with one title per record column.
CSV_HEADER = (
    "Order ID,Order Date,Customer Name,Region,City,Category,Sub-Category,Product Name,"
    "Quantity,Unit Price,Discount,Sales,Profit,Payment Mode"
)

CSV_LINE_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line", StringType())
)

FEED_MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampType()),
        *ORDER_RECORD_SCHEMA,
    ]
)

CORRECTION_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("change_type", StringType()),
        *ORDER_RECORD_SCHEMA,
    ]
)

SAVED_FILTER_SCHEMA = (
    StructType()
    .add("filter_id", LongType())
    .add("order_id", LongType())
    .add("customer_name", StringType())
    .add("date_from", DateType())
    .add("date_to", DateType())
    .add("region", StringType())
    .add("category", StringType())
    .add("discount", DecimalType(5, 2))
)

DISCOUNT_OFFER_SCHEMA = (
    StructType()
    .add("offer_id", LongType())
    .add("wave", IntegerType())
    .add("customer_name", StringType())
    .add("discount", DecimalType(5, 2))
    .add("sales", DecimalType(16, 2))
    .add("discount_amount", DecimalType(16, 2))
    .add("profit", DecimalType(16, 2))
)
