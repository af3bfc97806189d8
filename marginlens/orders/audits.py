"""Data quality audits of the order data and the effects of cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    trim,
    when,
)

from marginlens.functions.money import (
    PERCENT,
    mean,
    money,
    coalesce_zero,
    percent,
    total,
)
from marginlens.functions.names import normalize_name
from marginlens.operators.joins import look_up, filter_by_keys
from marginlens.operators.running import compute_exact_percentiles
from marginlens.operators.staging import materialize
from marginlens.orders.cleaning import (
    FIELD_RULES,
    PRODUCT_COLUMNS,
    SALES_TOLERANCE,
    expected_sales,
    is_valid,
    dedup_sort_key,
    filter_valid_records,
)
from marginlens.sources.schemas import RECORD_COLUMNS, TEXT_COLUMNS


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each raw column for nulls, distinct values, blanks, padding and case variants in a single scan."""
    unpivoted_df = records.select(
        *[col(c).cast("string") for c in RECORD_COLUMNS]
    ).unpivot([], None, "column_name", "value")
    value, row_count = col("value"), col("rows")
    is_text = col("column_name").isin(*TEXT_COLUMNS)
    counts = {
        "total_rows": row_count,
        "null_count": when(value.isNull(), row_count),
        "distinct_count": when(value.isNotNull(), 1),
        "blank_count": when(trim(value) == "", row_count),
        "padded_count": when(trim(value) != value, row_count),
    }
    profile_df = (
        unpivoted_df.groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("column_name")
        .agg(
            *[F.sum(count).alias(name) for name, count in counts.items()],
            count_distinct(when(is_text, normalize_name(value))).alias(
                "folded_distinct_count"
            ),
        )
    )
    column_names_df = records.sparkSession.range(1).select(
        explode(lit(list(RECORD_COLUMNS))).alias("column_name")
    )
    filled_df = column_names_df.join(profile_df, "column_name", "left").fillna(0)
    return filled_df.withColumns(
        {
            name: when(is_text, col(name))
            for name in ("blank_count", "padded_count", "folded_distinct_count")
        }
    )


def cleaning_funnel(records: DataFrame) -> DataFrame:
    """Summarize record counts and sales by cleaning outcome: ``kept``, ``repeated`` or ``invalid``."""
    valid_sales = when(is_valid(), col("sales"))
    invalid_sales = when(~is_valid(), col("sales"))
    order_stats_df = records.groupBy("order_id").agg(
        F.count("*").alias("records"),
        F.count(valid_sales).alias("valid"),
        F.sum(valid_sales).alias("valid_sales"),
        F.sum(invalid_sales).alias("invalid_sales"),
        F.min(when(is_valid(), dedup_sort_key()))["sales"].alias("kept_sales"),
    )
    outcomes = {
        "kept": (F.count("kept_sales"), F.sum("kept_sales")),
        "repeated": (
            F.sum("valid") - F.count("kept_sales"),
            F.sum("valid_sales") - F.sum("kept_sales"),
        ),
        "invalid": (F.sum("records") - F.sum("valid"), F.sum("invalid_sales")),
    }
    outcome_structs = [
        struct(
            lit(outcome).alias("outcome"),
            coalesce(count, lit(0)).alias("total_records"),
            percent(count, F.sum("records"), PERCENT).alias("record_share_pct"),
            coalesce_zero(sales).alias("total_sales"),
        )
        for outcome, (count, sales) in outcomes.items()
    ]
    return order_stats_df.agg(array(*outcome_structs).alias("outcomes")).select(
        inline("outcomes")
    )


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return each invalid record with its failed columns and whether its order also has a valid record."""
    partially_valid_orders_df = materialize(
        records.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            bool_or(is_valid()).alias("order_survives"),
            bool_and(is_valid()).alias("flawless"),
        )
        .filter("order_survives AND NOT flawless")
        .drop("flawless")
    )
    failed_columns = [
        when(expr(rule), None).otherwise(column) for column, rule in FIELD_RULES.items()
    ]
    return look_up(
        records.filter(~is_valid()), partially_valid_orders_df, ["order_id"], "left"
    ).select(
        *RECORD_COLUMNS,
        array_compact(array(*failed_columns)).alias("failed_columns"),
        col("order_survives").isNotNull().alias("order_survives"),
    )


def find_duplicate_orders(records: DataFrame) -> DataFrame:
    """Summarize each order with multiple valid records: how they differ, and the sales kept and dropped.

    Duplicates are detected on ``order_id`` alone, so the distinct counts only run on that small subset.
    """
    valid_df = filter_valid_records(records)
    duplicate_ids_df = materialize(
        valid_df.groupBy("order_id").count().filter("count > 1").select("order_id")
    )
    distinct_records_df = (
        filter_by_keys(valid_df, duplicate_ids_df)
        .groupBy(*RECORD_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    kept_sales = F.min(dedup_sort_key())["sales"]
    return distinct_records_df.groupBy("order_id").agg(
        F.sum("copies").alias("valid_records"),
        F.count("*").alias("distinct_records"),
        count_distinct("order_date").alias("distinct_dates"),
        count_distinct(normalize_name("customer_name")).alias("distinct_customers"),
        kept_sales.alias("kept_sales"),
        money(total(col("sales") * col("copies")) - kept_sales).alias("dropped_sales"),
    )


def formula_check(orders: DataFrame) -> DataFrame:
    """Return one row with the order count, the price formula mismatch count and the mean absolute difference."""
    differences_df = orders.select(
        F.abs(col("net_sales") - expected_sales()).alias("gap")
    )
    return differences_df.agg(
        F.count("*").alias("total_rows"),
        count_if(col("gap") > SALES_TOLERANCE).alias("mismatch_rows"),
        mean("gap").alias("avg_difference"),
    )


def find_formula_mismatches(orders: DataFrame) -> DataFrame:
    """Return orders whose sales do not match the price formula, with their implied discount."""
    return (
        orders.withColumn("expected_sales", expected_sales())
        .withColumn("difference", money(col("net_sales") - col("expected_sales")))
        .filter(F.abs("difference") > SALES_TOLERANCE)
        .select(
            "order_id",
            "order_date",
            "gross_sales",
            "discount_pct",
            "net_sales",
            "expected_sales",
            "difference",
            percent("discount_amount", "gross_sales").alias("implied_discount_pct"),
        )
    )


def find_price_outliers(
    orders: DataFrame, factor: int = 3, min_orders: int = 5
) -> DataFrame:
    """Return orders priced more than ``factor`` times above or below their product's median price."""
    prices_df = materialize(orders.select("order_id", *PRODUCT_COLUMNS, "unit_price"))
    price_stats_df = compute_exact_percentiles(
        prices_df,
        PRODUCT_COLUMNS,
        "unit_price",
        {"median_price": 50, "highest": 100, "lowest": 0},
    )
    median = col("median_price")

    def is_outlier(high_column: str, low_column: str) -> Column:
        return (col(high_column) > median * factor) | (
            col(low_column) * factor < median
        )

    # Join back only the products that have an outlier, so the join filters out most orders.
    outlier_products_df = materialize(
        price_stats_df.filter(
            (col("row_count") >= min_orders) & is_outlier("highest", "lowest")
        )
    )
    return (
        look_up(prices_df, outlier_products_df, PRODUCT_COLUMNS)
        .filter(is_outlier("unit_price", "unit_price"))
        .select(
            "order_id",
            *PRODUCT_COLUMNS,
            "unit_price",
            "median_price",
            col("row_count").alias("product_orders"),
        )
    )
