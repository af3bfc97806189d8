"""DuckDB reference SQL for the cleaning, audit and lookup queries."""

from __future__ import annotations

from marginlens.functions.sql import count_if, mean, money, percent, apply_percent
from marginlens.sources.schemas import RECORD_COLUMNS, TEXT_COLUMNS

RECORD_SELECT_LIST = ", ".join(RECORD_COLUMNS)

IS_VALID = """coalesce(
    order_id IS NOT NULL AND order_date IS NOT NULL AND customer_name IS NOT NULL AND quantity > 0
    AND unit_price >= 0 AND discount BETWEEN 0 AND 100 AND sales >= 0 AND profit IS NOT NULL, false)"""

RAW_ORDERS = f"SELECT {RECORD_SELECT_LIST} FROM order_records"

VALID_ORDERS = f"{RAW_ORDERS} WHERE {IS_VALID}"

DEDUPLICATED_RECORDS = f"""
SELECT DISTINCT ON (order_id) * FROM ({VALID_ORDERS})
ORDER BY {", ".join(f"{column} NULLS LAST" for column in RECORD_COLUMNS)}
"""

_TRIMMED_COLUMNS = ", ".join(
    f"trim({column}, ' ') AS {column}" for column in TEXT_COLUMNS
)

CLEAN_ORDERS = f"""
SELECT order_id, order_date, md5(lower(trim(customer_name, ' '))) AS customer_key, {_TRIMMED_COLUMNS},
       quantity, unit_price, discount AS discount_pct,
       {money("unit_price")} * quantity AS gross_sales, gross_sales - sales AS discount_amount,
       sales AS net_sales, profit, {percent("profit", "sales")} AS profit_margin_pct,
       CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
       strftime(order_date, '%Y-%m') AS order_month_year
FROM ({DEDUPLICATED_RECORDS})
"""

ORDERS = f"({CLEAN_ORDERS})"

AUTUMN_ORDERS = (
    f"FROM {ORDERS} WHERE order_date BETWEEN DATE '2024-10-15' AND DATE '2024-12-15'"
)

RECORD_LOOKUP = """
SELECT f.filter_id, r.*
FROM saved_filters f JOIN order_records r
  ON (f.order_id IS NULL OR f.order_id = r.order_id)
 AND (f.customer_name IS NULL OR f.customer_name = r.customer_name)
 AND (f.region IS NULL OR f.region = r.region)
 AND (f.category IS NULL OR f.category = r.category)
 AND (f.discount IS NULL OR f.discount = r.discount)
 AND (f.date_from IS NULL OR f.date_from <= r.order_date)
 AND (f.date_to IS NULL OR f.date_to >= r.order_date)
WHERE f.order_id IS NOT NULL OR f.customer_name IS NOT NULL
"""

CLEANING_FUNNEL = f"""
WITH fates AS (
    SELECT 'kept' AS fate, sales FROM ({DEDUPLICATED_RECORDS})
    UNION ALL SELECT 'repeated', sales FROM ({VALID_ORDERS} EXCEPT ALL ({DEDUPLICATED_RECORDS}))
    UNION ALL SELECT 'invalid', sales FROM order_records WHERE NOT {IS_VALID}
)
SELECT outcome, count(fate) AS total_records,
       {percent("count(fate)", "sum(count(fate)) OVER ()", 5)} AS record_share_pct,
       {money("coalesce(sum(sales), 0)")} AS total_sales
FROM (SELECT unnest(['kept', 'repeated', 'invalid']) AS outcome) LEFT JOIN fates ON fate = outcome GROUP BY outcome
"""

INVALID_RECORDS = f"""
SELECT *,
       list_filter([
           if(order_id IS NULL, 'order_id', NULL), if(order_date IS NULL, 'order_date', NULL),
           if(customer_name IS NULL, 'customer_name', NULL), if(quantity > 0, NULL, 'quantity'),
           if(unit_price >= 0, NULL, 'unit_price'), if(discount BETWEEN 0 AND 100, NULL, 'discount'),
           if(sales >= 0, NULL, 'sales'), if(profit IS NULL, 'profit', NULL)
       ], lambda name: name IS NOT NULL) AS failed_columns,
       coalesce(order_id IN (SELECT order_id FROM ({VALID_ORDERS})), false) AS order_survives
FROM order_records WHERE NOT {IS_VALID}
"""

DUPLICATE_ORDERS = f"""
SELECT order_id, count(*) AS valid_records, count(DISTINCT v) AS distinct_records,
       count(DISTINCT v.order_date) AS distinct_dates,
       count(DISTINCT lower(trim(v.customer_name, ' '))) AS distinct_customers,
       min(k.sales) AS kept_sales, {money("sum(v.sales) - min(k.sales)")} AS dropped_sales
FROM ({VALID_ORDERS}) v JOIN ({DEDUPLICATED_RECORDS}) k USING (order_id)
GROUP BY order_id HAVING count(*) > 1
"""


def _column_profile_sql(column: str) -> str:
    text_counts = ["CAST(NULL AS BIGINT)"] * 3
    if column in TEXT_COLUMNS:
        text_counts = [
            count_if(f"trim({column}, ' ') = ''"),
            count_if(f"{column} LIKE ' %' OR {column} LIKE '% '"),
            f"count(DISTINCT lower(trim({column}, ' ')))",
        ]
    blank_count, padded_count, normalized_distinct_count = text_counts
    return f"""
    SELECT '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count, {blank_count} AS blank_count, {padded_count} AS padded_count,
           {normalized_distinct_count} AS folded_distinct_count
    FROM order_records"""


COLUMN_PROFILE = " UNION ALL ".join(map(_column_profile_sql, RECORD_COLUMNS))

_FORMULA_COMPARISON = f"""(
SELECT *, {apply_percent("gross_sales", "100 - discount_pct")} AS expected_sales, net_sales - expected_sales AS difference
FROM {ORDERS})"""

FORMULA_CHECK = f"""
SELECT count(*) AS total_rows, {count_if("abs(difference) > 0.01")} AS mismatch_rows,
       {mean("abs(difference)")} AS avg_difference
FROM {_FORMULA_COMPARISON}
"""

FORMULA_MISMATCHES = f"""
SELECT order_id, order_date, gross_sales, discount_pct, net_sales, expected_sales, difference,
       {percent("discount_amount", "gross_sales")} AS implied_discount_pct
FROM {_FORMULA_COMPARISON} WHERE abs(difference) > 0.01
"""

PRICE_OUTLIERS = f"""
SELECT order_id, category, sub_category, product_name, unit_price,
       quantile_disc(unit_price, 0.5) OVER product AS median_price, count(*) OVER product AS product_orders
FROM {ORDERS}
WINDOW product AS (PARTITION BY category, sub_category, product_name)
QUALIFY product_orders >= 5 AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)
"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_INTEGER = "-?[0-9]+"
_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_FIELD_TYPES = {
    "order_id": ("BIGINT", _INTEGER),
    "order_date": (
        "DATE",
        "([0-9]{3}[1-9]|[0-9]{2}[1-9]0|[0-9][1-9]00|[1-9]000)-[0-9]{2}-[0-9]{2}",
    ),
    "quantity": ("INTEGER", _INTEGER),
    "unit_price": ("DECIMAL(14, 2)", _DECIMAL),
    "discount": ("DECIMAL(5, 2)", _DECIMAL),
    "sales": ("DECIMAL(16, 2)", _DECIMAL),
    "profit": ("DECIMAL(16, 2)", _DECIMAL),
}
_LINE_PATTERN = ",".join([_FIELD_PATTERN] * len(RECORD_COLUMNS))
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(c.{c} LIKE '"%', replace(c.{c}[2:-2], '""', '"'), c.{c}), '') AS {c}"""
    for c in RECORD_COLUMNS
)
_TYPE_ERROR_CASES = " ".join(
    f"WHEN NOT regexp_full_match({c}, '{pattern}') OR ({c} IS NOT NULL AND try_cast({c} AS {sql_type}) IS NULL) THEN '{c}'"
    for c, (sql_type, pattern) in _FIELD_TYPES.items()
)

PARSED_LINES = f"""
SELECT * REPLACE ({", ".join(f"try_cast({c} AS {sql_type}) AS {c}" for c, (sql_type, _) in _FIELD_TYPES.items())}),
       CASE WHEN NOT regexp_full_match(line, '{_LINE_PATTERN}') THEN 'shape' {_TYPE_ERROR_CASES} END AS reason
FROM (
    SELECT file_name, line_no, line, {_UNQUOTED_FIELDS}
    FROM (SELECT *, regexp_extract(line, '^{_LINE_PATTERN}$', {list(RECORD_COLUMNS)}) AS c FROM order_csv_lines)
    WHERE line_no <> 1 AND line <> ''
)
"""

REJECTED_LINES = f"SELECT file_name, line_no, line, reason FROM ({PARSED_LINES}) WHERE reason IS NOT NULL"
