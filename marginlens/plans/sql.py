"""DuckDB reference SQL for the jobs that write tables. Each incremental job must match a full rebuild."""

from __future__ import annotations

from marginlens.customers import sql as customers
from marginlens.functions.sql import count_if, money, over, ratio, total
from marginlens.orders import sql as orders
from marginlens.orders.sql import (
    CLEAN_ORDERS,
    IS_VALID,
    ORDERS,
    RAW_ORDERS,
    RECORD_SELECT_LIST,
)
from marginlens.sales import sql as sales

_REVENUE_COLUMNS = ("net_revenue_after_discount", "total_profit")
_SPENDING_COLUMNS = ("total_spending", "total_profit")
_DATASETS = {
    "clean_orders": (CLEAN_ORDERS, "net_sales", "profit"),
    "sales_formula_check": (orders.FORMULA_CHECK, money("NULL"), money("NULL")),
    "category_performance": (sales.BY_SUB_CATEGORY, *_REVENUE_COLUMNS),
    "discount_by_level": (sales.BY_LEVEL, *_REVENUE_COLUMNS),
    "discount_by_category": (sales.BY_CATEGORY_AND_LEVEL, *_REVENUE_COLUMNS),
    "discount_by_product": (sales.BY_PRODUCT, *_REVENUE_COLUMNS),
    "monthly_sales_trend": (sales.BY_MONTH, *_REVENUE_COLUMNS),
    "payment_mode_analysis": (sales.BY_PAYMENT_MODE, *_REVENUE_COLUMNS),
    "region_performance": (sales.BY_CITY, *_REVENUE_COLUMNS),
    "customer_features": (customers.FEATURES, *_SPENDING_COLUMNS),
    "customer_segments": (customers.SEGMENTS, *_SPENDING_COLUMNS),
    "repeat_customer_summary": (customers.BY_REPEAT_STATUS, *_SPENDING_COLUMNS),
    "customer_segment_summary": (customers.BY_SEGMENT, *_SPENDING_COLUMNS),
    "discount_by_customer_segment": (customers.LEVELS_BY_SEGMENT, *_REVENUE_COLUMNS),
}

INVENTORY = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS row_count, {total(net)} AS net_total, {total(profit)} AS profit_total "
    f"FROM ({statement})"
    for name, (statement, net, profit) in _DATASETS.items()
)

ORDER_EXTRACT = f"""
SELECT order_id, order_date, customer_key, customer_name, region, city, category, sub_category, product_name,
       payment_mode, quantity, discount_pct, net_sales, profit, repeat_status, customer_segment
FROM {customers.LABELLED_ORDERS}
"""

_RECORDS_AND_FEED = (
    f"{RAW_ORDERS} UNION ALL SELECT {RECORD_SELECT_LIST} FROM order_feed"
)


def _with_action(statement: str, join_key: str, action_column: str) -> str:
    return f"""
    SELECT later.*,
           CASE WHEN earlier.{join_key} IS NULL THEN 'inserted'
                WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS {action_column}
    FROM ({over(statement, _RECORDS_AND_FEED)}) later LEFT JOIN ({statement}) earlier ON earlier.{join_key} = later.{join_key}"""


MERGED_ORDERS = _with_action(CLEAN_ORDERS, "order_id", "merge_action")

REFRESHED_TREND = _with_action(sales.BY_MONTH, "order_month_year", "refresh_action")

REFRESHED_FEATURES = f"""
SELECT later.*, coalesce(earlier.total_orders, 0) AS previous_orders
FROM ({over(customers.FEATURES, _RECORDS_AND_FEED)}) later LEFT JOIN ({customers.FEATURES}) earlier USING (customer_key)
"""

CORRECTED_ORDERS = f"""
WITH in_force AS (
    SELECT DISTINCT ON (order_id) * FROM order_corrections
    WHERE (change_type = 'cancel' AND order_id IS NOT NULL) OR (change_type = 'replace' AND {IS_VALID})
    ORDER BY changed_at DESC, change_id DESC
)
SELECT *, CAST(NULL AS BIGINT) AS change_id FROM {ORDERS} ANTI JOIN in_force USING (order_id)
UNION ALL
SELECT o.*, change_id
FROM ({over(CLEAN_ORDERS, "FROM in_force WHERE change_type = 'replace'")}) o JOIN in_force USING (order_id)
"""

_ALL_RECORDS = f"{_RECORDS_AND_FEED} UNION ALL SELECT {RECORD_SELECT_LIST} FROM ({orders.PARSED_LINES}) WHERE reason IS NULL"


def _sum_for_state(state: str, column: str = "net_sales") -> str:
    return total(f"if(state = '{state}', {column}, 0)")


MONTHLY_RECONCILIATION = f"""
SELECT order_month_year, {count_if("state = 'previous'")} AS previous_orders, {_sum_for_state("previous")} AS previous_revenue,
       {_sum_for_state("delivered")} - {_sum_for_state("previous")} AS delivery_change,
       {_sum_for_state("final")} - {_sum_for_state("delivered")} AS correction_change,
       {count_if("state = 'final'")} AS total_orders,
       count(DISTINCT if(state = 'final', customer_key, NULL)) AS total_customers,
       {_sum_for_state("final")} AS net_revenue_after_discount, {_sum_for_state("final", "profit")} AS total_profit
FROM (
    SELECT 'previous' AS state, * FROM {ORDERS}
    UNION ALL BY NAME SELECT 'delivered' AS state, * FROM ({over(CLEAN_ORDERS, _ALL_RECORDS)})
    UNION ALL BY NAME SELECT 'final' AS state, * FROM ({over(CORRECTED_ORDERS, _ALL_RECORDS)})
) GROUP BY order_month_year
"""


def _uplift_sql(metric: str) -> str:
    return ratio(
        f"{money(f'l.{metric}')} * c.total_offers - {money(f'c.{metric}')} * l.total_offers",
        "c.total_offers",
    )


VOUCHER_EFFECTS = f"""
WITH levels AS (
    SELECT customer_segment, discount AS discount_pct, count(*) AS total_offers,
           count(DISTINCT customer_key) AS total_customers, {count_if("sales > 0")} AS redeemed_offers,
           {total("discount_amount")} AS total_discount_amount, {total("profit")} AS total_profit, sum(sales) AS revenue
    FROM discount_offers JOIN (SELECT customer_key, customer_segment FROM ({customers.SEGMENTS}))
    ON customer_key = md5(lower(trim(customer_name, ' ')))
    WHERE sales IS NOT NULL AND discount_amount IS NOT NULL AND profit IS NOT NULL
    GROUP BY 1, 2
)
SELECT l.* EXCLUDE (revenue), {_uplift_sql("redeemed_offers")} AS added_orders, {_uplift_sql("revenue")} AS added_revenue,
       {_uplift_sql("total_profit")} AS added_profit
FROM levels l LEFT JOIN levels c ON c.customer_segment = l.customer_segment AND c.discount_pct = 0
"""
