"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from __future__ import annotations

from marginlens.customers.sql import SEGMENTS
from marginlens.functions.sql import count_if, money, over, percent, apply_percent
from marginlens.orders.sql import CLEAN_ORDERS, IS_VALID
from marginlens.sales.sql import BY_LEVEL, group_by_sql

_FROM_FEED = "FROM order_feed"
_MICROS_PER_HOUR = 3_600_000_000
_DELAY_DAYS = "CAST(timezone('UTC', received_at) AS DATE) - order_date"

LIVE_ORDERS = f"""
FROM ({over(CLEAN_ORDERS, _FROM_FEED)})
JOIN (SELECT order_id, min(received_at) AS first_received_at FROM order_feed WHERE {IS_VALID} GROUP BY order_id)
USING (order_id)
"""

LIVE_LEVELS = over(BY_LEVEL, _FROM_FEED)

DAILY_SALES = over(
    group_by_sql(
        "order_date, region",
        "total_orders net_revenue_after_discount total_discount_amount total_profit",
    ),
    f"{_FROM_FEED} WHERE {_DELAY_DAYS} <= 7",
)

LATE_MESSAGES = f"SELECT DISTINCT * {_FROM_FEED} WHERE {_DELAY_DAYS} > 7"

CUSTOMER_LABELS = f"""
SELECT customer_key, total_orders, total_spending, total_profit, avg_discount_pct, last_order_date, repeat_status,
       discount_behavior_segment, profitability_segment
FROM ({over(SEGMENTS, _FROM_FEED)})
"""

SEGMENT_SALES = group_by_sql(
    "customer_segment, discount_pct",
    "total_orders total_customers net_revenue_after_discount total_profit",
    f"""({over(CLEAN_ORDERS, _FROM_FEED)})
    LEFT JOIN (SELECT customer_key, customer_segment FROM ({SEGMENTS})) USING (customer_key)""",
)

_EXPECTED_SALES = apply_percent(f"{money('unit_price')} * quantity", "100 - discount")

HOURLY_QUALITY = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start,
       CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS messages,
       {count_if(f"NOT {IS_VALID}")} AS invalid_messages,
       {count_if(f"{IS_VALID} AND abs(sales - {_EXPECTED_SALES}) > 0.01")} AS mismatch_messages,
       {percent("invalid_messages", "messages", 5)} AS invalid_pct
FROM (SELECT *, count(*) AS copies FROM order_feed GROUP BY ALL) GROUP BY 1
"""

CORRECTED_ORDERS = f"""
SELECT message_id, change_id, order_id, change_type,
       (epoch_us(changed_at) - epoch_us(received_at)) // 1000000 AS delay_seconds,
       {money("if(change_type = 'cancel', 0, c.sales) - m.sales")} AS sales_change
FROM (SELECT DISTINCT * FROM order_feed WHERE {IS_VALID}) m JOIN order_corrections c USING (order_id)
WHERE change_type IN ('replace', 'cancel') AND epoch_us(changed_at) - epoch_us(received_at) BETWEEN 0 AND {168 * _MICROS_PER_HOUR}
"""
