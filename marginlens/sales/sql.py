"""DuckDB SQL reference implementations of the sales and discount queries."""

from __future__ import annotations

from marginlens.functions.sql import count_if, mean, money, percent, ratio, total
from marginlens.orders.sql import ORDERS

METRICS = {
    "total_orders": "count(*)",
    "total_customers": "count(DISTINCT customer_key)",
    "total_quantity": "CAST(sum(quantity) AS BIGINT)",
    "gross_revenue_before_discount": total("gross_sales"),
    "total_discount_amount": total("discount_amount"),
    "net_revenue_after_discount": total("net_sales"),
    "total_profit": total("profit"),
    "profit_margin_pct": percent("sum(profit)", "sum(net_sales)"),
    "avg_discount_pct": mean("discount_pct", 5),
    "avg_order_value": mean("net_sales"),
    "avg_profit_per_order": mean("profit"),
    "month_start_date": "min(order_date)",
}
VOLUME_METRICS = "total_orders total_customers total_quantity"
AMOUNT_METRICS = "gross_revenue_before_discount total_discount_amount net_revenue_after_discount total_profit"
PROFITABILITY_METRICS = "net_revenue_after_discount total_profit profit_margin_pct"


def metrics_sql(metric_names: str) -> str:
    """Build a SELECT list from space-separated keys of :data:`METRICS`."""
    return ", ".join(f"{METRICS[name]} AS {name}" for name in metric_names.split())


def group_by_sql(keys: str, metric_names: str, orders: str = ORDERS) -> str:
    return f"SELECT {keys}, {metrics_sql(metric_names)} FROM {orders} GROUP BY {keys}"


OVERALL = f"""
SELECT count(*) AS cleaned_orders, count(DISTINCT customer_key) AS unique_customers,
       {total("net_sales")} AS total_net_sales, {total("profit")} AS total_profit,
       {METRICS["profit_margin_pct"]} AS overall_profit_margin_pct,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM {ORDERS}
"""

PROFILE = f"""
SELECT count(*) AS total_orders, count(DISTINCT region) AS region_count, count(DISTINCT category) AS category_count,
       coalesce(list_sort(list(DISTINCT discount_pct)), []) AS discount_levels
FROM {ORDERS}
"""

BY_LEVEL = f"""
WITH levels AS ({group_by_sql("discount_pct", f"{VOLUME_METRICS} {AMOUNT_METRICS} avg_order_value avg_profit_per_order profit_margin_pct")})
SELECT *,
       {percent("net_revenue_after_discount", "(SELECT sum(net_revenue_after_discount) FROM levels)", 5)}
           AS revenue_share_pct,
       {percent("total_profit", "(SELECT sum(total_profit) FROM levels)")} AS profit_share_pct
FROM levels ORDER BY discount_pct
"""

BY_CATEGORY_AND_LEVEL = group_by_sql(
    "category, discount_pct",
    f"{VOLUME_METRICS} {AMOUNT_METRICS} profit_margin_pct avg_discount_pct avg_order_value",
)
BY_PRODUCT = group_by_sql(
    "category, sub_category, product_name",
    f"{VOLUME_METRICS} avg_discount_pct {AMOUNT_METRICS} profit_margin_pct",
)
BY_SUB_CATEGORY = group_by_sql(
    "category, sub_category",
    f"{VOLUME_METRICS} {PROFITABILITY_METRICS} avg_discount_pct total_discount_amount",
)
BY_CITY = group_by_sql(
    "region, city",
    f"{VOLUME_METRICS} {PROFITABILITY_METRICS} avg_discount_pct total_discount_amount",
)
BY_PAYMENT_MODE = group_by_sql(
    "payment_mode", f"{VOLUME_METRICS} {PROFITABILITY_METRICS} avg_discount_pct"
)
BY_MONTH = group_by_sql(
    "order_month_year",
    f"month_start_date {VOLUME_METRICS} {AMOUNT_METRICS} profit_margin_pct avg_discount_pct",
)

BEST_MARGIN = f"""
FROM ({group_by_sql("discount_pct", f"total_orders {PROFITABILITY_METRICS}")}) QUALIFY profit_margin_pct = max(profit_margin_pct) OVER ()
"""

MIN_MAX_LEVELS = f"""
WITH levels AS ({group_by_sql("discount_pct", "total_orders net_revenue_after_discount avg_order_value profit_margin_pct")})
(SELECT 'lowest' AS extreme, * FROM levels ORDER BY discount_pct LIMIT 1)
UNION ALL (SELECT 'highest', * FROM levels ORDER BY discount_pct DESC LIMIT 1)
"""

TOP_PAYMENT_MODE = f"""
FROM ({group_by_sql("payment_mode", "total_orders net_revenue_after_discount")})
QUALIFY net_revenue_after_discount = max(net_revenue_after_discount) OVER ()
"""

LIFT_BY_PRODUCT = f"""
WITH levels AS (
    SELECT (category, sub_category, product_name) AS product, category, sub_category, product_name, discount_pct,
           count(*) AS n, sum(quantity) AS units, sum(net_sales) AS sales, sum(profit) AS profit
    FROM {ORDERS} GROUP BY ALL
)
SELECT d.category, d.sub_category, d.product_name, d.discount_pct, d.n AS total_orders, f.n AS full_price_orders,
       {percent("d.units * f.n - f.units * d.n", "f.units * d.n")} AS quantity_lift_pct,
       {ratio("d.sales * f.n - f.sales * d.n", "d.n * f.n")} AS order_value_change,
       {ratio("d.profit * f.n - f.profit * d.n", "d.n * f.n")} AS profit_per_order_change
FROM levels d JOIN levels f ON d.product IS NOT DISTINCT FROM f.product
WHERE d.discount_pct > 0 AND f.discount_pct = 0
"""

PROFIT_SIGNIFICANCE = f"""
WITH levels AS (
    SELECT category, discount_pct, count(*) AS n, avg(profit) AS mean, var_samp(profit) AS variance
    FROM {ORDERS} GROUP BY ALL HAVING count(*) >= 30
)
SELECT d.category, d.discount_pct, d.n AS total_orders, f.n AS full_price_orders,
       d.mean - f.mean AS mean_difference, sqrt(d.variance / d.n + f.variance / f.n) AS std_error,
       mean_difference / nullif(std_error, 0) AS t_statistic, coalesce(abs(t_statistic) > 1.96, false) AS significant
FROM levels d JOIN levels f ON d.category IS NOT DISTINCT FROM f.category
WHERE d.discount_pct > 0 AND f.discount_pct = 0
"""

LOSSES = f"""
SELECT category, sub_category, discount_pct, count(*) AS total_orders, {count_if("profit < 0")} AS loss_orders,
       {percent("loss_orders", "total_orders", 5)} AS loss_order_pct, {total("least(profit, 0)")} AS total_loss,
       {count_if("profit < 0 AND profit + discount_amount >= 0")} AS discount_caused_orders
FROM {ORDERS} GROUP BY category, sub_category, discount_pct HAVING loss_orders > 0
"""

_PERCENTILES = ", ".join(
    f"sorted[({p} * len(sorted) + 99) // 100] AS p{p}" for p in (25, 50, 75, 90, 99)
)

ORDER_VALUE_DISTRIBUTION = f"""
SELECT discount_pct, len(sorted) AS total_orders, {_PERCENTILES}, sorted[-1] AS max_order_value
FROM (SELECT discount_pct, list(net_sales ORDER BY net_sales) AS sorted FROM {ORDERS} GROUP BY discount_pct)
"""

CATEGORY_GROWTH = f"""
WITH orders AS {ORDERS},
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH)) AS month
    FROM orders
),
revenues AS (
    SELECT c.category, m.month, {money("coalesce(sum(o.net_sales), 0)")} AS revenue
    FROM (SELECT DISTINCT category FROM orders) c, months m
    LEFT JOIN orders o ON o.category IS NOT DISTINCT FROM c.category AND date_trunc('month', o.order_date) = m.month
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(revenue) OVER w AS month_before, lag(revenue, 12) OVER w AS year_before
    FROM revenues WINDOW w AS (PARTITION BY category ORDER BY month)
)
SELECT category, strftime(month, '%Y-%m') AS order_month_year, revenue AS net_revenue_after_discount,
       sum(revenue) OVER (PARTITION BY category, year(month) ORDER BY month) AS ytd_revenue,
       {percent("revenue - month_before", "month_before")} AS mom_growth_pct,
       {percent("revenue - year_before", "year_before")} AS yoy_growth_pct
FROM compared
"""

PROFIT_BRIDGE = f"""
WITH years AS (
    SELECT category, order_year, CAST(sum(gross_sales) * 100 AS DECIMAL(38, 0)) AS cents,
           sum(discount_amount) AS given, sum(profit) AS profit
    FROM {ORDERS} GROUP BY ALL
), grid AS (
    SELECT category, unnest((SELECT range(min(order_year), max(order_year) + 1) FROM years)) AS order_year
    FROM (SELECT DISTINCT category FROM years)
), filled AS (
    SELECT g.*, cents IS NOT NULL AS sold, coalesce(cents, 0) AS cents, coalesce(given, 0) AS given,
           coalesce(profit, 0) AS profit
    FROM grid g LEFT JOIN years y ON g.category IS NOT DISTINCT FROM y.category AND g.order_year = y.order_year
)
SELECT y.category, CAST(y.order_year AS INT) AS order_year, y.profit AS total_profit,
       y.profit - e.profit AS profit_change,
       if(e.cents = 0, profit_change, {ratio("e.profit * y.cents", "e.cents")} - e.profit) AS volume_effect,
       if(e.cents = 0, 0, {ratio("e.given * y.cents", "e.cents")} - y.given) AS discount_effect,
       profit_change - volume_effect - discount_effect AS cost_effect
FROM filled y JOIN filled e ON e.category IS NOT DISTINCT FROM y.category AND e.order_year = y.order_year - 1
WHERE y.sold OR e.sold
"""

ROLLING_REGION_METRICS = f"""
WITH orders AS {ORDERS}
SELECT d.region, d.order_date,
       {metrics_sql("total_orders total_customers net_revenue_after_discount profit_margin_pct avg_discount_pct")}
FROM (SELECT DISTINCT region, order_date FROM orders) d
JOIN (SELECT *, order_date + CAST(unnest(range(30)) AS INT) AS covered FROM orders) o
  ON o.region IS NOT DISTINCT FROM d.region AND o.covered = d.order_date
GROUP BY d.region, d.order_date
"""

_DRILL_DOWN_DIMENSIONS = ("region", "category", "discount_pct", "order_month_year")
_GROUPED_BY = ", ".join(
    f"if(grouping({name}) = 0, '{name}', NULL)" for name in _DRILL_DOWN_DIMENSIONS
)

CUBE = f"""
SELECT coalesce(nullif(concat_ws(',', {_GROUPED_BY}), ''), 'all') AS grouped_by, {", ".join(_DRILL_DOWN_DIMENSIONS)},
       {metrics_sql(f"total_orders total_customers {PROFITABILITY_METRICS}")}
FROM {ORDERS} GROUP BY CUBE ({", ".join(_DRILL_DOWN_DIMENSIONS)}) HAVING count(*) > 0
"""

FILTER_METRICS = f"""
SELECT f.filter_id, count(o.order_id) AS total_orders, count(DISTINCT o.customer_key) AS total_customers,
       {money("coalesce(sum(net_sales), 0)")} AS net_revenue_after_discount,
       {money("coalesce(sum(profit), 0)")} AS total_profit, {metrics_sql("profit_margin_pct")}
FROM saved_filters f LEFT JOIN {ORDERS} o
  ON (f.order_id IS NULL OR f.order_id = o.order_id)
 AND (f.customer_name IS NULL OR md5(lower(trim(f.customer_name, ' '))) = o.customer_key)
 AND (f.region IS NULL OR f.region = o.region)
 AND (f.category IS NULL OR f.category = o.category)
 AND (f.discount IS NULL OR f.discount = o.discount_pct)
 AND (f.date_from IS NULL OR f.date_from <= o.order_date)
 AND (f.date_to IS NULL OR f.date_to >= o.order_date)
GROUP BY f.filter_id
"""
