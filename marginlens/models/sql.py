"""DuckDB reference SQL for the only model query with a closed-form solution."""

from __future__ import annotations

from marginlens.orders.sql import ORDERS

QUANTITY_RESPONSE = f"""
SELECT category, sub_category, count(*) AS total_orders, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
       if(count(DISTINCT quantity) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (SELECT *, ln(quantity) AS y, CAST(discount_pct AS DOUBLE) AS x FROM {ORDERS})
GROUP BY category, sub_category HAVING count(*) >= 30 AND count(DISTINCT discount_pct) > 1
"""
