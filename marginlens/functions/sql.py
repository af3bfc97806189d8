"""SQL fragments for the DuckDB reference queries that define expected results independently of Spark.

Each package keeps its reference queries in its ``sql`` module, and tests compare the Spark results against them. They
read the input tables as views of the same names. DuckDB divides decimals as doubles, so ratios use integer cents.
"""

from __future__ import annotations


def money(value: str) -> str:
    return f"CAST({value} AS DECIMAL(38, 2))"


def total(value: str) -> str:
    return money(f"sum({value})")


def count_if(condition: str) -> str:
    return f"count(CASE WHEN {condition} THEN 1 END)"


def ratio(numerator: str, denominator: str, precision: int = 38) -> str:
    """Build SQL for a quotient rounded half away from zero to two decimal places, or null for a zero denominator."""
    num_cents, denom_cents = (
        f"CAST({money(value)} * 100 AS HUGEINT)" for value in (numerator, denominator)
    )
    hundredths = f"sign({num_cents}) * sign({denom_cents}) * ((200 * abs({num_cents}) + abs({denom_cents})) // nullif(2 * abs({denom_cents}), 0))"
    return (
        f"CAST(CAST({hundredths} AS DECIMAL(35, 0)) * 0.01 AS DECIMAL({precision}, 2))"
    )


def percent(numerator: str, denominator: str, precision: int = 38) -> str:
    return ratio(f"100 * {money(numerator)}", denominator, precision)


def mean(value: str, precision: int = 38) -> str:
    return ratio(f"sum({value})", f"count({value})", precision)


def apply_percent(amount: str, pct: str) -> str:
    return money(f"round({money(amount)} * ({pct}) * 0.01, 2)")


def over(query: str, source_query: str) -> str:
    """Wrap ``query`` so that it reads ``order_records`` from ``source_query``."""
    return f"WITH other_records AS ({source_query}), order_records AS (FROM other_records) FROM ({query})"
