"""Exact decimal arithmetic. Every result is rounded once, half away from zero, to two decimal places."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

MONEY = "decimal(38,2)"
PERCENT = "decimal(5,2)"


def money(value: Column | str) -> Column:
    """Cast an amount or count to :data:`MONEY`, so that its products and sums stay exact."""
    return (col(value) if isinstance(value, str) else value).cast(MONEY)


def total(value: Column | str) -> Column:
    """Aggregate function: sum an amount, returning null if there are no rows."""
    return money(F.sum(value))


def coalesce_zero(value: Column | str) -> Column:
    """Return the amount, or 0.00 if it is null."""
    return money(coalesce(value, lit(0)))


def ratio(
    numerator: Column | str, denominator: Column | str, dtype: str = MONEY
) -> Column:
    """Return ``numerator / denominator`` to two decimal places, or null if the denominator is zero."""
    return _quotient(numerator, denominator, 1).cast(dtype)


def percent(
    numerator: Column | str, denominator: Column | str, dtype: str = MONEY
) -> Column:
    """Return ``100 * numerator / denominator`` to two decimal places, or null if the denominator is zero."""
    return _quotient(numerator, denominator, 100).cast(dtype)


def mean(value: Column | str, dtype: str = MONEY) -> Column:
    """Aggregate function: compute the mean to two decimal places, without the intermediate rounding of ``avg``."""
    return ratio(F.sum(value), count(value), dtype)


def apply_percent(amount: Column | str, pct: Column) -> Column:
    """Return ``pct`` percent of an amount, rounded to the cent."""
    return money(money(amount) * pct * Decimal("0.01"))


def _quotient(
    numerator: Column | str, denominator: Column | str, factor: int
) -> Column:
    """Compute ``factor * numerator / denominator`` without double rounding.

    Spark rounds a :data:`MONEY` quotient to six decimal places, so rounding again would turn 0.0049997 into 0.01.
    Scaling the quotient down by 10,000 and back up makes Spark round at the result's second decimal place.
    """
    return (
        try_divide(money(numerator), money(denominator) * (10_000 // factor)) * 10_000
    )
