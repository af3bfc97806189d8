"""Calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_from_unix_date,
    last_day,
    lit,
    lpad,
    make_date,
    pmod,
    quarter,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def month_number(date: Column | str) -> Column:
    """Return the number of months since January of year 0, so that month offsets are a simple subtraction."""
    return F.year(date) * 12 + F.month(date) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` as a label such as ``2024-03``."""
    year = lpad(floor_div(month_index, 12).cast("string"), 4, "0")
    month = lpad((pmod(month_index, lit(12)) + 1).cast("string"), 2, "0")
    return concat_ws("-", year, month)


def quarter_end(date: Column | str) -> Column:
    """Return the last day of the calendar quarter."""
    return last_day(make_date(F.year(date), quarter(date) * 3, lit(1)))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(
        floor_div(unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )
