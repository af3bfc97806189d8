"""Short-term forecasts of monthly revenue per category."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, struct, when

from marginlens.functions.calendar import month_label
from marginlens.functions.money import coalesce_zero
from marginlens.sales.trends import monthly_category_revenue

MONTHS_PER_YEAR = 12
# Maximum number of recent months used to measure year-over-year growth.
GROWTH_MONTHS = 6
# Clamp the growth factor: a business that launched a year ago shows growth that will not repeat.
GROWTH_LIMITS = (0.5, 2.0)
# With less than a year of history, the forecast is the mean of this many months.
RECENT_MONTHS = 3


def forecast_categories(
    orders: DataFrame, months_ahead: int = 3, held_out_months: int = 3
) -> DataFrame:
    """Forecast ``months_ahead`` months past the training period, which excludes the last ``held_out_months``.

    Monthly revenue for a single category is too noisy to estimate seasonality, so seasonality and growth are estimated
    across all categories and allocated by recent revenue share. ``actual_revenue`` is 0 for future months.
    """
    monthly_revenue = monthly_category_revenue(orders).withColumn(
        "step", col("month") - col("last_month") + held_out_months
    )
    # Collects one row per month; step 0 is the last month of the training period.
    monthly_totals = dict(
        monthly_revenue.filter("step <= 0")
        .groupBy("step")
        .agg(F.sum("revenue").cast("double"))
        .collect()
    )
    baseline_months, factors = _compute_seasonal_factors(monthly_totals, months_ahead)

    step, revenue = col("step"), col("revenue")
    forecasts = [
        struct(
            month_label(F.max("last_month") - held_out_months + offset).alias(
                "order_month_year"
            ),
            coalesce_zero(F.sum(when(step == offset, revenue))).alias("actual_revenue"),
            (
                F.sum(when(step.between(1 - baseline_months, 0), revenue)).cast(
                    "double"
                )
                * factor
            ).alias("forecast_revenue"),
        )
        for offset, factor in enumerate(factors, start=1)
    ]
    return (
        monthly_revenue.groupBy("category")
        .agg(
            array(*forecasts).alias("outlook"),
            bool_or((step <= 0) & (col("orders") > 0)).alias("known"),
        )
        .filter("known")
        .select("category", inline("outlook"))
    )


def _compute_seasonal_factors(
    monthly_totals: Mapping[int, float], months_ahead: int
) -> tuple[int, list[float]]:
    """Return the number of trailing baseline months and each month's forecast as a multiple of their total revenue."""

    def sum_revenue(end_step: int, num_months: int) -> float:
        return sum(monthly_totals[end_step - lag] for lag in range(num_months))

    if len(monthly_totals) < MONTHS_PER_YEAR or sum_revenue(0, MONTHS_PER_YEAR) == 0:
        baseline_months = max(1, min(len(monthly_totals), RECENT_MONTHS))
        return baseline_months, [1 / baseline_months] * months_ahead
    comparison_months = min(GROWTH_MONTHS, len(monthly_totals) - MONTHS_PER_YEAR)
    prior_year_revenue = sum_revenue(-MONTHS_PER_YEAR, comparison_months)
    growth = (
        sum_revenue(0, comparison_months) / prior_year_revenue
        if prior_year_revenue
        else 1.0
    )
    growth = min(max(growth, GROWTH_LIMITS[0]), GROWTH_LIMITS[1])
    forecasts = [
        monthly_totals[offset % MONTHS_PER_YEAR + 1 - MONTHS_PER_YEAR]
        * growth ** (offset // MONTHS_PER_YEAR + 1)
        for offset in range(months_ahead)
    ]
    return MONTHS_PER_YEAR, [
        amount / sum_revenue(0, MONTHS_PER_YEAR) for amount in forecasts
    ]
