"""Top rows per group. Spark limits each group before the shuffle, so a skewed group is not sent to one task in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def get_first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, ordered by ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_max_rows(df: DataFrame, measure: str) -> DataFrame:
    """Return all rows with the maximum non-null value of ``measure``."""
    rank = F.rank().over(Window.orderBy(desc(measure)))
    return (
        df.filter(col(measure).isNotNull())
        .withColumn("_place", rank)
        .filter("_place = 1")
        .drop("_place")
    )
