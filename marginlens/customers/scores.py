"""Recency, frequency and monetary (RFM) scores from 1 (worst) to 5.

Scoring avoids a global sort of customers. The four cut points of each ranking are found by
:func:`~marginlens.operators.selection.keys_at_positions`, and a score is one plus the number of cut points
that the customer's sort key exceeds.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, concat, expr, lit, posexplode

from marginlens.operators.selection import (
    keys_at_positions,
    encode_sortable_date,
    encode_sortable_number,
)

SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score")
NUM_SCORE_BINS = 5

# Sorts after every customer key.
MAX_SORT_KEY = "~"
KEY_LENGTH = 32

# The last position of each score bin except the highest, in a ranking of ``size`` customers.
NTILE_CUT_EXPRS = [
    f"size div {NUM_SCORE_BINS} * {score} + least(size % {NUM_SCORE_BINS}, {score})"
    for score in range(1, NUM_SCORE_BINS)
]
PERCENTILE_CUT_EXPRS = [
    f"(size * {score} + {NUM_SCORE_BINS - 1}) div {NUM_SCORE_BINS}"
    for score in range(1, NUM_SCORE_BINS)
]


def with_scores(
    customers: DataFrame, within: Sequence[str] = (), tie_safe: bool = False
) -> DataFrame:
    """Add :data:`SCORE_COLUMNS` as quintile scores. As with ``ntile``, the lower bins take the remainder.

    Ties are broken by ``customer_key``, so results are deterministic but equal values may score differently.
    ``tie_safe`` also adds ``tie_safe_<score>``, based on the fraction of customers with a strictly worse value.

    ``customers`` is read several times and should be materialized. ``within`` names non-null, low-cardinality
    columns, such as a snapshot date, whose groups are scored separately.
    """
    sort_keys = _sort_keys()
    keyed_df = customers.withColumns(sort_keys)
    stacked_df = keyed_df.select(
        *within, posexplode(array(*sort_keys)).alias("measure", "sort_key")
    )
    position_exprs = (
        NTILE_CUT_EXPRS + PERCENTILE_CUT_EXPRS if tie_safe else NTILE_CUT_EXPRS
    )
    cut_points = keys_at_positions(stacked_df, [*within, "measure"], position_exprs)

    score_exprs = {}
    for measure_index, (score_col, sort_key) in enumerate(
        zip(SCORE_COLUMNS, sort_keys)
    ):
        cut_exprs = [
            f"get(_cuts, {measure_index * len(position_exprs) + i})"
            for i in range(len(position_exprs))
        ]
        score_exprs[score_col] = _score_from_cut_points(
            sort_key, cut_exprs[: len(NTILE_CUT_EXPRS)]
        )
        if tie_safe:
            tie_safe_cuts = [
                f"left({cut}, length({cut}) - {KEY_LENGTH}) || '{MAX_SORT_KEY}'"
                for cut in cut_exprs[len(NTILE_CUT_EXPRS) :]
            ]
            score_exprs[f"tie_safe_{score_col}"] = _score_from_cut_points(
                sort_key, tie_safe_cuts
            )
    return (
        _with_cut_points(keyed_df, cut_points, within)
        .withColumns(score_exprs)
        .drop("_cuts", *sort_keys)
    )


def _score_from_cut_points(sort_key: str, cut_exprs: Sequence[str]) -> Column:
    return expr(" + ".join(["1", *[f"int({sort_key} > {cut})" for cut in cut_exprs]]))


def _sort_keys() -> dict[str, Column]:
    """Build a string sort key for each score that orders customers from worst to best."""
    encoded_values = (
        encode_sortable_date(col("last_order_date")),
        encode_sortable_number(col("total_orders")),
        encode_sortable_number(col("total_spending")),
    )
    return {
        f"_{score_col}_key": concat(value, "customer_key")
        for score_col, value in zip(SCORE_COLUMNS, encoded_values)
    }


def _with_cut_points(
    customers: DataFrame, cut_points: pa.Table, within: Sequence[str]
) -> DataFrame:
    """Add ``_cuts``, the group's cut points ordered by measure and cut. One row per group is broadcast."""
    sorted_cuts = cut_points.sort_by([("measure", "ascending"), ("cut", "ascending")])
    if not within or not sorted_cuts.num_rows:
        return customers.withColumn(
            "_cuts", lit(sorted_cuts["sort_key"].to_pylist()).cast("array<string>")
        )
    cuts_by_group = sorted_cuts.group_by(list(within), use_threads=False).aggregate(
        [("sort_key", "list")]
    )
    cuts_df = customers.sparkSession.createDataFrame(
        cuts_by_group.rename_columns({"sort_key_list": "_cuts"})
    )
    return customers.join(broadcast(cuts_df), list(within))
