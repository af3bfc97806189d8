"""Task count estimation based on row counts.

Adaptive query execution sizes tasks by compressed shuffle bytes. That is a poor estimate of memory use for a task that
sorts its rows several times, because each sort buffers its own copy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def estimate_task_count(rows: DataFrame, row_weight: int = 1) -> int:
    """Return a task count that uses every core and keeps tasks small. Counts ``rows``, which should be materialized.

    ``row_weight`` is the memory footprint of one row, as a multiple of an order row.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(rows.count() * row_weight / ROWS_PER_TASK))
