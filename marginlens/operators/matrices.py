"""Matrix-free solver for linear systems represented as a DataFrame of sparse vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.operators.joins import BROADCAST_SETTING, get_broadcast_limit


def gram_times(vectors: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Multiply the weighted Gram matrix of ``vectors`` by ``factors`` in one pass, without materializing the matrix.

    Sums ``weight * v * (v . factors)`` over sparse rows of ``indices`` and ``values``. Duplicate indices are summed.
    """
    spark = vectors.sparkSession
    if factors.nbytes > get_broadcast_limit(spark):
        raise ValueError(
            f"{len(factors)} coefficients do not fit a broadcast; raise {BROADCAST_SETTING}"
        )
    broadcast_factors = spark.sparkContext.broadcast(factors)

    def multiply_partition(batches):
        product = np.zeros(len(broadcast_factors.value))
        for batch in batches:
            indices, values = (
                batch[name].flatten().to_numpy() for name in ("indices", "values")
            )
            row_indices = np.repeat(
                np.arange(batch.num_rows), batch["indices"].value_lengths().to_numpy()
            )
            weighted_dot_products = (
                np.bincount(
                    row_indices,
                    values * broadcast_factors.value[indices],
                    batch.num_rows,
                )
                * batch["weight"].to_numpy()
            )
            np.add.at(product, indices, values * weighted_dot_products[row_indices])
        nonzero_indices = np.flatnonzero(product)
        yield pa.record_batch(
            {"index": nonzero_indices, "value": product[nonzero_indices]}
        )

    partial_products = vectors.select("indices", "values", "weight").mapInArrow(
        multiply_partition, "index long, value double"
    )
    totals = (
        partial_products.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    )
    broadcast_factors.unpersist()
    return np.bincount(
        totals["index"].to_numpy(), totals["value"].to_numpy(), len(factors)
    ).astype(float)


def solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive semi-definite matrix, preconditioned by its approximate ``diagonal``.

    Iterates until the sum of squared residuals, each divided by its ``diagonal`` entry, is within ``tolerance``.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = residual @ direction
    while error > tolerance:
        product = matvec(direction)
        if (curvature := direction @ product) <= 0:
            # The remaining residual is floating-point error in the null space of the matrix.
            break
        solution = solution + error / curvature * direction
        residual = residual - error / curvature * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution
