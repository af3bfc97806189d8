"""Cluster customers with k-means, for comparison with the rule-based segments.

A single k-means run can converge to a poor local optimum, so the best of several restarts on all customers is used.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    expr,
    lit,
    stddev_pop,
    struct,
)

from marginlens.customers.features import with_recency
from marginlens.operators.concurrency import run_concurrently
from marginlens.operators.staging import materialize

# Customer features, before standardization to zero mean and unit variance.
FEATURE_EXPRESSIONS = {
    "recency": "ln(recency_days)",
    "frequency": "ln(total_orders)",
    "spending": "ln(1 + total_spending)",
    "discount": "CAST(avg_discount_pct AS DOUBLE)",
}

RESTARTS = 8
# A run converges when no centroid moves by more than this many standard deviations. There is no iteration limit.
CONVERGENCE_TOLERANCE = 0.005
UNLIMITED_ITERATIONS = 2**31 - 1


def cluster_customers(
    segments: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's segment and ``cluster_id``. With few distinct points, each gets its own cluster."""
    feature_columns = [
        expr(expression).alias(feature)
        for feature, expression in FEATURE_EXPRESSIONS.items()
    ]
    points = _standardize_features(
        materialize(
            with_recency(segments).select(
                "customer_key", "customer_segment", *feature_columns
            )
        )
    )
    weighted_points = materialize(points.groupBy(*FEATURE_EXPRESSIONS).count())
    centroids = np.array(sorted(weighted_points.drop("count").take(num_clusters + 1)))
    if not len(centroids):
        return points.select(
            "customer_key", "customer_segment", lit(0).alias("cluster_id")
        )
    if len(centroids) > num_clusters:
        centroids = _fit_best_centroids(weighted_points, num_clusters, seed)
    return points.select(
        "customer_key",
        "customer_segment",
        _find_nearest_centroid(centroids).alias("cluster_id"),
    )


def _standardize_features(points: DataFrame) -> DataFrame:
    stats = points.agg(
        *[
            struct(
                avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature)
            ).alias(feature)
            for feature in FEATURE_EXPRESSIONS
        ]
    ).first()
    return points.withColumns(
        {
            feature: (col(feature) - mean) / stddev if has_variance else lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(FEATURE_EXPRESSIONS, stats)
        }
    )


def _fit_best_centroids(points: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Return the centroids of the lowest-cost run on the count-weighted points, skipping runs with an empty cluster."""
    features = (
        VectorAssembler(inputCols=list(FEATURE_EXPRESSIONS), outputCol="features")
        .transform(points)
        .select("features", "count")
    )

    def fit_model(run_seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            weightCol="count",
            tol=CONVERGENCE_TOLERANCE,
            maxIter=UNLIMITED_ITERATIONS,
            seed=run_seed,
        ).fit(features)

    for base_seed in count(seed, RESTARTS):
        models = run_concurrently(
            points.sparkSession,
            [partial(fit_model, base_seed + restart) for restart in range(RESTARTS)],
        )
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if np.count_nonzero(model.summary.clusterSizes) == num_clusters:
                return np.array(sorted(map(tuple, model.clusterCenters())))


def _find_nearest_centroid(centroids: np.ndarray) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(FEATURE_EXPRESSIONS, centroid)
        )
        for centroid in centroids.tolist()
    ]
    squared_distances = expr(f"array({', '.join(distance_exprs)})")
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )
