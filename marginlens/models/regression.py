"""MLlib linear models over numeric features and categorical features of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

NUM_HASH_FEATURES = 4_096
# Ridge penalty, as the precision of a prior on each coefficient. It regularizes rare values and weakens with more rows.
PRIOR_PRECISION = 4.0
MAX_ITERATIONS = 40
TOLERANCE = 1e-4


@dataclass(frozen=True)
class FeatureSpec:
    """Non-null numeric columns (``numbers``) and categorical columns (``labels``) hashed to handle unseen values."""

    numbers: Sequence[str]
    labels: Sequence[str] = ()

    def assemble(self, df: DataFrame) -> DataFrame:
        input_cols = list(self.numbers)
        if self.labels:
            hasher = FeatureHasher(
                inputCols=list(self.labels),
                outputCol="hashed",
                numFeatures=NUM_HASH_FEATURES,
            )
            df = hasher.transform(df)
            input_cols.append("hashed")
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)


def with_probability(
    scoring_df: DataFrame,
    training_df: DataFrame,
    features: FeatureSpec,
    target_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression for the boolean ``target_col`` and add its predicted probability to ``scoring_df``."""
    row_count, positive_count = training_df.agg(
        count("*"), count_if(target_col)
    ).first()
    if positive_count in (0, row_count):
        # A classifier needs both classes, so fall back to Laplace's rule of succession.
        return scoring_df.withColumn(
            output_col, lit((positive_count + 1) / (row_count + 2))
        )
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(
        features.assemble(training_df).select(
            "features", col(target_col).cast("double").alias("label")
        )
    )
    predictions = model.transform(features.assemble(scoring_df))
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def with_prediction(
    scoring_df: DataFrame,
    training_df: DataFrame,
    features: FeatureSpec,
    target_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a linear regression for ``target_col`` in one pass and add its prediction to ``scoring_df``.

    Predictions are clamped to the range seen in training, and are null if there is no training data.
    """
    row_count, min_target, max_target = training_df.agg(
        count("*"), F.min(target_col), F.max(target_col)
    ).first()
    if min_target == max_target:
        return scoring_df.withColumn(output_col, lit(min_target).cast("double"))
    estimator = LinearRegression(
        labelCol=target_col, regParam=PRIOR_PRECISION / row_count, solver="normal"
    )
    predictions = estimator.fit(
        features.assemble(training_df).select("features", target_col)
    ).transform(features.assemble(scoring_df))
    return predictions.select(
        *scoring_df.columns,
        least(greatest("prediction", lit(min_target)), lit(max_target)).alias(
            output_col
        ),
    )
