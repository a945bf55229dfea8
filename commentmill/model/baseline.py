"""A logistic regression on the frozen features, as a yardstick for the two-layer head."""

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

L2_PENALTY = 0.005
# Every step of the solver is a job, whose tasks should have more to do than to start.
_MIN_ROWS_PER_TASK = 20_000


def fit_baseline(
    train: DataFrame, row_count: int, penalty: float = L2_PENALTY
) -> LogisticRegressionModel:
    """Minimise mean cross-entropy plus ``penalty`` times the squared weights, on ``features`` as they are."""
    estimator = LogisticRegression(
        featuresCol="vector",
        labelCol="labels",
        family="binomial",
        # MLlib's penalty is half of regParam times the squared weights.
        regParam=2 * penalty,
        standardization=False,
        tol=1e-8,
        maxIter=300,
    )
    vectors = train.withColumn("vector", array_to_vector("features"))
    return estimator.fit(vectors.coalesce(math.ceil(row_count / _MIN_ROWS_PER_TASK)))


def with_baseline_scores(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``score``, the fitted probability of label 1."""
    predicted = model.transform(rows.withColumn("vector", array_to_vector("features")))
    return predicted.select(
        *rows.columns, vector_to_array("probability")[1].alias("score")
    )
