"""The classifier head: a linear layer, ReLU, and a linear layer that outputs a single logit."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf, col, forall, when

from commentmill.functions.scores import FLAG_THRESHOLD, flag, is_finite, sigmoid
from commentmill.model.tensors import Tensors, as_matrix, collect_tensors

FIRST_LAYER = ("linear1", "bias1")
SECOND_LAYER = ("linear2", "bias2")
HEAD_TENSORS = FIRST_LAYER + SECOND_LAYER


def head_from_table(weights_df: DataFrame) -> Tensors:
    """Load the head's weights and biases from a weights table."""
    return collect_tensors(weights_df, HEAD_TENSORS)


def new_head(n_features: int, seed: int = 0) -> Tensors:
    """Initialise an untrained head with four hidden units per feature, e.g. 768 -> 3,072 -> 1.

    Each layer is sampled uniformly between ``-1 / sqrt(fan_in)`` and ``1 / sqrt(fan_in)``.
    """
    rng = np.random.default_rng(seed)
    n_hidden = 4 * n_features

    def init_uniform(fan_in: int, *shape: int) -> np.ndarray:
        return rng.uniform(-1, 1, shape) / np.sqrt(fan_in)

    matrices = (
        init_uniform(n_features, n_hidden, n_features),
        init_uniform(n_features, 1, n_hidden),
        init_uniform(n_hidden, 1, n_hidden),
        init_uniform(n_hidden, 1, 1),
    )
    return dict(zip(HEAD_TENSORS, matrices))


def valid_vector_or_null(head: Tensors, vector: Column) -> Column:
    """Return the vector if it matches the head's input size and all its elements are finite, otherwise null."""
    return when(
        (array_size(vector) == head["linear1"].shape[1]) & forall(vector, is_finite),
        vector,
    )


def logit(spark: SparkSession, head: Tensors, features: Column) -> Column:
    """Compute the head's logit in double precision, without dropout. Return null for a null vector."""
    broadcast_head = spark.sparkContext.broadcast(dict(head))

    @arrow_udf("double")
    def head_logit(vectors: pa.Array) -> pa.Array:
        weights = broadcast_head.value
        # Multiply per row: with one large matrix product, rounding would depend on the other rows in the batch.
        inputs = as_matrix(vectors, weights["linear1"].shape[1])[:, None, :]
        hidden = np.maximum(inputs @ weights["linear1"].T + weights["bias1"], 0)
        is_null = np.asarray(vectors.is_null())
        logits = np.zeros(len(vectors))
        logits[~is_null] = (hidden @ weights["linear2"].T + weights["bias2"]).ravel()
        return pa.array(logits, mask=is_null)

    return head_logit(features)


def with_scores(
    df: DataFrame, head: Tensors, features: Column, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``flagged``, the thresholded prediction."""
    scored_df = df.withColumn("score", sigmoid(logit(df.sparkSession, head, features)))
    return scored_df.withColumn("flagged", flag(col("score"), threshold))
