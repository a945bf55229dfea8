"""Deterministic full-batch training for verifying an optimizer, with no validation split, shuffling or dropout."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from commentmill.model.adam import Adam
from commentmill.model.encoders import Encoder, encode, is_encodable
from commentmill.model.gradients import mean_gradient
from commentmill.model.head import FIRST_LAYER, SECOND_LAYER
from commentmill.model.settings import TrainingSettings
from commentmill.model.tensors import Tensors, save_tensors
from commentmill.model.training import require_valid_labels, store_features
from commentmill.runtime.sizing import create_local_df, repartition_if_needed


def compute_gradients(
    examples: DataFrame, encoder: Encoder, head: Tensors
) -> DataFrame:
    """Compute the mean loss gradient per head parameter, as ``tensor``, ``row_no``, ``col_no`` and ``gradient``.

    Encoding and gradient computation run in a single pass, and features are not persisted.
    """
    matrix_rows = []
    if not examples.filter(is_encodable(encoder)).isEmpty():
        gradient = mean_gradient(
            _with_unit_weights(encode(repartition_if_needed(examples), encoder)), head
        )
        matrix_rows = [
            (name, *row)
            for name, matrix in gradient.by_tensor.items()
            for row in enumerate(matrix)
        ]
    gradients_df = create_local_df(
        examples.sparkSession,
        matrix_rows,
        "tensor string, row_no bigint, gradients array<double>",
    )
    return gradients_df.select(
        "tensor", "row_no", posexplode("gradients").alias("col_no", "gradient")
    )


def run_gradient_descent(
    examples: DataFrame,
    encoder: Encoder,
    head: Tensors,
    num_steps: int,
    output_folder: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Make Adam updates on all encodable examples, and save the result as ``head.parquet`` in a new folder.

    Returns a row per ``step_no`` from 0: the ``loss``, and how far each layer has moved from its start.
    """
    features = store_features(examples, encoder, f"{output_folder}/features")
    weighted_df = _with_unit_weights(features)
    state, history = Adam.start(head), []
    for step_no in range(0 if features.isEmpty() else num_steps + 1):
        gradient = mean_gradient(weighted_df, state.weights)
        distances = [
            _l2_distance(head, state.weights, layer)
            for layer in (FIRST_LAYER, SECOND_LAYER)
        ]
        history.append((step_no, gradient.loss, *distances))
        if step_no < num_steps:
            state = state.update(gradient.by_tensor, settings.rates)
    save_tensors(
        weighted_df.sparkSession, state.weights, f"{output_folder}/head.parquet"
    )
    return create_local_df(
        weighted_df.sparkSession,
        history,
        "step_no int, loss double, layer1_shift double, layer2_shift double",
    )


def _with_unit_weights(features: DataFrame) -> DataFrame:
    return require_valid_labels(features).select(
        "features", "labels", lit(1.0).alias("weight")
    )


def _l2_distance(left: Tensors, right: Tensors, names: tuple[str, ...]) -> float:
    return float(
        np.sqrt(sum(np.sum((left[name] - right[name]) ** 2) for name in names))
    )
