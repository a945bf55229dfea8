"""Frozen encoders that map token IDs to the first token's hidden state."""

import hashlib
import json
import math
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    size,
)

from commentmill.functions.wordpiece import MAX_LENGTH
from commentmill.model.tensors import (
    MAX_PARAMETERS,
    as_lists,
    broadcast_model,
    collect_tensors,
    save_tensors,
    tensor_digest,
)
from commentmill.runtime import storage

ATTENTION_TENSORS = ("token", "position", "attn_q", "attn_k", "attn_v")
_LAYER_NORM_EPSILON = 1e-12
_IDS_PER_CALL = 2048


class Encoder(Protocol):
    """The encoder interface used by jobs. Encoders are broadcast and called on batches of equal-length examples."""

    vocabulary_size: int
    max_length: int

    def first_token(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the hidden state at position 0 for each row of ``ids``, attending only where ``mask`` is true."""

    def digest(self) -> str:
        """Return a content hash. Encoders with the same hash produce the same vectors."""

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the encoder to a directory that ``load_encoder`` can read."""


@dataclass(frozen=True, eq=False)
class AttentionEncoder:
    """Token and position embeddings, one self-attention layer with a residual, and layer normalisation."""

    token: np.ndarray
    position: np.ndarray
    attn_q: np.ndarray
    attn_k: np.ndarray
    attn_v: np.ndarray

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "AttentionEncoder":
        """Load the embedding and attention matrices from a weights table."""
        return cls(**collect_tensors(weights_df, ATTENTION_TENSORS))

    def digest(self) -> str:
        """Return a content hash of the weights."""
        return tensor_digest(vars(self))

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the embedding and attention matrices as a weights table."""
        save_tensors(spark, vars(self), f"{directory}/weights.parquet")

    @property
    def vocabulary_size(self) -> int:
        """The number of token embeddings."""
        return len(self.token)

    @property
    def max_length(self) -> int:
        """The number of position embeddings."""
        return len(self.position)

    def first_token(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the first token's hidden state for each example.

        With a single query, the key and value projections are applied once rather than per position.
        Matrix products are computed per example, so results are bitwise independent of the rest of the batch.
        """
        embeddings = self.token[ids]
        embeddings += self.position[: ids.shape[1]]
        first_embedding = embeddings[:, :1]
        query = (
            first_embedding @ self.attn_q.T @ self.attn_k / np.sqrt(len(self.attn_q))
        )
        scores = np.where(mask[:, None], query @ embeddings.mT, -np.inf)
        attention = np.exp(scores - scores.max(axis=2, keepdims=True))
        attention /= attention.sum(axis=2, keepdims=True)
        hidden = (first_embedding + attention @ embeddings @ self.attn_v.T)[:, 0]
        std = np.sqrt(hidden.var(axis=1, keepdims=True) + _LAYER_NORM_EPSILON)
        return (hidden - hidden.mean(axis=1, keepdims=True)) / std


@dataclass(frozen=True, eq=False)
class OnnxEncoder:
    """A pretrained ONNX transformer that takes ``input_ids`` and ``attention_mask``. Output 0 is its hidden states."""

    model: bytes
    width: int
    vocabulary_size: int
    max_length: int = MAX_LENGTH

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "OnnxEncoder":
        """Load ``model.onnx`` and ``config.json`` from a standard model export directory."""
        path = f"{directory}/model.onnx"
        if storage.get_size_in_bytes(spark, path) > 8 * MAX_PARAMETERS:
            raise ValueError(f"{path} is too large to broadcast")
        config = storage.read_json(spark, f"{directory}/config.json")
        max_length = config.get("max_position_embeddings", MAX_LENGTH)
        hidden_size = config.get("hidden_size") or config["dim"]
        return cls(
            storage.read_bytes(spark, path),
            hidden_size,
            config["vocab_size"],
            max_length,
        )

    def digest(self) -> str:
        """Return a content hash of the model file and its configuration."""
        return hashlib.sha256(self._config() + self.model).hexdigest()

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write ``model.onnx`` and ``config.json``."""
        storage.write_bytes(spark, f"{directory}/model.onnx", self.model)
        storage.write_bytes(spark, f"{directory}/config.json", self._config())

    def _config(self) -> bytes:
        sizes = {"hidden_size": self.width, "vocab_size": self.vocabulary_size}
        return json.dumps(sizes | {"max_position_embeddings": self.max_length}).encode()

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs a task on every core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.model, options, providers=["CPUExecutionProvider"]
        )

    def first_token(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the first token's hidden state for each example. The model is loaded once per worker process."""
        available_inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        input_feed = {
            spec.name: available_inputs[spec.name].astype(np.int64)
            for spec in self._session.get_inputs()
        }
        return self._session.run(None, input_feed)[0][:, 0].astype(np.float64)


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load an encoder from an ONNX model directory or a Parquet weights table."""
    if storage.exists(spark, f"{path}/model.onnx"):
        return OnnxEncoder.load(spark, path)
    return AttentionEncoder.from_table(spark.read.parquet(storage.escape_glob(path)))


def is_encodable(encoder: Encoder) -> Column:
    """Check that the IDs and mask have equal length, fit the encoder's limits, and include an unmasked token."""
    ids = col("input_ids")
    mask = col("attention_mask")
    return (
        (size(ids) == size(mask))
        & (size(ids) <= encoder.max_length)
        & array_contains(mask, 1)
        & (array_min(ids) >= 0)
        & (array_max(ids) < encoder.vocabulary_size)
        # Reject null IDs: array_min and array_max skip them, but array_contains returns null if it finds no match
        # in an array that contains a null.
        & array_contains(ids, -1).isNotNull()
    )


def first_token_features(spark: SparkSession, encoder: Encoder) -> Column:
    """Return a feature vector column computed from ``input_ids`` and ``attention_mask``. Rows must be encodable."""
    broadcast_encoder = broadcast_model(spark, encoder)

    @arrow_udf("array<double>")
    def first_token(input_ids: pa.Array, masks: pa.Array) -> pa.Array:
        return as_lists(_encode_by_length(broadcast_encoder.value, input_ids, masks))

    return first_token("input_ids", "attention_mask")


def encode(examples: DataFrame, encoder: Encoder) -> DataFrame:
    """Replace the token columns with ``features``, dropping examples that cannot be encoded."""
    features = first_token_features(examples.sparkSession, encoder)
    return (
        examples.filter(is_encodable(encoder))
        .withColumn("features", features)
        .drop("input_ids", "attention_mask")
    )


def _encode_by_length(
    encoder: Encoder, input_ids: pa.Array, masks: pa.Array
) -> np.ndarray:
    """Encode examples bucketed by unpadded length, so padding adds no compute and cannot affect the output."""
    ids = np.asarray(input_ids.flatten())
    is_unmasked = np.asarray(masks.flatten()) == 1
    padded_lengths = np.asarray(input_ids.value_lengths())
    starts = np.cumsum(padded_lengths) - padded_lengths
    last_unmasked = np.maximum.reduceat(np.arange(len(ids)) * is_unmasked, starts)
    lengths = last_unmasked + 1 - starts
    vectors = []
    for length in np.unique(lengths):
        indices = starts[lengths == length, None] + np.arange(length)
        for batch in np.array_split(
            indices, min(len(indices), math.ceil(indices.size / _IDS_PER_CALL))
        ):
            vectors.append(encoder.first_token(ids[batch], is_unmasked[batch]))
    inverse_order = np.argsort(np.argsort(lengths, kind="stable"))
    return np.concatenate(vectors)[inverse_order]
