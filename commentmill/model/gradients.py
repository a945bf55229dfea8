"""Distributed loss and gradient computation for the head, using per-task partial sums and tree aggregation."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commentmill.model.head import HEAD_TENSORS
from commentmill.model.tensors import Tensors, as_lists, as_matrix, parameter_count

# Maximum total size of the partial sums received by a single task or collected on the driver.
MAX_GATHER_BYTES = 256 << 20
_CHUNK_ROWS = 1024
_SUMS_SCHEMA = "sums array<double>"


@dataclass(frozen=True, eq=False)
class Gradient:
    """The weighted mean ``loss``, its gradient with respect to each tensor, and the total sample ``weight``."""

    loss: float
    by_tensor: Tensors
    weight: float


def mean_gradient(
    examples: DataFrame,
    head: Tensors,
    dropout: float = 0.0,
    gather_bytes: int = MAX_GATHER_BYTES,
) -> Gradient:
    """Compute the weighted mean cross-entropy and its gradient from ``features``, ``labels`` and ``weight``.

    Runs one task per partition. With ``dropout``, each row's integer ``noise`` seeds its dropout mask, so a retried
    task produces the same sum.
    """
    n_partitions = examples.rdd.getNumPartitions()
    partials = examples.mapInArrow(
        lambda batches: _sum_vectors(_compute_chunk_sums(batches, head, dropout)),
        _SUMS_SCHEMA,
    )
    fan_in = max(2, gather_bytes // (8 * parameter_count(head)))
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partials = partials.repartition(n_partitions).mapInArrow(
            lambda batches: _sum_vectors(_iter_vectors(batches)), _SUMS_SCHEMA
        )
    return _average_gradients(_iter_vectors(partials.toArrow().to_batches()), head)


def compute_local_gradient(
    examples: pa.Table, head: Tensors, dropout: float = 0.0
) -> Gradient:
    """Compute the equivalent of ``mean_gradient`` for rows already in a task's memory."""
    return _average_gradients(
        _compute_chunk_sums(examples.to_batches(), head, dropout), head
    )


def _compute_chunk_sums(
    batches: Iterable[pa.RecordBatch], head: Tensors, dropout: float
) -> Iterator[np.ndarray]:
    chunks = (
        batch.slice(offset, _CHUNK_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _CHUNK_ROWS)
    )
    return (_backpropagate(chunk, head, dropout) for chunk in chunks)


def _average_gradients(partial_sums: Iterable[np.ndarray], head: Tensors) -> Gradient:
    sums = sum(partial_sums)
    if not np.ndim(sums):
        raise ValueError("there are no examples to differentiate")
    total_weight, means = sums[0], sums[1:] / sums[0]
    flat_gradients = np.split(
        means[1:], np.cumsum([head[name].size for name in HEAD_TENSORS])[:-1]
    )
    gradients = {
        name: gradient.reshape(head[name].shape)
        for name, gradient in zip(HEAD_TENSORS, flat_gradients)
    }
    return Gradient(float(means[0]), gradients, float(total_weight))


def _sum_vectors(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(vectors)
    if np.ndim(total):
        yield pa.record_batch({"sums": as_lists(total[None])})


def _iter_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.asarray(partial_sum.values)
        for batch in batches
        for partial_sum in batch["sums"]
    )


def _backpropagate(batch: pa.RecordBatch, head: Tensors, dropout: float) -> np.ndarray:
    """Return the batch's total weight, weighted loss and weighted gradients as one flat vector."""
    inputs = as_matrix(batch["features"], head["linear1"].shape[1])
    labels = np.asarray(batch["labels"])
    weights = np.asarray(batch["weight"])
    if dropout:
        inputs = (
            inputs
            * (uniform_noise(np.asarray(batch["noise"]), inputs.shape[1]) >= dropout)
            / (1 - dropout)
        )
    hidden = np.maximum(inputs @ head["linear1"].T + head["bias1"], 0)
    logits = (hidden @ head["linear2"].T + head["bias2"]).ravel()
    softplus = np.logaddexp(0, logits)

    grad_logits = weights * (np.exp(logits - softplus) - labels)
    grad_hidden = grad_logits[:, None] * head["linear2"] * (hidden > 0)
    gradients = (
        grad_hidden.T @ inputs,
        grad_hidden.sum(axis=0),
        grad_logits @ hidden,
        grad_logits.sum(),
    )
    return np.concatenate(
        [weights.sum(), weights @ (softplus - logits * labels), *gradients], axis=None
    )


def uniform_noise(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` uniform samples in [0, 1) per 64-bit seed using SplitMix64 (Steele et al. 2014)."""
    state = (
        seeds.view(np.uint64)[:, None]
        + np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return ((state ^ (state >> 31)) >> 11) / 2.0**53
