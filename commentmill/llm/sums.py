"""Multiply a sparse binary matrix by a dense table in time proportional to the number of nonzeros."""

import numpy as np

# Longer segments are rare and are summed individually.
_SHORT_SEGMENT_LENGTH = 64
# Sized so that a batch's sums fit in the CPU cache.
_SEGMENTS_PER_BATCH = 256


def segment_sums(
    table: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the table rows selected by each consecutive segment of ``indices``."""
    sums = np.empty((len(lengths), table.shape[1]), table.dtype)
    offsets = np.cumsum(lengths) - lengths
    long_segments, short_segments = np.split(
        np.argsort(-lengths), [np.count_nonzero(lengths > _SHORT_SEGMENT_LENGTH)]
    )
    for segment in long_segments:
        sums[segment] = table.take(
            indices[offsets[segment] : offsets[segment] + lengths[segment]], axis=0
        ).sum(axis=0)
    for start in range(0, len(short_segments), _SEGMENTS_PER_BATCH):
        batch = short_segments[start : start + _SEGMENTS_PER_BATCH]
        steps = np.arange(lengths[batch[0]])
        batch_sums = np.zeros((len(batch), table.shape[1]), table.dtype)
        indices_by_step = indices.take(steps[:, None] + offsets[batch], mode="clip")
        for step_indices, n_active in zip(
            indices_by_step, np.searchsorted(-lengths[batch], -steps).tolist()
        ):
            batch_sums[:n_active] += table.take(step_indices[:n_active], axis=0)
        sums[batch] = batch_sums
    return sums
