"""HyperMinHash sketches of shingle sets (Yu and Weber, 2017), with LSH banding and Jaccard estimation.

The leading bits of a shingle's hash select a bucket. Each bucket stores the minimum of the remaining hash bits in a
16-bit register, encoded like a floating-point number: the leading-zero count and the bits after the first set bit.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from commentmill.llm.words import GOLDEN_GAMMA, Words, mix64, hash_windows

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Number of hash bits compared within a bucket. A float64 represents them exactly.
_VALUE_BITS = 52
# Per-bucket probe order for finding a non-empty register during densification.
_DENSIFICATION_ORDER = (
    mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(BUCKETS, -1)
    .argsort(axis=0)
    .astype(np.uint8)
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, lowercasing ASCII letters.

    A text with fewer than ``width`` words yields a single shingle. A text with no words yields none.
    """
    words = Words.between_spaces(texts, lower_ascii=True)
    padded_keys = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    padded_keys[np.arange(len(words.starts)) + width * words.owners()] = words.keys()
    shingles = hash_windows(padded_keys, width)
    starts = words.firsts() + width * np.arange(len(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def build_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of registers per sorted hash set. Zero marks an empty bucket."""
    hashes = np.concatenate(hash_sets)
    rows = np.repeat(
        np.arange(len(hash_sets)), [len(shingles) for shingles in hash_sets]
    )
    register_indices = rows * BUCKETS + (hashes >> (64 - BUCKET_BITS)).view(np.int64)
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    fraction, exponent = np.frexp(
        (hashes[min_indices] << BUCKET_BITS >> (64 - _VALUE_BITS)).astype(np.float64)
    )
    mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.int64) & (
        (1 << MANTISSA_BITS) - 1
    )
    leading_zeros = _VALUE_BITS - exponent
    registers = np.zeros(len(hash_sets) * BUCKETS, "<u2")
    registers[register_indices[min_indices]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sketches are a candidate pair if all ``rows`` registers match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Banding":
        """Return the most selective banding whose false negative rate at ``similarity`` is at most ``miss_rate``."""
        for rows in range(BUCKETS, 0, -1):
            for bands in range(1, BUCKETS // rows + 1):
                if (1 - similarity**rows) ** bands <= miss_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"{BUCKETS} registers cannot find a similarity of {similarity} that reliably"
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per sketch."""
        densified = _densify(registers)[:, : self.bands * self.rows].reshape(
            -1, self.bands, self.rows
        )
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys * GOLDEN_GAMMA + densified[:, :, row])
        return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill empty buckets from non-empty ones (Shrivastava, 2017).

    Without densification, short texts would all collide on their empty bands.
    """
    tagged = registers.astype(np.uint64) << BUCKET_BITS | np.arange(
        BUCKETS, dtype=np.uint64
    )
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        source_buckets = probes[buckets]
        has_value = registers[rows, source_buckets] != 0
        tagged[rows[has_value], buckets[has_value]] = tagged[
            rows[has_value], source_buckets[has_value]
        ]
        rows = rows[~has_value]
        buckets = buckets[~has_value]
    return tagged


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes."""
    thresholds = 0.5 ** np.arange(_VALUE_BITS + 1) / BUCKETS

    def leading_zero_pmf(set_sizes: np.ndarray) -> np.ndarray:
        return np.diff(np.exp(set_sizes[:, None] * np.log1p(-thresholds)), axis=1)

    same_zeros_prob = (
        leading_zero_pmf(left_sizes) * leading_zero_pmf(right_sizes)
    ).sum(axis=1)
    return BUCKETS * same_zeros_prob / (1 << MANTISSA_BITS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's estimated Jaccard similarity and the number of buckets non-empty in either sketch.

    The estimate is the fraction of those buckets with matching registers, corrected for expected collisions.
    """
    n_matches = ((left == right) & (left != 0)).sum(axis=1)
    used_buckets = np.maximum(((left | right) != 0).sum(axis=1), 1)
    return (
        np.maximum(n_matches - expected_collisions(left_sizes, right_sizes), 0)
        / used_buckets,
        used_buckets,
    )


def error_margin(used_buckets: np.ndarray, miss_rate: float) -> np.ndarray:
    """Return the Hoeffding bound on underestimation, exceeded with probability at most ``miss_rate``."""
    return np.sqrt(-math.log(miss_rate) / (2 * used_buckets))
