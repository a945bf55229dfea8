"""Exchange clustering of a bigram count matrix (Kneser and Ney, 1993).

The objective is the log-likelihood of the class bigram model of Brown et al. (1992). Up to a constant, this is the sum
of ``n log n`` over the class bigram counts, minus twice the same sum over the class unigram counts.
"""

import numpy as np

from commentmill.llm.sums import segment_sums

_MIN_GAIN = 1e-9


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def log_likelihood(counts: np.ndarray) -> float:
    """Return the clustering objective for the given class bigram counts."""
    return float(
        _n_log_n(counts).sum()
        - _n_log_n(counts.sum(axis=0)).sum()
        - _n_log_n(counts.sum(axis=1)).sum()
    )


def fit_exchange_clusters(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign a class to each unit of a square bigram matrix. Class 0 is reserved for unit 0, the text boundary.

    Units are initially assigned round-robin in frequency order. Each sweep moves every unit to the class with the
    largest likelihood gain, until no unit moves or ``max_sweeps`` is reached.
    """
    unit_freqs = bigrams.sum(axis=1)
    ranked_units = 1 + np.argsort(-unit_freqs[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[ranked_units] = 1 + np.arange(len(ranked_units)) % (n_classes - 1)
    pair_counts = count_class_bigrams(bigrams, classes, n_classes)
    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for unit in ranked_units[unit_freqs[ranked_units] > 0]:
            _reassign(unit, bigrams, classes, pair_counts)
        if (classes == previous_classes).all():
            break
    return classes


def find_best_classes(
    contexts: np.ndarray,
    self_loops: np.ndarray,
    classes: np.ndarray,
    pair_counts: np.ndarray,
) -> np.ndarray:
    """Return the class with the largest likelihood gain for each word, holding all other assignments fixed.

    ``contexts`` has two rows per word: its successor counts by class, and its predecessor counts by class.
    """
    words = np.arange(len(classes))
    n_classes = len(pair_counts)
    freqs = contexts[:, 0].sum(axis=1, dtype=float)
    contexts = contexts.copy()
    contexts[words, :, classes] -= self_loops[:, None]
    following = contexts[:, 0]
    preceding = contexts[:, 1]
    same_class_counts = contexts[words, :, classes].astype(float)
    remaining_diagonal = (
        pair_counts.diagonal()[classes] - same_class_counts.sum(axis=1) - self_loops
    )

    # Contexts are sparse: most words are adjacent to few classes, and only those affect the likelihood.
    cells = np.flatnonzero(contexts != 0)
    counts, (rows, columns) = contexts.take(cells).astype(np.int64), np.divmod(
        cells, 2 * n_classes
    )
    sides, adj_classes = np.divmod(columns, n_classes)
    # Most (count, column) pairs repeat across words, so compute the per-class delta once per distinct pair.
    counts_by_column = np.vstack([pair_counts.T, pair_counts])
    unique_keys, key_indices = np.unique(
        counts * 2 * n_classes + columns, return_inverse=True
    )
    deltas = _n_log_n_delta(
        counts_by_column[unique_keys % (2 * n_classes)],
        unique_keys[:, None] // (2 * n_classes),
    )
    gains = segment_sums(deltas, key_indices, np.bincount(rows, minlength=len(classes)))
    # Account for removing the word's counts from the row and column of its current class.
    remaining = counts_by_column[columns, classes[rows]] - counts
    opposite = same_class_counts[rows, 1 - sides]
    for side in (1, 0):
        idx = np.flatnonzero((sides == side) & (opposite > 0))
        gains[rows[idx], adj_classes[idx]] += _n_log_n_delta(
            remaining[idx], opposite[idx]
        ) - _n_log_n_delta(remaining[idx] + counts[idx], opposite[idx])
    remaining = np.where(
        adj_classes == classes[rows], remaining_diagonal[rows], remaining
    )
    gains[words, classes] = np.bincount(
        rows, _n_log_n_delta(remaining, counts), len(classes)
    )
    # The diagonal cell receives the row update and the column update at the same time.
    word, target = np.divmod(
        np.flatnonzero((following > 0) & (preceding > 0) | (self_loops > 0)[:, None]),
        n_classes,
    )
    diagonal = np.where(
        target == classes[word],
        remaining_diagonal[word],
        pair_counts.diagonal()[target],
    )
    n_preceding = preceding[word, target].astype(float)
    gains[word, target] += _n_log_n_delta(
        diagonal + following[word, target], n_preceding + self_loops[word]
    ) - _n_log_n_delta(diagonal, n_preceding)
    totals, (unique_freqs, freq_indices) = pair_counts.sum(axis=1), np.unique(
        freqs, return_inverse=True
    )
    costs = (2 * _n_log_n_delta(totals, unique_freqs[:, None]))[freq_indices]
    costs[words, classes] = 2 * _n_log_n_delta(totals[classes] - freqs, freqs)
    gains -= costs
    best_classes = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        gains[words, best_classes] > gains[words, classes] + _MIN_GAIN * freqs,
        best_classes,
        classes,
    )


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _reassign(
    unit: int, bigrams: np.ndarray, classes: np.ndarray, pair_counts: np.ndarray
) -> None:
    """Move one unit to its best class, updating ``classes`` and ``pair_counts`` in place."""
    old_class = classes[unit]
    self_loops = bigrams[unit, unit]
    freq = bigrams[unit].sum()
    following = np.bincount(classes, bigrams[unit], len(pair_counts))
    preceding = np.bincount(classes, bigrams[:, unit], len(pair_counts))
    following[old_class] -= self_loops
    preceding[old_class] -= self_loops

    def update_counts(class_id: int, sign: int) -> None:
        pair_counts[class_id] += sign * following
        pair_counts[:, class_id] += sign * preceding
        pair_counts[class_id, class_id] += sign * self_loops

    update_counts(old_class, -1)
    baseline = _n_log_n(pair_counts)
    diagonal = pair_counts.diagonal()
    totals = pair_counts.sum(axis=1) + preceding
    gains = (_n_log_n(pair_counts + following) - baseline).sum(axis=1)
    gains += (_n_log_n(pair_counts + preceding[:, None]) - baseline).sum(axis=0)
    # The diagonal cell receives the row update and the column update at the same time.
    gains += _n_log_n(diagonal + following + preceding + self_loops) + _n_log_n(
        diagonal
    )
    gains -= _n_log_n(diagonal + following) + _n_log_n(diagonal + preceding)
    gains -= 2 * (_n_log_n(totals + freq) - _n_log_n(totals))
    best_class = 1 + gains[1:].argmax()
    classes[unit] = (
        best_class
        if gains[best_class] > gains[old_class] + _MIN_GAIN * freq
        else old_class
    )
    update_counts(classes[unit], 1)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
