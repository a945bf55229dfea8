"""Latent semantic analysis of overlapping passages using a distributed randomized SVD (Halko et al., 2011).

A passage is a row of term IDs, where -1 marks padding and out-of-vocabulary words. Arrays indexed by term ID
end with a row of zeros, so those entries contribute nothing.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commentmill.llm.corpus import to_list_array, slice_text_batches
from commentmill.llm.sums import segment_sums
from commentmill.llm.words import KeyIndex, Words, concat_ranges
from commentmill.runtime.sizing import collect_bounded

PASSAGE_WORDS = 32
STRIDE = 16
_OVERSAMPLING = 16
# Sized so that a batch of passage vectors fits in the CPU cache.
_PASSAGES_PER_BATCH = 256
# Target number of partial-product rows per aggregation group, regardless of the task count.
_ROWS_PER_SUM = 1 << 12
# The triangular co-occurrence matrix takes 64 MB at this vocabulary size.
_MAX_PAIRED_TERMS = 1 << 12
_TERMS_PER_BATCH = 256


@dataclass(frozen=True)
class Passages:
    """Sliding windows over a batch of texts, each with its text index, starting word offset and term IDs."""

    owners: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, word_counts: np.ndarray) -> "Passages":
        """Build passages from the concatenated term IDs of all texts and each text's word count."""
        n_windows = np.maximum(
            -(-(word_counts - PASSAGE_WORDS) // STRIDE) + 1, word_counts > 0
        )
        starts = np.cumsum(word_counts + PASSAGE_WORDS) - word_counts - PASSAGE_WORDS
        padded = np.full(
            len(terms) + PASSAGE_WORDS * (len(word_counts) + 1), -1, np.int32
        )
        padded[concat_ranges(starts, word_counts)] = terms
        text_ids = np.repeat(np.arange(len(word_counts)), n_windows)
        offsets = STRIDE * concat_ranges(np.zeros_like(n_windows), n_windows)
        windows = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)[
            starts[text_ids] + offsets
        ]
        return cls(text_ids, offsets, windows)


def project(passages: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Embed each passage by summing its term vectors."""
    vectors = np.zeros((len(passages), term_vectors.shape[1]), term_vectors.dtype)
    for start in range(0, len(passages), _PASSAGES_PER_BATCH):
        chunk = slice(start, start + _PASSAGES_PER_BATCH)
        sums = vectors[chunk]
        for terms in passages[chunk].T:
            sums += term_vectors.take(terms, axis=0)
    return vectors


def compute_idf(texts_df: DataFrame, vocabulary: KeyIndex) -> tuple[np.ndarray, int]:
    """Return each term's smoothed inverse document frequency and the total word count of the corpus."""
    n_terms = vocabulary.size

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms + 2, np.int64)
        for batch in slice_text_batches(batches):
            words = Words.without_punctuation(batch["text"])
            terms = vocabulary.find(words.keys())
            doc_term_keys = np.sort((words.owners() << 32 | terms)[terms >= 0])
            totals[:-2] += np.bincount(
                doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0] & 0xFFFFFFFF,
                minlength=n_terms,
            )
            totals[-2:] += len(batch), len(terms)
        counter_ids = np.flatnonzero(totals)
        yield pa.record_batch({"counter": counter_ids, "total": totals[counter_ids]})

    totals_df = (
        texts_df.mapInArrow(count_doc_frequencies, "counter long, total long")
        .groupBy("counter")
        .sum("total")
    )
    counter_ids, totals = (
        column.to_numpy()
        for column in collect_bounded(totals_df, n_terms + 2, "terms").columns
    )
    *doc_frequencies, n_documents, n_words = np.bincount(
        counter_ids, totals, n_terms + 2
    )
    # A term absent from the corpus can never match, so its IDF must not exceed that of the rarest term that can.
    return np.append(
        np.log1p((n_documents + 1) / (np.maximum(doc_frequencies, 1) + 1)), 0
    ), int(n_words)


def build_passage_table(
    texts_df: DataFrame, vocabulary: KeyIndex, idf: np.ndarray
) -> DataFrame:
    """Return the sorted ``terms`` and the ``scale`` of each passage that has in-vocabulary terms.

    ``scale`` normalizes each text's passages to a total squared TF-IDF norm of 1.
    """

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.without_punctuation(batch["text"])
            passages = Passages.of(vocabulary.find(words.keys()), words.counts)
            sorted_terms = np.sort(passages.terms, axis=1)
            positions = np.flatnonzero(sorted_terms >= 0)
            passage_ids = positions // PASSAGE_WORDS
            terms = sorted_terms.take(positions)
            run_starts = np.flatnonzero(np.diff(passage_ids << 32 | terms, prepend=-1))
            tfidf = np.diff(run_starts, append=len(terms)) * idf[terms[run_starts]]
            lengths = np.bincount(passage_ids)
            squared_norms = np.bincount(passage_ids[run_starts], tfidf**2)
            non_empty = np.flatnonzero(lengths)
            scale = (
                squared_norms[non_empty]
                * np.bincount(passages.owners)[passages.owners[non_empty]]
            ) ** -0.5
            yield pa.record_batch(
                {"terms": to_list_array(terms, lengths[non_empty]), "scale": scale}
            )

    return texts_df.mapInArrow(split_into_passages, "terms array<int>, scale double")


def term_directions(
    passages: DataFrame, idf: np.ndarray, rank: int, power_steps: int = 1
) -> np.ndarray:
    """Compute the top right singular vectors of the passage TF-IDF matrix A, with one row per term.

    ``passages`` is the materialized output of ``build_passage_table``. A random basis is multiplied by A^T A to
    approximate the dominant subspace, then the small projected problem is solved directly. Each task multiplies
    its own passages, so only term-by-component matrices are sent over the network.
    """
    n_terms = len(idf) - 1
    basis = np.random.default_rng(0).standard_normal(
        (n_terms, min(rank + _OVERSAMPLING, n_terms)), np.float32
    )
    for _ in range(power_steps):
        basis = np.linalg.qr(_gram_product(passages, idf, basis)).Q
    _, eigenvectors = np.linalg.eigh(basis.T @ _gram_product(passages, idf, basis))
    return basis @ eigenvectors[:, ::-1][:, :rank]


def apply_idf_weights(idf: np.ndarray, components: np.ndarray) -> np.ndarray:
    """Return the IDF-weighted term vectors that ``project`` uses to project passages onto ``components``."""
    return np.pad(components, ((0, 1), (0, 0))) * idf[:, None].astype(np.float32)


def _gram_product(
    passages: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix A^T A by ``basis``."""
    sc = passages.sparkSession.sparkContext
    broadcast_vectors, (n_terms, n_components) = (
        sc.broadcast(apply_idf_weights(idf, basis)),
        basis.shape,
    )
    block_size = max(_ROWS_PER_SUM // sc.defaultParallelism, 1)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product_fn = (
            _product_by_pairs if n_terms <= _MAX_PAIRED_TERMS else _product_by_passages
        )
        product = (
            product_fn(map(_weighted_terms, batches), broadcast_vectors.value[:-1])
            * idf[:-1, None]
        )
        for start in range(0, n_terms, block_size):
            yield pa.record_batch(
                {
                    "first": [start],
                    "sums": [product[start : start + block_size].tobytes()],
                }
            )

    def sum_partials(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(block) for block in sorted(group["sums"].to_pylist()))
        return pa.table(
            {"first": group["first"][:1], "sums": [total.astype(np.float32).tobytes()]}
        )

    schema = "first long, sums binary"
    partials_df = passages.coalesce(sc.defaultParallelism).mapInArrow(
        multiply_partition, schema
    )
    blocks = (
        partials_df.groupBy("first")
        .applyInArrow(sum_partials, schema)
        .toArrow()
        .sort_by("first")
    )
    broadcast_vectors.destroy()
    return np.frombuffer(b"".join(blocks["sums"].to_pylist()), np.float32).reshape(
        n_terms, n_components
    )


def _weighted_terms(
    passages: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's flattened term IDs, passage lengths and squared scales."""
    terms = passages["terms"]
    return (
        terms.flatten().to_numpy(),
        terms.value_lengths().to_numpy(),
        passages["scale"].to_numpy() ** 2,
    )


def _product_by_passages(batches: Iterable[tuple], vectors: np.ndarray) -> np.ndarray:
    """Compute the Gram product by summing term vectors per passage, then weighted passage vectors per term."""
    product = np.zeros(vectors.shape)
    for terms, lengths, weights in batches:
        passage_vectors = segment_sums(vectors, terms, lengths)
        passage_vectors *= weights.astype(passage_vectors.dtype)[:, None]
        term_order = np.argsort(
            terms.astype(np.min_scalar_type(len(vectors))), kind="stable"
        )
        passage_ids = np.repeat(np.arange(len(lengths)), lengths)[term_order]
        product += segment_sums(
            passage_vectors, passage_ids, np.bincount(terms, minlength=len(vectors))
        )
    return product


def _product_by_pairs(batches: Iterable[tuple], vectors: np.ndarray) -> np.ndarray:
    """Compute the Gram product from a triangular term co-occurrence matrix.

    Equivalent to ``_product_by_passages``, but several times faster.
    """
    all_terms = np.arange(len(vectors))
    row_starts = np.cumsum(all_terms)
    cooccurrence = np.zeros(row_starts[-1] + len(vectors))
    for terms, lengths, weights in batches:
        cooccurrence[row_starts + all_terms] += np.bincount(
            terms, np.repeat(weights / 2, lengths), len(vectors)
        )
        order = np.argsort(-lengths)
        passage_starts = (np.cumsum(lengths) - lengths)[order]
        weights = weights[order]
        terms_by_position = terms.take(
            np.arange(PASSAGE_WORDS)[:, None] + passage_starts, mode="clip"
        ).astype(np.intp)
        for position in range(1, PASSAGE_WORDS):
            n_longer = np.count_nonzero(lengths > position)
            pair_indices = (
                row_starts[terms_by_position[position, :n_longer]]
                + terms_by_position[:position, :n_longer]
            )
            np.add.at(
                cooccurrence,
                pair_indices.ravel(),
                np.tile(weights[:n_longer], position),
            )
    product = np.zeros(vectors.shape)
    vectors = vectors.astype(float)
    for start in range(0, len(vectors), _TERMS_PER_BATCH):
        stop = min(start + _TERMS_PER_BATCH, len(vectors))
        block = np.zeros((stop - start, stop))
        block[all_terms[:stop] <= all_terms[start:stop, None]] = cooccurrence[
            row_starts[start] : stop * (stop + 1) // 2
        ]
        product[start:stop] += block @ vectors[:stop]
        product[:stop] += block.T @ vectors[start:stop]
    return product
