"""Language identification with a Bloom filter of character n-grams per language.

The filters are bit-sliced: each slot holds one bit per language, so ANDing an n-gram's slots gives a bitmask of
the languages that contain it. The predicted language is the one that matches the most n-grams in the text, after
correcting for its filter's false positive rate.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, struct

from commentmill.llm.corpus import (
    measure_column,
    cache_per_worker,
    is_sampled,
    checkpoint,
    text_column,
    slice_text_batches,
)
from commentmill.llm.words import GOLDEN_GAMMA
from commentmill.runtime.memory import with_memory_release
from commentmill.runtime.sizing import (
    SLICE_BYTES,
    collect_bounded,
    create_local_df,
    compute_slice_bounds,
)

UNDETERMINED = "und"
NGRAM_LENGTHS = (3, 4, 5)
MAX_LANGUAGES = 256
SLOT_BITS = 21
PROBES = 2

# For counting, the language ID is packed into the bits of the n-gram hash that no probe uses.
_LANGUAGE_MASK = MAX_LANGUAGES - 1
# Hashing allocates several arrays of eight bytes per character. At this chunk size they fit in the CPU cache.
_PIECE_BYTES = 1 << 16
# Counting uses half the default slice size to leave memory for the task's buffered counts.
_COUNTED_BYTES = SLICE_BYTES // 2
# A task flushes its counts to Spark once it has buffered more than this many n-grams.
_MAX_HELD_NGRAMS = 1 << 18
_NGRAMS_PER_BATCH = 1 << 15
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_SPACE = ord(" ")

# Distinct packed (n-gram, language) keys in ascending order, and their counts.
_Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bloom filters, most frequent language first. Bit ``i`` of ``slots[p]`` is the filter for language ``8 * p + i``."""

    languages: Sequence[str]
    slots: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's Bloom filter."""
        set_bits = np.concatenate(
            [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.slots]
        )
        return (set_bits[: len(self.languages)] / self.slots.shape[1]) ** PROBES


def fit_language_filters(
    labelled_df: DataFrame,
    max_documents: int | None = None,
    min_frequency: float = 2e-6,
    max_frequency_ratio: float = 8.0,
) -> LanguageFilters:
    """Fit filters on rows with non-null ``text`` and ``lang``, optionally sampling about ``max_documents`` per language.

    Each filter holds the n-grams with a relative frequency of at least ``min_frequency`` in its language, which
    bounds their number. N-grams that are over ``max_frequency_ratio`` times as frequent in another language are
    excluded, so foreign quotations and mislabelled rows do not saturate the filter.
    """
    spark = labelled_df.sparkSession
    labelled_df = labelled_df.filter("lang IS NOT NULL AND text IS NOT NULL")
    doc_counts = collect_bounded(
        labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    ).to_pylist()
    doc_counts.sort(key=lambda row: (-row["count"], row["lang"]))
    language_rows = [
        (row["lang"], language_id, row["count"])
        for language_id, row in enumerate(doc_counts)
    ]
    indexed_df = labelled_df.select("doc_id", "text", "lang").join(
        broadcast(
            create_local_df(
                spark, language_rows, "lang string, language long, n_documents long"
            )
        ),
        "lang",
    )
    if max_documents is not None:
        indexed_df = indexed_df.filter(
            is_sampled(max_documents / col("n_documents"), "doc_id", "text")
        )
    texts_df = indexed_df.select("language", text_column())
    count_ngrams = partial(
        _count_ngrams, folding=cache_per_worker(spark, _build_case_fold_table)
    )
    partial_counts_df = texts_df.mapInArrow(
        with_memory_release(count_ngrams), "ngram long, language long, count long"
    )
    counts_df = checkpoint(
        partial_counts_df.groupBy("ngram", "language").agg(
            F.sum("count").alias("count")
        )
    )

    totals_df = broadcast(
        counts_df.groupBy("language").agg(F.sum("count").alias("total"))
    )
    frequencies_df = counts_df.join(totals_df, "language").withColumn(
        "frequency", col("count") / col("total")
    )
    frequency_ratio = F.max("frequency").over(Window.partitionBy("ngram")) / col(
        "frequency"
    )
    candidates_df = frequencies_df.filter(col("frequency") >= min_frequency).withColumn(
        "lead", frequency_ratio
    )
    slots = _slots(
        candidates_df.filter(col("lead") <= max_frequency_ratio), len(doc_counts)
    )
    return LanguageFilters([row["lang"] for row in doc_counts], slots)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the fraction of the text's n-grams found in that language, corrected for false positives.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if no languages were fitted.
    Ties go to the language with more training rows. Texts are not truncated, and duplicate rows and rows with
    null IDs each get a result.
    """
    return docs.select(
        "doc_id", _prediction_column(docs.sparkSession, filters).alias("found")
    ).select("doc_id", "found.*")


def keep_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Filter to rows whose predicted language is in ``wanted`` with a score of at least ``min_score``.

    All input columns are preserved. ``wanted`` defaults to every fitted language.
    """
    languages = list(filters.languages if wanted is None else wanted)
    predictions_df = docs.select(
        struct("*").alias("row"),
        _prediction_column(docs.sparkSession, filters).alias("found"),
    )
    return predictions_df.filter(
        col("found.lang_pred").isin(languages) & (col("found.score") >= min_score)
    ).select("row.*")


def _prediction_column(spark: SparkSession, filters: LanguageFilters) -> Column:
    broadcast_slots = spark.sparkContext.broadcast(filters.slots)
    fp_rates = filters.false_positive_rates()
    labels = np.array(filters.languages, object)
    folding = cache_per_worker(spark, _build_case_fold_table)

    def predict(texts: pa.Array) -> list:
        if not len(labels):
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        hits, n_ngrams = _count_filter_hits(texts, broadcast_slots.value, folding())
        scores = (
            hits[:, : len(labels)] / np.maximum(n_ngrams, 1)[:, None] - fp_rates
        ) / (1 - fp_rates)
        scores = scores.clip(0, 1)
        return [
            np.where(n_ngrams > 0, labels[scores.argmax(axis=1)], UNDETERMINED),
            scores.max(axis=1),
        ]

    return measure_column(predict, "lang_pred string, score double")


def _count_filter_hits(
    texts: pa.Array, slots: np.ndarray, folding: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hit count per filter and its total n-gram count."""
    hits = np.zeros((len(slots), len(texts), 8))
    n_ngrams = np.zeros(len(texts), np.int64)
    for chunk in compute_slice_bounds(texts, _PIECE_BYTES):
        code_points, text_lengths = _normalize_texts(texts[chunk], folding)
        n_ngrams[chunk] = sum(
            np.maximum(text_lengths - length + 1, 0) for length in NGRAM_LENGTHS
        )
        mask_counts = np.zeros((len(slots), len(text_lengths) * 256), np.int64)
        bin_offsets = np.repeat(np.arange(len(text_lengths)) * 256, text_lengths)
        for hashes, invalid_positions in _hash_ngrams(code_points, text_lengths):
            probes = [_hash_to_slot(hashes, probe) for probe in range(PROBES)]
            for plane, counts in zip(slots, mask_counts):
                masks = reduce(np.bitwise_and, map(plane.take, probes))
                masks[invalid_positions] = 0
                counts += np.bincount(bin_offsets + masks, minlength=len(counts))
        hits[:, chunk] = (
            mask_counts.reshape(len(slots), len(text_lengths), 256) @ _BITS_OF_BYTE
        )
    return np.hstack(hits), n_ngrams


def _hash_to_slot(hashes: np.ndarray, probe: int) -> np.ndarray:
    slots = hashes >> (64 - SLOT_BITS * (probe + 1))
    slots &= (1 << SLOT_BITS) - 1
    return slots


def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = code_points.view("U1")
    folding = np.full_like(code_points, _SPACE)
    is_letter = np.strings.isalpha(chars)
    folding[is_letter] = np.strings.lower(chars[is_letter]).astype("U1").view(np.uint32)
    return folding


def _normalize_texts(
    texts: pa.Array, folding: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase letters with a single space around each word.

    Return the concatenated code points and the normalized length of each text.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = folding.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    offsets = np.cumsum([0, *map(len, padded)])
    keep_mask = code_points != _SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return code_points.take(keep_indices), np.diff(
        np.searchsorted(keep_indices, offsets)
    )


def _hash_ngrams(
    code_points: np.ndarray, text_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash at every position and the positions whose n-gram crosses a text boundary.

    The high bits of each hash are well mixed.
    """
    padded = np.append(code_points, np.zeros(max(NGRAM_LENGTHS), np.uint64))
    tail_positions = np.maximum(
        np.cumsum(text_lengths) - np.arange(1, max(NGRAM_LENGTHS))[:, None], 0
    )
    hashes = padded[: len(code_points)] * GOLDEN_GAMMA
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = hashes + padded[length - 1 :][: len(code_points)]
        hashes *= GOLDEN_GAMMA
        if length in NGRAM_LENGTHS:
            yield hashes.view(np.int64), tail_positions[: length - 1].ravel()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], folding: Callable[[], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, pre-aggregating within the task because its slices share most of their n-grams."""
    buffer: dict[int, _Counts] = {}
    for batch in slice_text_batches(batches, _COUNTED_BYTES):
        for length, slice_counts in zip(
            NGRAM_LENGTHS, _count_slice_ngrams(batch, folding())
        ):
            buffer[length] = (
                _merge_counts(buffer[length], slice_counts)
                if length in buffer
                else slice_counts
            )
        if sum(len(keys) for keys, _ in buffer.values()) > _MAX_HELD_NGRAMS:
            yield from _counts_to_batches(buffer.values())
            buffer.clear()
    yield from _counts_to_batches(buffer.values())


def _count_slice_ngrams(rows: pa.RecordBatch, folding: np.ndarray) -> Iterator[_Counts]:
    """Return the slice's (n-gram, language) counts for each n-gram length."""
    languages = rows["language"].to_numpy().astype(np.uint8)
    chunk_keys = []
    for chunk in compute_slice_bounds(rows["text"], _PIECE_BYTES):
        code_points, text_lengths = _normalize_texts(rows["text"][chunk], folding)
        language_ids, ngrams = np.repeat(languages[chunk], text_lengths), _hash_ngrams(
            code_points, text_lengths
        )
        chunk_keys.append(
            [
                np.delete(hashes & ~_LANGUAGE_MASK | language_ids, invalid)
                for hashes, invalid in ngrams
            ]
        )
    return (
        np.unique(np.concatenate(keys), return_counts=True) for keys in zip(*chunk_keys)
    )


def _merge_counts(accumulated: _Counts, incoming: _Counts) -> _Counts:
    """Sum two sets of counts by key. ``accumulated`` is mutated and must not be reused."""
    (keys, counts), (incoming_keys, incoming_counts) = accumulated, incoming
    if not len(keys):
        return incoming
    positions = np.searchsorted(keys, incoming_keys)
    key_exists = keys.take(positions, mode="clip") == incoming_keys
    existing = np.flatnonzero(key_exists)
    new = np.flatnonzero(~key_exists)
    counts[positions[existing]] += incoming_counts[existing]
    return np.insert(keys, positions[new], incoming_keys[new]), np.insert(
        counts, positions[new], incoming_counts[new]
    )


def _counts_to_batches(buffered_counts: Iterable[_Counts]) -> Iterator[pa.RecordBatch]:
    for keys, counts in buffered_counts:
        for start in range(0, len(keys), _NGRAMS_PER_BATCH):
            chunk = slice(start, start + _NGRAMS_PER_BATCH)
            ngrams = keys[chunk] & ~_LANGUAGE_MASK
            languages = keys[chunk] & _LANGUAGE_MASK
            yield pa.record_batch(
                {"ngram": ngrams, "language": languages, "count": counts[chunk]}
            )


def _slots(ngrams_df: DataFrame, n_languages: int) -> np.ndarray:
    """Build the filters from ``ngram`` and ``language`` rows. Each plane of eight languages is built in a single task."""

    def build_plane(group: pa.Table) -> pa.Table:
        plane = np.zeros(1 << SLOT_BITS, np.uint8)
        bits = (1 << group["language"].to_numpy() % 8).astype(np.uint8)
        for probe in range(PROBES):
            np.bitwise_or.at(
                plane, _hash_to_slot(group["ngram"].to_numpy(), probe), bits
            )
        return pa.table({"plane": group["plane"][:1], "slots": [plane.tobytes()]})

    by_plane = ngrams_df.select(
        floor(col("language") / 8).alias("plane"), "language", "ngram"
    ).groupBy("plane")
    planes_df = by_plane.applyInArrow(build_plane, "plane long, slots binary")
    slots = np.zeros((max(-(-n_languages // 8), 1), 1 << SLOT_BITS), np.uint8)
    for row in collect_bounded(planes_df, len(slots), "filter planes").to_pylist():
        slots[row["plane"]] = np.frombuffer(row["slots"], np.uint8)
    return slots
