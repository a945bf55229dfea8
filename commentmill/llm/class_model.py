"""A Brown class-based bigram model: P(word | previous) = P(class | previous class) * P(word | class).

Every word in the training corpus is counted and has its own emission probability. Words that occur at least twice
are clustered by their bigram contexts. Singletons and out-of-vocabulary words fall back to the class of their suffix.
Tokenization splits on ASCII whitespace, lowercases A to Z, and appends one end token.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
)

from commentmill.llm.corpus import (
    MeasureFn,
    describe_texts,
    to_list_array,
    cache_per_worker,
    checkpoint,
    compute_slice_bounds,
    text_column,
    slice_text_batches,
)
from commentmill.llm.exchange import fit_exchange_clusters
from commentmill.llm.word_exchange import cluster_words
from commentmill.llm.words import KeyIndex, Words, concat_ranges, hash_spans
from commentmill.runtime.memory import with_memory_release
from commentmill.runtime.sizing import collect_bounded, create_local_df

ENDING_BYTES = 3
ENDING_UNITS = 511
# Additive smoothing, applied to every vocabulary word and to one unknown word.
PSEUDO_COUNT = 0.5
# Larger slices pre-aggregate more duplicates before the shuffle.
_COUNTING_BYTES = 1 << 22
_LEVELS_PER_DOUBLING = 8
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_common long, log_counts double, classes array<short>, "
    "other_words array<long>, other_places array<int>"
)


@dataclass(frozen=True)
class _Tokens:
    """The concatenated tokens of a batch of texts. The end token has key 0 and suffix bucket 0."""

    keys: np.ndarray
    endings: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = Words.between_spaces(texts, lower_ascii=True)
        suffix_hashes = hash_spans(
            words.data, np.maximum(words.starts, words.ends - ENDING_BYTES), words.ends
        )
        text_ends = np.cumsum(words.counts)
        suffix_buckets = 1 + (suffix_hashes % ENDING_UNITS).view(np.int64)
        return cls(
            np.insert(words.keys(), text_ends, 0),
            np.insert(suffix_buckets, text_ends, 0),
            words.counts + 1,
        )

    def units(self, word_units: KeyIndex) -> np.ndarray:
        word_indices = word_units.find(self.keys)
        return np.where(
            word_indices >= 0, word_indices + ENDING_UNITS + 1, self.endings
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.counts) - self.counts)


@dataclass(frozen=True, eq=False)
class ClassModel:
    """A fitted class bigram model. Common words are broadcast; the rest stay distributed in ``rare_words``."""

    n_tokens: int
    n_distinct: int
    words: DataFrame
    common_keys: np.ndarray
    common_counts: np.ndarray
    common_classes: np.ndarray
    rare_words: DataFrame
    ending_classes: np.ndarray
    transitions: np.ndarray
    emission_totals: np.ndarray

    def classes_of(self, words: Sequence[str]) -> list[int]:
        """Return the class of each word, falling back to the suffix class for out-of-vocabulary words."""
        tokens = _Tokens.of(pa.array([" ".join(words)]))
        keys = tokens.keys[:-1].view(np.int64).tolist()
        keys_df = create_local_df(self.words.sparkSession, zip(keys), "key long")
        class_by_key = dict(
            self.words.join(broadcast(keys_df), "key", "semi")
            .select("key", "class")
            .collect()
        )
        return list(
            map(class_by_key.get, keys, self.ending_classes[tokens.endings].tolist())
        )


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    word_units: int = 1536,
    max_sweeps: int = 8,
    max_common_words: int = 1 << 20,
) -> ClassModel:
    """Count all words and bigrams in the texts and cluster the full vocabulary. Null texts are treated as empty.

    Classes are initialized by clustering the suffixes and the ``word_units`` most frequent words. The sweeps then
    reassign words regardless of frequency rank. ``max_common_words`` caps the broadcast size and does not affect scores.
    """
    if n_classes < 2:
        raise ValueError("the end token needs a class, and the words at least one more")
    texts = docs.select(text_column())
    word_counts = texts.mapInArrow(
        with_memory_release(_count_words), "key long, ending long, count long"
    )
    vocab = checkpoint(
        word_counts.groupBy("key").agg(
            F.min("ending").alias("ending"), F.sum("count").alias("count")
        )
    )

    freq_bin = floor(log2("count") * _LEVELS_PER_DOUBLING).alias("level")
    histogram = vocab.groupBy(freq_bin).agg(
        count("*").alias("words"), F.sum("count").alias("tokens")
    )
    histogram = collect_bounded(
        histogram, 64 * _LEVELS_PER_DOUBLING, "frequency levels"
    )
    bins, bin_words, bin_tokens = (column.to_numpy() for column in histogram.columns)
    cumulative_words = np.cumsum(np.bincount(bins, bin_words)[::-1])[::-1]
    candidates = vocab.filter(
        (freq_bin >= int((cumulative_words > word_units).sum()) - 1)
        & (col("ending") > 0)
    )
    top_words = candidates.orderBy(desc("count"), "key").limit(word_units).toArrow()

    unit_keys = top_words["key"].to_numpy().view(np.uint64)
    unit_index = KeyIndex.of(unit_keys)
    init_classes = fit_exchange_clusters(
        _count_unit_bigrams(texts, unit_keys), n_classes, max_sweeps
    ).astype(np.int16)

    def tokenize(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_slices = (
            _Tokens.of(batch[bounds]) for bounds in compute_slice_bounds(batch)
        )
        keys, classes = zip(
            *(
                (tokens.keys, init_classes[tokens.units(unit_index)])
                for tokens in token_slices
            )
        )
        return np.concatenate(keys), np.concatenate(classes)

    is_common = freq_bin >= int((cumulative_words > max_common_words).sum())
    common_counts = collect_bounded(
        vocab.filter(is_common).drop("ending"), max_common_words, "common words"
    )
    ranked_keys = (
        common_counts.sort_by([("count", "descending")])["key"]
        .to_numpy()
        .view(np.uint64)
    )
    clustered, pair_counts = cluster_words(
        texts, tokenize, ranked_keys, int(bin_tokens.sum()), n_classes, max_sweeps
    )
    common_words = collect_bounded(
        clustered.filter(is_common), max_common_words, "common words"
    )
    class_sizes = collect_bounded(
        clustered.groupBy("class").count(), n_classes, "classes"
    )
    words_per_class = np.bincount(
        class_sizes["class"].to_numpy(), class_sizes["count"].to_numpy(), n_classes
    )
    return ClassModel(
        n_tokens=int(bin_tokens.sum()),
        n_distinct=int(bin_words.sum()),
        words=clustered,
        common_keys=common_words["key"].to_numpy().view(np.uint64),
        common_counts=common_words["count"].to_numpy(),
        common_classes=common_words["class"].to_numpy().astype(np.int16),
        rare_words=clustered.filter(~is_common),
        ending_classes=init_classes[: ENDING_UNITS + 1],
        transitions=_smoothed_transitions(pair_counts),
        emission_totals=pair_counts.sum(axis=0) + PSEUDO_COUNT * (words_per_class + 1),
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``score`` (the model's log10 probability) and ``perplexity`` for each row.

    ``base_score`` is the log10 probability under a unigram baseline. A null or empty text is scored as just the end
    token, and texts are never truncated. Duplicate rows and rows with null ids each get their own result.
    """
    partial_scores = describe_texts(
        docs,
        _build_common_word_scorer(docs.sparkSession, model),
        _PARTIAL_SCORES_SCHEMA,
    )
    partial_scores = checkpoint(
        partial_scores.withColumn("row_no", monotonically_increasing_id())
    )
    unmatched_tokens = arrays_zip(
        col("other_words").alias("key"), col("other_places").alias("place")
    )
    rare_tokens = partial_scores.select("row_no", inline(unmatched_tokens)).join(
        model.rare_words, "key"
    )
    # The first pass scored rare words as unknown. Use decimals so the sum does not depend on row order.
    correction = log10(col("count") / PSEUDO_COUNT + 1).cast("decimal(18,15)")
    rare_stats = rare_tokens.groupBy("row_no").agg(
        count("*").alias("n_rare"),
        F.sum(correction).cast("double").alias("lift"),
        collect_list(struct("place", "class")).alias("rare_classes"),
    )
    scored = (
        partial_scores.drop("other_words", "other_places")
        .join(rare_stats, "row_no", "left")
        .fillna(0, ["n_rare", "lift"])
    )

    log_counts = col("log_counts") + col("lift")
    log_total = math.log10(model.n_tokens + PSEUDO_COUNT * (model.n_distinct + 1))
    score = log_counts + _build_class_scorer(model)("classes", "rare_classes")
    return scored.select(
        "doc_id",
        "n_tokens",
        (col("n_common") + col("n_rare")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _build_class_scorer(model: ClassModel) -> Callable[..., Column]:
    """Build a UDF that fills in the rare words' classes and sums the class transition terms of a text's score."""
    log_transitions = np.log10(model.transitions / model.emission_totals)

    def score(classes: pa.Array, rare_classes: pa.Array) -> pa.Array:
        lengths = classes.value_lengths().to_numpy()
        class_ids = classes.flatten().to_numpy().copy()
        starts = np.cumsum(lengths) - lengths
        rare_tokens = rare_classes.flatten()
        positions = (
            np.repeat(starts, rare_classes.value_lengths().fill_null(0))
            + rare_tokens.field("place").to_numpy()
        )
        class_ids[positions] = rare_tokens.field("class").to_numpy()
        return pa.array(
            np.add.reduceat(log_transitions[np.roll(class_ids, 1), class_ids], starts)
        )

    # Mark as nondeterministic so Spark does not duplicate the UDF call in every filter on its result.
    return arrow_udf(score, "double").asNondeterministic()


def _build_common_word_scorer(spark: SparkSession, model: ClassModel) -> MeasureFn:
    """Build a function that computes each text's partial score, without the counts and classes of rare words."""
    get_common_index = cache_per_worker(spark, KeyIndex.of, model.common_keys)
    log_counts = spark.sparkContext.broadcast(
        np.log10(np.append(model.common_counts, 0) + PSEUDO_COUNT)
    )
    common_classes = spark.sparkContext.broadcast(model.common_classes)
    suffix_classes = model.ending_classes

    def score(texts: pa.Array) -> list:
        tokens = _Tokens.of(texts)
        word_indices = get_common_index().find(tokens.keys)
        class_ids = suffix_classes[tokens.endings]
        class_ids[word_indices >= 0] = common_classes.value[
            word_indices[word_indices >= 0]
        ]
        positions = concat_ranges(np.zeros_like(tokens.counts), tokens.counts).astype(
            np.int32
        )
        n_common = tokens.per_text((word_indices >= 0).astype(np.int64))
        return [
            tokens.counts,
            n_common,
            tokens.per_text(log_counts.value[word_indices]),
            to_list_array(class_ids, tokens.counts),
            to_list_array(
                tokens.keys[word_indices < 0].view(np.int64), tokens.counts - n_common
            ),
            to_list_array(positions[word_indices < 0], tokens.counts - n_common),
        ]

    return score


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _COUNTING_BYTES):
        tokens = _Tokens.of(batch["text"])
        table = pa.table({"key": tokens.keys.view(np.int64), "ending": tokens.endings})
        counts = table.group_by("key", use_threads=False).aggregate(
            [("ending", "one"), ([], "count_all")]
        )
        yield from counts.rename_columns(
            {"ending_one": "ending", "count_all": "count"}
        ).to_batches()


def _count_unit_bigrams(texts: DataFrame, unit_keys: np.ndarray) -> np.ndarray:
    """Return the matrix of unit bigram counts. The first word of a text is treated as following the end token."""
    unit_index = KeyIndex.of(unit_keys)
    n_units = ENDING_UNITS + 1 + len(unit_keys)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_units * n_units, np.int64)
        for batch in slice_text_batches(batches):
            units = _Tokens.of(batch["text"]).units(unit_index)
            np.add.at(counts, np.roll(units, 1) * n_units + units, 1)
        cells = np.flatnonzero(counts)
        yield from pa.table({"cell": cells, "count": counts[cells]}).to_batches(
            max_chunksize=1 << 16
        )

    counts_df = (
        texts.mapInArrow(with_memory_release(count_pairs), "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    bigrams = np.zeros(n_units * n_units)
    for count_batch in counts_df.toArrow().to_batches():
        bigrams[count_batch[0].to_numpy()] = count_batch[1].to_numpy()
    return bigrams.reshape(n_units, n_units)


def _smoothed_transitions(pair_counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing: classes with more distinct successors give more weight to the class unigrams."""
    unigram_probs = (pair_counts.sum(axis=0) + PSEUDO_COUNT) / (
        pair_counts.sum() + PSEUDO_COUNT * len(pair_counts)
    )
    n_successors = np.maximum((pair_counts > 0).sum(axis=1, keepdims=True), 1)
    return (pair_counts + n_successors * unigram_probs) / (
        pair_counts.sum(axis=1, keepdims=True) + n_successors
    )
