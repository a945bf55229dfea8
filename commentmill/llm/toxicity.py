"""Score toxicity by weighted lexicon matches per word, optionally extending the lexicon from labelled documents."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from commentmill.llm.corpus import (
    describe_texts,
    cache_per_worker,
    is_sampled,
    checkpoint,
    text_column,
    slice_text_batches,
)
from commentmill.llm.lexicon import ABUSE_TERM_WEIGHTS, Lexicon, LexiconMatcher, fold
from commentmill.runtime.sizing import broadcast_if_small, collect_bounded

STEM_LETTERS = (4, 5, 6, 7)
MAX_TERM_LETTERS = 40
# Smoothing term added to each word count, so that one match in a very short text does not saturate the evidence.
EXTRA_WORDS = 20
# The density (match weight per word) at which the evidence reaches half its maximum.
HALF_DENSITY = 0.01

# The prior odds that a term is abusive, and the assumed lift of an abusive term in toxic texts.
_PRIOR_ODDS = 1 / 1000
_ABUSIVE_TERM_LIFT = 40
_MIN_WEIGHT = 0.1
# Cap stem counts per text, so that a single text with many variants cannot mark a stem as abusive.
_MAX_STEM_USES = 3
_EVIDENCE_STEPS = 1000
# L2 regularization strength towards the base model's coefficients. It only matters with few or imbalanced labels.
_CURVE_PRIOR = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic curve that maps its evidence, in [0, 1], to a probability."""

    lexicon: Lexicon = Lexicon(ABUSE_TERM_WEIGHTS)
    intercept: float = -4.0
    slope: float = 10.0


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return each row's ``score`` in [0, 1], ``predicted`` (1 if score >= 0.5), ``n_matches`` and ``density``.

    ``density`` is the match weight per word. Null or empty text has no matches and gets the lowest score. Text is
    never truncated. Duplicate rows and rows with null ids are all scored, and no shuffle is required.
    """
    matched = _match_lexicon(docs, model.lexicon)
    score = 1 / (1 + exp(-model.intercept - model.slope * _evidence()))
    predicted = (score >= 0.5).cast("int")
    return matched.select(
        "doc_id",
        score.alias("score"),
        predicted.alias("predicted"),
        "n_matches",
        "density",
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_documents: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Extend a model's lexicon with words and stems that predict toxicity, and fit its logistic curve.

    ``labels`` has ``doc_id`` and ``toxic``; labels other than 0 or 1 are ignored. The rest are downsampled to about
    ``max_documents``, and duplicate texts count once. A term's weight is the probability that it is abusive, and
    the top ``max_terms`` are kept. If there are no labels, the model is unchanged.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1)).select(
        "doc_id", col("toxic").cast("long")
    )
    sampled_labels = checkpoint(
        valid_labels.filter(
            is_sampled(max_documents / max(valid_labels.count(), 1), "doc_id")
        ).distinct()
    )
    labelled = docs.select("doc_id", text_column()).join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    sample = checkpoint(labelled.select("text", "toxic").distinct())

    partial_counts = sample.mapInArrow(
        _count_terms, "term string, toxic long, clean long"
    )
    counts = checkpoint(
        partial_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    toxic_total, clean_total = (
        counts.agg(F.sum("toxic"), F.sum("clean")).fillna(0).first()
    )
    evidence = _TermEvidence.among(
        toxic_share=(toxic_total + 1) / (toxic_total + clean_total + 2)
    )
    log_odds = evidence.log_odds(col("toxic"), col("clean"))
    candidates = counts.filter(
        log_odds - evidence.per_clean_use >= math.log(_MIN_WEIGHT / (1 - _MIN_WEIGHT))
    )
    terms = candidates.orderBy(log_odds.desc(), "term").limit(max_terms).toArrow()

    def build_lexicon(held_out_toxic: int = 0, held_out_clean: int = 0) -> Lexicon:
        weights = _sigmoid(
            evidence.log_odds(
                terms[1].to_numpy() - held_out_toxic,
                terms[2].to_numpy() - held_out_clean,
            )
        )
        merged = dict(base_model.lexicon.weights)
        for term, weight in zip(terms[0].to_pylist(), weights.tolist()):
            if weight >= max(_MIN_WEIGHT, merged.get(term, 0)):
                merged[term] = weight
        return Lexicon(merged, base_model.lexicon.exceptions)

    # Match each text using leave-one-out weights; otherwise label leakage would make the curve overconfident.
    toxic_df = _match_lexicon(
        sample.filter("toxic = 1"), build_lexicon(held_out_toxic=1), keep=["toxic"]
    )
    clean_df = _match_lexicon(
        sample.filter("toxic = 0"), build_lexicon(held_out_clean=1), keep=["toxic"]
    )
    evidence_bin = F.round(_evidence() * _EVIDENCE_STEPS) / _EVIDENCE_STEPS
    histogram = (
        toxic_df.union(clean_df)
        .groupBy(evidence_bin.alias("evidence"), "toxic")
        .count()
        .orderBy("evidence", "toxic")
    )
    columns = collect_bounded(
        histogram, 2 * (_EVIDENCE_STEPS + 1), "steps of evidence"
    ).columns
    return ToxicityModel(
        build_lexicon(),
        *_fit_logistic_curve(*(column.to_numpy() for column in columns), base_model),
    )


@dataclass(frozen=True)
class _TermEvidence:
    """The log-likelihood ratios that each toxic or clean occurrence adds to a term's log odds of being abusive."""

    per_toxic_use: float
    per_clean_use: float

    @classmethod
    def among(cls, toxic_share: float) -> "_TermEvidence":
        scale = _ABUSIVE_TERM_LIFT * toxic_share + 1 - toxic_share
        return cls(math.log(_ABUSIVE_TERM_LIFT / scale), -math.log(scale))

    def log_odds(
        self, n_toxic: Column | np.ndarray, n_clean: Column | np.ndarray
    ) -> Column | np.ndarray:
        return (
            n_toxic * self.per_toxic_use
            + n_clean * self.per_clean_use
            + math.log(_PRIOR_ODDS)
        )


def _match_lexicon(
    docs: DataFrame, lexicon: Lexicon, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    get_matcher = cache_per_worker(
        docs.sparkSession,
        LexiconMatcher,
        dict(lexicon.weights),
        list(lexicon.exceptions),
    )

    def compute_match_stats(texts: pa.Array) -> list:
        normalized = fold(texts)
        n_matches, weights = zip(*map(get_matcher().weigh, normalized))
        return [
            n_matches,
            [
                weight / (text.count(" ") - 1 + EXTRA_WORDS)
                for weight, text in zip(weights, normalized)
            ],
        ]

    return describe_texts(
        docs, compute_match_stats, "n_matches long, density double", keep
    )


def _evidence() -> Column:
    return col("density") / (col("density") + HALF_DENSITY)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count word and stem occurrences in toxic and clean texts. Words are deduplicated within each text."""
    for batch in slice_text_batches(batches):
        clean_counts, toxic_counts = Counter(), Counter()
        for text, is_toxic in zip(fold(batch["text"]), batch["toxic"].to_pylist()):
            words = {word for word in text.split() if len(word) <= MAX_TERM_LETTERS}
            stems = Counter(
                f"{word[:length]}*"
                for length in STEM_LETTERS
                for word in words
                if len(word) >= length
            )
            repeated_stems = (
                stem
                for stem, count in stems.items()
                if count > 1
                for _ in range(1, min(count, _MAX_STEM_USES))
            )
            (toxic_counts if is_toxic else clean_counts).update(
                chain(words, stems, repeated_stems)
            )
        terms = list(toxic_counts.keys() | clean_counts.keys())
        counts = [
            pa.array([counter.get(term, 0) for term in terms], pa.int64())
            for counter in (toxic_counts, clean_counts)
        ]
        yield pa.record_batch(
            [pa.array(terms, pa.string()), *counts], ["term", "toxic", "clean"]
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_curve(
    evidence: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    base_model: ToxicityModel,
) -> list[float]:
    """Fit the intercept and slope of a logistic regression using Newton's method with a capped step size."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    prior = coefficients = np.array([base_model.intercept, base_model.slope])
    for _ in range(200):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (counts * (probs - labels)) + _CURVE_PRIOR * (
            coefficients - prior
        )
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _CURVE_PRIOR * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(np.abs(step).max(), 1)
    return coefficients.tolist()
