"""Tests for exchange clustering, and for class model scores against a reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from pyspark.sql.classic.dataframe import DataFrame

from commentmill.llm import word_exchange
from commentmill.llm.class_model import fit_class_model, score_texts
from commentmill.llm.exchange import (
    find_best_classes,
    count_class_bigrams,
    fit_exchange_clusters,
    log_likelihood,
)
from commentmill.llm.queries import class_model_scores
from commentmill.llm.queries_sql import UNIGRAM_SCORES
from commentmill.llm.sums import segment_sums
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    reference_lowercase_words,
    generate_text,
)
from tests.support import assert_rows

GRAMMAR = [
    ["the", "a", "every"],
    ["cat", "dog", "fox", "hen"],
    ["sees", "likes", "fears"],
]


def sentence(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for words in [*GRAMMAR, *GRAMMAR[:2]])


def test_exchange_clustering_reaches_local_optimum():
    units = np.random.default_rng(0).zipf(1.4, 3000) % 25
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (np.roll(units, 1), units), 1)
    classes = fit_exchange_clusters(bigrams, 5, max_sweeps=50)
    fitted_log_likelihood = log_likelihood(count_class_bigrams(bigrams, classes, 5))
    for unit in range(1, 25):
        for class_id in range(1, 5):
            candidate = np.where(np.arange(25) == unit, class_id, classes)
            assert (
                log_likelihood(count_class_bigrams(bigrams, candidate, 5))
                <= fitted_log_likelihood + 1e-6
            )


def test_vectorized_class_assignment_matches_brute_force():
    units = np.random.default_rng(0).zipf(1.4, 3000) % 25
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (np.roll(units, 1), units), 1)
    classes = np.append(0, 1 + np.arange(24) % 4)
    contexts = np.stack(
        [bigrams @ np.eye(5)[classes], bigrams.T @ np.eye(5)[classes]], axis=1
    )
    best = find_best_classes(
        contexts, bigrams.diagonal(), classes, count_class_bigrams(bigrams, classes, 5)
    )
    for unit in range(1, 25):
        candidates = [
            np.where(np.arange(25) == unit, class_id, classes)
            for class_id in range(1, 5)
        ]
        assert best[unit] == 1 + np.argmax(
            [
                log_likelihood(count_class_bigrams(bigrams, candidate, 5))
                for candidate in candidates
            ]
        )


def test_words_of_any_rank_cluster_by_context_despite_shared_suffix(spark):
    nouns, verbs = ([f"{kind}{number}ing" for number in range(1200)] for kind in "nv")
    texts = [f"the {noun}" for noun in nouns] + [f"{verb} now" for verb in verbs]
    model = fit_class_model(documents(spark, texts * 2), n_classes=5)
    assert set(model.classes_of(nouns)).isdisjoint(model.classes_of(verbs))


def test_segment_sums_handles_variable_length_segments():
    rng = np.random.default_rng(0)
    table = rng.random((50, 3))
    lengths = rng.integers(0, 100, 600)
    row_indices = rng.integers(0, 50, lengths.sum())
    expected = [
        table[segment].sum(axis=0)
        for segment in np.split(row_indices, np.cumsum(lengths)[:-1])
    ]
    np.testing.assert_allclose(segment_sums(table, row_indices, lengths), expected)


def test_serialized_bigrams_are_smaller_than_source_text(spark, monkeypatch):
    texts = [generate_text(seed, 5000) for seed in range(8)]
    mapped_dfs = []
    map_in_arrow = DataFrame.mapInArrow

    def spy_map_in_arrow(*args):
        mapped_dfs.append(map_in_arrow(*args))
        return mapped_dfs[-1]

    monkeypatch.setattr(DataFrame, "mapInArrow", spy_map_in_arrow)
    fit_class_model(documents(spark, texts), max_sweeps=0)
    (pieces_df,) = (df for df in mapped_dfs if "piece" in df.columns)
    assert pieces_df.agg(F.sum(length("piece"))).first()[0] < sum(map(len, texts))


def test_blocks_are_materialized_before_any_task_reads_them(spark, monkeypatch):
    reads = spark.sparkContext.accumulator(0)
    reads_by_builder = spark.sparkContext.accumulator(0)
    original_add_up = word_exchange._add_up
    original_ask = word_exchange._ask

    def tag_with_task_id(*args):
        for block_id, part in original_add_up(*args):
            yield block_id, part
            yield block_id, ("builder", TaskContext.get().taskAttemptId())

    def count_reads(n_blocks, indexed_block):
        reads.add(1)
        reads_by_builder.add(
            int(indexed_block[1]["builder"] == TaskContext.get().taskAttemptId())
        )
        return original_ask(n_blocks, indexed_block)

    monkeypatch.setattr(word_exchange, "_add_up", tag_with_task_id)
    monkeypatch.setattr(word_exchange, "_ask", count_reads)
    fit_class_model(
        documents(spark, map(sentence, range(20))), n_classes=4, max_sweeps=0
    )
    assert reads.value > reads_by_builder.value == 0


def test_classes_are_independent_of_broadcast_limit(spark):
    docs = documents(spark, [generate_text(seed, 500) for seed in range(8)])
    low_limit_model, high_limit_model = (
        fit_class_model(docs, 6, 30, max_sweeps=1, max_common_words=limit)
        for limit in (50, 10_000)
    )
    assert_rows(low_limit_model.words, high_limit_model.words)


def test_model_learns_parts_of_speech_and_word_order(spark):
    model = fit_class_model(documents(spark, map(sentence, range(300))), n_classes=4)
    assert sorted(sorted(set(model.classes_of(words))) for words in GRAMMAR) == [
        [1],
        [2],
        [3],
    ]
    rows = collect_by_id(
        score_texts(
            documents(spark, ["the cat sees a dog", "cat the a dog sees"]), model
        )
    )
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[0].base_score > rows[1].score
    assert rows[0].perplexity == pytest.approx(
        (3 * 4 * 2 * 3 * 3 * 4 * 2) ** (1 / 6), rel=0.1
    )


def reference_scores(model, training_texts, rows):
    counts = Counter(
        word
        for text in training_texts
        for word in [*reference_lowercase_words(text), None]
    )
    words = list(
        {word for _, text in rows for word in reference_lowercase_words(text)}
        | counts.keys() - {None}
    )
    class_by_word = dict(zip(words, model.classes_of(words))) | {None: 0}
    class_totals = np.full(len(model.transitions), 0.5)
    for word, count in counts.items():
        class_totals[class_by_word[word]] += count + 0.5
    for doc_id, text in rows:
        tokens = [*reference_lowercase_words(text), None]
        unigram_probs = [
            (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
            for token in tokens
        ]
        model_probs = [
            model.transitions[class_by_word[prev], class_by_word[token]]
            * (counts[token] + 0.5)
            / class_totals[class_by_word[token]]
            for prev, token in zip([None, *tokens], tokens)
        ]
        n_known = sum(token in counts for token in tokens)
        yield doc_id, len(tokens), n_known, math.fsum(
            np.log10(unigram_probs)
        ), math.fsum(np.log10(model_probs))


@pytest.mark.parametrize("max_common_words", [20, 10_000])
def test_edge_case_scores_match_reference_for_any_broadcast_limit(
    odd_docs, max_common_words
):
    train_df = odd_docs.filter("doc_id BETWEEN 1 AND 7 AND doc_id != 6")
    model = fit_class_model(
        train_df, n_classes=6, word_units=30, max_common_words=max_common_words
    )
    assert len(model.common_keys) <= max_common_words
    np.testing.assert_allclose(model.transitions.sum(axis=1), 1)
    expected = reference_scores(
        model,
        [row.text for row in train_df.collect()],
        [row[:2] for row in EDGE_CASE_ROWS],
    )
    assert_rows(score_texts(odd_docs, model).drop("perplexity"), list(expected))


def test_model_beats_unigram_baseline_on_held_out_documents(spark, odd_data):
    scores = class_model_scores(spark, odd_data.path)
    assert_rows(scores.drop("score", "perplexity"), odd_data.sql(UNIGRAM_SCORES))
    gain = scores.filter("held_out").agg(
        F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    )
    assert gain.first()[0] > 0.2


def test_model_fitted_on_empty_corpus_can_score(spark, no_docs):
    model = fit_class_model(no_docs)
    (row,) = score_texts(documents(spark, ["a b"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.perplexity == pytest.approx(64)
    assert score_texts(no_docs, model).count() == 0
