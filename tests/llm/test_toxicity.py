"""Lexicon matching through disguises, and learning from labels. All insults here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from commentmill.llm.lexicon import (
    ABUSE_TERM_WEIGHTS,
    HARMLESS_PHRASES,
    LexiconMatcher,
    fold,
)
from commentmill.llm.queries import toxicity_scores
from commentmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from commentmill.runtime.sizing import create_local_df
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "matches", "weight"),
    [
        ("You IDIOT!", 1, 1),
        ("1d10t, 1mbec1le", 2, 2),
        ("іdіоt", 1, 1),
        ("ｍｏｒｏｎ and mo​ron", 2, 2),
        ("a$$hole b!tch$$$", 2, 2),
        ("1o5er", 1, 0.6),
        ("go to\n  hell", 1, 1),
        ("idiotic", 1, 1),
        ("an oxymoron, closer to a dumbbell", 0, 0),
        ("an idiot-proof, knee-jerk cure for soap scum", 0, 0),
        ("soap scum, you scum", 1, 0.6),
        (None, 0, 0),
    ],
)
def test_lexicon_match_count_and_weight(text, matches, weight):
    (normalized,) = fold(pa.array([text], pa.string()))
    assert LexiconMatcher(ABUSE_TERM_WEIGHTS, HARMLESS_PHRASES).weigh(normalized) == (
        matches,
        pytest.approx(weight),
    )


def test_only_highest_weight_counts_per_word_and_empty_lexicon_has_no_matches():
    assert LexiconMatcher({"grum*": 0.2, "grumble": 0.7, "?": 1}, []).weigh(
        " grumble grump "
    ) == (2, pytest.approx(0.9))
    assert LexiconMatcher({}, []).weigh(" grumble ") == (0, 0)


def test_same_insult_scores_lower_in_longer_text(spark):
    rows = collect_by_id(
        score_toxicity(
            documents(
                spark,
                [
                    "you idiot",
                    f"{generate_text(0, 400)} idiot",
                    f"{LONG_TEXT} idiot",
                    "hi",
                ],
            )
        )
    )
    assert rows[0].score > 0.5 > rows[1].score > rows[2].score > rows[3].score > 0
    assert [rows[doc_id].predicted for doc_id in range(4)] == [1, 0, 0, 0]


def test_learned_stem_generalizes_to_unseen_words(spark):
    rng = random.Random(0)
    texts = [
        generate_text(seed, 100)
        + (f" grum{rng.choice(SYLLABLES['ka'])}" * 2) * (seed % 6 == 0)
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 6 == 0)) for seed in range(300)] + [
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (0, 1),
    ]
    model = fit_toxicity(
        documents(spark, texts),
        create_local_df(spark, labels, LABEL_SCHEMA),
        max_documents=200,
    )
    scored_df = score_toxicity(
        documents(
            spark,
            [generate_text("new", 100) + " GRUMBLE grumpy", generate_text("new", 100)],
        ),
        model,
    )
    assert_rows(scored_df.select("doc_id", "predicted"), [(0, 1), (1, 0)])


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in data.records("FROM labels WHERE toxic IS NOT NULL")
    }
    rows = [
        row
        for row in toxicity_scores(spark, data.path).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted for row in rows if labels[row.doc_id]]) > 0.8
    assert np.mean([row.predicted for row in rows if not labels[row.doc_id]]) < 0.05


@pytest.mark.parametrize(
    "labels", [[], [(doc_id, 0) for doc_id in range(9)]], ids=["no labels", "one class"]
)
def test_edge_case_rows_get_low_scores(spark, odd_docs, labels):
    model = fit_toxicity(odd_docs, create_local_df(spark, labels, LABEL_SCHEMA))
    assert (model == ToxicityModel()) == (not labels)
    scored_df = score_toxicity(odd_docs, model).filter("score BETWEEN 0 AND 0.05")
    assert_rows(
        scored_df.drop("score"), [(row[0], 0, 0, 0.0) for row in EDGE_CASE_ROWS]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert score_toxicity(no_docs).count() == 0
