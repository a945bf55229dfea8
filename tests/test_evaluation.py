"""Tests for ROC metrics against a pairwise AUC reference, including ties and extreme logits."""

import numpy as np
import pytest

from commentmill.operators.evaluation import (
    select_best_epochs,
    roc_auc,
    compute_roc_curve,
    sketched_auc,
)
from commentmill.plans import evaluation, evaluation_sql
from commentmill.runtime.sizing import create_local_df
from tests.slow_model import pairwise_auc
from tests.support import assert_rows

SCORED_SCHEMA = "name string, logit double, labels bigint"


@pytest.fixture(scope="module")
def score_sets():
    rng = np.random.default_rng(0)
    labels = (rng.random(40_000) < 0.02).astype(int)
    base_scores = rng.normal(size=len(labels)) + labels
    distributions = {
        "smooth": base_scores,
        "three values": np.sign(np.trunc(base_scores)),
        "all equal": np.zeros(len(labels)),
        "one heavy tie": np.where(np.abs(base_scores) < 1, 0.25, base_scores),
        "huge": base_scores * 1e300,
        "crowded": 5 + base_scores * 1e-13,
    }
    return labels, distributions


def test_exact_and_sketched_auc_match_pairwise_reference(spark, score_sets):
    labels, distributions = score_sets
    df = create_local_df(
        spark,
        [
            (name, *pair)
            for name in distributions
            for pair in zip(distributions[name], labels)
        ],
        SCORED_SCHEMA,
    )
    expected = {
        name: pairwise_auc(scores, labels) for name, scores in distributions.items()
    }
    exact = roc_auc(df, ["name"], "logit").collect()
    sketched = sketched_auc(df.repartition(6), ["name"], "logit").collect()
    assert {row.name: row.auc for row in exact} == pytest.approx(expected, abs=1e-12)
    assert {row.name: row.auc_estimate for row in sketched} == pytest.approx(
        expected, abs=0.003
    )
    assert {(row.positives, row.negatives) for row in exact + sketched} == {
        (labels.sum(), (1 - labels).sum())
    }


@pytest.mark.parametrize("area", [roc_auc, sketched_auc])
def test_auc_handles_small_and_single_class_groups(spark, area):
    rows = [
        ("ones", 1.0, 1),
        ("zeros", 1.0, 0),
        (None, 0.0, 1),
        (None, -0.0, 0),
        ("wrong", 1.0, 1),
        ("wrong", 2.0, 0),
    ]
    expected = [
        ("ones", 1, 0, None),
        ("zeros", 0, 1, None),
        (None, 1, 1, 0.5),
        ("wrong", 1, 1, 0.0),
    ]
    assert_rows(
        area(create_local_df(spark, rows, SCORED_SCHEMA), ["name"], "logit"), expected
    )


def test_tied_scores_share_one_roc_point(spark):
    df = create_local_df(
        spark,
        [("a", 2.0, 1), ("a", 0.0, 1), ("a", -0.0, 0), ("a", -1.0, 0), ("b", 7.0, 0)],
        SCORED_SCHEMA,
    )
    assert_rows(
        compute_roc_curve(df, ["name"], "logit"),
        [
            ("a", 1, 2.0, 1, 0, 0.5, 0.0),
            ("a", 2, 0.0, 2, 1, 1.0, 0.5),
            ("a", 3, -1.0, 2, 2, 1.0, 1.0),
            ("b", 1, 7.0, 0, 1, None, 1.0),
        ],
    )


def test_select_best_epochs_breaks_ties_by_earliest_epoch_and_lowest_run_id(spark):
    epochs = [
        (2, 1, 0.9),
        (2, 2, 0.9),
        (2, 3, None),
        (1, 1, 0.5),
        (1, 2, 0.9),
        (1, 3, 0.7),
        (3, 1, None),
    ]
    best_epochs = select_best_epochs(
        create_local_df(spark, epochs, "run_id bigint, epoch_no int, val_auc double")
    )
    assert_rows(best_epochs, [(1, 2, 0.9, 3, 0.7, 1), (2, 1, 0.9, 2, 0.9, 2)])


def test_approx_validation_auc_is_close_to_exact(spark, data):
    expected = sorted(
        tuple(row.values()) for row in data.records(evaluation_sql.EXACT_VALIDATION_AUC)
    )
    actual = sorted(evaluation.approx_validation_auc(spark, data.path).collect())
    assert [row[:4] for row in actual] == [
        (run_id, epoch, positives, row_count - positives)
        for run_id, epoch, row_count, positives, _ in expected
    ]
    assert [row.auc_estimate for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=0.003
    )
