"""Tests for training, checkpointing, the model registry, retraining and the baseline model."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, lit, when

from commentmill.jobs import retraining
from commentmill.jobs.training import (
    MODEL_NAME,
    resume_run,
    start_run,
    train_baseline,
    train_classifier,
)
from commentmill.model import training
from commentmill.model.baseline import with_baseline_scores
from commentmill.model.encoders import load_encoder
from commentmill.model.settings import TrainingSettings
from commentmill.model.store import ModelRegistry
from commentmill.operators.splits import (
    SplitCounter,
    compute_epoch_positions,
    split_exact,
)
from commentmill.plans import model
from commentmill.plans.common import given_model
from commentmill.runtime.storage import materialize_to_parquet
from commentmill.sources.exports import read_training_set
from commentmill.sources.tables import read_table
from tests import slow_model
from tests.onnx_model import write_model_folder
from tests.support import assert_rows, with_failing_tasks, collect_job_metrics


@pytest.fixture(scope="module")
def inputs(spark, small_data):
    """Return the smallest training set, the encoder and the untrained head."""
    return read_table(spark, small_data.path, "training_examples"), *given_model(
        spark, small_data.path
    )


@pytest.mark.parametrize(
    ("batches", "shared", "updates"),
    [(1, 1, 1), (9, 64, 9), (110, 64, 10), (10_900, 1, 10_900), (10**9, 1000, 10**6)],
)
def test_update_count_respects_batches_per_update_and_min_updates(
    batches, shared, updates
):
    assert TrainingSettings(batches_per_update=shared).updates_for(batches) == updates


def test_epoch_matches_reference_mini_batch_adam(spark, small_data, inputs, tmp_path):
    run = start_run(
        *inputs, str(tmp_path / "run"), TrainingSettings(dropout=0, batch_size=16)
    )
    train_rows = (
        compute_epoch_positions(run.split.where("split_name = 'train'"), 1)
        .orderBy("position_no")
        .collect()
    )
    ids, features, labels = slow_model.encoded_examples(small_data)
    indices = [ids.index(row.example_id) for row in train_rows]
    batches = [
        (features[indices[i : i + 16]], labels[indices[i : i + 16]])
        for i in range(0, len(indices), 16)
    ]
    *head_history, final_head = slow_model.adam_steps(
        slow_model.weights_of(small_data), batches
    )

    assert len(batches[-1][1]) < 16
    for name in final_head:
        np.testing.assert_allclose(run.head[name], final_head[name], atol=1e-10)
    losses = [
        slow_model.mean_loss(head, *batch) for head, batch in zip(head_history, batches)
    ]
    assert run.folder.epoch_metrics(1)["avg_train_loss"] == pytest.approx(
        np.mean(losses)
    )


@pytest.mark.parametrize(
    "least_work", [1, 1 << 30], ids=["shared among tasks", "in runs within a task"]
)
def test_gradient_accumulation_matches_adam_on_mean_batch_gradient(
    small_data, inputs, tmp_path, monkeypatch, least_work
):
    monkeypatch.setattr(training, "_MIN_WORK_PER_TASK", least_work)
    monkeypatch.setattr(training, "_MAX_WORK_PER_RUN", 1 << 20)
    partition_counts = []
    original_mean_gradient = training.mean_gradient

    def mean_gradient_spy(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_mean_gradient(df, *args)

    monkeypatch.setattr(training, "mean_gradient", mean_gradient_spy)
    settings = TrainingSettings(
        dropout=0, batch_size=8, batches_per_update=3, min_updates=1
    )
    run = start_run(*inputs, str(tmp_path / "run"), settings)
    train_rows = (
        compute_epoch_positions(run.split.where("split_name = 'train'"), 1)
        .orderBy("position_no")
        .collect()
    )
    ids, features, labels = slow_model.encoded_examples(small_data)
    batches = [
        [ids.index(row.example_id) for row in train_rows[i : i + 8]]
        for i in range(0, len(train_rows), 8)
    ]
    assert len(batches) == 9 and len(batches[-1]) < 8
    # Tile all batches to the same length so the overall mean equals the mean of the per-batch means.
    tiled_batches = [batch * (8 * len(batches[-1]) // len(batch)) for batch in batches]
    update_batches = [
        (features[indices], labels[indices])
        for indices in np.reshape(tiled_batches, (3, -1))
    ]
    *head_history, final_head = slow_model.adam_steps(
        slow_model.weights_of(small_data), update_batches
    )

    for name in final_head:
        np.testing.assert_allclose(run.head[name], final_head[name], atol=1e-10)
    losses = [
        slow_model.mean_loss(head_history[n // 3], features[idx], labels[idx])
        for n, idx in enumerate(batches)
    ]
    assert run.folder.epoch_metrics(1)["avg_train_loss"] == pytest.approx(
        np.mean(losses)
    )
    assert min(partition_counts) > 1 if least_work == 1 else not partition_counts


def test_one_epoch_reaches_high_validation_auc(spark, data):
    result = model.classifier_training_run(spark, data.path).toPandas()
    val = result[result.split_name == "val"]
    assert sorted(result.example_id) == slow_model.encoded_examples(data)[0]
    assert len(val) == math.ceil(3 * len(result) / 10)
    assert list(result.flagged) == list((result.score > 0.45).astype(int))
    (auc,) = set(result.val_auc)
    assert auc == pytest.approx(slow_model.pairwise_auc(val.score, val.labels))
    assert auc > 0.8


def test_resumed_run_improves_and_matches_uninterrupted_run(spark, data):
    metrics = model.training_resume_from_checkpoint(spark, data.path)
    expected, resumed = (
        metrics.where(col("run_name") == name).drop("run_name")
        for name in ("straight", "resumed")
    )
    assert_rows(resumed, expected)
    first_epoch, _, third_epoch = sorted(expected.collect())
    assert third_epoch.avg_train_loss < first_epoch.avg_train_loss
    assert third_epoch.val_auc > 0.8


def test_resume_reruns_epoch_with_incomplete_checkpoint(spark, inputs, tmp_path):
    settings = TrainingSettings(epochs=2)
    uninterrupted = start_run(*inputs, str(tmp_path / "straight"), settings)
    start_run(
        inputs[0].repartition(3),
        *inputs[1:],
        str(tmp_path / "stopped"),
        settings,
        stop_after=1,
    )
    (tmp_path / "stopped" / "epoch-0002").mkdir()
    (tmp_path / "stopped" / "epoch-0002" / "weights.parquet").write_text(
        "a half-written file, made up for this test"
    )
    resumed = resume_run(spark, str(tmp_path / "stopped"))
    assert_rows(resumed.folder.metrics(), uninterrupted.folder.metrics())
    assert_rows(resumed.scored_examples(), uninterrupted.scored_examples())


def test_registry_round_trips_each_version(spark, inputs, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(LookupError):
        registry.load(MODEL_NAME)
    registry.register(MODEL_NAME, *inputs[1:], TrainingSettings(), {})
    run = train_classifier(*inputs, str(tmp_path), TrainingSettings(threshold=0.3))
    latest = registry.load(MODEL_NAME)
    assert (
        latest.version,
        latest.settings.threshold,
        latest.lineage["run_folder"],
    ) == (2, 0.3, run.folder.path)
    np.testing.assert_equal(latest.head, run.head)
    np.testing.assert_equal(registry.load(MODEL_NAME, 1).head, inputs[2])


def test_registry_loads_saved_encoder_and_rejects_mismatched_encoder(
    spark, inputs, tmp_path
):
    _, base_encoder, head = inputs
    write_model_folder(tmp_path / "pretrained", width=64)
    encoders = [
        base_encoder,
        replace(base_encoder, attn_v=-base_encoder.attn_v),
        load_encoder(spark, str(tmp_path / "pretrained")),
    ]
    registry = ModelRegistry(spark, str(tmp_path))
    versions = [
        registry.register(MODEL_NAME, encoder, head, TrainingSettings(), {})
        for encoder in encoders
    ]
    ids = np.array([[101, 104, 102]])
    for version, encoder in zip(versions, encoders):
        loaded = registry.load(MODEL_NAME, version).encoder
        np.testing.assert_equal(
            loaded.first_token(ids, ids > 0), encoder.first_token(ids, ids > 0)
        )
    with pytest.raises(ValueError, match="another encoder"):
        registry.load(MODEL_NAME, 1, encoders[1])


def test_registered_model_has_high_auc_on_unseen_comments(spark, data):
    scored = model.registered_model_scoring(spark, data.path).toPandas()
    assert len(scored) == data.sql("FROM lake_comments").num_rows
    assert slow_model.pairwise_auc(scored.score, scored.labels) > 0.8


@pytest.mark.parametrize("count", [0, 1])
def test_empty_training_split_leaves_head_unchanged(inputs, tmp_path, count):
    examples, encoder, head = inputs
    subset = (
        examples.where("size(input_ids) = size(attention_mask)")
        .orderBy("example_id")
        .limit(count)
    )
    run = train_classifier(subset, encoder, head, str(tmp_path))
    assert_rows(run.folder.metrics(), [(1, 0, count, None, None)])
    np.testing.assert_equal(run.head, head)


def test_training_rejects_non_binary_labels(inputs, tmp_path):
    with pytest.raises(Exception, match="neither 0 nor 1"):
        train_classifier(
            inputs[0].withColumn("labels", col("labels") * 2),
            *inputs[1:],
            str(tmp_path),
        )


def test_retraining_detects_input_changes_and_retries_interrupted_run(
    spark, inputs, tmp_path, monkeypatch
):
    examples, encoder, head = inputs
    models_dir = str(tmp_path / "models")
    mirror_dir = tmp_path / "mirror"
    settings = TrainingSettings()

    def retrain(df, settings=settings, encoder=encoder, head=head):
        result = retraining.retrain_if_changed(
            df, encoder, head, models_dir, str(mirror_dir), settings
        )
        return result.outcome, result.model_version

    def interrupt_training(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retraining, "train_classifier", interrupt_training)
        retrain(examples)
    assert retrain(examples) == ("trained", 1)
    assert retrain(
        examples.repartition(3).withColumn("example_id", -col("example_id"))
    ) == ("skipped", 1)
    assert retrain(examples, replace(settings, seed=1)) == ("trained", 2)
    assert retrain(examples.where("example_id > 1"), replace(settings, seed=1)) == (
        "trained",
        3,
    )
    assert sorted(
        read_training_set(spark, str(export)).count()
        for export in mirror_dir.glob("exports/*")
    ) == [99, 100]
    changed_inputs = (
        examples.where("example_id > 1"),
        replace(settings, seed=1),
        replace(encoder, attn_v=-encoder.attn_v),
    )
    assert retrain(*changed_inputs) == ("trained", 4)
    assert retrain(*changed_inputs, head | {"bias2": head["bias2"] + 1}) == (
        "trained",
        5,
    )


def make_short_examples(spark, count, example_id="id"):
    array_exprs = (
        "array(101, int(104 + id % 9), 102) AS input_ids",
        "array(1, 1, 1) AS attention_mask",
    )
    return spark.range(count).selectExpr(
        f"{example_id} AS example_id", "id % 2 AS labels", *array_exprs
    )


def test_first_retraining_counts_rows_during_write(spark, inputs, tmp_path):
    examples = materialize_to_parquet(
        make_short_examples(spark, 2000), str(tmp_path / "examples")
    )

    def retrain():
        retraining.retrain_if_changed(
            examples, *inputs[1:], str(tmp_path / "models"), str(tmp_path / "mirror")
        )

    # Expect two scans of the examples, four of their features, and one of the shuffled training split.
    assert collect_job_metrics(spark, retrain).rows_read < 7 * 2000
    assert collect_job_metrics(spark, retrain).rows_read == 2000


@pytest.mark.parametrize(
    ("count", "example_id", "share"),
    [
        (0, "id", 0.3),
        (1, "id", 0.3),
        (2000, "id", 0),
        (2000, "id", 1),
        (2000, "nullif(id DIV 2, 7)", 0.3),
        (2000, "greatest(id, 1000)", 0.3),
    ],
)
def test_split_counter_preserves_split_despite_task_retries(
    spark, tmp_path, count, example_id, share
):
    counter = SplitCounter(spark, col("example_id"), share)
    df = materialize_to_parquet(
        with_failing_tasks(
            counter.counting(make_short_examples(spark, count, example_id))
        ),
        str(tmp_path / "rows"),
    )
    assert max(counter.starts().values()) == count
    assert_rows(
        split_exact(df, val_share=share, tally=counter),
        split_exact(df, val_share=share),
    )


def test_resume_preserves_split_for_int32_ids(spark, inputs, tmp_path):
    run = start_run(
        make_short_examples(spark, 2000, "int(id)"), *inputs[1:], str(tmp_path / "run")
    )
    assert_rows(
        run.split.drop("features"),
        resume_run(spark, run.folder.path).split.drop("features"),
    )


@pytest.mark.parametrize("count", [0, 40])
def test_first_export_fingerprint_matches_on_rerun(spark, inputs, tmp_path, count):
    nullable_input_ids = when(col("example_id") != 3, col("input_ids"))
    examples = make_short_examples(spark, count, "nullif(id DIV 2, 7)").withColumn(
        "input_ids", nullable_input_ids
    )
    examples = materialize_to_parquet(examples.coalesce(1), str(tmp_path / "examples"))
    output_dirs = tmp_path / "models", tmp_path / "mirror"
    first, second = (
        retraining.retrain_if_changed(examples, *inputs[1:], *map(str, output_dirs))
        for _ in range(2)
    )
    assert (first.outcome, second) == ("trained", replace(first, outcome="skipped"))
    for output_dir in output_dirs:
        (export,) = output_dir.glob("exports/*/")
        assert export.name == f"{count}-{first.fingerprint}"
        assert read_training_set(spark, str(export)).count() == count


def test_baseline_trains_after_classifier_in_same_session(inputs, tmp_path):
    run = start_run(*inputs, str(tmp_path / "run"))
    assert (
        len(train_baseline(*inputs[:2], str(tmp_path / "baseline")).collect())
        == run.split.count()
    )


def test_baseline_minimises_l2_regularised_log_loss(spark, data):
    _, features, labels = slow_model.encoded_examples(data)
    result = (
        model.linear_baseline_fit(spark, data.path).toPandas().sort_values("example_id")
    )
    is_train = (result.split_name == "train").to_numpy()
    design_matrix = np.c_[features, np.ones(len(features))]
    penalty = np.diag([0.01] * 64 + [0])
    x = design_matrix[is_train]
    y = labels[is_train]
    coefficients = np.zeros(65)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ coefficients))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + penalty
        coefficients -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + penalty @ coefficients
        )
    np.testing.assert_allclose(
        result.score, 1 / (1 + np.exp(-design_matrix @ coefficients)), atol=0.002
    )
    assert slow_model.pairwise_auc(result.score[~is_train], labels[~is_train]) > 0.8


def test_reloaded_baseline_produces_identical_scores(spark, inputs, tmp_path):
    scored = train_baseline(*inputs[:2], str(tmp_path))
    reloaded = LogisticRegressionModel.load(str(tmp_path / "model"))
    rescored = with_baseline_scores(
        spark.read.parquet(str(tmp_path / "features")), reloaded
    )
    assert (
        scored.select("example_id", "score")
        .exceptAll(rescored.select("example_id", "score"))
        .isEmpty()
    )
    assert scored.count() == rescored.count() > 0


@pytest.mark.parametrize("label", [0, 1])
def test_baseline_trained_on_single_class_predicts_that_class(inputs, tmp_path, label):
    scored = train_baseline(
        inputs[0].withColumn("labels", lit(label).cast("bigint")),
        inputs[1],
        str(tmp_path),
    )
    assert {row.score for row in scored.collect()} == {label}
