"""Tests for the encoder, classification head, gradients and inference against a reference implementation."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from commentmill.functions.wordpiece import WordPiece
from commentmill.jobs.inference import extract_features, load_pretrained
from commentmill.model.classifier import Classifier
from commentmill.model.encoders import encode
from commentmill.model.gradients import mean_gradient, uniform_noise
from commentmill.model.head import valid_vector_or_null, head_from_table, logit
from commentmill.model.tensors import collect_tensors, load_tensors, save_tensors
from commentmill.plans import changes, changes_sql, model, tokens_sql
from commentmill.plans.common import given_model
from commentmill.runtime.sizing import create_local_df
from tests import slow_model
from tests.onnx_model import write_model_folder
from tests.support import SMALL_VOCABULARY, assert_rows, with_failing_tasks

LAKE_TOKEN_IDS_SQL = f"WITH RECURSIVE {tokens_sql.TOKENIZED_LAKE_CTES} SELECT row_id, table_name, ids FROM tokenized"


@pytest.fixture(scope="module")
def encoder(spark, small_data):
    return given_model(spark, small_data.path)[0]


@pytest.fixture
def small_head():
    rng = np.random.default_rng(0)
    return {
        name: rng.normal(size=shape)
        for name, shape in zip(
            slow_model.HEAD_PARAM_NAMES, [(5, 3), (1, 5), (1, 5), (1, 1)]
        )
    }


def test_features_match_reference(spark, data):
    ids, features, _ = slow_model.encoded_examples(data)
    actual_pdf = (
        model.encode_first_token(spark, data.path)
        .toPandas()
        .pivot(index="example_id", columns="dim_no")
    )
    assert list(actual_pdf.index) == ids
    np.testing.assert_allclose(actual_pdf, features, atol=1e-12)


def test_encode_ignores_padding_and_drops_invalid_examples(spark, encoder):
    valid_rows = [
        ([101, 7], [1, 1]),
        ([101, 7, 0, 0], [1, 1, 0, 0]),
        ([101, 7, 9, 9], [1, 1, 2, None]),
    ]
    invalid_rows = [
        ([1], [1, 1]),
        ([1], [0]),
        ([8192], [1]),
        ([-1], [1]),
        ([None], [1]),
        ([], []),
        (None, [1]),
    ]
    invalid_rows.append(([1] * 513, [1] * 513))
    examples = create_local_df(
        spark,
        valid_rows + invalid_rows,
        "input_ids array<int>, attention_mask array<int>",
    )
    vectors = [row.features for row in encode(examples, encoder).collect()]
    assert vectors == [vectors[0]] * 3


def test_logits_match_reference(spark, data):
    weights = slow_model.weights_of(data)
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in data.records("SELECT vec_id, embedding FROM embeddings")
    }
    expected = [
        (vec_id, slow_model.logit(weights, vector) if vector else None)
        for vec_id, vector in vectors.items()
    ]
    assert_rows(model.head_logits(spark, data.path), expected)


def test_logit_is_null_for_invalid_vector(spark, small_head):
    vectors = [
        None,
        [],
        [1.0, 2.0, 3.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [1.0, np.nan, 1.0],
        [1.0, -np.inf, 1.0],
    ]
    df = create_local_df(
        spark, enumerate(vectors), "place int, vector array<float>"
    ).coalesce(1)
    actual_df = df.select(
        "place",
        logit(spark, small_head, valid_vector_or_null(small_head, col("vector"))),
    )
    expected = dict.fromkeys(range(len(vectors))) | {
        2: slow_model.logit(small_head, vectors[2])
    }
    assert_rows(actual_df, list(expected.items()))


def test_lake_scores_match_reference_and_are_identical_for_duplicate_texts(spark, data):
    weights = slow_model.weights_of(data)
    comments = data.records(LAKE_TOKEN_IDS_SQL)
    scores = [
        slow_model.score(weights, slow_model.first_token(weights, row["ids"]))
        for row in comments
    ]
    actual_df = model.score_lake_comments(spark, data.path)
    comment_metadata = [
        (row["row_id"], row["table_name"], len(row["ids"])) for row in comments
    ]
    assert_rows(
        actual_df,
        [
            (*metadata, score, int(score > 0.45))
            for metadata, score in zip(comment_metadata, scores)
        ],
    )

    token_ids = {row["row_id"]: tuple(row["ids"]) for row in comments}
    assert (
        len({(token_ids[row.row_id], row.score) for row in actual_df.collect()})
        == len(set(token_ids.values()))
        < len(token_ids)
    )


def test_stream_scores_match_reference(spark, data):
    weights = slow_model.weights_of(data)
    expected = []
    for row in data.records(changes_sql.IDS_OF_SCORED_MESSAGES):
        score = slow_model.score(
            weights, slow_model.first_token(weights, row.pop("ids"))
        )
        expected.append((*row.values(), score, int(score > 0.45)))
    assert_rows(changes.stream_comment_scoring(spark, data.path), expected)


def test_full_batch_gradient_matches_reference(spark, data):
    _, features, labels = slow_model.encoded_examples(data)
    gradient = slow_model.mean_gradient(slow_model.weights_of(data), features, labels)
    expected = [
        (name, *index, float(value))
        for name in gradient
        for index, value in np.ndenumerate(gradient[name])
    ]
    assert_rows(model.head_loss_gradient(spark, data.path), expected)


def test_adam_steps_match_reference(spark, data):
    weights, (_, features, labels) = slow_model.weights_of(
        data
    ), slow_model.encoded_examples(data)

    def compute_delta_norm(head, layer):
        return float(
            np.sqrt(
                sum(
                    ((head[name] - weights[name]) ** 2).sum()
                    for name in head
                    if name.endswith(layer)
                )
            )
        )

    steps = enumerate(slow_model.adam_steps(weights, [(features, labels)] * 10))
    expected = [
        (
            step,
            slow_model.mean_loss(head, features, labels),
            compute_delta_norm(head, "1"),
            compute_delta_norm(head, "2"),
        )
        for step, head in steps
    ]
    assert_rows(model.head_adam_steps(spark, data.path), expected)


def make_gradient_inputs(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 3))
    labels = rng.integers(2, size=60)
    rows = [
        (vector, label, 1.0, index)
        for index, (vector, label) in enumerate(zip(features, labels))
    ]
    schema = "features array<double>, labels bigint, weight double, noise bigint"
    return features, labels, create_local_df(spark, rows, schema)


def test_tree_aggregated_gradient_matches_finite_differences(spark, small_head):
    features, labels, df = make_gradient_inputs(spark)
    gradient = mean_gradient(df.repartition(7), small_head, gather_bytes=1)
    assert (gradient.loss, gradient.weight) == pytest.approx(
        (slow_model.mean_loss(small_head, features, labels), 60)
    )
    for name, matrix in small_head.items():
        for index in np.ndindex(matrix.shape):
            perturbation = np.zeros_like(matrix)
            perturbation[index] = 1e-6
            loss_plus = slow_model.mean_loss(
                {**small_head, name: matrix + perturbation}, features, labels
            )
            loss_minus = slow_model.mean_loss(
                {**small_head, name: matrix - perturbation}, features, labels
            )
            assert gradient.by_tensor[name][index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-7
            )


def test_gradient_is_unaffected_by_task_retries(spark, small_head):
    *_, df = make_gradient_inputs(spark)
    baseline = mean_gradient(df, small_head, dropout=0.3)
    retried = mean_gradient(
        with_failing_tasks(df.repartition(3)), small_head, dropout=0.3
    )
    np.testing.assert_allclose(
        retried.by_tensor["linear1"], baseline.by_tensor["linear1"]
    )
    assert baseline.loss != pytest.approx(mean_gradient(df, small_head).loss)


def test_dropout_noise_is_uniform_and_uncorrelated_across_features():
    noise = uniform_noise(np.arange(-5000, 5000), 8)
    assert (noise < 0.3).mean() == pytest.approx(0.3, abs=0.01)
    np.testing.assert_allclose(np.corrcoef(noise.T), np.eye(8), atol=0.04)


def test_tensors_round_trip_via_loader_and_dataframe(spark, small_head, tmp_path):
    path = str(tmp_path / "head.parquet")
    save_tensors(spark, small_head, path)
    np.testing.assert_equal(load_tensors(spark, path), small_head)
    np.testing.assert_equal(head_from_table(spark.read.parquet(path)), small_head)
    with pytest.raises(ValueError, match="missing or uneven rows"):
        head_from_table(spark.read.parquet(path).where("row_no <> 2"))
    with pytest.raises(ValueError, match="lack token"):
        collect_tensors(spark.read.parquet(path), ["token"])


def test_classifier_rejects_tokenizer_exceeding_encoder_limits(
    spark, encoder, small_head
):
    with pytest.raises(ValueError, match="exceeds the encoder"):
        Classifier(spark, WordPiece(spark, SMALL_VOCABULARY, 513), encoder, small_head)


def test_pretrained_onnx_model_uses_its_own_vocabulary(
    spark, small_data, tmp_path, tokenizer
):
    embeddings = write_model_folder(tmp_path)
    comments = spark.read.parquet(f"{small_data.path}/lake_comments.parquet").select(
        "row_id", "comment_text"
    )
    actual = sorted(
        extract_features(
            comments, *load_pretrained(spark, str(tmp_path)), str(tmp_path / "out")
        ).collect()
    )
    tokenized_rows = sorted(
        comments.select("row_id", tokenizer.input_ids(col("comment_text"))).collect()
    )
    assert [(row.row_id, len(row.features)) for row in actual] == [
        (row_id, 768) for row_id, _ in tokenized_rows
    ]
    expected = [
        embeddings[token_ids[0]] + embeddings[token_ids].mean(axis=0)
        for _, token_ids in tokenized_rows
    ]
    np.testing.assert_allclose([row.features for row in actual], expected, atol=1e-4)


def test_onnx_encoder_applies_attention_mask_and_returns_first_token_embedding(
    spark, tmp_path
):
    embeddings = write_model_folder(tmp_path, width=4)
    example = create_local_df(
        spark,
        [([101, 7, 8, 9], [1, 0, 1, 1])],
        "input_ids array<int>, attention_mask array<int>",
    )
    (row,) = encode(example, load_pretrained(spark, str(tmp_path))[1]).collect()
    np.testing.assert_allclose(
        row.features, embeddings[101] + embeddings[[101, 8, 9]].mean(axis=0), atol=1e-6
    )


def test_load_pretrained_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no pretrained model"):
        load_pretrained(spark, str(tmp_path))
