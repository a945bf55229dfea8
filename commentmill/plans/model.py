"""Encoding, training and scoring queries that use the weights in ``model_weights``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from commentmill.jobs.descent import compute_gradients, run_gradient_descent
from commentmill.jobs.inference import load_classifier, score_comments
from commentmill.jobs.training import (
    resume_run,
    start_run,
    train_baseline,
    train_classifier,
)
from commentmill.model.head import valid_vector_or_null, head_from_table, logit
from commentmill.model.settings import TrainingSettings
from commentmill.model.training import store_features
from commentmill.plans.common import load_input_classifier, given_model, given_tokenizer
from commentmill.runtime.concurrency import run_concurrently
from commentmill.runtime.storage import new_temp_path
from commentmill.sources.tables import read_table


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_examples")


def encode_first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid example's first-token embedding and return one row per example and dimension.

    The encoder is frozen, so these features can be reused across epochs. An example is dropped if its arrays differ
    in length, exceed the bounds of the encoder's embedding tables or mask every token.
    """
    encoder, _ = given_model(spark, data_dir)
    features_df = store_features(
        _read_examples(spark, data_dir), encoder, new_temp_path(spark, "features")
    )
    return features_df.select(
        "example_id", posexplode("features").alias("dim_no", "feature")
    )


def head_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head's logit for each stored embedding, or null if the embedding is not a valid input.

    Scores precomputed features without rerunning the encoder.
    """
    head = head_from_table(read_table(spark, data_dir, "model_weights"))
    logit_col = logit(spark, head, valid_vector_or_null(head, col("embedding")))
    return read_table(spark, data_dir, "embeddings").select(
        "vec_id", logit_col.alias("logit")
    )


def score_lake_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the score and flag for every comment in the lake.

    Each comment is tokenized, encoded and scored in one pass using the input weights. Scores above 0.45 are
    flagged.
    """
    comments_df = read_table(spark, data_dir, "lake_comments").select(
        "row_id", "table_name", "comment_text"
    )
    return score_comments(
        comments_df,
        load_input_classifier(spark, data_dir),
        new_temp_path(spark, "scores"),
    )


def head_loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient of the mean training loss with respect to the head's parameters.

    Returns one row per parameter, computed over all encodable examples without dropout. Useful for detecting dead
    units and verifying the distributed gradient aggregation used in training.
    """
    return compute_gradients(
        _read_examples(spark, data_dir), *given_model(spark, data_dir)
    )


def head_adam_steps(spark: SparkSession, data_dir: str, updates: int = 10) -> DataFrame:
    """Run full-batch Adam updates, save the head and return the loss and per-layer weight change after each step.

    The updates are deterministic, so the trace isolates the effect of the two learning rates.
    """
    return run_gradient_descent(
        _read_examples(spark, data_dir),
        *given_model(spark, data_dir),
        updates,
        new_temp_path(spark, "head")
    )


def classifier_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for one epoch, register the model and return each example's split and score with the run's loss and AUC.

    Training uses a 70/30 split, a frozen encoder and a two-layer head optimized with Adam and dropout. Validation
    rows are held out from training.
    """
    encoder, head = given_model(spark, data_dir)
    run = train_classifier(
        _read_examples(spark, data_dir), encoder, head, new_temp_path(spark, "models")
    )
    metrics = run.folder.epoch_metrics(run.folder.completed_epochs())
    metric_cols = {
        name: lit(metrics[name]).cast("double")
        for name in ("avg_train_loss", "val_auc")
    }
    return run.scored_examples().withColumns(metric_cols)


def training_resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch metrics for two three-epoch runs: one uninterrupted and one resumed after the second epoch.

    The metrics must match, confirming that a checkpoint captures the full training state.
    """
    inputs = _read_examples(spark, data_dir), *given_model(spark, data_dir)
    settings = TrainingSettings(epochs=3)

    def train_uninterrupted() -> DataFrame:
        run = start_run(*inputs, new_temp_path(spark, "run"), settings)
        return run.folder.metrics().select(lit("straight").alias("run_name"), "*")

    def train_with_resume() -> DataFrame:
        stopped_run = start_run(
            *inputs, new_temp_path(spark, "run"), settings, stop_after=2
        )
        run = resume_run(spark, stopped_run.folder.path)
        return run.folder.metrics().select(lit("resumed").alias("run_name"), "*")

    uninterrupted_df, resumed_df = run_concurrently(
        spark, train_uninterrupted, train_with_resume
    )
    return uninterrupted_df.union(resumed_df)


def registered_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the classifier, load it by name, and write its scores for the lake comments.

    Covers training through inference end to end: the model is loaded back from the registry and applied to unseen
    comments.
    """
    (encoder, head), registry_path = given_model(spark, data_dir), new_temp_path(
        spark, "models"
    )
    train_classifier(_read_examples(spark, data_dir), encoder, head, registry_path)
    classifier = load_classifier(spark, registry_path, given_tokenizer(spark, data_dir))
    comments_df = read_table(spark, data_dir, "lake_comments").select(
        "row_id", "labels", "comment_text"
    )
    return score_comments(comments_df, classifier, new_temp_path(spark, "scores")).drop(
        "token_count"
    )


def linear_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic regression baseline on the frozen features and return each example's split and score.

    Uses the same split as the classifier, so comparing validation scores shows the gain from the hidden layer.
    """
    encoder, _ = given_model(spark, data_dir)
    return train_baseline(
        _read_examples(spark, data_dir), encoder, new_temp_path(spark, "baseline")
    )
