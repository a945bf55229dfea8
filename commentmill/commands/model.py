"""Commands for classifier training and inference.

``weights`` is a folder with a pretrained ONNX model, or a Parquet table of tensors. ``settings`` holds fields of
``TrainingSettings``.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from commentmill.commands.warehouse import production_table
from commentmill.jobs import datasets, inference, retraining, training
from commentmill.model.classifier import Classifier
from commentmill.model.encoders import Encoder, OnnxEncoder, load_encoder
from commentmill.model.head import head_from_table, new_head
from commentmill.model.settings import TrainingSettings
from commentmill.model.tensors import Tensors
from commentmill.operators.evaluation import roc_auc
from commentmill.sources.lake import Lake
from commentmill.sources.vocabulary import load_tokenizer


def batches(
    spark: SparkSession,
    warehouse: str,
    table: str,
    output_folder: str,
    settings: dict | None = None,
) -> DataFrame:
    """Write a production table as padded training and validation mini-batches."""
    batches_df = datasets.prepare_batches(
        production_table(spark, warehouse, table), output_folder, _settings(settings)
    )
    return batches_df.groupBy("split_name").count()


def train(
    spark: SparkSession,
    warehouse: str,
    table: str,
    weights: str,
    models: str,
    settings: dict | None = None,
) -> DataFrame:
    """Train and register the classifier. --settings is a JSON object of training settings."""
    examples_df = production_table(spark, warehouse, table)
    run = training.train_classifier(
        examples_df, *_load_untrained_model(spark, weights), models, _settings(settings)
    )
    return run.folder.metrics()


def resume(spark: SparkSession, run_folder: str, models: str) -> DataFrame:
    """Resume an interrupted training run from its last checkpoint, and register the classifier."""
    run = training.resume_run(spark, run_folder)
    training.register_run(run, run.folder.encoder(), models)
    return run.folder.metrics()


def retrain(
    spark: SparkSession,
    warehouse: str,
    table: str,
    weights: str,
    models: str,
    mirror_folder: str,
    settings: dict | None = None,
) -> dict:
    """Export the training set, and retrain only if the data, weights or settings changed."""
    examples_df = production_table(spark, warehouse, table)
    model = _load_untrained_model(spark, weights)
    return asdict(
        retraining.retrain_if_changed(
            examples_df, *model, models, mirror_folder, _settings(settings)
        )
    )


def baseline(
    spark: SparkSession, warehouse: str, table: str, weights: str, output_folder: str
) -> DataFrame:
    """Fit and save the logistic regression baseline, and show its AUC for comparison with the classifier."""
    examples_df = production_table(spark, warehouse, table)
    encoder = load_encoder(spark, weights)
    return roc_auc(
        training.train_baseline(examples_df, encoder, output_folder),
        ["split_name"],
        "score",
    )


def features(
    spark: SparkSession, lake_root: str, pretrained_folder: str, output_folder: str
) -> DataFrame:
    """Store each lake comment's first-token embedding from a pretrained ONNX transformer with its own vocabulary."""
    tokenizer, encoder = inference.load_pretrained(spark, pretrained_folder)
    features_df = inference.extract_features(
        Lake(spark, lake_root).rows, tokenizer, encoder, output_folder
    )
    return features_df.groupBy("table_name").count()


def score(
    spark: SparkSession,
    lake_root: str,
    vocabulary: str,
    models: str,
    output_folder: str,
) -> DataFrame:
    """Score and flag every comment in the lake with the latest registered classifier."""
    classifier = load_latest_classifier(spark, vocabulary, models)
    scores_df = inference.score_comments(
        Lake(spark, lake_root).rows, classifier, output_folder
    )
    return scores_df.groupBy("table_name", "flagged").count()


def load_latest_classifier(
    spark: SparkSession, vocabulary: str, models: str
) -> Classifier:
    """Load the latest registered model with the tokenizer at the given location."""
    return inference.load_classifier(spark, models, load_tokenizer(spark, vocabulary))


def _load_untrained_model(spark: SparkSession, weights: str) -> tuple[Encoder, Tensors]:
    encoder = load_encoder(spark, weights)
    if isinstance(encoder, OnnxEncoder):
        return encoder, new_head(encoder.width)
    return encoder, head_from_table(spark.read.parquet(weights))


def _settings(overrides: dict | None) -> TrainingSettings:
    return TrainingSettings(**(overrides or {}))
