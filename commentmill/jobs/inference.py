"""Batch inference from raw text: scores and feature vectors."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from commentmill.functions.wordpiece import WordPiece
from commentmill.jobs.training import MODEL_NAME
from commentmill.model.classifier import Classifier, require_compatible
from commentmill.model.encoders import (
    Encoder,
    OnnxEncoder,
    encode,
    first_token_features,
)
from commentmill.model.head import with_scores
from commentmill.model.store import ModelRegistry
from commentmill.operators.tokens import tokenize
from commentmill.runtime import storage
from commentmill.runtime.sizing import repartition_if_needed
from commentmill.schemas import TOKEN_COLUMNS
from commentmill.sources.vocabulary import load_tokenizer


def load_pretrained(spark: SparkSession, folder: str) -> tuple[WordPiece, Encoder]:
    """Load a pretrained transformer and its tokenizer from ``model.onnx``, ``config.json`` and ``vocab.txt``."""
    if not storage.exists(spark, f"{folder}/model.onnx"):
        raise FileNotFoundError(
            f"there is no pretrained model at {folder}; export one there in ONNX form"
        )
    encoder = OnnxEncoder.load(spark, folder)
    return load_tokenizer(spark, f"{folder}/vocab.txt", encoder.max_length), encoder


def load_classifier(
    spark: SparkSession,
    model_folder: str,
    tokenizer: WordPiece,
    encoder: Encoder | None = None,
    model_name: str = MODEL_NAME,
    version: int | None = None,
) -> Classifier:
    """Load a registered model version (default: latest). If given, ``encoder`` must match the model's encoder."""
    model = ModelRegistry(spark, model_folder).load(model_name, version, encoder)
    return Classifier(
        spark, tokenizer, model.encoder, model.head, model.settings.threshold
    )


def score_with_versions(
    examples: DataFrame,
    model_folder: str,
    versions: Iterable[int],
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Score tokenized examples with several registered model versions, to compare them before promoting one.

    Returns one row per encodable example and ``model_version``, with ``threshold``, ``features``, ``score``
    and ``flagged``.
    """
    registry = ModelRegistry(examples.sparkSession, model_folder)

    def score_with_version(version: int) -> DataFrame:
        model = registry.load(model_name, version)
        threshold = model.settings.threshold
        scored_df = with_scores(
            encode(repartition_if_needed(examples), model.encoder),
            model.head,
            col("features"),
            threshold,
        )
        return scored_df.withColumns(
            {"model_version": lit(version), "threshold": lit(threshold)}
        )

    return reduce(DataFrame.union, map(score_with_version, versions))


def score_comments(
    comments: DataFrame, classifier: Classifier, output_folder: str
) -> DataFrame:
    """Score and flag every comment, write the results without the text to a new Parquet table, and return it."""
    return storage.materialize_to_parquet(
        classifier.score(repartition_if_needed(comments)), output_folder
    )


def extract_features(
    comments: DataFrame, tokenizer: WordPiece, encoder: Encoder, output_folder: str
) -> DataFrame:
    """Write every comment's first-token ``features`` to a new Parquet table, without the text, and return it."""
    require_compatible(tokenizer, encoder)
    features = first_token_features(comments.sparkSession, encoder)
    encoded_df = (
        tokenize(repartition_if_needed(comments), tokenizer)
        .withColumn("features", features)
        .drop(*TOKEN_COLUMNS)
    )
    return storage.materialize_to_parquet(encoded_df, output_folder)
