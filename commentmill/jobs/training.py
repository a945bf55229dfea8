"""Train, resume and register the classifier, and fit its baseline."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from commentmill.jobs.datasets import to_examples
from commentmill.model.baseline import with_baseline_scores, fit_baseline
from commentmill.model.encoders import Encoder
from commentmill.model.head import with_scores
from commentmill.model.settings import TrainingSettings
from commentmill.model.store import EPOCH_METRICS, ModelRegistry, RunStore
from commentmill.model.tensors import Tensors
from commentmill.model.training import (
    FEATURES_SCHEMA,
    fit,
    require_valid_labels,
    store_features,
)
from commentmill.operators.splits import SplitCounter, split_exact
from commentmill.runtime import storage

MODEL_NAME = "comment-classifier"


@dataclass(frozen=True, eq=False)
class TrainedRun:
    """The current state of a training run: its folder, encoded examples with split assignments, and head weights."""

    folder: RunStore
    split: DataFrame
    head: Tensors

    def scored_examples(self) -> DataFrame:
        """Score the examples, returning ``example_id``, ``labels``, ``split_name``, ``score`` and ``flagged``."""
        return with_scores(
            self.split, self.head, col("features"), self.folder.settings().threshold
        ).drop("features")


def train_classifier(
    examples: DataFrame,
    encoder: Encoder,
    head: Tensors,
    model_folder: str,
    settings: TrainingSettings = TrainingSettings(),
    model_name: str = MODEL_NAME,
    lineage: Mapping | None = None,
) -> TrainedRun:
    """Train a model to completion under ``model_folder`` and register it as the next version of ``model_name``."""
    run = start_run(
        examples, encoder, head, f"{model_folder}/runs/{uuid.uuid4()}", settings
    )
    register_run(run, encoder, model_folder, model_name, lineage)
    return run


def start_run(
    examples: DataFrame,
    encoder: Encoder,
    head: Tensors,
    run_folder: str,
    settings: TrainingSettings = TrainingSettings(),
    stop_after: int | None = None,
) -> TrainedRun:
    """Encode the examples into a new run folder and train from ``head``, stopping by epoch ``stop_after`` if set."""
    spark = examples.sparkSession
    # Split assignment depends on the key's data type, and the stored ids are read back as bigint.
    split_counter = SplitCounter(
        spark, col("example_id").cast("bigint"), settings.val_share, settings.seed
    )
    store_features(
        to_examples(examples), encoder, f"{run_folder}/features", split_counter
    )
    RunStore(spark, run_folder).begin(encoder, head, settings)
    return resume_run(spark, run_folder, stop_after, split_counter)


def resume_run(
    spark: SparkSession,
    run_folder: str,
    stop_after: int | None = None,
    split_counter: SplitCounter | None = None,
) -> TrainedRun:
    """Resume a run from its last complete checkpoint.

    Only the run folder is required; passing ``split_counter`` saves a pass over the data.
    """
    run_store = RunStore(spark, run_folder)
    settings = run_store.settings()
    features = spark.read.schema(FEATURES_SCHEMA).parquet(
        storage.escape_glob(f"{run_folder}/features")
    )
    split_df = split_exact(
        features, val_share=settings.val_share, seed=settings.seed, tally=split_counter
    )
    head = fit(split_df, run_store.initial_head(), run_store, stop_after)
    return TrainedRun(run_store, split_df, head)


def register_run(
    run: TrainedRun,
    encoder: Encoder,
    model_folder: str,
    model_name: str = MODEL_NAME,
    lineage: Mapping | None = None,
) -> int:
    """Register a run's head and encoder, recording the run folder and any ``lineage``, and return the new version."""
    metadata = {"run_folder": run.folder.path, **(lineage or {})}
    registry = ModelRegistry(run.folder.spark, model_folder)
    return registry.register(
        model_name, encoder, run.head, run.folder.settings(), metadata
    )


def run_history(spark: SparkSession, model_folder: str) -> DataFrame:
    """Return the settings and metrics of the runs under a model folder, with one row per run and completed epoch."""
    root = f"{model_folder}/runs"
    run_name = substring_index(storage.relative_path_column(spark, root), "/", 1).alias(
        "run_name"
    )

    def read_run_files(pattern: str, schema: str) -> DataFrame:
        return spark.read.json(
            f"{storage.escape_glob(root)}/*/{pattern}", schema
        ).select(run_name, "*")

    settings_df = read_run_files(
        "settings.json",
        "epochs int, lr_linear1 double, lr_linear2 double, threshold double",
    )
    return settings_df.join(
        read_run_files("epoch-*/metrics.json", EPOCH_METRICS), "run_name"
    )


def train_baseline(
    examples: DataFrame,
    encoder: Encoder,
    output_folder: str,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Fit the logistic baseline on the classifier's split, save it as ``model`` in a new folder, and score all rows."""
    features = store_features(
        to_examples(examples), encoder, f"{output_folder}/features"
    )
    split_df = split_exact(features, val_share=settings.val_share, seed=settings.seed)
    train_df = require_valid_labels(split_df).filter(col("split_name") == "train")
    train_count = train_df.count()
    if train_count == 0:
        return split_df.drop("features").withColumn("score", lit(None).cast("double"))
    model = fit_baseline(train_df, train_count)
    model.save(f"{output_folder}/model")
    return with_baseline_scores(split_df, model).drop("features")
