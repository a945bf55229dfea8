"""Scheduled retraining that runs only when the training data, initial model or settings have changed."""

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from commentmill.jobs.training import MODEL_NAME, train_classifier
from commentmill.model.encoders import Encoder
from commentmill.model.settings import TrainingSettings
from commentmill.model.store import ModelRegistry
from commentmill.model.tensors import Tensors, tensor_digest
from commentmill.operators.profiling import fingerprint
from commentmill.operators.tokens import positives, with_typed_arrays
from commentmill.runtime import storage
from commentmill.runtime.observer import Observer
from commentmill.runtime.sizing import repartition_if_needed
from commentmill.sources.exports import TRAINING_COLUMNS, write_training_set
from commentmill.sources.mirror import mirror_folders


@dataclass(frozen=True)
class TriggerResult:
    """A retraining trigger's dataset metrics, outcome (``trained`` or ``skipped``) and resulting model version."""

    row_count: int
    positives: int
    outcome: str
    model_version: int
    fingerprint: str


def retrain_if_changed(
    examples: DataFrame,
    encoder: Encoder,
    head: Tensors,
    model_folder: str,
    mirror_folder: str,
    settings: TrainingSettings = TrainingSettings(),
    model_name: str = MODEL_NAME,
) -> TriggerResult:
    """Export the training set, and train a new model version unless the latest one used the same inputs.

    The inputs are the data, encoder, initial head and settings. They are recorded only in the registered model's
    lineage, so an interrupted run is retried on the next trigger. Exports are keyed by fingerprint, and each new
    export is copied to ``mirror_folder``.
    """
    spark = examples.sparkSession
    examples = with_typed_arrays(examples)
    row_count, positive_count, data_fingerprint = _export_if_new(
        examples, model_folder, mirror_folder
    )

    registry = ModelRegistry(spark, model_folder)
    inputs = {
        "row_count": row_count,
        "fingerprint": data_fingerprint,
        "encoder": encoder.digest(),
        "initial_head": tensor_digest(head),
        "settings": asdict(settings),
    }
    latest_version = registry.latest_version(model_name)
    is_current = (
        latest_version > 0
        and registry.describe(model_name, latest_version)["lineage"].get("inputs")
        == inputs
    )
    if not is_current:
        train_classifier(
            examples,
            encoder,
            head,
            model_folder,
            settings,
            model_name,
            {"inputs": inputs},
        )
    outcome = "skipped" if is_current else "trained"
    return TriggerResult(
        row_count,
        positive_count,
        outcome,
        registry.latest_version(model_name),
        data_fingerprint,
    )


def _export_if_new(
    examples: DataFrame, model_folder: str, mirror_folder: str
) -> tuple[int, int, str]:
    """Export and mirror the data unless it has a success marker. Returns its row count, positives and fingerprint."""
    spark = examples.sparkSession
    aggregations = [count("*").alias("row_count"), positives(), fingerprint()]
    if storage.exists(spark, f"{model_folder}/exports"):
        temp_path = None
        metrics = repartition_if_needed(examples).agg(*aggregations).first()
    else:
        # The first export is always new, so compute its fingerprint in the same pass as the write.
        temp_path = f"{model_folder}/exports/_draft-{uuid.uuid4().hex}"
        observer = Observer()
        write_training_set(
            observer.watching(examples.select(*TRAINING_COLUMNS), *aggregations),
            temp_path,
        )
        metrics = observer.figures()

    export_folder = f"exports/{metrics['row_count']}-{metrics['fingerprint']}"
    marker_path = f"{model_folder}/{export_folder}.json"
    if not storage.exists(spark, marker_path):
        if temp_path:
            storage.move(spark, temp_path, f"{model_folder}/{export_folder}")
        else:
            write_training_set(examples, f"{model_folder}/{export_folder}")
        bytes_copied = mirror_folders(
            spark, model_folder, [export_folder], mirror_folder
        )
        storage.write_json_atomic(
            spark, marker_path, {"mirror_folder": mirror_folder, "bytes": bytes_copied}
        )
    return metrics["row_count"], metrics["positives"], metrics["fingerprint"]
