"""Training run store and model registry in a shared folder. A JSON file, written last, is each step's commit marker."""

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from commentmill.model.adam import Adam
from commentmill.model.encoders import Encoder, load_encoder
from commentmill.model.settings import TrainingSettings
from commentmill.model.tensors import Tensors, load_tensors, save_tensors
from commentmill.runtime import storage

EPOCH_METRICS = "epoch_no int, train_rows bigint, val_rows bigint, avg_train_loss double, val_auc double"
_OPTIMIZER_PARTS = ("weights", "means", "squares")


@dataclass(frozen=True)
class RunStore:
    """Artifact store for one training run: its settings, encoder, and per-epoch checkpoints and metrics."""

    spark: SparkSession
    path: str

    def begin(
        self, encoder: Encoder, head: Tensors, settings: TrainingSettings
    ) -> None:
        """Initialize a run by saving its encoder, initial head weights and settings."""
        encoder.save(self.spark, f"{self.path}/encoder")
        save_tensors(self.spark, head, f"{self.path}/initial_head.parquet")
        storage.write_json_atomic(
            self.spark, f"{self.path}/settings.json", asdict(settings)
        )

    def encoder(self) -> Encoder:
        """Load the encoder used to compute the run's features."""
        return load_encoder(self.spark, f"{self.path}/encoder")

    def initial_head(self) -> Tensors:
        """Load the run's initial head weights."""
        return load_tensors(self.spark, f"{self.path}/initial_head.parquet")

    def settings(self) -> TrainingSettings:
        """Load the settings that the run was started with."""
        return TrainingSettings(
            **storage.read_json(self.spark, f"{self.path}/settings.json")
        )

    def completed_epochs(self) -> int:
        """Return the number of epochs with a complete checkpoint."""
        return len(storage.glob(self.spark, self.path, "epoch-*/metrics.json"))

    def save_epoch(
        self, epoch_no: int, state: Adam, metrics: Mapping[str, float | None]
    ) -> None:
        """Checkpoint the weights and optimizer state, then write the epoch's metrics."""
        folder = self._epoch_folder(epoch_no)
        for part in _OPTIMIZER_PARTS:
            save_tensors(self.spark, getattr(state, part), f"{folder}/{part}.parquet")
        record = {"epoch_no": epoch_no, "updates": state.updates, **metrics}
        storage.write_json_atomic(self.spark, f"{folder}/metrics.json", record)

    def load_epoch(self, epoch_no: int) -> Adam:
        """Restore the weights and optimizer state from an epoch's checkpoint."""
        folder = self._epoch_folder(epoch_no)
        parts = {
            part: load_tensors(self.spark, f"{folder}/{part}.parquet")
            for part in _OPTIMIZER_PARTS
        }
        return Adam(**parts, updates=self.epoch_metrics(epoch_no)["updates"])

    def epoch_metrics(self, epoch_no: int) -> dict:
        """Load the metrics recorded for one epoch."""
        return storage.read_json(
            self.spark, f"{self._epoch_folder(epoch_no)}/metrics.json"
        )

    def metrics(self) -> DataFrame:
        """Return one row of metrics per completed epoch."""
        folders = map(self._epoch_folder, range(1, self.completed_epochs() + 1))
        return self.spark.read.json(
            [storage.escape_glob(f"{folder}/metrics.json") for folder in folders],
            EPOCH_METRICS,
        )

    def _epoch_folder(self, epoch_no: int) -> str:
        return f"{self.path}/epoch-{epoch_no:04d}"


@dataclass(frozen=True, eq=False)
class RegisteredModel:
    """One version of a named classifier: its head weights, encoder, training settings and lineage metadata."""

    version: int
    encoder: Encoder
    head: Tensors
    settings: TrainingSettings
    lineage: Mapping


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of classifiers, keyed by name and version. Versions start at 1 and are immutable."""

    spark: SparkSession
    model_folder: str

    def register(
        self,
        name: str,
        encoder: Encoder,
        head: Tensors,
        settings: TrainingSettings,
        lineage: Mapping,
    ) -> int:
        """Save the next version of a model and return its number. Versions with the same encoder share its files."""
        folder = self._folder(name)
        version = self.latest_version(name) + 1
        digest = encoder.digest()
        if not storage.exists(self.spark, f"{folder}/encoder-{digest}.json"):
            encoder.save(self.spark, f"{folder}/encoder-{digest}")
            storage.write_json_atomic(
                self.spark,
                f"{folder}/encoder-{digest}.json",
                {"since_version": version},
            )
        weights_file = f"head-{uuid.uuid4().hex}.parquet"
        save_tensors(self.spark, head, f"{folder}/{weights_file}")
        metadata = {
            "encoder": digest,
            "head": weights_file,
            "settings": asdict(settings),
            "lineage": dict(lineage),
        }
        storage.write_json_atomic(
            self.spark, f"{folder}/version-{version}.json", metadata
        )
        return version

    def latest_version(self, name: str) -> int:
        """Return the highest version of a model, or 0 if there is none."""
        filenames = storage.glob(self.spark, self._folder(name), "version-*.json")
        return max(
            (
                int(filename.removeprefix("version-").removesuffix(".json"))
                for filename in filenames
            ),
            default=0,
        )

    def describe(self, name: str, version: int) -> dict:
        """Return a version's ``settings``, ``lineage`` and ``encoder`` digest without loading any weights."""
        path = f"{self._folder(name)}/version-{version}.json"
        if not storage.exists(self.spark, path):
            raise LookupError(
                f"no such version of model {name!r} in {self.model_folder}"
            )
        return storage.read_json(self.spark, path)

    def load(
        self, name: str, version: int | None = None, encoder: Encoder | None = None
    ) -> RegisteredModel:
        """Load a version of a model, by default the latest.

        Pass a preloaded ``encoder`` to avoid reading it again. It must match the one that the head was trained on.
        """
        folder = self._folder(name)
        version = version or self.latest_version(name)
        metadata = self.describe(name, version)
        encoder = encoder or load_encoder(
            self.spark, f"{folder}/encoder-{metadata['encoder']}"
        )
        if encoder.digest() != metadata["encoder"]:
            raise ValueError(
                f"version {version} of model {name!r} was trained on another encoder"
            )
        head = load_tensors(self.spark, f"{folder}/{metadata['head']}")
        return RegisteredModel(
            version,
            encoder,
            head,
            TrainingSettings(**metadata["settings"]),
            metadata["lineage"],
        )

    def _folder(self, name: str) -> str:
        return f"{self.model_folder}/registry/{storage.format_partition_folder('name', name)}"
