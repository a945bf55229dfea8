"""Synchronous data-parallel training of the head on stored feature vectors.

Only weights and gradient sums are exchanged; the examples stay in files that any executor can reread.
Large updates are distributed across the cluster's cores. Smaller updates do not justify a Spark job each,
so a single task applies a bounded number of them sequentially. Both paths produce the same weights.
"""

import logging
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, raise_error, when

from commentmill.functions.grid import integer_divide
from commentmill.functions.scores import is_binary_label
from commentmill.model.adam import Adam
from commentmill.model.encoders import Encoder, encode
from commentmill.model.gradients import compute_local_gradient, mean_gradient
from commentmill.model.head import with_scores
from commentmill.model.settings import TrainingSettings
from commentmill.model.store import RunStore
from commentmill.model.tensors import Tensors, parameter_count
from commentmill.operators.batches import with_batches
from commentmill.operators.evaluation import roc_auc
from commentmill.operators.ordering import Ordering, seeded_hash
from commentmill.operators.splits import SplitCounter, epoch_ordering
from commentmill.runtime import storage
from commentmill.runtime.observer import Observer
from commentmill.runtime.sizing import repartition_if_needed
from commentmill.schemas import TOKEN_COLUMNS

FEATURES_SCHEMA = "example_id bigint, labels bigint, features array<double>"
# Work is rows times parameters: the minimum that justifies a task, and the maximum for a task of sequential updates.
_MIN_WORK_PER_TASK = 1 << 23
_MAX_WORK_PER_RUN = 1 << 30

_log = logging.getLogger(__name__)


def store_features(
    examples_df: DataFrame,
    encoder: Encoder,
    path: str,
    tally: SplitCounter | None = None,
) -> DataFrame:
    """Materialize features once, since the encoder is frozen. Return ``example_id``, ``labels`` and ``features``."""
    features_df = encode(
        repartition_if_needed(
            examples_df.select("example_id", "labels", *TOKEN_COLUMNS)
        ),
        encoder,
    )
    return storage.materialize_to_parquet(
        tally.counting(features_df) if tally else features_df, path
    )


def require_valid_labels(features: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing the query if a label is neither 0 nor 1."""
    validated_label = when(is_binary_label(col("labels")), col("labels")).otherwise(
        raise_error("a label is neither 0 nor 1")
    )
    return features.withColumn("labels", validated_label)


def fit(
    split_df: DataFrame, head: Tensors, run: RunStore, stop_after: int | None = None
) -> Tensors:
    """Train on the ``train`` rows and validate on the ``val`` rows, checkpointing after each epoch.

    An interrupted run resumes from its latest checkpoint and produces the same result as an uninterrupted one.
    """
    settings = run.settings()
    completed_epochs = run.completed_epochs()
    state = run.load_epoch(completed_epochs) if completed_epochs else Adam.start(head)
    train, val = (
        require_valid_labels(split_df).filter(col("split_name") == name)
        for name in ("train", "val")
    )
    for epoch_no in range(
        completed_epochs + 1, min(settings.epochs, stop_after or settings.epochs) + 1
    ):
        state, training_metrics = _train_epoch(train, state, settings, epoch_no)
        metrics = training_metrics | _validate(val, state.weights)
        run.save_epoch(epoch_no, state, metrics)
        _log.info(
            "epoch %d of %d is saved in %s: %s",
            epoch_no,
            settings.epochs,
            run.path,
            metrics,
        )
    return state.weights


def _train_epoch(
    train: DataFrame, state: Adam, settings: TrainingSettings, epoch_no: int
) -> tuple[Adam, dict]:
    """Train one epoch. Shuffle once and partition by job, so that the updates read each example only once."""
    spark = train.sparkSession
    ordering = epoch_ordering(train, "example_id", settings.seed, epoch_no)
    batched_df, num_train_rows = with_batches(train, ordering, settings.batch_size)
    if num_train_rows == 0:
        return state, {"train_rows": 0, "avg_train_loss": None}
    num_batches = math.ceil(num_train_rows / settings.batch_size)
    num_updates = settings.updates_for(num_batches)
    shuffled_df = batched_df.select(
        "features",
        "labels",
        # Sample weights sum to 1 per mini-batch, so a partial final batch counts as much as a full one.
        (1 / col("batch_size")).alias("weight"),
        seeded_hash(col("example_id"), "dropout", settings.seed, epoch_no).alias(
            "noise"
        ),
        integer_divide(col("batch_no") * num_updates, num_batches).alias("update_no"),
    )
    rows_per_update = math.ceil(num_batches / num_updates) * settings.batch_size
    num_params = parameter_count(state.weights)
    min_rows_per_task = max(_MIN_WORK_PER_TASK // num_params, settings.batch_size)
    num_tasks = min(
        rows_per_update // min_rows_per_task, spark.sparkContext.defaultParallelism
    )
    is_sequential = rows_per_update < 2 * min_rows_per_task
    updates_per_job = (
        max(_MAX_WORK_PER_RUN // (rows_per_update * num_params), 1)
        if is_sequential
        else 1
    )
    by_job_df = shuffled_df.withColumn(
        "job_no", integer_divide(col("update_no"), updates_per_job)
    )
    # A task reads at least one whole file, so an update needs one file per intended task.
    writer = by_job_df.write.option(
        "maxRecordsPerFile",
        0 if is_sequential else math.ceil(rows_per_update / num_tasks),
    )
    loss_sum = 0.0
    num_jobs = math.ceil(num_updates / updates_per_job)
    with storage.temporary_folder(spark) as folder:
        writer.parquet(folder, "append", partitionBy="job_no")
        for job_no in range(num_jobs):
            job_df = spark.read.schema(shuffled_df.schema).parquet(
                f"{storage.escape_glob(folder)}/job_no={job_no}"
            )
            state, loss = (
                _apply_sequential_updates
                if is_sequential
                else _apply_distributed_update
            )(job_df, state, settings)
            loss_sum += loss
            _log.info(
                "epoch %d, job %d of %d: %d updates so far",
                epoch_no,
                job_no + 1,
                num_jobs,
                state.updates,
            )
    return state, {
        "train_rows": num_train_rows,
        "avg_train_loss": loss_sum / num_batches,
    }


def _apply_distributed_update(
    rows: DataFrame, state: Adam, settings: TrainingSettings
) -> tuple[Adam, float]:
    """Apply one update over all rows. Return the new optimizer state and the sum of the mini-batch losses."""
    gradient = mean_gradient(rows, state.weights, settings.dropout)
    return (
        state.update(gradient.by_tensor, settings.rates),
        gradient.loss * gradient.weight,
    )


def _apply_sequential_updates(
    rows: DataFrame, start: Adam, settings: TrainingSettings
) -> tuple[Adam, float]:
    """Apply updates in ``update_no`` order. Return the new optimizer state and the sum of the mini-batch losses."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_table = pa.Table.from_batches(batches).sort_by(
            [("update_no", "ascending"), ("noise", "ascending")]
        )
        _, offsets, sizes = np.unique(
            sorted_table["update_no"], return_index=True, return_counts=True
        )
        state, loss_sum = start, 0.0
        for offset, size in zip(offsets, sizes):
            gradient = compute_local_gradient(
                sorted_table.slice(offset, size), state.weights, settings.dropout
            )
            state = state.update(gradient.by_tensor, settings.rates)
            loss_sum += gradient.loss * gradient.weight
        yield pa.record_batch(
            {"state": [pickle.dumps(vars(state))], "loss_sum": [loss_sum]}
        )

    ((pickled_state, loss_sum),) = (
        rows.coalesce(1)
        .mapInArrow(train_partition, "state binary, loss_sum double")
        .collect()
    )
    return Adam(**pickle.loads(pickled_state)), loss_sum


def _validate(val: DataFrame, head: Tensors) -> dict:
    scored_df = with_scores(val, head, col("features")).select(
        "split_name", "labels", "score"
    )
    observer = Observer()
    checkpointed_df = storage.checkpoint_df(
        observer.watching(scored_df, count("*").alias("rows"))
    )
    ordering = Ordering.ascending(
        checkpointed_df, col("score"), observer.figures()["rows"]
    )
    auc_row = roc_auc(checkpointed_df, ["split_name"], "score", ordering).first()
    return {
        "val_rows": auc_row.positives + auc_row.negatives if auc_row else 0,
        "val_auc": auc_row.auc if auc_row else None,
    }
