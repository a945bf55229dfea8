"""Track the progress of active training runs from their logged logits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from commentmill.functions.scores import bce_loss
from commentmill.operators.changes import get_latest_per_key
from commentmill.operators.evaluation import EPOCH_KEY, is_usable, with_steps
from commentmill.runtime.storage import checkpoint_df
from commentmill.streaming.job import StreamJob
from commentmill.streaming.tables import (
    BatchTable,
    DeduplicatedTable,
    build_range_filter,
)

_BATCH_KEY_SCHEMA = "run_id bigint, epoch_no int, batch_no bigint"
_STEP_KEY = [*EPOCH_KEY, "batch_no"]


class ProgressStream(StreamJob):
    """Tracks the loss at each step of each epoch.

    A micro-batch recomputes an epoch only from the first affected mini-batch, resuming from the running totals
    stored with that step. As long as logits arrive in training order, cost scales with the micro-batch size.
    """

    def __init__(self, spark: SparkSession, target_folder: str):
        example_schema = f"{_BATCH_KEY_SCHEMA}, example_id bigint, loss_sum double"
        step_schema = f"{_BATCH_KEY_SCHEMA}, row_count bigint, loss_sum double, step_no bigint, loss_before double, revision bigint"
        self.examples = DeduplicatedTable(
            spark,
            f"{target_folder}/examples",
            example_schema,
            [*EPOCH_KEY, "example_id"],
            "batch_no",
        )
        self.steps = BatchTable(
            spark, f"{target_folder}/progress", step_schema, _get_latest_revisions
        )
        self.last_batches = BatchTable(
            spark,
            f"{target_folder}/last_batches",
            _BATCH_KEY_SCHEMA,
            _get_last_batch_per_epoch,
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        loss = bce_loss(col("logit"), col("labels"))
        return source.filter(is_usable("train")).select(
            *EPOCH_KEY, "batch_no", "example_id", loss.alias("loss_sum")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_examples = self.examples.append(batch_id, batch)
        new_batches = _aggregate_batches(new_examples.withColumn("row_count", lit(1)))
        batches = (
            self._with_stored_steps(checkpoint_df(new_batches), batch_id)
            if batch_id > 0
            else new_batches
        )
        self.steps.write(
            batch_id,
            with_steps(batches).withColumn("revision", lit(batch_id).cast("bigint")),
        )
        self.last_batches.write(
            batch_id, _get_last_batch_per_epoch(self.steps.batch(batch_id))
        )

    def progress(self, step_interval: int = 10) -> DataFrame:
        """Return the loss and running mean loss per run and epoch, every ``step_interval`` steps and at the last step."""
        step_no = col("step_no")
        loss = col("loss_sum") / col("row_count")
        steps = self.steps.read().join(
            self.last_batches.read().withColumn("is_last", lit(True)), _STEP_KEY, "left"
        )
        running_avg = ((col("loss_before") + loss) / step_no).alias("avg_loss_so_far")
        reported_steps = steps.filter((step_no % step_interval == 0) | col("is_last"))
        return reported_steps.select(
            *EPOCH_KEY, "step_no", "batch_no", loss.alias("batch_loss"), running_avg
        )

    def _with_stored_steps(self, new_batches: DataFrame, batch_id: int) -> DataFrame:
        """Return the mini-batches to recompute for each affected epoch, plus the totals of the preceding steps.

        Each epoch resumes from its first new mini-batch or its last stored one, whichever is earlier.
        """
        stored_ends = self.last_batches.read(before=batch_id).join(
            new_batches.select(*EPOCH_KEY).distinct(), EPOCH_KEY, "left_semi"
        )
        starts = (
            new_batches.select(*_STEP_KEY)
            .unionByName(stored_ends)
            .groupBy(*EPOCH_KEY)
            .agg(F.min("batch_no").alias("batch_no"))
        )
        starts = checkpoint_df(starts)
        revisions = self.steps.look_up(
            batch_id, build_range_filter(starts, EPOCH_KEY, "batch_no", open_ended=True)
        )
        revisions = revisions.join(
            starts.withColumnRenamed("batch_no", "start"), EPOCH_KEY
        ).filter("batch_no >= start")
        stored_steps = _get_latest_revisions(revisions)
        totals = (F.min("step_no") - 1).alias("steps"), min_by(
            "loss_before", "step_no"
        ).alias("loss")
        merged_df = _aggregate_batches(
            new_batches.unionByName(stored_steps, allowMissingColumns=True)
        )
        return checkpoint_df(
            merged_df.unionByName(
                stored_steps.groupBy(*EPOCH_KEY).agg(*totals), allowMissingColumns=True
            )
        )


def _aggregate_batches(df: DataFrame) -> DataFrame:
    sums = df.groupBy(*_STEP_KEY).agg(
        *(F.sum(name).alias(name) for name in ("row_count", "loss_sum"))
    )
    return sums.withColumns(
        {"steps": lit(1).cast("bigint"), "loss": col("loss_sum") / col("row_count")}
    )


def _get_latest_revisions(steps: DataFrame) -> DataFrame:
    return get_latest_per_key(steps, _STEP_KEY, ["revision"])


def _get_last_batch_per_epoch(steps: DataFrame) -> DataFrame:
    return steps.groupBy(*EPOCH_KEY).agg(F.max("batch_no").alias("batch_no"))
