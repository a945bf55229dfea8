"""Queries that evaluate training runs from the logits they logged in ``run_logits``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from commentmill.functions.scores import flag, sigmoid
from commentmill.functions.wordpiece import MAX_LENGTH
from commentmill.operators import evaluation
from commentmill.operators.evaluation import EPOCH_KEY, get_usable_logits
from commentmill.operators.ordering import Ordering
from commentmill.plans.common import stream_table
from commentmill.runtime.storage import new_temp_path
from commentmill.sources.records import append_results
from commentmill.sources.tables import read_table
from commentmill.streaming.training_progress import ProgressStream


def _read_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_logits")


def _read_validation_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_logits(spark, data_dir).filter(col("phase") == "val")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def score_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert validation logits to probabilities and flag those above 0.45.

    Null or NaN logits produce a null score and flag. Duplicate rows are removed.
    """
    logits = (
        _read_validation_logits(spark, data_dir)
        .select(*EPOCH_KEY, "example_id", "labels", "logit")
        .distinct()
    )
    score = sigmoid(col("logit"))
    return logits.withColumns({"score": score, "flagged": flag(score)}).drop("logit")


def batch_bce_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean binary cross-entropy loss per mini-batch.

    Spikes suggest bad batches or a learning rate that is too high. Only rows with a finite logit and a label of 0
    or 1 are included.
    """
    return evaluation.compute_batch_losses(
        get_usable_logits(_read_logits(spark, data_dir)), [*EPOCH_KEY, "phase"]
    )


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training loss and exact validation AUC per epoch, with the run's hyperparameters.

    These metrics are used to compare runs. The loss is the mean of the batch means, and the AUC is null unless both
    classes are present.
    """
    metrics = evaluation.compute_epoch_metrics(
        _read_logits(spark, data_dir), _read_runs(spark, data_dir)
    )
    return append_results(metrics, new_temp_path(spark, "run-record"))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation ROC curve for each epoch.

    Returns one point per distinct logit, with the true and false positive counts at that threshold.
    """
    logits = _read_validation_logits(spark, data_dir)
    descending_order = Ordering.ascending(logits, -col("logit"))
    return evaluation.compute_roc_curve(
        get_usable_logits(logits, "val"), EPOCH_KEY, "logit", descending_order
    )


def approx_validation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each epoch's validation AUC from quantile sketches, without sorting the scores.

    Intended for very large validation sets. The absolute error is below 0.003 regardless of ties.
    """
    return evaluation.sketched_auc(
        get_usable_logits(_read_logits(spark, data_dir), "val"), EPOCH_KEY, "logit"
    )


def threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each epoch's confusion matrix, precision and recall at the run's decision threshold.

    AUC measures ranking quality, while these metrics evaluate the flags that moderators would see. The threshold
    defaults to 0.45 if the run did not record one.
    """
    return evaluation.compute_confusion_matrix(
        get_usable_logits(_read_logits(spark, data_dir), "val"),
        _read_runs(spark, data_dir),
    )


def best_checkpoint_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by validation AUC and return the best and last epoch of each.

    Used to select the checkpoint to register. A final AUC well below the best AUC is a sign of overfitting.
    """
    best_epochs = evaluation.select_best_epochs(
        evaluation.compute_validation_auc(_read_logits(spark, data_dir))
    )
    return best_epochs.join(_read_runs(spark, data_dir), "run_id", "left").select(
        "run_id",
        "best_epoch",
        "best_auc",
        "last_epoch",
        "last_auc",
        "lr_linear1",
        "lr_linear2",
        "run_rank",
    )


def auc_by_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each epoch's validation AUC, grouped by whether examples reach the maximum sequence length.

    The gap between the two groups shows how truncating long comments affects the classifier.
    """
    logits = _read_validation_logits(spark, data_dir)
    at_limit = size("input_ids") >= MAX_LENGTH
    length_flags = read_table(spark, data_dir, "training_examples").select(
        "example_id", at_limit.alias("at_limit")
    )
    joined = get_usable_logits(logits, "val").join(length_flags, "example_id")
    group_keys = [*EPOCH_KEY, "at_limit"]
    auc_by_group = evaluation.roc_auc(
        joined, group_keys, "logit", Ordering.ascending(logits, col("logit"))
    )
    return auc_by_group.select(
        *group_keys,
        (col("positives") + col("negatives")).alias("row_count"),
        "positives",
        "auc"
    )


def stream_training_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logits and return each epoch's stored loss and running average at every tenth step.

    This allows diverging runs to be stopped early. The last step is always included, and late-arriving rows update
    the steps they belong to.
    """
    job = ProgressStream(spark, new_temp_path(spark, "training-progress"))
    job.catch_up(
        stream_table(spark, data_dir, "run_logits"), new_temp_path(spark, "progress")
    )
    return job.progress()
