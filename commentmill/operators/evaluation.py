"""Loss, ROC and confusion matrix metrics from logged logits. No single task processes an entire run or epoch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from commentmill.functions.grid import integer_divide
from commentmill.functions.scores import (
    FLAG_THRESHOLD,
    bce_loss,
    is_finite,
    is_binary_label,
    sigmoid,
)
from commentmill.operators.ordering import Ordering, number_rows, with_running_totals
from commentmill.runtime.sizing import broadcast_if_small
from commentmill.runtime.storage import checkpoint_df

EPOCH_KEY = ["run_id", "epoch_no"]
RUN_PARAMETERS = ["epochs", "lr_linear1", "lr_linear2", "threshold"]
_SKETCH_POINTS = 500
_AUC_BUCKETS = 1000
_BATCHES_PER_BUCKET = 65_536


def is_usable(phase: str | None = None) -> Column:
    """Return a predicate for rows with a finite logit and a binary label, optionally restricted to ``phase``."""
    is_valid = is_finite(col("logit")) & is_binary_label(col("labels"))
    return is_valid if phase is None else is_valid & (col("phase") == phase)


def get_usable_logits(logits_df: DataFrame, phase: str | None = None) -> DataFrame:
    """Return the usable rows, deduplicated. If ``phase`` is given, filter to it and drop the ``phase`` column."""
    usable_df = logits_df.filter(is_usable(phase))
    return (usable_df if phase is None else usable_df.drop("phase")).distinct()


def compute_batch_losses(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``loss`` (mean binary cross-entropy) per group and ``batch_no``."""
    loss = bce_loss(col("logit"), col("labels"))
    return rows.groupBy(*by, "batch_no").agg(
        count("*").alias("row_count"), avg(loss).alias("loss")
    )


def with_steps(batches_df: DataFrame) -> DataFrame:
    """Add each mini-batch's ``step_no`` within its epoch, and the sum of all preceding ``loss`` as ``loss_before``.

    The input may cover only the end of an epoch. The earlier batches are then summarized in one extra row with a
    null ``batch_no``, whose ``steps`` and ``loss`` are totals. Regular mini-batch rows have ``steps`` set to 1.
    """
    batch_no = col("batch_no")
    ordering = Ordering(integer_divide(batch_no, _BATCHES_PER_BUCKET), [batch_no])
    inclusive = {"step_no": col("steps")}
    exclusive = {"loss_before": col("loss")}
    return with_running_totals(
        batches_df, EPOCH_KEY, ordering, inclusive, before=exclusive
    ).filter(batch_no.isNotNull())


def _class_counts() -> list[Column]:
    return [
        count_if(col("labels") == 1).alias("positives"),
        count_if(col("labels") == 0).alias("negatives"),
    ]


def _merge_ranks(ranges_df: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Merge partial aggregates of ordered score ranges. ``wins`` counts pairs where a positive outscores a negative."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding_window), lit(0)).cast(
        "double"
    )
    return (
        ranges_df.withColumn("wins", col("wins") + col("positives") * negatives_below)
        .groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )


def _aggregate_ties(rows: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    ties_df = rows.groupBy(*by, score).agg(*_class_counts())
    return ties_df.withColumn("wins", 0.5 * col("positives") * col("negatives"))


def _auc() -> Column:
    return try_divide("wins", col("positives").cast("double") * col("negatives"))


def roc_auc(
    rows: DataFrame, by: Sequence[str], score: str, ordering: Ordering | None = None
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` (null unless both classes are present) per group.

    Pairs are counted within ties (at half weight), within score ranges, then across ranges (Hanley and McNeil 1982).
    ``ordering`` only balances the ranges, so it can be derived from a cheaper scan than ``rows``.
    """
    ordering = ordering or Ordering.ascending(rows, col(score))
    ties_df = _aggregate_ties(rows, by, score).withColumn(
        "score_range", ordering.bucket
    )
    totals_df = _merge_ranks(
        _merge_ranks(ties_df, [*by, "score_range"], score), by, "score_range"
    )
    return totals_df.select(*by, "positives", "negatives", _auc().alias("auc"))


def sketched_auc(rows: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Compute ``positives``, ``negatives`` and an ``auc_estimate`` (absolute error below 0.003) per group.

    A single aggregation reduces each class to 500 evenly spaced quantiles. The error in each class's CDF is at
    most 0.0014, including ties, and the AUC error is bounded by the sum of the two.
    """
    quantile_levels = expr(
        f"array({', '.join(f'{(i + 0.5) / _SKETCH_POINTS}D' for i in range(_SKETCH_POINTS))})"
    )
    sketches = [
        percentile_approx(
            when(col("labels") == label, col(score)), quantile_levels, 2500
        )
        for label in (0, 1)
    ]
    quantiles_df = (
        rows.groupBy(*by)
        .agg(
            struct(*_class_counts()).alias("counts"), array(*sketches).alias("sketches")
        )
        .select(*by, "counts", posexplode("sketches").alias("labels", "sketch"))
        .select(*by, "counts", "labels", explode("sketch").alias(score))
    )
    group_cols = [*by, "counts"]
    totals_df = _merge_ranks(
        _aggregate_ties(quantiles_df, group_cols, score), group_cols, score
    )
    return totals_df.select(*by, "counts.*", _auc().alias("auc_estimate"))


def compute_roc_curve(
    rows: DataFrame, by: Sequence[str], score: str, desc_order: Ordering | None = None
) -> DataFrame:
    """Compute one ROC point per group and distinct score, with counts and rates accumulated by descending score."""
    desc_order = desc_order or Ordering.ascending(rows, -col(score))
    positives = col("positives")
    negatives = col("negatives")
    points_df = with_running_totals(
        rows.groupBy(*by, score).agg(*_class_counts()),
        by,
        desc_order,
        so_far={
            "point_no": lit(1),
            "true_positives": positives,
            "false_positives": negatives,
        },
        overall={"all_positives": positives, "all_negatives": negatives},
    )
    return points_df.select(
        *by,
        "point_no",
        score,
        "true_positives",
        "false_positives",
        try_divide("true_positives", "all_positives").alias("tpr"),
        try_divide("false_positives", "all_negatives").alias("fpr"),
    )


def compute_validation_auc(logits_df: DataFrame) -> DataFrame:
    """Compute ``val_rows`` and ``val_auc`` for each run and epoch with usable validation rows."""
    ordering = Ordering.ascending(logits_df.filter(col("phase") == "val"), col("logit"))
    return roc_auc(
        get_usable_logits(logits_df, "val"), EPOCH_KEY, "logit", ordering
    ).select(
        *EPOCH_KEY,
        (col("positives") + col("negatives")).alias("val_rows"),
        col("auc").alias("val_auc"),
    )


def compute_epoch_metrics(logits_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean batch loss and validation AUC per run and epoch, joined with the run parameters."""
    train_metrics_df = (
        compute_batch_losses(get_usable_logits(logits_df, "train"), EPOCH_KEY)
        .groupBy(*EPOCH_KEY)
        .agg(count("*").alias("train_batches"), avg("loss").alias("avg_train_loss"))
    )
    return (
        train_metrics_df.join(compute_validation_auc(logits_df), EPOCH_KEY, "full")
        .fillna(0, ["train_batches", "val_rows"])
        .join(runs_df, "run_id", "left")
        .select(
            *EPOCH_KEY,
            *RUN_PARAMETERS,
            "train_batches",
            "avg_train_loss",
            "val_rows",
            "val_auc",
        )
    )


def select_best_epochs(epochs_df: DataFrame) -> DataFrame:
    """Return each run's best epoch by ``val_auc``, last epoch and ``run_rank``. Ties go to the lowest epoch/run ID."""
    epoch_no = col("epoch_no")
    per_run_df = checkpoint_df(
        epochs_df.filter(col("val_auc").isNotNull())
        .groupBy("run_id")
        .agg(
            max_by(epoch_no, struct("val_auc", -epoch_no)).alias("best_epoch"),
            F.max("val_auc").alias("best_auc"),
            F.max(epoch_no).alias("last_epoch"),
            max_by("val_auc", epoch_no).alias("last_auc"),
        )
    )
    auc = col("best_auc")
    ranked_df, _ = number_rows(
        per_run_df,
        Ordering(floor((1 - auc) * _AUC_BUCKETS), [auc.desc(), col("run_id")]),
    )
    return ranked_df.withColumn("run_rank", (col("position_no") + 1).cast("int")).drop(
        "position_no"
    )


def compute_confusion_matrix(rows: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute confusion counts, precision and recall per run and epoch, using the run's threshold or the default."""
    is_flagged = sigmoid(col("logit")) > col("threshold")
    is_positive = col("labels") == 1
    true_positives = count_if(is_flagged & is_positive)
    return (
        rows.join(
            broadcast_if_small(runs_df.select("run_id", "threshold")), "run_id", "left"
        )
        .withColumn("threshold", coalesce("threshold", lit(FLAG_THRESHOLD)))
        .groupBy(*EPOCH_KEY, "threshold")
        .agg(
            true_positives.alias("true_positives"),
            count_if(is_flagged & ~is_positive).alias("false_positives"),
            count_if(~is_flagged & is_positive).alias("false_negatives"),
            count_if(~is_flagged & ~is_positive).alias("true_negatives"),
            try_divide(true_positives, count_if(is_flagged)).alias("flag_precision"),
            try_divide(true_positives, count_if(is_positive)).alias("flag_recall"),
        )
    )
