"""DuckDB reference SQL for the evaluation queries. AUC is computed from mean ranks."""

USABLE_LOGITS_CTE = "usable AS (SELECT DISTINCT * FROM run_logits WHERE isfinite(logit) AND labels IN (0, 1))"
SCORE = "if(isnan(logit), NULL, 1 / (1 + exp(-logit)))"


def _rank_auc_sql(relation: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, count(*) AS row_count, count(*) FILTER (labels = 1) AS positives,
               (sum(labels * mean_rank) - positives * (positives + 1) / 2)
               / nullif(positives * (row_count - positives), 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY logit)
                        + (count(*) OVER (PARTITION BY {group_keys}, logit) - 1) / 2 AS mean_rank
              FROM {relation} WHERE phase = 'val')
        GROUP BY {group_keys}"""


EXACT_VALIDATION_AUC = (
    f"WITH {USABLE_LOGITS_CTE} {_rank_auc_sql('usable', 'run_id, epoch_no')}"
)

SCORE_AND_FLAG = f"""
SELECT DISTINCT run_id, epoch_no, example_id, labels, {SCORE} AS score, (score > 0.45)::INT AS flagged
FROM run_logits WHERE phase = 'val'
"""

BATCH_BCE_LOSS = f"""
WITH {USABLE_LOGITS_CTE}
SELECT run_id, epoch_no, phase, batch_no, count(*) AS row_count,
       avg(greatest(logit, 0) - logit * labels + ln(1 + exp(-abs(logit)))) AS loss
FROM usable GROUP BY ALL
"""

EPOCH_METRICS = f"""
SELECT run_id, epoch_no, epochs, lr_linear1, lr_linear2, threshold, coalesce(batches, 0) AS train_batches,
       avg_train_loss, coalesce(row_count, 0) AS val_rows, auc AS val_auc
FROM (SELECT run_id, epoch_no, count(*) AS batches, avg(loss) AS avg_train_loss
      FROM ({BATCH_BCE_LOSS}) WHERE phase = 'train' GROUP BY ALL)
FULL JOIN ({EXACT_VALIDATION_AUC}) USING (run_id, epoch_no)
LEFT JOIN training_runs USING (run_id)
"""

ROC_CURVE_POINTS = f"""
WITH {USABLE_LOGITS_CTE}
SELECT DISTINCT run_id, epoch_no, dense_rank() OVER down AS point_no, logit,
       (sum(labels) OVER down)::BIGINT AS true_positives, (sum(1 - labels) OVER down)::BIGINT AS false_positives,
       true_positives / nullif(sum(labels) OVER epoch, 0) AS tpr,
       false_positives / nullif(sum(1 - labels) OVER epoch, 0) AS fpr
FROM usable WHERE phase = 'val'
WINDOW epoch AS (PARTITION BY run_id, epoch_no), down AS (epoch ORDER BY logit DESC)
"""

THRESHOLD_CONFUSION = f"""
WITH {USABLE_LOGITS_CTE}
SELECT run_id, epoch_no, cut AS threshold,
       count(*) FILTER (flagged AND labels = 1) AS true_positives,
       count(*) FILTER (flagged AND labels = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND labels = 1) AS false_negatives,
       count(*) FILTER (NOT flagged AND labels = 0) AS true_negatives,
       avg(labels) FILTER (flagged) AS flag_precision, avg(flagged::INT) FILTER (labels = 1) AS flag_recall
FROM (SELECT *, coalesce(threshold, 0.45) AS cut, {SCORE} > cut AS flagged
      FROM usable LEFT JOIN training_runs USING (run_id) WHERE phase = 'val')
GROUP BY ALL
"""

BEST_CHECKPOINT_PER_RUN = f"""
SELECT run_id, first(epoch_no ORDER BY val_auc DESC, epoch_no) AS best_epoch, max(val_auc) AS best_auc,
       max(epoch_no) AS last_epoch, last(val_auc ORDER BY epoch_no) AS last_auc, lr_linear1, lr_linear2,
       (row_number() OVER (ORDER BY best_auc DESC, run_id))::INT AS run_rank
FROM ({EPOCH_METRICS}) WHERE val_auc IS NOT NULL GROUP BY run_id, lr_linear1, lr_linear2
"""

AUC_BY_TRUNCATION = f"""
WITH {USABLE_LOGITS_CTE},
marked AS (SELECT usable.*, len(input_ids) >= 512 AS at_limit FROM usable JOIN training_examples USING (example_id))
{_rank_auc_sql("marked", "run_id, epoch_no, at_limit")}
"""

STREAM_TRAINING_PROGRESS = f"""
SELECT run_id, epoch_no, row_number() OVER steps AS step_no, batch_no, loss AS batch_loss,
       avg(loss) OVER steps AS avg_loss_so_far
FROM ({BATCH_BCE_LOSS}) WHERE phase = 'train'
WINDOW steps AS (PARTITION BY run_id, epoch_no ORDER BY batch_no)
QUALIFY step_no % 10 = 0 OR lead(batch_no) OVER steps IS NULL
"""
