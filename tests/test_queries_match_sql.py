"""Check that each named query expressible in SQL exactly matches its reference SQL and has a scalable plan."""

import re

import pytest

from commentmill.plans import (
    changes,
    changes_sql,
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    lake,
    lake_sql,
    metrics,
    metrics_sql,
    staging,
    staging_sql,
    tokens,
    tokens_sql,
)
from commentmill.runtime.storage import materialize_to_parquet
from tests.support import assert_rows

# Matches Cartesian or nested loop joins, row-at-a-time Python UDFs, and single-partition windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n.*Sort .*\n.*SinglePartition"

SQL_BY_QUERY = {
    ingest.csv_record_scan: ingest_sql.CSV_RECORD_SCAN,
    ingest.csv_folder_to_lake: ingest_sql.CSV_FOLDER_TO_LAKE,
    ingest.csv_append_by_name: ingest_sql.CSV_APPEND_BY_NAME,
    ingest.csv_to_training_set: ingest_sql.CSV_TO_TRAINING_SET,
    lake.lake_table_inspection: lake_sql.LAKE_TABLE_INSPECTION,
    lake.lake_snapshot_read: lake_sql.LAKE_SNAPSHOT_READ,
    lake.lake_version_diff: lake_sql.LAKE_VERSION_DIFF,
    lake.lake_live_files: lake_sql.LAKE_LIVE_FILES,
    lake.lake_commit_history: lake_sql.LAKE_COMMIT_HISTORY,
    lake.lake_log_health: lake_sql.LAKE_LOG_HEALTH,
    lake.lake_file_column_stats: lake_sql.LAKE_FILE_COLUMN_STATS,
    lake.lake_stale_file_audit: lake_sql.LAKE_STALE_FILE_AUDIT,
    lake.sql_over_lake_and_staging: lake_sql.SQL_OVER_LAKE_AND_STAGING,
    lake.lake_to_staging_load: lake_sql.LAKE_TO_STAGING_LOAD,
    lake.stream_lake_commits_to_staging: lake_sql.STREAM_LAKE_COMMITS_TO_STAGING,
    tokens.tokenize_comments: tokens_sql.TOKENIZE_COMMENTS,
    tokens.tokenize_sql_function: tokens_sql.TOKENIZE_SQL_FUNCTION,
    tokens.label_token_summary: tokens_sql.LABEL_TOKEN_SUMMARY,
    tokens.truncation_loss_report: tokens_sql.TRUNCATION_LOSS_REPORT,
    staging.staging_preview: staging_sql.STAGING_PREVIEW,
    staging.staging_table_validation: staging_sql.STAGING_TABLE_VALIDATION,
    staging.staging_file_validation: staging_sql.STAGING_FILE_VALIDATION,
    staging.stream_staging_validation: staging_sql.STREAM_STAGING_VALIDATION,
    staging.failing_rows_quarantine: staging_sql.FAILING_ROWS_QUARANTINE,
    staging.unexpected_value_counts: staging_sql.UNEXPECTED_VALUE_COUNTS,
    staging.repeated_id_report: staging_sql.REPEATED_ID_REPORT,
    staging.invalid_array_rows: staging_sql.INVALID_ARRAY_ROWS,
    staging.array_check_agreement: staging_sql.ARRAY_CHECK_AGREEMENT,
    staging.type_contract_report: staging_sql.TYPE_CONTRACT_REPORT,
    staging.gated_production_build: staging_sql.GATED_PRODUCTION_BUILD,
    staging.all_staging_to_production: staging_sql.ALL_STAGING_TO_PRODUCTION,
    staging.label_selective_read: staging_sql.LABEL_SELECTIVE_READ,
    changes.change_event_decode: changes_sql.CHANGE_EVENT_DECODE,
    changes.change_strict_stop_report: changes_sql.CHANGE_STRICT_STOP_REPORT,
    changes.change_event_quarantine: changes_sql.CHANGE_EVENT_QUARANTINE,
    changes.change_stream_validation: changes_sql.CHANGE_STREAM_VALIDATION,
    changes.change_stream_keyed_upsert: changes_sql.CHANGE_STREAM_KEYED_UPSERT,
    changes.change_batch_merge: changes_sql.CHANGE_BATCH_MERGE,
    changes.change_stream_resume: changes_sql.CHANGE_STREAM_RESUME,
    changes.stream_staging_reconciliation: changes_sql.STREAM_STAGING_RECONCILIATION,
    changes.change_stream_to_production: changes_sql.CHANGE_STREAM_TO_PRODUCTION,
    changes.change_activity_windows: changes_sql.CHANGE_ACTIVITY_WINDOWS,
    datasets.training_set_export: datasets_sql.TRAINING_SET_EXPORT,
    datasets.dataset_fingerprint: datasets_sql.DATASET_FINGERPRINT,
    datasets.assign_batches: datasets_sql.ASSIGN_BATCHES,
    datasets.pad_batches: datasets_sql.PAD_BATCHES,
    datasets.padding_cost_by_batch_size: datasets_sql.PADDING_COST_BY_BATCH_SIZE,
    evaluation.score_and_flag: evaluation_sql.SCORE_AND_FLAG,
    evaluation.batch_bce_loss: evaluation_sql.BATCH_BCE_LOSS,
    evaluation.epoch_metrics: evaluation_sql.EPOCH_METRICS,
    evaluation.roc_curve_points: evaluation_sql.ROC_CURVE_POINTS,
    evaluation.threshold_confusion: evaluation_sql.THRESHOLD_CONFUSION,
    evaluation.best_checkpoint_per_run: evaluation_sql.BEST_CHECKPOINT_PER_RUN,
    evaluation.auc_by_truncation: evaluation_sql.AUC_BY_TRUNCATION,
    evaluation.stream_training_progress: evaluation_sql.STREAM_TRAINING_PROGRESS,
    metrics.select_series: metrics_sql.SELECT_SERIES,
    metrics.sample_asof: metrics_sql.SAMPLE_ASOF,
    metrics.series_ratio: metrics_sql.SERIES_RATIO,
    metrics.counter_rate: metrics_sql.COUNTER_RATE,
    metrics.cpu_busy_by_instance: metrics_sql.CPU_BUSY_BY_INSTANCE,
    metrics.latest_readings_humanized: metrics_sql.LATEST_READINGS_HUMANIZED,
    metrics.alert_low_memory: metrics_sql.ALERT_LOW_MEMORY,
    metrics.alert_high_cpu: metrics_sql.ALERT_HIGH_CPU,
    metrics.alert_low_disk: metrics_sql.ALERT_LOW_DISK,
    metrics.alert_episodes: metrics_sql.ALERT_EPISODES,
    metrics.alert_notifications: metrics_sql.ALERT_NOTIFICATIONS,
    metrics.stream_alert_rules: metrics_sql.STREAM_ALERT_RULES,
    metrics.stream_free_space_windows: metrics_sql.STREAM_FREE_SPACE_WINDOWS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data, plans, query):
    expected = data.sql(SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    result = query(spark, data.path)
    assert_rows(result, expected)
    assert not re.search(UNSCALABLE_PLAN_PATTERN, "".join(plans))


def test_detects_unscalable_plan_in_materialized_step(spark, plans, tmp_path):
    materialize_to_parquet(
        spark.range(9).selectExpr("row_number() OVER (ORDER BY id % 2) AS place"),
        str(tmp_path / "places"),
    )
    assert re.search(UNSCALABLE_PLAN_PATTERN, "".join(plans))


@pytest.mark.parametrize(
    "query",
    [
        ingest.csv_to_training_set,
        lake.lake_to_staging_load,
        staging.stream_staging_validation,
        changes.change_batch_merge,
        evaluation.roc_curve_points,
        metrics.counter_rate,
        metrics.alert_episodes,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_sql_with_edge_case_names_and_skewed_keys(spark, lopsided, query):
    assert_rows(query(spark, lopsided.path), lopsided.sql(SQL_BY_QUERY[query]))
