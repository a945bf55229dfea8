"""Check that streaming results are unaffected by batch boundaries, input order, redelivery, and crash recovery."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from commentmill import schemas
from commentmill.operators.alerts import LOW_MEMORY
from commentmill.operators.quality import build_staging_suite
from commentmill.plans import (
    changes,
    changes_sql,
    evaluation_sql,
    lake_sql,
    metrics,
    metrics_sql,
    staging_sql,
)
from commentmill.plans.common import load_input_classifier, given_tokenizer
from commentmill.runtime.sizing import create_local_df
from commentmill.sources.streams import replay_in_order
from commentmill.sources.tables import TABLE_SCHEMAS, read_table, table_path
from commentmill.streaming.alerts import AlertStream
from commentmill.streaming.changes import (
    ActivityStream,
    AppendStream,
    QuarantineStream,
    ReplicaStream,
    ScoringStream,
    StagingStream,
)
from commentmill.streaming.gauges import GaugeSummaryStream
from commentmill.streaming.lake_commits import CommitStream
from commentmill.streaming.tables import (
    BatchTable,
    DeduplicatedTable,
    build_range_filter,
)
from commentmill.streaming.training_progress import ProgressStream
from commentmill.streaming.validation import ValidationStream
from tests.support import FileStreamSource, assert_rows, shuffled, split_table


@pytest.fixture
def troubled(spark, odd_data, tmp_path):
    """Return a runner that streams a shuffled table in three micro-batches with a crash, optionally redelivering the first."""

    def run(table_name, job_factory, redeliver=True):
        first, second, third = split_table(
            shuffled(odd_data.sql(f"FROM {table_name}")), 3
        )
        batches = [
            first,
            second,
            pa.concat_tables([third, first]) if redeliver else third,
        ]
        return FileStreamSource(
            spark, tmp_path, TABLE_SCHEMAS[table_name]
        ).run_with_restart(job_factory, batches)

    return run


def test_staging_stream_preserves_rows_and_ids(spark, odd_data, troubled):
    job = troubled(
        "change_events",
        lambda target: StagingStream(
            spark, target, given_tokenizer(spark, odd_data.path)
        ),
    )
    assert_rows(
        job.staging.current(), changes.change_stream_to_staging(spark, odd_data.path)
    )
    assert_rows(
        job.dead_letters.read(), odd_data.sql(changes_sql.CHANGE_EVENT_QUARANTINE)
    )


def test_replica_stream_matches_upsert_sql(spark, odd_data, troubled):
    job = troubled("change_events", lambda target: ReplicaStream(spark, target))
    assert_rows(
        job.replica.current().drop("partition_no"),
        odd_data.sql(changes_sql.CHANGE_STREAM_KEYED_UPSERT),
    )


def test_quarantine_stream_emits_valid_messages_exactly_once(spark, odd_data, troubled):
    job = troubled("change_events", lambda target: QuarantineStream(spark, target))
    columns = "msg_offset, partition_no, broker_ts, source_key, msg_value"
    assert_rows(
        job.accepted.read(),
        odd_data.sql(f"WITH {changes_sql.MESSAGES_CTE} SELECT {columns} FROM changes"),
    )
    assert_rows(
        job.dead_letters.read(), odd_data.sql(changes_sql.CHANGE_EVENT_QUARANTINE)
    )


def test_append_stream_writes_inserts_exactly_once(
    spark, odd_data, troubled, tokenizer
):
    job = troubled(
        "change_events", lambda target: AppendStream(spark, target, tokenizer)
    )
    inserts_sql = f"WITH {changes_sql.MESSAGES_CTE} SELECT partition_no, msg_offset FROM changes WHERE op IN ('c', 'r')"
    assert_rows(
        job.staging.read().select("partition_no", "msg_offset"),
        odd_data.sql(inserts_sql),
    )


def test_scoring(spark, odd_data, troubled):
    job = troubled(
        "change_events",
        lambda target: ScoringStream(
            spark, target, load_input_classifier(spark, odd_data.path)
        ),
    )
    assert_rows(job.scores.read(), changes.stream_comment_scoring(spark, odd_data.path))


def test_activity_windows(spark, odd_data, troubled):
    job = troubled("change_events", lambda target: ActivityStream(spark, target))
    assert_rows(job.windows.read(), odd_data.sql(changes_sql.CHANGE_ACTIVITY_WINDOWS))


def test_lake_commits(spark, odd_data, troubled):
    tokenizer = given_tokenizer(spark, odd_data.path)
    comments_df = read_table(spark, odd_data.path, "lake_comments")
    job = troubled(
        "lake_log",
        lambda target: CommitStream(
            spark, target, tokenizer, lambda tables: comments_df
        ),
    )
    staged_df = job.staging.read().withColumnRenamed("commit_version", "added_version")
    expected = odd_data.sql(lake_sql.STREAM_LAKE_COMMITS_TO_STAGING)
    assert_rows(staged_df.select(*expected.column_names), expected)


def test_validation_stream_detects_duplicates_across_batches(
    spark, odd_data, troubled, tmp_path
):
    suite = build_staging_suite(["id"])
    job = troubled(
        "staging_stream",
        lambda target: ValidationStream(spark, target, suite, 3),
        redeliver=False,
    )
    assert sorted(
        folder.name for folder in tmp_path.glob("progress/state/0/[0-9]*")
    ) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert_rows(job.results(), odd_data.sql(staging_sql.STREAM_STAGING_VALIDATION))


def test_training_progress(spark, odd_data, troubled):
    job = troubled("run_logits", lambda target: ProgressStream(spark, target))
    assert_rows(job.progress(), odd_data.sql(evaluation_sql.STREAM_TRAINING_PROGRESS))


def test_in_order_logits_recompute_only_last_step(spark, tmp_path):
    job = ProgressStream(spark, str(tmp_path))
    for batch_id in range(3):
        steps = range(10 * batch_id, 10 * batch_id + 10)
        logits_df = create_local_df(
            spark,
            [(1, 1, "train", step, -step, 0.0, 1) for step in steps],
            schemas.RUN_LOGIT,
        )
        job.apply(job.prepare(logits_df), batch_id)
    assert_rows(job.steps.batch(2).select("step_no"), list(zip(range(20, 31))))
    assert_rows(
        job.progress(),
        [(1, 1, step, step - 1, math.log(2), math.log(2)) for step in (10, 20, 30)],
    )


@pytest.fixture
def arrivals(odd_data):
    """Return metric samples in arrival order as uneven batches, with empty batches at the start and in the middle."""
    sorted_samples = odd_data.sql("FROM metric_samples ORDER BY received_at")
    boundaries = [0, 0, 9000, 9000, 9010, 25_000, sorted_samples.num_rows]
    return [
        sorted_samples.slice(start, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    ]


def test_alert_state_persists_across_batches_and_restart(
    spark, odd_data, tmp_path, arrivals
):
    source = FileStreamSource(spark, tmp_path, schemas.METRIC_SAMPLE)
    expected = odd_data.sql(metrics_sql.STREAM_ALERT_RULES)
    job = source.run_with_restart(lambda target: AlertStream(spark, target), arrivals)
    assert expected.num_rows / 2 < job.alerts.read().count() < expected.num_rows
    for _ in range(2):
        job.finish()
        assert_rows(job.alerts.read().drop("cpu", "cpu_mode"), expected)
    with pytest.raises(ValueError, match="was finished"):
        source.run(job)


def test_out_of_order_samples_are_stored_without_rewriting_alerts(
    spark, small_data, tmp_path
):
    earlier_samples, _, later_samples = split_table(
        small_data.sql("FROM metric_samples ORDER BY received_at"), 3
    )
    source = FileStreamSource(spark, tmp_path, schemas.METRIC_SAMPLE)
    job = source.run(AlertStream(spark, source.target, [LOW_MEMORY]), later_samples)
    initial_alerts_df = job.alerts.read()
    assert job.out_of_order.read().isEmpty()
    assert_rows(source.run(job, earlier_samples).alerts.read(), initial_alerts_df)
    out_of_order_df = job.prepare(spark.read.parquet(str(source.files / "2.parquet")))
    assert_rows(job.out_of_order.read().fillna(-1), out_of_order_df.fillna(-1))


def test_minute_summaries_are_independent_of_arrival_order(spark, odd_data, troubled):
    job = troubled("metric_samples", lambda target: GaugeSummaryStream(spark, target))
    assert_rows(
        job.summaries().drop("cpu", "cpu_mode"),
        odd_data.sql(metrics_sql.STREAM_FREE_SPACE_WINDOWS),
    )


def test_pre_epoch_sample_is_assigned_to_correct_window(spark, small_data, tmp_path):
    sample = small_data.sql(
        """SELECT * REPLACE (old AS ts, old AS received_at, 5::DOUBLE AS reading)
           FROM metric_samples, (SELECT TIMESTAMPTZ '1969-12-31 23:59:30+00' AS old)
           WHERE metric = 'node_memory_MemAvailable_bytes' LIMIT 1"""
    )
    source = FileStreamSource(spark, tmp_path, schemas.METRIC_SAMPLE)
    summaries_df = source.run(
        GaugeSummaryStream(spark, source.target), sample
    ).summaries()
    assert_rows(
        summaries_df.select(unix_seconds("window_start"), "last_bytes"), [(-60, 5.0)]
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (metrics.stream_alert_rules, metrics_sql.STREAM_ALERT_RULES),
        (metrics.stream_free_space_windows, metrics_sql.STREAM_FREE_SPACE_WINDOWS),
    ],
    ids=["alerts", "summaries"],
)
def test_replay_in_multiple_micro_batches_matches_sql(
    spark, odd_data, query, statement
):
    assert_rows(
        query(spark, odd_data.path, batch_bytes=200_000), odd_data.sql(statement)
    )


def test_replay_limits_rows_per_file_for_highly_compressible_table(spark, tmp_path):
    path = str(tmp_path / "table")
    n_rows = 600_000 * spark.sparkContext.defaultParallelism
    spark.range(n_rows).select((col("id") % 10_000).alias("tick")).write.parquet(path)
    row_counts = []

    def record_row_counts(batch_df, batch_id):
        row_counts.extend(
            count for _, count in batch_df.groupBy("file_path").count().collect()
        )

    for stream in replay_in_order(spark, path, "tick long", "tick"):
        writer = (
            stream.select("_metadata.file_path")
            .writeStream.foreachBatch(record_row_counts)
            .trigger(availableNow=True)
        )
        writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert sum(row_counts) == n_rows
    assert max(row_counts) < 400_000


def test_large_table_is_replayed_in_order(spark, odd_data, tmp_path):
    path = table_path(odd_data.path, "metric_samples")
    batch_stats = []

    def record_batch_stats(batch_df, batch_id):
        batch_stats.append(
            batch_df.agg(
                F.min("received_at"), F.max("received_at"), F.count("*")
            ).first()
        )

    for stream in replay_in_order(
        spark, path, schemas.METRIC_SAMPLE, "received_at", batch_bytes=200_000
    ):
        writer = stream.writeStream.foreachBatch(record_batch_stats).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    timestamps = [ts for min_ts, max_ts, _ in batch_stats for ts in (min_ts, max_ts)]
    assert len(batch_stats) > 2
    assert timestamps == sorted(timestamps)
    assert (
        sum(count for *_, count in batch_stats)
        == odd_data.sql("FROM metric_samples").num_rows
    )


def test_populated_target_rejects_new_checkpoint_location(spark, small_data, tmp_path):
    source = FileStreamSource(spark, tmp_path, schemas.CHANGE_MESSAGE)
    job = source.run(
        ReplicaStream(spark, source.target), small_data.sql("FROM change_events")
    )
    with pytest.raises(ValueError, match="other progress"):
        job.catch_up(source.stream, str(tmp_path / "elsewhere"))


def test_batch_compaction_reduces_files_read(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        "n bigint",
        lambda df: df.agg(F.sum("n").alias("n")),
        merge_width=3,
    )
    for batch_id in range(14):
        for _ in range(2):
            table.write(batch_id, create_local_df(spark, [(2**batch_id,)], "n bigint"))
        assert_rows(table.read(), [(2 ** (batch_id + 1) - 1,)])
    assert_rows(table.read(before=13), [(2**13 - 1,)])
    assert len(table.read().inputFiles()) == 4


@pytest.mark.parametrize("groups", [3, 300])
def test_keys_are_deduplicated_with_few_or_many_lookup_ranges(spark, tmp_path, groups):
    table = DeduplicatedTable(
        spark, str(tmp_path), "part int, place int", ["part", "place"]
    )
    for batch_id, offsets in enumerate([(1, 5, 5), (), (0, 1, 3, 5)]):
        batch_df = create_local_df(
            spark,
            [
                (partition, partition + offset)
                for partition in range(groups)
                for offset in offsets
            ],
            table.schema,
        )
        table.append(batch_id, batch_df)
    assert_rows(
        table.read(),
        [
            (partition, partition + offset)
            for partition in range(groups)
            for offset in (0, 1, 3, 5)
        ],
    )
    new_keys_df = create_local_df(
        spark,
        [(partition, partition + 20) for partition in range(groups)],
        table.schema,
    )
    assert table.look_up(
        3, build_range_filter(new_keys_df, ["part"], "place")
    ).isEmpty()
