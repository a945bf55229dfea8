"""Queries on ``change_events``, the change data capture (CDC) topic of the operational comment table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from commentmill import schemas
from commentmill.functions.arrays import element_count
from commentmill.jobs.reconciliation import reconcile_staging
from commentmill.jobs.validation import validate_folder
from commentmill.operators.changes import (
    build_changelog,
    classify_merge_outcomes,
    parse_messages,
    find_blocking_offsets,
)
from commentmill.operators.tokens import (
    positives,
    count_rows_at_limit,
    token_count,
    token_sum,
)
from commentmill.plans.common import (
    create_isolated_warehouse,
    load_input_classifier,
    given_tokenizer,
    stream_table,
)
from commentmill.runtime.sizing import repartition_if_needed
from commentmill.runtime.storage import materialize_to_parquet, new_temp_path
from commentmill.sources.exports import write_stream_export
from commentmill.sources.streams import read_parquet_stream
from commentmill.sources.tables import read_table
from commentmill.streaming.changes import (
    ActivityStream,
    AppendStream,
    ProductionStream,
    QuarantineStream,
    ReplicaStream,
    ScoringStream,
    StagingStream,
)
from commentmill.streaming.job import StreamJob

# Broker timestamp that splits the topic into pre-cutover and post-cutover messages.
CUTOVER = datetime(2025, 2, 15, 12, tzinfo=UTC)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_events")


def _consume_topic(job: StreamJob, spark: SparkSession, data_dir: str) -> None:
    stream_df = repartition_if_needed(
        stream_table(spark, data_dir, "change_events"),
        stored_as=_read_messages(spark, data_dir),
    )
    job.catch_up(stream_df, new_temp_path(spark, "progress"))


def change_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into a changelog of inserts, retractions, updates and deletes.

    An update produces two rows: its before and after images. Tombstones and invalid messages are dropped, and
    redelivered messages are deduplicated.
    """
    return build_changelog(
        parse_messages(repartition_if_needed(_read_messages(spark, data_dir)))
    )


def change_strict_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset at which each topic partition would stop if an invalid message halted consumption.

    Shows the impact of strict mode before enabling it, by counting the accepted and blocked messages per
    partition.
    """
    return find_blocking_offsets(
        parse_messages(repartition_if_needed(_read_messages(spark, data_dir)))
    )


def change_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the dead-letter table: each invalid message with its rejection reason.

    Messages are stored unchanged so they can be fixed and replayed. They do not block valid messages.
    """
    job = QuarantineStream(spark, new_temp_path(spark, "quarantine"))
    _consume_topic(job, spark, data_dir)
    return job.dead_letters.read()


def change_stream_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the keyed staging table: each current comment, tokenized, with a stable ID.

    This is the main streaming job. The change with the highest offset is kept for each key, so late and duplicate
    messages are safe. Each insert without a key gets its own row.
    """
    job = StagingStream(
        spark, new_temp_path(spark, "staging"), given_tokenizer(spark, data_dir)
    )
    _consume_topic(job, spark, data_dir)
    return job.staging.current()


def change_stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the keyed staging table as CSV and validate the files against the saved nine-rule suite.

    Checks that the stream's output meets the rules that downstream consumers rely on. Returns one row per rule.
    """
    work_dir = new_temp_path(spark, "stream-export")
    write_stream_export(change_stream_to_staging(spark, data_dir), f"{work_dir}/export")
    return validate_folder(
        spark, f"{work_dir}/export", f"{work_dir}/suite.json", f"{work_dir}/results"
    ).drop("file_path")


def change_stream_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a replica of the operational table and return the replica.

    It has one row per non-deleted key, with the offset and operation of its latest change. Analysts can query it
    without adding load to the operational database.
    """
    job = ReplicaStream(spark, new_temp_path(spark, "replica"))
    _consume_topic(job, spark, data_dir)
    return job.replica.current().drop("partition_no")


def change_batch_merge(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Merge post-cutover messages into the pre-cutover replica and return the outcome for each merged key.

    This catches a replica up in one batch, for example after an outage. The outcome is ``inserted``, ``updated``,
    ``deleted``, or ``unchanged`` if the key has no newer change.
    """
    messages = _read_messages(spark, data_dir)
    is_pre_cutover = col("broker_ts") < cutover
    job = ReplicaStream(spark, new_temp_path(spark, "replica"))
    job.merge(messages.filter(is_pre_cutover))
    before_df = job.replica.current()
    merged_df = job.merge(messages.filter(~is_pre_cutover))
    return classify_merge_outcomes(merged_df, before_df, job.replica.current())


def change_stream_resume(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Stop the append-only stream at the cutover, resume it, and summarize appended rows per run and partition.

    The second run resumes from the checkpoint alone. Across both runs, every new comment must appear exactly once.
    """
    messages = _read_messages(spark, data_dir)
    is_pre_cutover = col("broker_ts") < cutover
    work_dir = new_temp_path(spark, "append")
    tokenizer = given_tokenizer(spark, data_dir)
    for run_no, run_filter in enumerate([is_pre_cutover, ~is_pre_cutover], start=1):
        messages.filter(run_filter).write.parquet(f"{work_dir}/topic", "append")
        job = AppendStream(spark, work_dir, tokenizer, run_no)
        job.catch_up(
            read_parquet_stream(spark, f"{work_dir}/topic", schemas.CHANGE_MESSAGE),
            f"{work_dir}/progress",
        )
    offset_bounds = [
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    ]
    total_tokens = F.sum(element_count(col("input_ids"))).alias("token_count")
    agg_exprs = [
        count("*").alias("appended_rows"),
        *offset_bounds,
        positives(),
        total_tokens,
    ]
    return job.staging.read().groupBy("run_no", "partition_no").agg(*agg_exprs)


def stream_staging_reconciliation(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Reconcile the stream staging table with the operational table, at the cutover and after catching up.

    The staging table is read by its catalog name, as in any SQL query. The first run shows the differences caused by
    stream lag; after the second, every key must be ``equal``.
    """
    messages = _read_messages(spark, data_dir)
    is_pre_cutover = col("broker_ts") < cutover
    work_dir = new_temp_path(spark, "reconciliation")
    tokenizer = given_tokenizer(spark, data_dir)
    replica_job = ReplicaStream(spark, work_dir)
    view = create_isolated_warehouse(spark).stream_staging_name()
    replica_job.merge(repartition_if_needed(messages))

    def ingest_and_reconcile(run_no: int, new_messages: DataFrame) -> DataFrame:
        repartition_if_needed(new_messages).write.parquet(f"{work_dir}/topic", "append")
        job = StagingStream(spark, work_dir, tokenizer, view=view)
        job.catch_up(
            read_parquet_stream(spark, f"{work_dir}/topic", schemas.CHANGE_MESSAGE),
            f"{work_dir}/progress",
        )
        outcomes_df = reconcile_staging(replica_job.replica.current(), view, tokenizer)
        return materialize_to_parquet(
            outcomes_df.select(lit(run_no).alias("run_no"), "*"),
            f"{work_dir}/report-{run_no}",
        )

    return ingest_and_reconcile(1, messages.filter(is_pre_cutover)).union(
        ingest_and_reconcile(2, messages.filter(~is_pre_cutover))
    )


def change_stream_to_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into production and quarantine tables, and summarize them per destination and label.

    New comments become training rows without waiting for a batch build. A row is quarantined while its label is
    not 0 or 1, and an update can move it into or out of quarantine.
    """
    tokenizer = given_tokenizer(spark, data_dir)
    job = ProductionStream(spark, new_temp_path(spark, "production"), tokenizer)
    _consume_topic(job, spark, data_dir)
    production_df = job.production.current().withColumn(
        "destination", lit("production")
    )
    quarantine_df = job.quarantine.current().withColumn(
        "destination", lit("quarantine")
    )
    agg_exprs = [
        count("*").alias("row_count"),
        token_count(),
        token_sum(),
        count_rows_at_limit(tokenizer.max_length),
    ]
    return (
        production_df.union(quarantine_df)
        .groupBy("destination", "labels")
        .agg(*agg_exprs)
    )


def change_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message count, positive count and maximum delivery lag per 10-minute event-time window and operation.

    Helps detect spikes in toxic comments and CDC lag. Late messages are still counted in their event-time
    window.
    """
    job = ActivityStream(spark, new_temp_path(spark, "activity"))
    _consume_topic(job, spark, data_dir)
    return job.windows.read()


def stream_comment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every new or edited comment on the topic and return the stored scores and flags.

    Lets moderators act on comments as they arrive. Scores match batch scoring for the same text, and each message
    is scored once.
    """
    job = ScoringStream(
        spark, new_temp_path(spark, "scores"), load_input_classifier(spark, data_dir)
    )
    _consume_topic(job, spark, data_dir)
    return job.scores.read()
