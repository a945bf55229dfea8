"""Commands that run streams. With ``every`` they poll at that interval; without it they stop once caught up.

A CDC ``source`` is a landing folder of Parquet message files or, with ``kafka_servers``, a Kafka topic
read in micro-batches of up to ``batch_messages`` messages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from commentmill import schemas
from commentmill.commands.model import load_latest_classifier
from commentmill.operators.alerts import STANDARD_RULES
from commentmill.sources.exports import write_stream_export
from commentmill.sources.records import load_alert_rules
from commentmill.sources.streams import read_kafka_changes, read_parquet_stream
from commentmill.sources.vocabulary import load_tokenizer
from commentmill.sources.warehouse import Warehouse
from commentmill.streaming import lake_commits
from commentmill.streaming.alerts import AlertStream
from commentmill.streaming.changes import (
    ProductionStream,
    ReplicaStream,
    ScoringStream,
    StagingStream,
)


def stream_changes(
    spark: SparkSession,
    source: str,
    vocabulary: str,
    target_folder: str,
    progress_folder: str,
    kafka_servers: str | None = None,
    batch_messages: int | None = None,
    strict: bool = False,
    every: str | None = None,
    export_folder: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Apply CDC messages to the keyed staging table from a folder or, with --kafka-servers, a Kafka topic.

    With --export-folder, the table is exported as CSV for validate-files once the stream has caught up.
    With --warehouse, it is exposed to SQL as staging.streaming.
    """
    view_name = Warehouse(spark, warehouse).stream_staging_name() if warehouse else None
    job = StagingStream(
        spark, target_folder, load_tokenizer(spark, vocabulary), strict, view_name
    )
    job.start(
        _read_change_stream(spark, source, kafka_servers, batch_messages),
        progress_folder,
        every,
    ).awaitTermination()
    if export_folder:
        write_stream_export(job.staging.current(), export_folder)
    return job.staging.current().groupBy("labels").count()


def stream_replica(
    spark: SparkSession,
    source: str,
    target_folder: str,
    progress_folder: str,
    kafka_servers: str | None = None,
    batch_messages: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Replicate the operational comment table from its CDC stream."""
    job = ReplicaStream(spark, target_folder)
    job.start(
        _read_change_stream(spark, source, kafka_servers, batch_messages),
        progress_folder,
        every,
    ).awaitTermination()
    return job.replica.current().groupBy("labels").count()


def stream_production(
    spark: SparkSession,
    source: str,
    vocabulary: str,
    target_folder: str,
    progress_folder: str,
    kafka_servers: str | None = None,
    batch_messages: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply CDC messages to a typed production table, and quarantine rows with invalid labels."""
    job = ProductionStream(spark, target_folder, load_tokenizer(spark, vocabulary))
    job.start(
        _read_change_stream(spark, source, kafka_servers, batch_messages),
        progress_folder,
        every,
    ).awaitTermination()
    return job.production.current().groupBy("labels").count()


def stream_scores(
    spark: SparkSession,
    source: str,
    vocabulary: str,
    models: str,
    target_folder: str,
    progress_folder: str,
    kafka_servers: str | None = None,
    batch_messages: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score and flag new and edited comments with the latest classifier as of stream startup."""
    job = ScoringStream(
        spark, target_folder, load_latest_classifier(spark, vocabulary, models)
    )
    job.start(
        _read_change_stream(spark, source, kafka_servers, batch_messages),
        progress_folder,
        every,
    ).awaitTermination()
    return job.scores.read().groupBy("flagged").count()


def follow_lake(
    spark: SparkSession,
    lake_root: str,
    vocabulary: str,
    target_folder: str,
    progress_folder: str,
    every: str | None = None,
) -> None:
    """Incrementally sync a staging table from the commits of the lake's Delta tables."""
    tokenizer = load_tokenizer(spark, vocabulary)
    lake_commits.start_commit_stream(
        spark, lake_root, tokenizer, target_folder, progress_folder, every
    ).awaitTermination()


def stream_alerts(
    spark: SparkSession,
    source: str,
    target_folder: str,
    progress_folder: str,
    rules: str | None = None,
    finish: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Evaluate the standard alert rules, or those in a JSON file, on a landing folder of metric samples.

    Late samples that arrive after their evaluation tick was written are counted under the state out_of_order.
    """
    job = AlertStream(
        spark,
        target_folder,
        load_alert_rules(spark, rules) if rules else STANDARD_RULES,
    )
    job.start(
        read_parquet_stream(spark, source, schemas.METRIC_SAMPLE),
        progress_folder,
        every,
    ).awaitTermination()
    if finish:
        job.finish()
    late_df = job.out_of_order.read().select(lit("out_of_order").alias("alert_state"))
    return (
        job.alerts.read()
        .unionByName(late_df, allowMissingColumns=True)
        .groupBy("alert", "alert_state")
        .count()
    )


def _read_change_stream(
    spark: SparkSession,
    source: str,
    kafka_servers: str | None,
    batch_messages: int | None,
) -> DataFrame:
    if kafka_servers:
        return read_kafka_changes(spark, kafka_servers, source, batch_messages)
    return read_parquet_stream(spark, source, schemas.CHANGE_MESSAGE)
