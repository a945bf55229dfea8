"""Streaming sources: Kafka topics, Parquet landing folders, table replays and Delta commit logs."""

import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    from_json,
    posexplode,
    spark_partition_id,
    split,
)

from commentmill.runtime import storage
from commentmill.sources.lake import DELTA_LOG, commit_lines

_BATCH_BYTES_PER_CORE = 128 << 20
_MESSAGES_PER_BATCH_AND_CORE = 100_000
# Rows can be tens of times larger in memory than in Parquet, so sort tasks are sized by row count.
_ROWS_PER_SORT = 250_000
# Each commit line can add an entire data file, so a small amount of log data can produce a large micro-batch.
LOG_BYTES_PER_BATCH = 16 << 20


def read_kafka_changes(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    key_field: str = "id",
    **options: str,
) -> DataFrame:
    """Stream a CDC topic from its earliest offset. ``max_offsets_per_trigger`` defaults to 100,000 per core.

    Requires the ``spark-sql-kafka`` package.
    """
    cores = spark.sparkContext.defaultParallelism
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        # Allow Spark to split a hot topic partition across multiple tasks.
        "minPartitions": cores,
        "maxOffsetsPerTrigger": max_offsets_per_trigger
        or cores * _MESSAGES_PER_BATCH_AND_CORE,
    }
    return to_change_messages(
        spark.readStream.load(format="kafka", **default_options | options), key_field
    )


def to_change_messages(kafka_df: DataFrame, key_field: str = "id") -> DataFrame:
    """Convert Kafka records to CDC messages. Keys are JSON with ``key_field`` at the top level or in ``payload``."""
    key = from_json(
        col("key").cast("string"),
        f"payload struct<`{key_field}`: bigint>, `{key_field}` bigint",
    )
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("partition_no"),
        col("timestamp").alias("broker_ts"),
        coalesce(key.payload[key_field], key[key_field]).alias("source_key"),
        col("value").cast("string").alias("msg_value"),
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files, oldest first, in micro-batches of about ``batch_bytes`` (default: 128 MB per core)."""
    # The file source treats a plain path as a folder; converting it to a glob also supports a single file.
    pattern = re.sub(r"(\w)$", r"[\1]", storage.escape_glob(path))
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", batch_bytes or _default_batch_bytes(spark)
    )
    return reader.parquet(pattern)


def replay_in_order(
    spark: SparkSession,
    path: str,
    schema: str,
    order_by: str,
    batch_bytes: int | None = None,
) -> Iterator[DataFrame]:
    """Replay a table as a stream, in batches of about ``batch_bytes`` (default: 128 MB per core).

    Batches are ordered by the ``order_by`` column. The same streaming DataFrame is yielded after each batch is
    published; wait for the job to process it before advancing the iterator.
    """
    cores = spark.sparkContext.defaultParallelism
    folder = storage.new_temp_path(spark, "replay")
    num_batches = max(
        math.ceil(
            storage.get_size_in_bytes(spark, path)
            / (batch_bytes or _default_batch_bytes(spark))
        ),
        1,
    )
    df = spark.read.schema(schema).parquet(storage.escape_glob(path))
    partitions_per_batch = max(
        math.ceil(df.count() / num_batches / _ROWS_PER_SORT), cores
    )
    partitioned_df = df.repartitionByRange(num_batches * partitions_per_batch, order_by)
    batch_index_col = floor(spark_partition_id() / partitions_per_batch)
    partitioned_df.withColumn("delivery", batch_index_col).write.parquet(
        f"{folder}/waiting", partitionBy="delivery"
    )
    storage.make_folder(spark, f"{folder}/inbox")
    stream_df = spark.readStream.schema(schema).parquet(
        f"{storage.escape_glob(folder)}/inbox/*"
    )
    for batch_index in range(num_batches):
        if storage.exists(spark, f"{folder}/waiting/delivery={batch_index}"):
            storage.move(
                spark,
                f"{folder}/waiting/delivery={batch_index}",
                f"{folder}/inbox/{batch_index}",
            )
            yield stream_df


def read_commit_stream(spark: SparkSession, lake_root: str) -> DataFrame:
    """Stream transaction log lines from the Delta tables under ``lake_root`` as new commit files appear."""
    reader = spark.readStream.option("maxBytesPerTrigger", LOG_BYTES_PER_BATCH)
    commits = reader.text(
        f"{storage.escape_glob(lake_root)}/*/{DELTA_LOG}/*.json", wholetext=True
    )
    lines = commits.select(
        storage.relative_path_column(spark, lake_root).alias("file_name"),
        posexplode(split("value", "\n")).alias("line_index", "line_text"),
    )
    return commit_lines(
        lines.withColumn("line_no", col("line_index").cast("bigint") + 1)
    )


def _default_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
