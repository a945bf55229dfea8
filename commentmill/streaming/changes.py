"""Streaming jobs that consume the CDC topic of the operational comment table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from commentmill import schemas
from commentmill.functions.arrays import JSON_FORMAT
from commentmill.functions.grid import to_micros
from commentmill.functions.identifiers import row_uuid
from commentmill.functions.scores import is_binary_label
from commentmill.functions.wordpiece import WordPiece
from commentmill.model.classifier import Classifier
from commentmill.operators.changes import (
    INSERT_OPS,
    MESSAGE_KEY,
    RECENCY_ORDER,
    dead_letters,
    get_latest_per_key,
    parse_messages,
    get_valid_changes,
    with_change_window,
    with_row_id,
)
from commentmill.operators.cleaning import load_time
from commentmill.operators.tokens import positives, tokenize, tokenize_as_text
from commentmill.runtime.concurrency import run_concurrently
from commentmill.runtime.storage import checkpoint_df
from commentmill.streaming.job import StreamJob, held
from commentmill.streaming.tables import BatchTable, KeyedTable, DeduplicatedTable

_OFFSET_SCHEMA = "partition_no int, msg_offset bigint"
_KEYED_SCHEMA = f"{_OFFSET_SCHEMA}, id string, source_key bigint"
_DEAD_LETTER_SCHEMA = f"{_OFFSET_SCHEMA}, source_key bigint, broker_ts timestamp, reason string, msg_value string"


def _get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key, flagging deletes as tombstones and nulling their comment text."""
    is_delete = col("op") == "d"
    tombstone_cols = {
        "deleted": is_delete,
        "comment_text": when(~is_delete, col("comment_text")),
    }
    return get_latest_per_key(
        changes.drop("broker_ts", "changed_at").withColumns(tombstone_cols), [key]
    )


def open_staging_table(spark: SparkSession, target_folder: str) -> KeyedTable:
    """Open the table that a ``StagingStream`` maintains under its target folder, without requiring a tokenizer."""
    return KeyedTable(
        spark,
        f"{target_folder}/staging",
        f"{_KEYED_SCHEMA}, {schemas.STAGED}",
        ["id"],
        RECENCY_ORDER,
    )


class StagingStream(StreamJob):
    """The main streaming job: upserts tokenized comments and routes invalid messages to a dead-letter table.

    Only the latest change per key in each micro-batch is tokenized. With ``strict``, an invalid message
    fails the stream before any of its micro-batch is written. If ``view`` is set, that catalog view is refreshed
    with the current rows after each micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        target_folder: str,
        tokenizer: WordPiece,
        strict: bool = False,
        view: str | None = None,
    ):
        self.staging = open_staging_table(spark, target_folder)
        self.dead_letters = DeduplicatedTable(
            spark, f"{target_folder}/dead_letters", _DEAD_LETTER_SCHEMA, MESSAGE_KEY
        )
        self._tokenizer = tokenizer
        self._strict = strict
        self._view = view

    def start(
        self,
        source_df: DataFrame,
        checkpoint_path: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        if self._view:
            self.staging.publish_as(self._view)
        return super().start(source_df, checkpoint_path, trigger_interval)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        # Only dead letters need the raw payload; keeping it for all rows would double the cached micro-batch size.
        raw_payload = when(col("reason").isNotNull(), col("msg_value"))
        return parse_messages(source_df, strict=self._strict).withColumn(
            "msg_value", raw_payload
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            latest_changes = _get_latest_changes(
                with_row_id(get_valid_changes(batch_df)), "id"
            )
            staged_df = tokenize_as_text(latest_changes, self._tokenizer, JSON_FORMAT)
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.staging.write(batch_id, staged_df),
                lambda: self.dead_letters.append(batch_id, dead_letters(batch_df)),
            )
        if self._view:
            self.staging.publish_as(self._view)


class ProductionStream(StreamJob):
    """Upserts each tokenized comment into ``production`` if its label is 0 or 1, otherwise into ``quarantine``."""

    def __init__(self, spark: SparkSession, target_folder: str, tokenizer: WordPiece):
        schema = f"{_KEYED_SCHEMA}, {schemas.PRODUCTION}"
        self.production = KeyedTable(
            spark, f"{target_folder}/production", schema, ["id"], RECENCY_ORDER
        )
        self.quarantine = KeyedTable(
            spark, f"{target_folder}/quarantine", schema, ["id"], RECENCY_ORDER
        )
        self._tokenizer = tokenizer

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return with_row_id(get_valid_changes(parse_messages(source_df)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        df = checkpoint_df(
            tokenize(_get_latest_changes(batch_df, "id"), self._tokenizer)
        )
        is_valid = is_binary_label(col("labels"))

        def upsert(table: KeyedTable, condition: Column) -> None:
            # Write a tombstone for rows routed to the other table, in case an update moved them out of this one.
            is_tombstone = col("deleted") | ~condition
            token_cols = {
                name: when(~is_tombstone, col(name)) for name in schemas.TOKEN_COLUMNS
            }
            table.write(
                batch_id,
                df.withColumns(
                    {**token_cols, "deleted": is_tombstone, "loaded_at": load_time()}
                ),
            )

        run_concurrently(
            df.sparkSession,
            lambda: upsert(self.production, is_valid),
            lambda: upsert(self.quarantine, ~is_valid),
        )


class ReplicaStream(StreamJob):
    """Maintains a replica of the operational table keyed by ``source_key``. Messages without a key are ignored."""

    def __init__(self, spark: SparkSession, target_folder: str):
        schema = f"source_key bigint, {_OFFSET_SCHEMA}, op string, {schemas.COMMENT}"
        self.replica = KeyedTable(
            spark, f"{target_folder}/replica", schema, ["source_key"], RECENCY_ORDER
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return get_valid_changes(
            parse_messages(source_df.filter(col("source_key").isNotNull()))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.replica.write(batch_id, _get_latest_changes(batch_df, "source_key"))

    def merge(self, messages: DataFrame) -> DataFrame:
        """Merge a static batch of messages into a replica that no stream writes to; return the latest change per key.

        The merge is idempotent: replaying the same messages, or older ones, has no effect.
        """
        return self.replica.write(
            self.replica.batch_count(),
            _get_latest_changes(self.prepare(messages), "source_key"),
        )


class QuarantineStream(StreamJob):
    """Routes invalid messages, unchanged, to ``dead_letters`` and valid messages to ``accepted``."""

    def __init__(self, spark: SparkSession, target_folder: str):
        self.dead_letters = DeduplicatedTable(
            spark, f"{target_folder}/dead_letters", _DEAD_LETTER_SCHEMA, MESSAGE_KEY
        )
        self.accepted = DeduplicatedTable(
            spark, f"{target_folder}/accepted", schemas.CHANGE_MESSAGE, MESSAGE_KEY
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return parse_messages(source_df).drop("before", "after", "changed_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.accepted.append(
                    batch_id, batch_df.filter(col("op").isNotNull())
                ),
                lambda: self.dead_letters.append(batch_id, dead_letters(batch_df)),
            )


class AppendStream(StreamJob):
    """Tokenizes and appends each new comment once, tagged with the ``run_no`` of the run that loaded it."""

    def __init__(
        self,
        spark: SparkSession,
        target_folder: str,
        tokenizer: WordPiece,
        run_no: int = 1,
    ):
        self.staging = DeduplicatedTable(
            spark,
            f"{target_folder}/staging",
            f"{_KEYED_SCHEMA}, {schemas.STAGED}, run_no int",
            MESSAGE_KEY,
        )
        self._tokenizer = tokenizer
        self._run_no = run_no

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return get_valid_changes(parse_messages(source_df)).filter(
            col("op").isin(*INSERT_OPS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.staging.append(batch_id, batch_df, self._staged)

    def _staged(self, inserts: DataFrame) -> DataFrame:
        keyed_df = inserts.withColumns(
            {"id": row_uuid(*map(col, MESSAGE_KEY)), "run_no": lit(self._run_no)}
        )
        return tokenize_as_text(keyed_df, self._tokenizer, JSON_FORMAT)


class ScoringStream(StreamJob):
    """Scores and flags each inserted or updated comment once. Deletes do not retract earlier scores."""

    def __init__(self, spark: SparkSession, target_folder: str, classifier: Classifier):
        schema = f"{_OFFSET_SCHEMA}, source_key bigint, score double, flagged int"
        self.scores = DeduplicatedTable(
            spark, f"{target_folder}/scores", schema, MESSAGE_KEY
        )
        self._classifier = classifier

    def prepare(self, source_df: DataFrame) -> DataFrame:
        upserts = get_valid_changes(parse_messages(source_df)).filter(col("op") != "d")
        return upserts.select(*MESSAGE_KEY, "source_key", "comment_text")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.append(batch_id, batch_df, self._classifier.score)


class ActivityStream(StreamJob):
    """Aggregates change count, positive label count and maximum delivery lag by event-time window and operation.

    Late messages always count toward their event-time window, so windows are never closed.
    """

    def __init__(
        self,
        spark: SparkSession,
        target_folder: str,
        window: timedelta = timedelta(minutes=10),
    ):
        group_schema = "window_start timestamp, op string"
        counted_schema = (
            f"{_OFFSET_SCHEMA}, {group_schema}, labels bigint, lag_ms bigint"
        )
        totals_schema = (
            f"{group_schema}, messages bigint, positives bigint, max_lag_ms bigint"
        )
        self.counted = DeduplicatedTable(
            spark, f"{target_folder}/counted", counted_schema, MESSAGE_KEY
        )
        self.windows = BatchTable(
            spark, f"{target_folder}/windows", totals_schema, self._add_windows
        )
        self._window = window

    def prepare(self, source_df: DataFrame) -> DataFrame:
        changes = with_change_window(
            get_valid_changes(parse_messages(source_df)), to_micros(self._window)
        )
        return changes.select(*MESSAGE_KEY, "window_start", "op", "labels", "lag_ms")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_messages = self.counted.append(batch_id, batch_df)
        agg_exprs = [
            count("*").alias("messages"),
            positives(),
            F.max("lag_ms").alias("max_lag_ms"),
        ]
        self.windows.write(
            batch_id, new_messages.groupBy("window_start", "op").agg(*agg_exprs)
        )

    @staticmethod
    def _add_windows(partial_aggregates: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("messages", "positives")]
        return partial_aggregates.groupBy("window_start", "op").agg(
            *sum_exprs, F.max("max_lag_ms").alias("max_lag_ms")
        )
