"""Process change data capture (CDC) messages from the operational comment table, in the standard JSON envelope.

A message is identified by ``partition_no`` and ``msg_offset``; rows that share both are redeliveries.
Its ``op`` is ``c`` (create), ``r`` (snapshot read), ``u`` (update) or ``d`` (delete), and a null ``msg_value``
is a tombstone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    format_string,
    inline,
    lit,
    max_by,
    raise_error,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from commentmill import schemas
from commentmill.functions.grid import floor_to, from_epoch_millis, integer_divide
from commentmill.functions.identifiers import row_uuid
from commentmill.functions.json_text import parse_json_object
from commentmill.runtime.sizing import broadcast_if_small, with_pushdown_barrier
from commentmill.runtime.storage import checkpoint_df

MESSAGE_KEY = ["partition_no", "msg_offset"]
# The latest change to a key is the one that sorts highest by these columns.
RECENCY_ORDER = ["msg_offset", "partition_no"]
INSERT_OPS = ("c", "r")


def parse_messages(
    messages_df: DataFrame,
    row_schema: str = schemas.COMMENT,
    wrapped: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Add the payload's ``op``, ``before``, ``after`` and ``changed_at``, and an error ``reason`` if it is invalid.

    ``op`` is null for tombstones and invalid messages. ``wrapped`` means the JSON has a schema/payload envelope.
    With ``strict``, an invalid message fails the query.
    """
    msg_value = col("msg_value")
    payload_schema = f"before struct<{row_schema}>, after struct<{row_schema}>, op string, ts_ms bigint"
    document = parse_json_object(
        msg_value, f"payload struct<{payload_schema}>" if wrapped else payload_schema
    )
    parsed_df = messages_df.withColumn("_json", with_pushdown_barrier(document))

    payload = col("_json.value.payload" if wrapped else "_json.value")
    is_missing_after = (payload.op != "d") & payload.after.isNull()
    is_missing_before = ~payload.op.isin(*INSERT_OPS) & payload.before.isNull()
    reason = (
        when(msg_value.isNull(), None)
        .when(~col("_json.is_json"), "bad_json")
        .when(payload.isNull(), "no_payload")
        .when(
            payload.op.isNull() | ~payload.op.isin(*INSERT_OPS, "u", "d"), "unknown_op"
        )
        .when(is_missing_after | is_missing_before, "missing_image")
    )
    if strict:
        error_message = format_string(
            "invalid change message in partition %d at offset %d: %s",
            *MESSAGE_KEY,
            reason,
        )
        parsed_df = parsed_df.filter(
            when(reason.isNull(), True).otherwise(raise_error(error_message))
        )
    return parsed_df.withColumn("reason", reason).select(
        *messages_df.columns,
        "reason",
        when(col("reason").isNull(), payload.op).alias("op"),
        payload.before.alias("before"),
        payload.after.alias("after"),
        from_epoch_millis(payload.ts_ms).alias("changed_at"),
    )


def get_valid_changes(parsed_df: DataFrame) -> DataFrame:
    """Return the valid messages with the after image (the before image for deletes) flattened into columns."""
    image = when(col("op") == "d", col("before")).otherwise(col("after"))
    return (
        parsed_df.filter(col("op").isNotNull())
        .withColumn("image", image)
        .select(*MESSAGE_KEY, "source_key", "broker_ts", "changed_at", "op", "image.*")
    )


def dead_letters(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid messages unchanged, with their error reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        *MESSAGE_KEY, "source_key", "broker_ts", "reason", "msg_value"
    )


def build_changelog(parsed_df: DataFrame) -> DataFrame:
    """Expand valid messages into insert, update-before, update-after and delete rows, deduplicating redeliveries."""

    def build_entry(change_kind: str, image_col: str) -> Column:
        return struct(
            lit(change_kind).alias("change_kind"), col(image_col).alias("image")
        )

    op = col("op")
    entries = (
        when(op.isin(*INSERT_OPS), array(build_entry("insert", "after")))
        .when(
            op == "u",
            array(
                build_entry("update_before", "before"),
                build_entry("update_after", "after"),
            ),
        )
        .when(op == "d", array(build_entry("delete", "before")))
    )
    return (
        parsed_df.select("*", inline(entries))
        .select(
            *MESSAGE_KEY, "change_kind", "source_key", "op", "image.*", "changed_at"
        )
        .distinct()
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = RECENCY_ORDER
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces a hot key to one row per task before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_cols))
    return (
        df.groupBy(*key_cols)
        .agg(latest.alias("newest"))
        .select(*key_cols, "newest.*")
        .select(*df.columns)
    )


def with_row_id(changes_df: DataFrame) -> DataFrame:
    """Add the target row's ``id``: a UUID derived from the source key, or from partition and offset if it is null.

    Updates and deletes without a key cannot be matched to a row and are dropped.
    """
    key = col("source_key")
    row_id = when(key.isNotNull(), row_uuid(key)).otherwise(
        row_uuid(*map(col, MESSAGE_KEY))
    )
    return changes_df.filter(key.isNotNull() | col("op").isin(*INSERT_OPS)).withColumn(
        "id", row_id
    )


def classify_merge_outcomes(
    changes_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Classify the merge outcome for each key in ``changes_df`` by comparing the table before and after the merge."""

    def select_row_state(table_df: DataFrame, alias: str) -> DataFrame:
        return table_df.select(
            "source_key", struct(*RECENCY_ORDER, "labels", "comment_text").alias(alias)
        )

    old, new = col("old"), col("new")
    outcome = (
        when(old.eqNullSafe(new), "unchanged")
        .when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        changes_df.select("source_key")
        .distinct()
        .join(select_row_state(before_df, "old"), "source_key", "left")
        .join(select_row_state(after_df, "new"), "source_key", "left")
        .select(
            "source_key",
            outcome.alias("outcome"),
            old.labels.alias("labels_before"),
            new.labels.alias("labels_after"),
            new.comment_text.alias("text_after"),
        )
    )


def find_blocking_offsets(parsed_df: DataFrame) -> DataFrame:
    """Find each partition's first invalid offset and count accepted and blocked messages for a fail-fast consumer."""
    offset = col("msg_offset")
    stop_offset = col("stop_offset")
    validity = when(col("op").isNotNull(), "valid").when(
        col("reason").isNotNull(), "invalid"
    )
    messages_df = checkpoint_df(
        parsed_df.select(*MESSAGE_KEY, validity.alias("verdict")).distinct()
    )
    stop_offsets_df = messages_df.groupBy("partition_no").agg(
        F.min(when(col("verdict") == "invalid", offset)).alias("stop_offset")
    )
    is_blocked = stop_offset.isNotNull() & (offset >= stop_offset)
    return (
        messages_df.join(broadcast_if_small(stop_offsets_df), "partition_no")
        .groupBy(
            "partition_no",
            when(stop_offset.isNull(), "complete").otherwise("stopped").alias("status"),
            stop_offset,
        )
        .agg(
            count_if((col("verdict") == "valid") & ~is_blocked).alias(
                "accepted_messages"
            ),
            count_if(is_blocked).alias("blocked_messages"),
        )
    )


def with_change_window(changes_df: DataFrame, window_micros: int) -> DataFrame:
    """Add the event-time ``window_start`` and delivery ``lag_ms``. A null ``changed_at`` falls back to ``broker_ts``."""
    event_micros = unix_micros(coalesce("changed_at", "broker_ts"))
    return changes_df.withColumns(
        {
            "window_start": timestamp_micros(floor_to(event_micros, window_micros)),
            "lag_ms": integer_divide(
                floor_to(unix_micros("broker_ts") - event_micros, 1000), 1000
            ),
        }
    )
