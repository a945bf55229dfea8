"""Decoding change messages. The malformed messages here are made up for the tests."""

import json
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from commentmill import schemas
from commentmill.operators.changes import (
    build_changelog,
    parse_messages,
    find_blocking_offsets,
)
from commentmill.operators.quality import UUID_PATTERN
from commentmill.plans import changes, changes_sql
from commentmill.runtime.sizing import create_local_df
from commentmill.sources.streams import to_change_messages
from commentmill.streaming.changes import ProductionStream, ReplicaStream, StagingStream
from tests.support import FileStreamSource, assert_rows

NOON = datetime(2025, 2, 15, 12, tzinfo=UTC)


def make_change_json(op, text=None, labels=0):
    row_image = {"comment_text": text, "labels": labels}
    payload = {
        "op": op,
        "before": row_image if op in "ud" else None,
        "after": None if op == "d" else row_image,
    }
    return json.dumps({"schema": {"payload": "ignored"}, "payload": payload})


def make_messages_df(spark, *rows):
    """Create a DataFrame of change messages in topic partition 0 from (offset, key, value) tuples."""
    return create_local_df(
        spark,
        [(offset, 0, NOON, key, value) for offset, key, value in rows],
        schemas.CHANGE_MESSAGE,
    )


def test_invalid_messages_get_first_matching_rejection_reason(spark):
    values_by_reason = {
        None: [
            None,
            make_change_json("c"),
            ' {"payload": {"op": "r", "after": {}, "before": 5, "ts_ms": "soon"}}\n',
        ],
        "bad_json": [
            "",
            make_change_json("c")[:-1],
            make_change_json("c") + "}",
            make_change_json("c") * 2,
            make_change_json("c").replace('"', "'"),
        ],
        "no_payload": [
            *("7", "null", f"[{make_change_json('c')}]", '{"op": "c", "after": {}}'),
            *('{"payload": []}', '{"payload": "{}"}'),
        ],
        "unknown_op": [
            '{"payload": {}}',
            make_change_json("C"),
            make_change_json("t"),
            '{"payload": {"op": ["c"], "after": {}}}',
        ],
        "missing_image": [
            '{"payload": {"op": "u", "after": {}}}',
            '{"payload": {"op": "c", "after": "{}"}}',
        ],
    }
    expected = [
        (value, reason)
        for reason, values in values_by_reason.items()
        for value in values
    ]
    parsed_df = parse_messages(
        make_messages_df(spark, *((0, 1, value) for value, _ in expected))
    )
    assert_rows(parsed_df.select("msg_value", "reason"), expected)


def test_unwrapped_update_emits_before_and_after_rows(spark):
    value = json.dumps(
        {
            "op": "u",
            "before": {"labels": 0},
            "after": {"comment_text": '"é\n😀"'},
            "ts_ms": -1,
        }
    )
    changelog_df = build_changelog(
        parse_messages(
            make_messages_df(spark, (5, None, value), (5, None, value)), wrapped=False
        )
    )
    event_time = datetime(1969, 12, 31, 23, 59, 59, 999_000)
    retraction = (0, 5, "update_before", None, "u", None, 0, event_time)
    assert_rows(
        changelog_df,
        [retraction, (0, 5, "update_after", None, "u", '"é\n😀"', None, event_time)],
    )


def test_tombstones_do_not_block_partition_but_can_be_blocked(spark):
    rows = [
        (1, 1, make_change_json("c")),
        (2, 1, None),
        (4, 1, "{"),
        (4, 1, "{"),
        (5, 1, None),
        (9, 1, make_change_json("c")),
    ]
    assert_rows(
        find_blocking_offsets(parse_messages(make_messages_df(spark, *rows))),
        [(0, "stopped", 4, 1, 3)],
    )
    assert_rows(
        find_blocking_offsets(parse_messages(make_messages_df(spark, *rows[:2]))),
        [(0, "complete", None, 1, 0)],
    )


def test_converts_kafka_records_to_change_messages(spark):
    key_value_pairs = [
        (b'{"payload": {"id": 7}}', b"x"),
        (b'{"id": 8}', None),
        (None, b""),
    ]
    records = [
        (key, value, 3, offset, NOON)
        for offset, (key, value) in enumerate(key_value_pairs, start=10)
    ]
    kafka_df = create_local_df(
        spark,
        records,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert_rows(
        to_change_messages(kafka_df),
        [(10, 3, NOON, 7, "x"), (11, 3, NOON, 8, None), (12, 3, NOON, None, "")],
    )


def test_merge_ignores_stale_messages_and_is_idempotent(spark, tmp_path):
    job = ReplicaStream(spark, str(tmp_path))
    job.merge(
        make_messages_df(
            spark,
            (5, 1, make_change_json("d")),
            (6, 2, make_change_json("u", "new")),
            (7, 3, make_change_json("d")),
        )
    )
    for _ in range(2):
        job.merge(
            make_messages_df(
                spark,
                (1, 1, make_change_json("c", "old")),
                (2, 2, make_change_json("d")),
                (8, 3, make_change_json("c", None, None)),
            )
        )
        assert_rows(
            job.replica.current(),
            [(2, 0, 6, "u", "new", 0), (3, 0, 8, "c", None, None)],
        )


def test_update_moves_row_between_production_and_quarantine(spark, tmp_path, tokenizer):
    source = FileStreamSource(spark, tmp_path, schemas.CHANGE_MESSAGE)
    job = ProductionStream(spark, source.target, tokenizer)
    steps = [
        (make_change_json("c", "a", 1), 1, 0),
        (make_change_json("u", "a", None), 0, 1),
        (make_change_json("u", "a", 0), 1, 0),
        (make_change_json("d"), 0, 0),
    ]
    for offset, (value, *expected_counts) in enumerate(steps):
        source.run(job, make_messages_df(spark, (offset, 1, value)).toArrow())
        assert [
            job.production.current().count(),
            job.quarantine.current().count(),
        ] == expected_counts


def test_strict_stream_fails_on_invalid_message_and_lenient_stream_resumes(
    spark, tmp_path, tokenizer
):
    source = FileStreamSource(spark, tmp_path, schemas.CHANGE_MESSAGE)
    strict_job = StagingStream(spark, source.target, tokenizer, strict=True)
    valid_df = make_messages_df(spark, (1, 1, make_change_json("c")), (2, 1, None))
    invalid_df = make_messages_df(spark, (3, 2, make_change_json("c")), (4, 3, "{"))
    with pytest.raises(
        StreamingQueryException, match="partition 0 at offset 4: bad_json"
    ):
        source.run(strict_job, valid_df.toArrow(), invalid_df.toArrow())
    assert strict_job.staging.current().count() == 1

    lenient_job = source.run(StagingStream(spark, source.target, tokenizer))
    assert (
        lenient_job.staging.current().count(),
        lenient_job.dead_letters.read().count(),
    ) == (2, 1)


def test_staging_table_matches_sql_and_has_unique_ids(spark, data):
    staged_df = changes.change_stream_to_staging(spark, data.path)
    assert_rows(staged_df.drop("id"), data.sql(changes_sql.STAGING_TABLE_WITHOUT_IDS))
    ids = [row.id for row in staged_df.collect()]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch(UUID_PATTERN, value) for value in ids)
