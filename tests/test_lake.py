"""Tests for the data lake jobs, using directories with real Delta transaction logs."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from commentmill.jobs.lake import (
    copy_lake,
    diff_versions,
    discover_tables,
    inspect_lake,
    read_snapshot,
)
from commentmill.streaming.lake_commits import CommitStream, start_commit_stream
from tests.support import DeltaFolder, assert_rows

FIELDS = [
    {"name": "comment_text", "type": "string"},
    {"name": "labels", "type": "long"},
]
METADATA = {
    "metaData": {
        "schemaString": json.dumps({"type": "struct", "fields": FIELDS}),
        "partitionColumns": [],
    }
}


def make_remove_action(path):
    return {"remove": {"path": path}}


@pytest.fixture
def root(tmp_path):
    """Create a rewritten table with an untracked file, an emptied table, and a directory with no transaction log."""
    lake = tmp_path / "the lake"
    forum_table = DeltaFolder(lake / "Forum 1")
    add_a = forum_table.data("a.parquet", ("a", 1), (None, None))
    add_b = forum_table.data("b.parquet", ("b b", 0))
    forum_table.commit(
        0,
        {"protocol": {"minReaderVersion": 1}},
        METADATA,
        add_a,
        {"commitInfo": {"operation": "WRITE"}},
    )
    forum_table.commit(
        1,
        make_remove_action("a.parquet"),
        add_b,
        make_remove_action("b.parquet"),
        make_remove_action("never added.parquet"),
    )
    forum_table.commit(
        2,
        add_b,
        {
            "commitInfo": {
                "operation": "RESTORE",
                "operationMetrics": {"num_added_rows": "1"},
            }
        },
    )
    forum_table.data("stray.parquet", ("", 1))
    emptied_table = DeltaFolder(lake / "emptied")
    emptied_table.commit(0, emptied_table.data("a.parquet", ("gone", 0)))
    emptied_table.commit(1, make_remove_action("a.parquet"))
    DeltaFolder(lake / "plain").data("p.parquet", ("c", 0))
    (lake / "notes.txt").write_text("not a table")
    return lake


def read_folder_contents(folder):
    return {
        path.relative_to(folder): path.read_bytes()
        for path in folder.glob("*/**/*")
        if path.is_file()
    }


def test_tables_are_discovered_from_paths(spark, root):
    expected = [
        ("Forum 1", True, 3, 4),
        ("emptied", True, 1, 1),
        ("plain", False, 1, 1),
    ]
    assert_rows(discover_tables(spark, str(root)), expected)


def test_read_snapshot_replays_transaction_log(spark, root):
    for version, texts in ((0, ["a", None]), (1, []), (None, ["b b"])):
        assert_rows(
            read_snapshot(spark, str(root), "Forum 1", version, ["comment_text"]),
            [(text,) for text in texts],
        )
    with pytest.raises(LookupError):
        read_snapshot(spark, str(root), "plain")


def test_read_snapshot_uses_versioned_schema_and_fails_on_missing_files(spark, root):
    table = DeltaFolder(root / "grown")
    evolved_schema = json.dumps(
        {"type": "struct", "fields": [*FIELDS, {"name": "rater", "type": "string"}]}
    )
    table.commit(0, METADATA, table.data("a.parquet", ("a", 1)))
    table.commit(1, {"metaData": {"schemaString": evolved_schema}})
    table.commit(2, {"add": {"path": "cleaned%20up.parquet"}})
    assert_rows(read_snapshot(spark, str(root), "grown", 0), [("a", 1)])
    assert_rows(read_snapshot(spark, str(root), "grown", 1), [("a", 1, None)])
    with pytest.raises(AnalysisException, match="cleaned up.parquet"):
        read_snapshot(spark, str(root), "grown")


def test_inspect_lake_at_version_is_read_only(spark, root):
    original_contents = read_folder_contents(root)
    assert_rows(
        inspect_lake(spark, str(root), version=0),
        [
            (
                "Forum 1",
                "v0",
                0,
                "comment_text:string,labels:long",
                1,
                200,
                2,
                1,
                "WRITE",
            ),
            ("emptied", "v0", 0, None, 1, 100, 1, 1, None),
        ],
    )
    assert read_folder_contents(root) == original_contents


@pytest.mark.parametrize(
    ("version", "entry", "problem"),
    [
        (5, METADATA, "missing_commits"),
        (0, {"protocol": {"minReaderVersion": 3}}, "newer_protocol"),
        (0, {"metaData": {"partitionColumns": ["labels"]}}, "partitioned"),
    ],
)
def test_read_snapshot_rejects_incomplete_or_unsupported_log(
    spark, root, version, entry, problem
):
    DeltaFolder(root / "doubtful").commit(version, entry)
    with pytest.raises(ValueError, match=problem):
        read_snapshot(spark, str(root), "doubtful")


def test_copy_lake_preserves_files_and_is_idempotent(spark, root, tmp_path):
    target = tmp_path / "new" / "root"
    original_contents = read_folder_contents(root)
    for _ in range(2):
        assert_rows(
            copy_lake(spark, str(root), str(target)),
            [
                ("Forum 1", 3, 4, 1, 4, 2, 3, 10),
                ("emptied", 1, 1, 0, 4, 0, 2, 2),
                ("plain", 1, 1, 0, 1, 0, 0, 0),
            ],
        )
        assert (
            read_folder_contents(target)
            == read_folder_contents(root)
            == original_contents
        )
    with pytest.raises(ValueError, match="within the source"):
        copy_lake(spark, str(root), str(root / "backup"))


def test_copy_lake_rejects_stale_target_files_for_non_delta_table(
    spark, root, tmp_path
):
    DeltaFolder(tmp_path / "target" / "plain").data("older.parquet", ("x", 0))
    with pytest.raises(FileExistsError, match="plain/older.parquet"):
        copy_lake(spark, str(root), str(tmp_path / "target"))


def test_commit_stream_fails_on_missing_initial_commit_and_later_unsupported_protocol(
    spark, tmp_path, tokenizer
):
    table = DeltaFolder(tmp_path / "lake" / "forum")
    lake = str(tmp_path / "lake")
    stream_paths = str(tmp_path / "staging"), str(tmp_path / "progress")
    table.commit(1, table.data("a.parquet", ("a", 1)))
    with pytest.raises(ValueError, match="missing_commits"):
        start_commit_stream(spark, lake, tokenizer, *stream_paths)
    table.commit(0, METADATA)
    query = start_commit_stream(spark, lake, tokenizer, *stream_paths, every="1 second")
    table.commit(2, {"protocol": {"minReaderVersion": 3}})
    with pytest.raises(Exception, match="newer_protocol"):
        query.awaitTermination(120)


def test_diff_versions_compares_content_and_detects_relabelled_rows(spark, tmp_path):
    table = DeltaFolder(tmp_path / "forum")
    table.commit(
        0,
        table.data(
            "a.parquet", ("same", 0), ("rated again", 0), (None, None), ("twice", 1)
        ),
    )
    add_b = table.data(
        "b.parquet",
        ("same", 0),
        ("rated again", 1),
        ("", None),
        ("twice", 1),
        ("twice", 1),
    )
    table.commit(1, make_remove_action("a.parquet"), add_b)
    relabelled = [
        ("rated again", 0, 1, 0, "relabelled"),
        ("rated again", 1, 0, 1, "relabelled"),
    ]
    added_or_removed = [
        (None, None, 1, 0, "removed"),
        ("", None, 0, 1, "added"),
        ("twice", 1, 1, 2, "added"),
    ]
    assert_rows(
        diff_versions(spark, str(tmp_path), 0).drop("table_name"),
        relabelled + added_or_removed,
    )


def test_commit_stream_inserts_and_deletes_rows_across_restarts(
    spark, tmp_path, tokenizer
):
    table = DeltaFolder(tmp_path / "lake" / "forum")
    target = str(tmp_path / "staging")

    def commit_and_read_staging(version, *actions):
        table.commit(version, *actions)
        start_commit_stream(
            spark, str(tmp_path / "lake"), tokenizer, target, str(tmp_path / "progress")
        ).awaitTermination()
        return (
            CommitStream(spark, target, tokenizer, None)
            .staging.read()
            .select("commit_version", "input_ids")
        )

    add_a = table.data("a.parquet", ("a", 1), ("a", 1))
    assert_rows(commit_and_read_staging(0, add_a), [(0, "{101,104,102}")] * 2)
    assert_rows(
        commit_and_read_staging(
            1, make_remove_action("a.parquet"), table.data("b.parquet", (None, 0))
        ),
        [(1, "{101,102}")],
    )
    assert_rows(commit_and_read_staging(2, {"commitInfo": {}}), [(1, "{101,102}")])
    assert_rows(
        commit_and_read_staging(3, add_a),
        [(1, "{101,102}"), *[(3, "{101,104,102}")] * 2],
    )
    (table.folder / "a.parquet").unlink()
    assert_rows(
        commit_and_read_staging(4, make_remove_action("a.parquet")), [(1, "{101,102}")]
    )
