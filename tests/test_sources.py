"""Tests for shared storage, size limits, and connector options for external systems."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from commentmill.jobs.exchange import fetch_table, publish_table
from commentmill.runtime import storage
from commentmill.runtime.concurrency import run_concurrently
from commentmill.runtime.session import object_store_settings, session_settings
from commentmill.runtime.sizing import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
    repartition_if_needed,
)
from commentmill.sources.jdbc import JdbcConfig
from commentmill.sources.streams import read_kafka_changes
from tests.support import get_physical_plan


def make_mock_session(master, checkpoint_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_requires_shared_checkpoint_folder():
    cluster_session = make_mock_session("yarn", "hdfs:///shared")
    storage.get_checkpoint_folder(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(make_mock_session("yarn", None))


def test_temporary_folder_uses_shared_storage_and_is_deleted_on_exit(spark):
    with storage.temporary_folder(spark) as folder:
        assert folder.startswith(spark.sparkContext.getCheckpointDir())
        storage.write_bytes(spark, f"{folder}/file", b"x")
    assert not storage.exists(spark, folder)


def test_write_json_atomic_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "done.json")
    storage.write_json_atomic(spark, path, {"n": 1})
    with pytest.raises(FileExistsError):
        storage.write_json_atomic(spark, path, {"n": 2})
    assert storage.read_json(spark, path) == {"n": 1}


def test_partition_folder_names_match_spark_escaping(spark, tmp_path):
    values = [
        "".join(map(chr, range(start, start + 32))) for start in (1, 33, 65, 96)
    ] + ["", "plain"]
    df = create_local_df(spark, [(value, 1) for value in values], "name string, n int")
    df.write.parquet(str(tmp_path / "out"), partitionBy="name")
    folders = storage.glob(spark, str(tmp_path / "out"), "name=*")
    assert folders == sorted(
        storage.format_partition_folder("name", value) for value in values
    )
    assert sorted(map(storage.partition_value, folders)) == sorted(values)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_bounded(spark.range(6), 5, "rows")


def test_broadcast_if_small_respects_row_limit(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        at_limit_df, over_limit_df = (
            spark.range(99).join(broadcast_if_small(spark.range(size), 5), "id")
            for size in (5, 6)
        )
        assert "BroadcastHashJoin" in get_physical_plan(at_limit_df)
        assert "Broadcast" not in get_physical_plan(over_limit_df)


@pytest.mark.parametrize(
    ("value", "kind"), [("é" * 50, "string"), (["x" * 98], "array<string>")]
)
def test_broadcast_if_small_respects_byte_limit(spark, value, kind):
    summary_df = create_local_df(
        spark, [(1, value), (2, None)], f"id long, value {kind}"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        at_limit_df, over_limit_df = (
            spark.range(99).join(broadcast_if_small(summary_df, 5, limit), "id")
            for limit in (100, 99)
        )
        assert "BroadcastHashJoin" in get_physical_plan(at_limit_df)
        assert "Broadcast" not in get_physical_plan(over_limit_df)


def test_glob_preserves_special_characters_in_names(spark, tmp_path):
    file_names = ["a, b", "line\nbreak", "50%20", "[x]"]
    (tmp_path / "folder").mkdir()
    for name in file_names:
        (tmp_path / name).touch()
    assert storage.glob(spark, str(tmp_path), "*") == sorted([*file_names, "folder"])
    assert storage.glob(spark, str(tmp_path), "*", folders_only=True) == ["folder"]
    assert (
        storage.glob(spark, str(tmp_path), "none*")
        == storage.glob(spark, str(tmp_path / "missing"), "x")
        == []
    )


def test_scan_is_repartitioned_only_with_too_few_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    single_file_df, multi_file_df = (
        storage.materialize_to_parquet(
            spark.range(0, 999, 1, n), str(tmp_path / str(n))
        )
        for n in (1, cores + 1)
    )
    assert repartition_if_needed(single_file_df).rdd.getNumPartitions() == cores
    assert repartition_if_needed(multi_file_df) is multi_file_df


def test_large_file_is_repartitioned_only_with_too_few_row_groups(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    table_5mb_per_core = pa.table({"n": np.arange(cores * 655_360)})
    for n_row_groups in (1, cores):
        path = str(tmp_path / f"{n_row_groups}.parquet")
        write_options = {
            "row_group_size": cores * 655_360 // n_row_groups,
            "compression": "none",
            "use_dictionary": False,
        }
        pq.write_table(table_5mb_per_core, path, **write_options)
        df = spark.read.parquet(path)
        assert (repartition_if_needed(df) is df) == (n_row_groups == cores)


def test_run_concurrently_preserves_order_and_propagates_properties_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "this test")
    assert run_concurrently(
        spark, spark.range(3).count, lambda: sc.getLocalProperty("owner")
    ) == [3, "this test"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize("extent", [(3, 900), (None, None)])
def test_jdbc_read_sets_partition_bounds_unless_table_is_empty(extent):
    session = Mock()
    session.read.load.return_value.first.return_value = extent
    JdbcConfig("jdbc:example:warehouse", {"user": "reader"}, max_connections=4).read(
        session, "staging.forum", "id"
    )
    options = session.read.load.call_args.kwargs
    assert (options["dbtable"], options["numPartitions"], options["user"]) == (
        "staging.forum",
        4,
        "reader",
    )
    assert (options.get("lowerBound"), options.get("upperBound")) == extent


def test_jdbc_append_respects_max_connections():
    df = Mock()
    JdbcConfig("jdbc:example:warehouse", max_connections=4).append(df, "staging.forum")
    options = df.write.save.call_args.kwargs
    assert (options["mode"], options["dbtable"], options["numPartitions"]) == (
        "append",
        "staging.forum",
        4,
    )


def test_kafka_read_sets_max_offsets_per_trigger(spark):
    session = Mock()
    session.sparkContext.defaultParallelism = 4
    for requested_limit, expected_limit in ((None, 400_000), (500, 500)):
        read_kafka_changes(session, "broker.example:9092", "changes", requested_limit)
        assert (
            session.readStream.load.call_args.kwargs["maxOffsetsPerTrigger"]
            == expected_limit
        )


def test_object_store_enables_ssl_unless_endpoint_is_http():
    endpoints = ("http://store.example:9000", "https://store.example", "store.example")
    ssl_enabled = [
        object_store_settings(endpoint)["spark.hadoop.fs.s3a.connection.ssl.enabled"]
        for endpoint in endpoints
    ]
    assert ssl_enabled == ["false", "true", "true"]
