"""Discover, inspect, read and copy a lake, and query it together with the warehouse."""

import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    posexplode,
    sha2,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.types import DataType, StructType

from commentmill import schemas
from commentmill.jobs.reports import comment_counts, per_table
from commentmill.operators import commit_log
from commentmill.runtime import storage
from commentmill.runtime.concurrency import run_concurrently
from commentmill.runtime.sizing import (
    MAX_FILES,
    MAX_TABLES,
    collect_bounded,
    create_local_df,
)
from commentmill.sources.lake import WITHDRAWN, Lake, is_own
from commentmill.sources.mirror import (
    list_files,
    mirror_folders,
    require_disjoint_paths,
)
from commentmill.sources.warehouse import Warehouse, sql_name


def discover_tables(spark: SparkSession, lake_root: str) -> DataFrame:
    """Return one row per table folder with ``has_log``, ``data_files`` and ``row_count``, including non-live files."""
    lake = Lake(spark, lake_root)
    files_df = lake.rows.groupBy(*commit_log.FILE_KEY).agg(
        lit(1).alias("data_files"), count("*").alias("row_count")
    )
    logs_df = create_local_df(
        spark,
        [(name, 1) for name in lake.logged_names],
        "table_name string, has_log int",
    )
    return per_table(lake.names, logs_df, files_df.drop("file_name")).withColumn(
        "has_log", col("has_log") > 0
    )


def inspect_lake(
    spark: SparkSession, lake_root: str, version: int | None = None
) -> DataFrame:
    """Describe every table that has a commit log, as of ``version`` (default: latest). Nothing is written."""
    lake = Lake(spark, lake_root)
    commit_log.require_replayable(lake.log)
    return commit_log.inspect_tables(
        lake.rows, lake.log, {"latest" if version is None else f"v{version}": version}
    )


def read_snapshot(
    spark: SparkSession,
    lake_root: str,
    table: str,
    version: int | None = None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read the selected columns of a Delta table as of ``version`` (default: latest).

    Reads only that version's files, using that version's schema. Fails if any of them has been vacuumed.
    """
    lake = Lake(spark, lake_root, [table])
    if not lake.log_folders:
        raise LookupError(f"the lake has no Delta table {table!r}")
    commit_log.require_replayable(lake.log)
    schema_json = commit_log.get_declared_schemas(lake.log, version).first().schema_json
    schema = (
        StructType.fromJson(json.loads(schema_json)) if schema_json else schemas.COMMENT
    )
    files = collect_bounded(
        commit_log.get_live_files(lake.log, version).select("file_name"),
        MAX_FILES,
        "live files",
    )
    paths = [
        storage.escape_glob(f"{lake_root}/{table}/{name}")
        for name in files[0].to_pylist()
    ]
    return spark.read.schema(schema).parquet(*paths).select(*columns)


def diff_versions(
    spark: SparkSession, lake_root: str, before: int, after: int | None = None
) -> DataFrame:
    """Return the comments added, removed or relabelled between two versions. ``after`` defaults to the latest."""
    lake = Lake(spark, lake_root)
    commit_log.require_replayable(lake.log)
    return commit_log.version_diff(lake.rows, lake.log, before, after)


def copy_lake(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Copy every table's commit log and data files, live or not, to another root and return counts from the target.

    Safe to rerun: tables managed by this library replace their earlier copies, and withdrawn tables are also
    withdrawn at the target. Tables that exist only at the target are left unchanged.
    """
    source = Lake(spark, source_root)
    upload_lake(source, target_root)
    target = Lake(spark, target_root, source.names)
    files_df = target.rows.groupBy(*commit_log.FILE_KEY).agg(
        lit(1).alias("data_files"), *comment_counts()
    )
    commits_df = target.log.groupBy("table_name", "commit_version").agg(
        lit(1).alias("commits"), count("*").alias("log_lines")
    )
    counts_df = files_df.select(
        "table_name", "data_files", "row_count", "null_texts", "text_chars", "positives"
    )
    return per_table(source.names, counts_df, commits_df.drop("commit_version"))


def upload_lake(source: Lake, target_root: str) -> None:
    """Copy the tables of a ``Lake`` to ``target_root``; see ``copy_lake`` for the overwrite semantics."""
    spark = source.spark
    require_disjoint_paths(spark, source.root, target_root)
    storage.make_folder(spark, target_root)
    target = Lake(spark, target_root)
    withdrawn_folders = sorted(set(source.withdrawn_folders) & set(target.folders))
    folders_to_clear = list(filter(is_own, withdrawn_folders))
    stale_paths = [
        f"{target_root}/{folder}"
        for folder in (*_find_stale_folders(source, target), *folders_to_clear)
    ]
    run_concurrently(
        spark,
        *(partial(storage.overwrite_with_nothing, spark, path) for path in stale_paths),
    )
    # Copy data first so that the target's commit log never references a file that has not been copied yet.
    mirror_folders(
        spark, source.root, [*source.folders, *folders_to_clear], target_root
    )
    mirror_folders(spark, source.root, source.log_folders, target_root)
    for marker in (f"{folder}/{WITHDRAWN}" for folder in withdrawn_folders):
        storage.write_bytes(
            spark,
            f"{target_root}/{marker}",
            storage.read_bytes(spark, f"{source.root}/{marker}"),
        )


def _find_stale_folders(source: Lake, target: Lake) -> list[str]:
    """Return the target folders to clear before copying: those that are withdrawn or contain stale files.

    In a table without a commit log, stale files would be read as current data. Raises ``FileExistsError``
    if such a folder belongs to another tool, since it must not be overwritten.
    """
    logged_folders = {path.partition("/")[0] for path in source.log_folders}
    stale_files = {
        folder: f"{folder}/{WITHDRAWN}"
        for folder in set(target.withdrawn_folders) & set(source.folders)
    }
    if common_folders := sorted(
        set(source.folders) & set(target.folders) - logged_folders
    ):
        target_files, source_files = (
            list_files(source.spark, lake.root, common_folders)
            for lake in (target, source)
        )
        target_only_df = (
            target_files.join(source_files, "path", "left_anti")
            .groupBy(substring_index("path", "/", 1))
            .agg(F.min("path"))
        )
        stale_files |= zip(
            *collect_bounded(target_only_df, MAX_TABLES, "tables").to_pydict().values()
        )
    if unmanaged_paths := sorted(
        path for folder, path in stale_files.items() if not is_own(folder)
    ):
        raise FileExistsError(
            f"{target.root}/{unmanaged_paths[0]} is not in the source; copy to a new root"
        )
    return sorted(stale_files)


def register_lake_tables(lake: Lake) -> dict[str, str]:
    """Register each table, with all its columns, as temp view ``lake_table_<name>``. Returns view names by table."""
    views = {name: _view_name(name) for name in lake.names}
    for name, view in views.items():
        lake.table(name).createOrReplaceTempView(view)
    return views


def _view_name(table: str) -> str:
    return sql_name(f"lake_table_{table}")


def column_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """Profile every column of every table, including added columns: type and row, non-null and distinct counts."""
    tables = {
        name: spark.table(view)
        for name, view in register_lake_tables(Lake(spark, lake_root)).items()
    }
    column_metadata = [
        (name, field.name, column_no, _declared_type(field.dataType))
        for name, table in tables.items()
        for column_no, field in enumerate(table.schema, start=1)
    ]
    columns_df = create_local_df(
        spark,
        column_metadata,
        "table_name string, column_name string, column_no int, column_type string",
    )

    def hash_cells(name: str) -> DataFrame:
        table = tables[name].toDF(
            *(f"column_{index}" for index in range(len(tables[name].columns)))
        )
        # Hashing preserves distinct counts and avoids shuffling long text values.
        digests = array(
            *(unhex(sha2(col(column).cast("string"), 256)) for column in table.columns)
        )
        return table.select(lit(name), posexplode(digests))

    empty_df = create_local_df(spark, [], "table_name string, place int, digest binary")
    value_counts_df = (
        reduce(DataFrame.union, map(hash_cells, tables), empty_df)
        .groupBy("table_name", "place", "digest")
        .count()
    )
    stats_df = value_counts_df.groupBy(
        "table_name", (col("place") + 1).alias("column_no")
    ).agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("digest").isNotNull(), col("count"))).alias("filled_rows"),
        count("digest").alias("distinct_values"),
    )
    report_df = columns_df.join(stats_df, ["table_name", "column_no"], "left").fillna(0)
    return report_df.select(
        *columns_df.columns, "row_count", "filled_rows", "distinct_values"
    )


def _declared_type(data_type: DataType) -> str:
    json_value = data_type.jsonValue()
    return (
        json_value
        if isinstance(json_value, str)
        else json.dumps(json_value, separators=(",", ":"))
    )


def query_lake_and_warehouse(
    lake_root: str,
    warehouse: Warehouse,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL against catalog tables and the views ``lake_table_<name>``, ``lake``, ``lake_log`` and ``staged``.

    The last three combine all their tables with a ``table_name`` column; filtering on it prunes other tables' files.
    """
    lake = Lake(warehouse.spark, lake_root)
    referenced_tables = [
        name for name in lake.names if _view_name(name) in statement.lower()
    ]
    register_lake_tables(Lake(warehouse.spark, lake_root, referenced_tables))
    views = {
        "lake": lake.rows,
        "lake_log": lake.log,
        "staged": warehouse.staging.read(),
    }
    return run_sql(warehouse.spark, statement, views, parameters)


def run_sql(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register the DataFrames as temp views and run an arbitrary SQL statement, binding its ``:name`` parameters."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
