"""Commands that inspect and query the data lake."""

from pyspark.sql import DataFrame, SparkSession

from commentmill.jobs.lake import query_lake_and_warehouse, read_snapshot
from commentmill.operators import commit_log
from commentmill.sources.lake import Lake
from commentmill.sources.warehouse import Warehouse
from commentmill.streaming.changes import open_staging_table


def history(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    """Show a Delta table's commits, newest first, with the table's size after each."""
    lake = Lake(spark, lake_root, [table])
    commit_log.require_replayable(lake.log)
    return commit_log.get_commit_history(lake.log).orderBy(
        "commit_version", ascending=False
    )


def snapshot(
    spark: SparkSession,
    lake_root: str,
    table: str,
    version: int | None = None,
    columns: str = "*",
) -> DataFrame:
    """Read a Delta table as of --version, optionally selecting a comma-separated list of --columns."""
    return read_snapshot(spark, lake_root, table, version, columns.split(","))


def stale_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """List the removed and uncommitted files that a load without --replace would still read."""
    lake = Lake(spark, lake_root)
    commit_log.require_replayable(lake.log)
    return commit_log.find_stale_files(lake.rows, lake.log)


def sql(
    spark: SparkSession,
    lake_root: str,
    warehouse: str,
    statement: str,
    parameters: dict | None = None,
    stream_folder: str | None = None,
) -> DataFrame:
    """Run SQL on the views lake_table_<name>, lake, lake_log and staged, binding --parameters, a JSON object.

    With --stream-folder, the target of stream-changes, that stream's table is there as staging.streaming.
    """
    tables = Warehouse(spark, warehouse)
    if stream_folder:
        open_staging_table(spark, stream_folder).publish_as(
            tables.stream_staging_name()
        )
    return query_lake_and_warehouse(lake_root, tables, statement, parameters)
