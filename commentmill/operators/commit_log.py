"""Read-only queries over lake table commit logs, evaluated for all tables at once.

``log_df`` has one row per line of a commit file: ``table_name``, ``commit_version``, ``line_no`` and the JSON
``entry``. ``data_df`` has the contents of the data files, with ``table_name`` and ``file_name``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    from_json,
    inline,
    lag,
    least,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from commentmill.functions.grid import from_epoch_millis, integer_divide
from commentmill.operators.ordering import Ordering, with_running_totals
from commentmill.runtime.sizing import broadcast_if_small, with_pushdown_barrier
from commentmill.runtime.storage import checkpoint_df, percent_decode

# The subset of log entry fields that these operators use.
ENTRY_SCHEMA = """
    protocol struct<minReaderVersion: int>,
    metaData struct<schemaString: string, partitionColumns: array<string>>,
    add struct<path: string, size: bigint>,
    remove struct<path: string>,
    commitInfo struct<
        timestamp: bigint,
        operation: string,
        operationParameters: struct<mode: string>,
        operationMetrics: map<string, string>>
"""
# Maps each history column to its key in operationMetrics.
COMMIT_METRICS = {
    "execution_ms": "execution_time_ms",
    "added_files": "num_added_files",
    "removed_files": "num_removed_files",
    "added_rows": "num_added_rows",
}
# Marker column for logs read from Delta commit files, whose paths are percent-encoded: "a%20b" is the file "a b".
ESCAPED_PATHS = "escaped_paths"
FILE_KEY = ["table_name", "file_name"]
# Sort key for a table's log entries. Commit timestamps do not affect the order.
LOG_ORDER = ["commit_version", "line_no"]
_COMMITS_PER_BUCKET = 4096


def parse_log(log_df: DataFrame, version: int | None = None) -> DataFrame:
    """Parse the log, optionally up to ``version``, into a column per action type and ``file_name`` for file actions."""
    if version is not None:
        log_df = log_df.filter(col("commit_version") <= version)
    path = coalesce("add.path", "remove.path")
    return (
        log_df.withColumn(
            "entry", with_pushdown_barrier(from_json("entry", ENTRY_SCHEMA))
        )
        .select("table_name", "commit_version", "line_no", "entry.*")
        .withColumn(
            "file_name",
            percent_decode(path) if ESCAPED_PATHS in log_df.columns else path,
        )
    )


def _last_non_null(value: Column) -> Column:
    """Return an aggregate expression for the last non-null value in log order."""
    return max_by(value, when(value.isNotNull(), struct(*LOG_ORDER)))


def get_file_states(log_df: DataFrame, version: int | None = None) -> DataFrame:
    """Return each file's last action as of ``version``: ``commit_version``, ``line_no``, ``live``, ``size_bytes``."""
    action = struct(
        *LOG_ORDER,
        col("add").isNotNull().alias("live"),
        col("add.size").alias("size_bytes"),
    )
    actions_df = parse_log(log_df, version).filter(col("file_name").isNotNull())
    return (
        actions_df.groupBy(*FILE_KEY)
        .agg(_last_non_null(action).alias("action"))
        .select(*FILE_KEY, "action.*")
    )


def get_live_files(log_df: DataFrame, version: int | None = None) -> DataFrame:
    """Return each table's live files at ``version``, which defaults to the latest."""
    live_df = get_file_states(log_df, version).filter("live")
    return live_df.select(
        *FILE_KEY, col("commit_version").alias("added_version"), "size_bytes"
    )


def get_snapshot(
    data_df: DataFrame, log_df: DataFrame, version: int | None = None
) -> DataFrame:
    """Return the rows in the files that are live at ``version``. A directory without a log yields no rows."""
    files_df = checkpoint_df(get_live_files(log_df, version).select(*FILE_KEY))
    return data_df.join(broadcast_if_small(files_df), FILE_KEY, "left_semi").select(
        *data_df.columns
    )


def version_diff(
    data_df: DataFrame,
    log_df: DataFrame,
    from_version: int,
    to_version: int | None = None,
) -> DataFrame:
    """Return each table's (text, label) pairs whose row counts differ between two versions.

    ``change_kind`` is ``relabelled`` if the text's total row count is unchanged, otherwise ``added`` or ``removed``.
    """
    before_df, after_df = (
        get_live_files(log_df, version).select(*FILE_KEY, lit(True).alias(name))
        for name, version in (("in_before", from_version), ("in_after", to_version))
    )
    files_df = checkpoint_df(before_df.join(after_df, FILE_KEY, "full"))
    row_diff = col("rows_after") - col("rows_before")
    is_relabelled = (
        F.sum(row_diff).over(Window.partitionBy("table_name", "comment_text")) == 0
    )
    return (
        data_df.join(broadcast_if_small(files_df), FILE_KEY)
        .groupBy("table_name", "comment_text", "labels")
        .agg(
            count("in_before").alias("rows_before"),
            count("in_after").alias("rows_after"),
        )
        .filter(row_diff != 0)
        .withColumn(
            "change_kind",
            when(is_relabelled, "relabelled")
            .when(row_diff > 0, "added")
            .otherwise("removed"),
        )
    )


def get_declared_schemas(log_df: DataFrame, version: int | None = None) -> DataFrame:
    """Return each table's ``schema_json`` at ``version`` in Spark's JSON format, or null if none is declared."""
    schema_json = _last_non_null(col("metaData")).schemaString.alias("schema_json")
    return parse_log(log_df, version).groupBy("table_name").agg(schema_json)


def with_file_state(data_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Add ``stale_reason`` (``removed``, ``uncommitted`` or null) and ``removed_version``.

    A directory without a log is plain Parquet, so its files are never stale.
    """
    logged_tables_df = (
        log_df.select("table_name").distinct().withColumn("has_log", lit(True))
    )
    states_df = get_file_states(log_df).select(
        *FILE_KEY, "live", when(~col("live"), col("commit_version")).alias("removed")
    )
    reason = when(~col("live"), "removed").when(
        col("live").isNull() & col("has_log"), "uncommitted"
    )
    return (
        data_df.join(states_df, FILE_KEY, "left")
        .join(logged_tables_df, "table_name", "left")
        .select(
            *data_df.columns,
            reason.alias("stale_reason"),
            col("removed").alias("removed_version"),
        )
    )


def find_stale_files(data_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Find data files that are not part of their table but that a plain directory scan would still read."""
    files_df = data_df.groupBy(*FILE_KEY).agg(
        count("*").alias("row_count"), count_if(col("labels") == 1).alias("positives")
    )
    return (
        with_file_state(files_df, log_df)
        .filter(col("stale_reason").isNotNull())
        .select(
            *FILE_KEY,
            col("stale_reason").alias("reason"),
            "removed_version",
            "row_count",
            "positives",
        )
    )


def get_commit_history(log_df: DataFrame) -> DataFrame:
    """Return one row per commit with its recorded operation and metrics, and the resulting table size."""
    commit_key = ["table_name", "commit_version"]
    is_file_action = col("file_name").isNotNull()
    footprint = struct(
        col("add").isNotNull().cast("bigint").alias("files"),
        coalesce("add.size", lit(0)).alias("bytes"),
    )
    per_file_df = (
        parse_log(log_df)
        .groupBy(*commit_key, "file_name")
        .agg(
            _last_non_null(footprint).alias("footprint"),
            _last_non_null(col("commitInfo")).alias("info"),
        )
    )
    # Non-file entries do not affect table size. Partition them by commit to avoid skew on the null file name.
    file_window = Window.partitionBy(
        *FILE_KEY, when(~is_file_action, col("commit_version"))
    ).orderBy("commit_version")

    def net_change(metric: str) -> Column:
        return col(f"footprint.{metric}") - lag(f"footprint.{metric}", default=0).over(
            file_window
        )

    commits_df = checkpoint_df(
        per_file_df.select(
            *commit_key,
            "info",
            net_change("files").alias("files"),
            net_change("bytes").alias("bytes"),
        )
        .groupBy(*commit_key)
        .agg(
            any_value("info", True).alias("info"),
            F.sum("files").alias("files"),
            F.sum("bytes").alias("bytes"),
        )
    )
    version = col("commit_version")
    version_ordering = Ordering(integer_divide(version, _COMMITS_PER_BUCKET), [version])
    running_totals = {"live_files": col("files"), "live_bytes": col("bytes")}
    return with_running_totals(
        commits_df, ["table_name"], version_ordering, running_totals
    ).select(
        *commit_key,
        from_epoch_millis(col("info.timestamp")).alias("committed_at"),
        "info.operation",
        col("info.operationParameters.mode").alias("write_mode"),
        *(
            col("info.operationMetrics")[key].try_cast("bigint").alias(name)
            for name, key in COMMIT_METRICS.items()
        ),
        *running_totals,
    )


def inspect_tables(
    data_df: DataFrame, log_df: DataFrame, snapshots: dict[str, int | None]
) -> DataFrame:
    """Describe every table at each named version (None for the latest): schema, live files, rows and history."""
    snapshot_key = ["table_name", "snapshot_name"]
    snapshot_structs = [
        struct(
            lit(name).alias("snapshot_name"), lit(version).cast("bigint").alias("up_to")
        )
        for name, version in snapshots.items()
    ]
    entries_df = parse_log(log_df).select("*", inline(array(*snapshot_structs)))
    in_snapshot = col("up_to").isNull() | (col("commit_version") <= col("up_to"))

    metadata_df = entries_df.groupBy(*snapshot_key).agg(
        F.max(least("commit_version", "up_to")).alias("commit_version"),
        _last_non_null(when(in_snapshot, col("metaData"))).schemaString.alias(
            "schema_text"
        ),
        count_distinct(when(in_snapshot, col("commit_version"))).alias("commits"),
        _last_non_null(when(in_snapshot, col("commitInfo"))).operation.alias(
            "last_operation"
        ),
    )
    size_cols = ["live_files", "live_bytes", "live_rows"]
    sizes_df = (
        entries_df.filter(in_snapshot & col("file_name").isNotNull())
        .groupBy(*snapshot_key, "file_name")
        .agg(_last_non_null(struct("add")).add.alias("add"))
        .filter(col("add").isNotNull())
        .join(data_df.groupBy(*FILE_KEY).count(), FILE_KEY, "left")
        .groupBy(*snapshot_key)
        .agg(count("*"), F.sum("add.size"), F.sum("count"))
        .toDF(*snapshot_key, *size_cols)
    )
    fields = from_json(
        "schema_text", "fields array<struct<name: string, type: string>>"
    ).fields
    schema = array_join(
        transform(fields, lambda field: concat_ws(":", field["name"], field["type"])),
        ",",
    )
    return (
        metadata_df.join(sizes_df, snapshot_key, "left")
        .fillna(0, size_cols)
        .select(
            *snapshot_key,
            "commit_version",
            schema.alias("table_schema"),
            *size_cols,
            "commits",
            "last_operation",
        )
    )


def require_replayable(log_df: DataFrame, is_whole: bool = True) -> None:
    """Raise if replaying any table's JSON log could return incorrect rows, e.g. after old commits are cleaned up."""
    if (
        failure := check_log_integrity(log_df, is_whole)
        .filter(col("problem").isNotNull())
        .first()
    ):
        raise ValueError(
            f"the log of table {failure.table_name!r} cannot be replayed: {failure.problem}"
        )


def check_log_integrity(log_df: DataFrame, is_whole: bool = True) -> DataFrame:
    """Check whether each table can be reconstructed from its JSON log alone; ``problem`` is null if it can.

    Missing commits count as a problem only when ``is_whole`` is set, meaning the log is expected to be complete.
    """
    commits_df = (
        parse_log(log_df)
        .groupBy("table_name", "commit_version")
        .agg(
            F.max("protocol.minReaderVersion").alias("reader_version"),
            F.max(array_size("metaData.partitionColumns")).alias("partition_columns"),
        )
    )
    latest_version = F.max("commit_version")
    reader_version = F.max("reader_version")
    missing_commits = latest_version + 1 - count("*")
    problem = (
        when((missing_commits > 0) & is_whole, "missing_commits")
        .when(reader_version > 1, "newer_protocol")
        .when(F.max("partition_columns") > 0, "partitioned")
    )
    return commits_df.groupBy("table_name").agg(
        latest_version.alias("latest_version"),
        missing_commits.alias("missing_commits"),
        reader_version.alias("reader_version"),
        problem.alias("problem"),
    )
