"""Queries on the lake, with data file contents in ``lake_comments`` and commit logs in ``lake_log``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from commentmill.jobs.lake import run_sql
from commentmill.jobs.staging import load_staging
from commentmill.operators import commit_log
from commentmill.operators.profiling import compute_skipping_statistics
from commentmill.plans.common import seed_staging_tables, given_tokenizer, stream_table
from commentmill.runtime.concurrency import run_concurrently
from commentmill.runtime.storage import new_temp_path
from commentmill.sources.streams import LOG_BYTES_PER_BATCH
from commentmill.sources.tables import read_table
from commentmill.streaming.lake_commits import CommitStream

LABEL_BALANCE = """
    SELECT table_name,
           count_if(in_lake) AS lake_rows,
           count_if(in_lake AND labels = :label) AS lake_matches,
           try_divide(lake_matches, lake_rows) AS lake_share,
           count_if(NOT in_lake) AS staging_rows,
           count_if(NOT in_lake AND labels = :label) AS staging_matches,
           try_divide(staging_matches, staging_rows) AS staging_share
    FROM (SELECT table_name, labels, true AS in_lake FROM lake
          UNION ALL
          SELECT table_name, labels, false FROM staged)
    GROUP BY table_name
"""


def _read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_comments")


def _read_commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_log")


def lake_table_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the schema, live files, rows and commits of each logged table at its first and latest version.

    Useful for exploring an unfamiliar lake. The two rows per table show how it has grown and whether its schema
    changed.
    """
    return commit_log.inspect_tables(
        _read_comments(spark, data_dir),
        _read_commit_log(spark, data_dir),
        {"first": 0, "latest": None},
    )


def lake_snapshot_read(
    spark: SparkSession, data_dir: str, version: int = 0
) -> DataFrame:
    """Read the comments in every table as of the given version (time travel).

    This reproduces the input of an earlier load. Later commits are ignored, and directories without a commit log
    produce no rows.
    """
    return commit_log.get_snapshot(
        _read_comments(spark, data_dir), _read_commit_log(spark, data_dir), version
    ).drop("file_name")


def lake_version_diff(
    spark: SparkSession, data_dir: str, before: int = 0, after: int | None = None
) -> DataFrame:
    """Return the comments added, removed or relabelled in each table between two versions.

    Shows what changed in the training data. Rows are compared by content, so file rewrites produce no differences.
    """
    return commit_log.version_diff(
        _read_comments(spark, data_dir),
        _read_commit_log(spark, data_dir),
        before,
        after,
    )


def lake_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files in each table's latest snapshot.

    A file is live if its latest log action is an add. Its version and size come from that action.
    """
    return commit_log.get_live_files(_read_commit_log(spark, data_dir))


def lake_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's operation, metrics and resulting table size.

    Shows which write made a table grow or shrink. Metrics are reported as the writer recorded them, while sizes are
    computed from the add and remove actions.
    """
    return commit_log.get_commit_history(_read_commit_log(spark, data_dir))


def lake_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table's commit log is complete and uses only features that log replay supports.

    The snapshot jobs reject tables with a non-null ``problem``, since reading them could return incorrect rows.
    """
    return commit_log.check_log_integrity(_read_commit_log(spark, data_dir))


def lake_file_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data skipping statistics per file: the row count and each column's min, max and null count.

    Readers can skip files whose value range cannot match their filter. Strings are compared by code point and are
    not truncated.
    """
    return compute_skipping_statistics(
        _read_comments(spark, data_dir),
        commit_log.FILE_KEY,
        {"labels": "label", "comment_text": "text"},
    )


def lake_stale_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find removed and uncommitted files that a plain directory scan would still read.

    The append load ignores the commit log, so these rows, including positive examples, would reach staging even
    though they are not part of the table.
    """
    return commit_log.find_stale_files(
        _read_comments(spark, data_dir), _read_commit_log(spark, data_dir)
    )


def sql_over_lake_and_staging(
    spark: SparkSession, data_dir: str, label: int = 1
) -> DataFrame:
    """Compare each table's row count and label share between lake and staging in one parameterised query.

    A table missing from either layer, or a mismatch in label share, suggests a missed or duplicate load.
    """
    views = {
        "lake": _read_comments(spark, data_dir),
        "staged": read_table(spark, data_dir, "staging_batch"),
    }
    return run_sql(spark, LABEL_BALANCE, views, {"label": label})


def lake_to_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each lake directory, append it to its staging table and return the load audit per table.

    This is the main batch job. The staging tables are seeded from ``staging_batch``. Rows are not filtered or
    deduplicated, so ``rows_inserted`` must equal the source row count.
    """
    lake_root = new_temp_path(spark, "lake")
    _, tokenizer, staging = run_concurrently(
        spark,
        lambda: _read_comments(spark, data_dir).write.parquet(
            lake_root, partitionBy="table_name"
        ),
        lambda: given_tokenizer(spark, data_dir),
        lambda: seed_staging_tables(spark, data_dir),
    )
    return load_staging(lake_root, tokenizer, staging)


def stream_lake_commits_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lake commits into staging and return the staging table, with one row per live comment.

    The load is incremental: only newly added files are tokenized and rows from removed files are deleted, so cost
    scales with commit volume rather than lake size.
    """
    work_dir = new_temp_path(spark, "commit-stream")
    job = CommitStream(
        spark,
        work_dir,
        given_tokenizer(spark, data_dir),
        lambda tables: _read_comments(spark, data_dir),
    )
    job.catch_up(
        stream_table(spark, data_dir, "lake_log", LOG_BYTES_PER_BATCH),
        f"{work_dir}/checkpoint",
    )
    added_version = col("commit_version").alias("added_version")
    return job.staging.read().select(
        "row_id", "table_name", added_version, "labels", "input_ids"
    )
