"""Ingest raw CSV files from a landing folder into the lake or an operational table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, left, length, lit, when

from commentmill import schemas
from commentmill.jobs.lake import upload_lake
from commentmill.jobs.reports import comment_counts, per_table
from commentmill.operators.csv_records import (
    CSV_ENDING,
    CsvFiles,
    cast_cell,
    has_columns,
    parse_csv,
)
from commentmill.runtime import storage
from commentmill.runtime.concurrency import run_concurrently
from commentmill.runtime.sizing import MAX_TABLES, collect_bounded, create_local_df
from commentmill.sources.lake import Lake, replace_tables, withdraw_tables
from commentmill.sources.records import append_results
from commentmill.sources.text_lines import read_lines


def read_csv_folder(spark: SparkSession, folder: str) -> CsvFiles:
    """Parse a folder's ``.csv`` files, non-recursively. Zero-byte files have no header and are marked unreadable."""
    parsed = parse_csv(read_lines(spark, folder, f"*{CSV_ENDING}"))
    empty_files = storage.list_empty_files(spark, folder, f"*{CSV_ENDING}")
    empty_files_df = create_local_df(
        spark,
        [(name, "empty file") for name in empty_files],
        "file_name string, problem string",
    )
    return CsvFiles(
        parsed.files.unionByName(empty_files_df, allowMissingColumns=True),
        parsed.records,
    )


def ingest_folder(
    spark: SparkSession,
    source_folder: str,
    lake_root: str,
    file_format: str = "parquet",
    upload_to: str | None = None,
) -> DataFrame:
    """Load each CSV file in a folder into its own lake table and return a per-file report.

    ``file_format`` is parquet or orc. If ``upload_to`` is set, the tables also replace their copies under that root.
    """
    return ingest_files(
        read_csv_folder(spark, source_folder), lake_root, file_format, upload_to
    )


def ingest_files(
    csv: CsvFiles,
    lake_root: str,
    file_format: str = "parquet",
    upload_to: str | None = None,
) -> DataFrame:
    """Overwrite the lake table named after each readable file, and mark the tables of unreadable files as withdrawn.

    Returns one row per file: ``table_name``, ``status`` (``written`` or ``failed``), the failure ``reason``,
    and counts computed from the written table, or from its uploaded copy if ``upload_to`` is set.
    """
    spark = csv.files.sparkSession
    table_name = left("file_name", length("file_name") - len(CSV_ENDING)).alias(
        "table_name"
    )
    files = collect_bounded(
        csv.files.select(table_name, "has_data", "problem"), MAX_TABLES, "CSV files"
    ).to_pylist()
    readable = {
        file["table_name"]: file["has_data"] for file in files if not file["problem"]
    }
    unreadable = {
        file["table_name"]: file["problem"] for file in files if file["problem"]
    }

    comments_df = csv.typed(schemas.COMMENT).select("*", table_name).drop("file_name")
    replace_tables(comments_df, readable, lake_root, file_format)
    withdraw_tables(spark, lake_root, unreadable, file_format)
    if upload_to:
        upload_lake(Lake(spark, lake_root, readable | unreadable), upload_to)

    statuses = [(name, "written", None) for name in readable]
    statuses += [(name, "failed", error) for name, error in unreadable.items()]
    counts_df = (
        Lake(spark, upload_to or lake_root, readable)
        .rows.groupBy("table_name")
        .agg(*comment_counts())
    )
    report_df = create_local_df(
        spark, statuses, "table_name string, status string, reason string"
    )
    return report_df.join(per_table(readable, counts_df), "table_name", "left")


def append_folder(
    spark: SparkSession, source_folder: str, table: str, rejects_folder: str
) -> DataFrame:
    """Append the records in a folder's CSV files to a catalog table, matching columns by name."""
    return append_by_column_name(
        read_csv_folder(spark, source_folder), table, rejects_folder
    )


def append_by_column_name(csv: CsvFiles, table: str, rejects_folder: str) -> DataFrame:
    """Append records to a table of labelled rows, selecting and casting columns to match the table's schema.

    Records with a value that cannot be cast go to ``rejects_folder`` with their file, line and reason. Returns one
    row per file with its ``status`` (``unreadable``, ``missing_column`` or ``appended``) and counts.
    """
    target_schema = csv.files.sparkSession.table(table).schema
    cast_columns = {
        field.name: cast_cell(col(field.name), field.dataType)
        for field in target_schema
    }
    cast_errors = [
        when(
            col(name).isNotNull() & value.isNull(),
            f"{name} is no {target_schema[name].dataType.simpleString()}",
        )
        for name, value in cast_columns.items()
    ]
    records = csv.cells(target_schema.names, require_all=True).withColumn(
        "reason", concat_ws("; ", *cast_errors)
    )
    is_valid = col("reason") == ""
    run_concurrently(
        records.sparkSession,
        lambda: records.filter(is_valid)
        .select(*cast_columns.values())
        .write.insertInto(table),
        lambda: append_results(records.filter(~is_valid), rejects_folder),
    )

    counts_df = records.groupBy("file_name").agg(
        count_if(is_valid).alias("appended_rows"),
        count_if(~is_valid).alias("rejected_rows"),
        count_if(is_valid & (cast_columns.get("labels", lit(None)) == 1)).alias(
            "positives"
        ),
    )
    status = (
        when(col("problem").isNotNull(), "unreadable")
        .when(~has_columns(target_schema.names), "missing_column")
        .otherwise("appended")
    )
    return (
        csv.files.select("file_name", status.alias("status"))
        .join(counts_df, "file_name", "left")
        .fillna(0)
    )
