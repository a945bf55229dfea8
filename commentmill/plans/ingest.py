"""Queries on the raw CSV files in the landing directory, stored line by line in ``csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from commentmill import schemas
from commentmill.jobs.datasets import files_to_training_sets
from commentmill.jobs.ingest import append_by_column_name, ingest_files
from commentmill.operators.csv_records import CsvFiles, parse_csv
from commentmill.plans.common import create_isolated_warehouse, given_tokenizer
from commentmill.runtime.storage import new_temp_path
from commentmill.sources.tables import read_table


def _read_csv_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return parse_csv(read_table(spark, data_dir, "csv_lines"))


def csv_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readable CSV files into typed records, preserving line breaks in quoted fields.

    Columns are resolved by header name. Empty fields, NA, null and non-integer labels become null. A file with an
    unclosed quote or a record with too many fields is skipped, since none of its rows can be trusted.
    """
    return _read_csv_files(spark, data_dir).typed(schemas.COMMENT)


def csv_folder_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV file into its own lake table and return the load status and table statistics per file.

    This is the first step for newly labelled data. An unreadable file gets status ``failed`` and null counts, and
    does not block the other files.
    """
    return ingest_files(
        _read_csv_files(spark, data_dir), new_temp_path(spark, "lake")
    ).drop("reason")


def csv_append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append CSV records to an empty comment table by column name and return appended and rejected counts per file.

    This loads the operational table whose changes the streaming jobs consume. Records with a non-integer label are
    quarantined, and files missing any of the table's columns are skipped entirely.
    """
    table = create_isolated_warehouse(spark).production_table("comments")
    spark.sql(f"CREATE TABLE {table} ({schemas.COMMENT}) USING parquet")
    return append_by_column_name(
        _read_csv_files(spark, data_dir), table, new_temp_path(spark, "rejects")
    )


def csv_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each CSV file through the lake, staging, production and export stages and return its status.

    Checks in one call whether incoming data is ready for training. The status is ``exported``, ``skipped`` (at
    least one label is not 0 or 1) or ``unreadable``.
    """
    csv_files = _read_csv_files(spark, data_dir)
    tokenizer = given_tokenizer(spark, data_dir)
    lake_root = new_temp_path(spark, "lake")
    export_root = new_temp_path(spark, "exports")
    return files_to_training_sets(
        csv_files, tokenizer, lake_root, create_isolated_warehouse(spark), export_root
    )
