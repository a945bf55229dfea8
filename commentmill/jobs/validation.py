"""Run data quality suites on staging tables and exported files, and persist the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, when

from commentmill import schemas
from commentmill.operators.quality import (
    Suite,
    build_staging_suite,
    validate,
    with_failed_rules,
)
from commentmill.runtime import storage
from commentmill.sources.exports import (
    STREAM_EXPORT_PATTERN,
    filter_by_file_path,
    read_files,
)
from commentmill.sources.records import append_results, load_suite, save_suite


def validate_tables(staged_df: DataFrame, results_folder: str) -> DataFrame:
    """Validate each ``table_name`` against the staging suite for its columns and append the results to a table."""
    return append_results(
        validate(staged_df, build_staging_suite(staged_df.columns), ["table_name"]),
        results_folder,
    )


def validate_folder(
    spark: SparkSession,
    folder: str,
    suite_path: str,
    results_folder: str,
    name_pattern: str = STREAM_EXPORT_PATTERN,
    file_format: str = "csv",
    schema: str = schemas.STREAM_STAGED,
) -> DataFrame:
    """Validate each matching CSV or Parquet file under a folder against a saved suite and store the results.

    If ``suite_path`` does not exist yet, a staging suite is first built for the schema and saved there.
    """
    records = read_files(spark, folder, schema, file_format)
    if not storage.exists(spark, suite_path):
        save_suite(spark, build_staging_suite(records.columns), suite_path)
    return validate_files(records, suite_path, results_folder, name_pattern)


def validate_files(
    records: DataFrame,
    suite_path: str,
    results_folder: str,
    name_pattern: str = STREAM_EXPORT_PATTERN,
) -> DataFrame:
    """Validate each matching ``file_path`` separately against a saved suite and append the results to a table."""
    suite = load_suite(records.sparkSession, suite_path)
    return append_results(
        validate(filter_by_file_path(records, name_pattern), suite, ["file_path"]),
        results_folder,
    )


def quarantine_failing_rows(
    df: DataFrame, suite: Suite, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write each row once, to ``verdict=passed`` or ``verdict=quarantined`` in a new folder.

    Returns both partitions. Quarantined rows include their ``broken_rules``.
    """
    verdict = when(size("broken_rules") == 0, "passed").otherwise("quarantined")
    validated_df = with_failed_rules(df, suite).withColumn("verdict", verdict)
    validated_df.write.parquet(output_folder, partitionBy="verdict")
    written_df = df.sparkSession.read.schema(validated_df.schema).parquet(
        storage.escape_glob(output_folder)
    )
    passed_df, quarantined_df = (
        written_df.filter(written_df.verdict == name).drop("verdict")
        for name in ("passed", "quarantined")
    )
    return passed_df.drop("broken_rules"), quarantined_df
