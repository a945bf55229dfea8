"""Queries that validate and clean staged rows and build production tables from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, size

from commentmill.functions.arrays import to_json_text
from commentmill.jobs.production import (
    build_combined,
    validate_and_build,
    read_label_partition,
    refresh_statistics,
    write_partitioned_by_label,
)
from commentmill.jobs.validation import (
    quarantine_failing_rows,
    validate_files,
    validate_tables,
)
from commentmill.operators.cleaning import (
    clean_rows,
    find_invalid_arrays,
    build_type_report,
)
from commentmill.operators.gate import compare_array_checks
from commentmill.operators.profiling import preview
from commentmill.operators.quality import (
    get_top_unexpected_values,
    find_duplicate_keys,
    build_staging_suite,
)
from commentmill.operators.tokens import with_array_text
from commentmill.plans.common import create_isolated_warehouse, stream_table
from commentmill.runtime.sizing import repartition_if_needed
from commentmill.runtime.storage import qualify_path, new_temp_path
from commentmill.schemas import TOKEN_COLUMNS
from commentmill.sources.records import save_suite
from commentmill.sources.tables import read_table, table_path
from commentmill.streaming.validation import ValidationStream

DECLARED_TYPES = "labels bigint, input_ids array<int>, attention_mask array<int>"


def _read_staging_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_batch")


def _read_staging_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_stream")


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rows with the lowest ids from each staging table.

    Values are neither truncated nor validated, so the preview shows exactly what was loaded.
    """
    return preview(_read_staging_batch(spark, data_dir), "staged_id", by=["table_name"])


def staging_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch staging table against the six-rule suite and write the results.

    Returns one row per table and rule. Columns must be non-null, labels must be 0 or 1, and both arrays must be
    brace-delimited strings of the allowed digits. Every rule is evaluated, so a single run reports all failures.
    """
    return validate_tables(
        _read_staging_batch(spark, data_dir), new_temp_path(spark, "validations")
    )


def staging_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export of the stream staging table against the saved nine-rule suite and write the results.

    Returns one row per file and rule. The arrays must be JSON strings, and three additional rules require ``id`` to
    be non-null, a lowercase UUID and unique within its file.
    """
    staged_df = _read_staging_stream(spark, data_dir)
    output_dir = new_temp_path(spark, "validations")
    save_suite(
        spark, build_staging_suite(staged_df.columns), f"{output_dir}/suite.json"
    )
    return validate_files(
        staged_df, f"{output_dir}/suite.json", f"{output_dir}/results"
    )


def stream_staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all exported rows through the nine-rule suite and return the cumulative results.

    Failures surface as rows arrive rather than after an export. Duplicate ids are detected across files, no matter
    how late the duplicate arrives.
    """
    stream_df = stream_table(spark, data_dir, "staging_stream")
    output_dir = new_temp_path(spark, "validation-stream")
    # Micro-batch size scales with the core count, so partition the state to match.
    job = ValidationStream(
        spark,
        output_dir,
        build_staging_suite(stream_df.columns),
        spark.sparkContext.defaultParallelism,
    )
    job.catch_up(stream_df, f"{output_dir}/checkpoint")
    return job.results()


def failing_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows that fail validation and return one row per record and failed rule.

    Valid and invalid rows are written separately, so valid rows can continue downstream while the rest are repaired.
    Each violation includes the full offending value.
    """
    staged_df = _read_staging_batch(spark, data_dir)
    output_dir = new_temp_path(spark, "quarantine")
    _, quarantined_df = quarantine_failing_rows(
        staged_df, build_staging_suite(staged_df.columns), output_dir
    )
    violations_df = quarantined_df.select(
        "staged_id", "table_name", inline("broken_rules")
    )
    return violations_df.select(
        "staged_id", "column_name", "rule_name", "table_name", "bad_value"
    )


def unexpected_value_counts(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the most frequent unexpected values for each staging table and failed rule.

    Helps distinguish systematic errors, such as a placeholder label, from sporadic corruption.
    """
    staged_df = _read_staging_batch(spark, data_dir)
    return get_top_unexpected_values(
        staged_df, build_staging_suite(staged_df.columns), ["table_name"], top
    )


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids across all exports and whether their contents match.

    A ``content_count`` of 1 means the same record was re-exported. A higher count means different comments share a key.
    """
    return find_duplicate_keys(
        _read_staging_stream(spark, data_dir),
        "id",
        "file_path",
        ["labels", *TOKEN_COLUMNS],
    )


def invalid_array_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose token ids or mask are null, malformed, not an array or empty.

    Any such row causes the gated build to skip its table. ``ids_problem`` and ``mask_problem`` give the failure
    reason for the corresponding JSON column.
    """
    return find_invalid_arrays(
        repartition_if_needed(_read_staging_batch(spark, data_dir))
    )


def array_check_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per staging table by the outcomes of the quality suite, the build's array test and type conversion.

    The three checks accept different inputs, so this exposes rows that pass validation but would still block a
    build or be dropped from it.
    """
    staged_df = repartition_if_needed(_read_staging_batch(spark, data_dir))
    return compare_array_checks(
        staged_df, build_staging_suite(staged_df.columns), ["table_name"]
    )


def type_contract_report(
    spark: SparkSession, data_dir: str, declared: str = DECLARED_TYPES
) -> DataFrame:
    """Report the actual type, declared type and unconvertible value count for each staging table and column.

    This read-only check shows whether the data can conform to the production schema before a build.
    """
    raw_df = spark.read.parquet(table_path(data_dir, "staging_batch"))
    return build_type_report(repartition_if_needed(raw_df), declared, ["table_name"])


def clean_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned staging rows with arrays reserialized as JSON and a shared load timestamp.

    Every production table uses this transformation. Rows that cannot be parsed as arrays of 32-bit integers are
    dropped. Labels are not validated and rows are not deduplicated.
    """
    cleaned_df = clean_rows(
        repartition_if_needed(_read_staging_batch(spark, data_dir))
    ).withColumn("token_count", size("input_ids"))
    columns = [
        "staged_id",
        "table_name",
        "labels",
        *TOKEN_COLUMNS,
        "token_count",
        "loaded_at",
    ]
    return with_array_text(cleaned_df, to_json_text).select(*columns)


def gated_production_build(
    spark: SparkSession, data_dir: str, target: str = "prod"
) -> DataFrame:
    """Build a production table from each valid staging table and return per-table failure counts and status.

    A table is ``skipped`` if it has a null, a label other than 0 or 1 or an invalid array, and ``failed`` if a
    valid array contains non-integers. In both cases the existing production table is left unchanged.
    """
    return validate_and_build(
        _read_staging_batch(spark, data_dir),
        create_isolated_warehouse(spark).clean(target),
    )


def all_staging_to_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one production table from all batch and stream staging and count accepted and rejected rows per source.

    Unlike the gated build, this validates row by row, so a few invalid rows do not block the rest of their table.
    Rejected rows are written with their rejection reason.
    """
    table = create_isolated_warehouse(spark).production_table("all_clean")
    return build_combined(
        _read_staging_batch(spark, data_dir),
        _read_staging_stream(spark, data_dir),
        table,
        f"{table}_rejects",
    )


def label_selective_read(
    spark: SparkSession, data_dir: str, label: int = 1
) -> DataFrame:
    """Write the production table partitioned by label and read back the examples for one label.

    Toxic comments are a small fraction of the table, and partition pruning skips all other files when reading them.
    """
    table = create_isolated_warehouse(spark).production_table("examples")
    write_partitioned_by_label(read_table(spark, data_dir, "training_examples"), table)
    examples_df = with_array_text(
        read_label_partition(spark, table, label), to_json_text
    )
    return examples_df.select("example_id", "labels", *TOKEN_COLUMNS, "loaded_at")


def production_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the production table's column statistics, including approximate distinct counts.

    Returns one row per column from a single scan. Other counts and min/max are exact; arrays use length for min/max.
    """
    table = create_isolated_warehouse(spark).production_table("examples")
    schema = read_table(spark, data_dir, "training_examples").schema
    spark.catalog.createTable(
        table,
        qualify_path(spark, table_path(data_dir, "training_examples")),
        "parquet",
        schema,
    )
    return refresh_statistics(spark, table, ["example_id", "labels", *TOKEN_COLUMNS])
