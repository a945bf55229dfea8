"""Build typed production tables from staging and optimize them for reads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import AtomicType

from commentmill import schemas
from commentmill.jobs.reports import per_table
from commentmill.operators import gate
from commentmill.operators.cleaning import clean_rows
from commentmill.operators.profiling import compute_column_statistics
from commentmill.operators.tokens import positives, token_count
from commentmill.runtime import storage
from commentmill.runtime.concurrency import run_concurrently
from commentmill.runtime.sizing import repartition_if_needed, collect_table_names
from commentmill.sources.exports import STREAM_EXPORT_PATTERN, filter_by_file_path
from commentmill.sources.warehouse import TableSet, Warehouse

_STAGED_COLUMNS = ["labels", *schemas.TOKEN_COLUMNS]
_SOURCE_COLUMNS = ["origin", "source_name"]
# Each build task writes one file per table and label.
_MIN_BYTES_PER_WRITER = 1 << 20


def build_production(warehouse: Warehouse, target: str = "prod") -> DataFrame:
    """Validate all staging tables and build those that pass into ``dev`` or ``prod``; see ``validate_and_build``."""
    staging = warehouse.staging
    return validate_and_build(staging.read(), warehouse.clean(target), staging.names())


def validate_and_build(
    staged_df: DataFrame, clean_tables: TableSet, known_tables: Sequence[str] = ()
) -> DataFrame:
    """Validate each ``table_name``, overwrite the clean table for each that passes, and validate the output.

    Returns one row per table with its failure counts, its ``status`` and, if it was built, its new size. Tables
    that are not built are left unchanged. ``known_tables`` lists tables to include even if they have no rows.
    """
    source_counts = per_table(
        known_tables, gate.count_source_test_failures(repartition_if_needed(staged_df))
    )
    source_results = storage.checkpoint_df(gate.with_build_status(source_counts))
    tables_to_build = collect_table_names(
        source_results.filter(col("status") == "built")
    )

    valid_df = staged_df.filter(col("table_name").isin(tables_to_build)).select(
        "table_name", *_STAGED_COLUMNS
    )
    clean_tables.replace(
        clean_rows(
            repartition_if_needed(valid_df, min_task_bytes=_MIN_BYTES_PER_WRITER),
            strict=True,
        ),
        tables_to_build,
    )

    output_results, _ = run_concurrently(
        clean_tables.spark,
        lambda: storage.checkpoint_df(
            per_table(
                tables_to_build,
                gate.count_output_test_failures(clean_tables.read(tables_to_build)),
            )
        ),
        lambda: clean_tables.analyze(tables_to_build, ["labels"]),
    )
    if failure := output_results.filter(gate.fails_any(gate.OUTPUT_TESTS)).first():
        raise RuntimeError(f"a built table fails its tests: {failure.asDict()}")
    return source_results.join(
        output_results.drop(*gate.OUTPUT_TESTS), "table_name", "left"
    )


def build_combined(
    batch_df: DataFrame, stream_exports: DataFrame, table: str, rejects_table: str
) -> DataFrame:
    """Overwrite a production table with the valid rows from all staging tables and stream exports.

    Rejected rows overwrite ``rejects_table``, with their ``reason``. Both tables include ``origin`` and
    ``source_name``. Returns per-source counts computed from the two written tables.
    """
    spark = batch_df.sparkSession
    exports_df = filter_by_file_path(stream_exports, STREAM_EXPORT_PATTERN)
    staged_df = _with_source(batch_df, "batch", "table_name").union(
        _with_source(exports_df, "stream", "file_path")
    )
    valid_df = gate.get_accepted_rows(repartition_if_needed(staged_df))
    rejected_df = gate.get_rejected_rows(staged_df).select(
        *_SOURCE_COLUMNS, "reason", *_STAGED_COLUMNS
    )
    schemas.validate_schema(valid_df.drop(*_SOURCE_COLUMNS), schemas.PRODUCTION)
    run_concurrently(
        spark,
        lambda: write_partitioned_by_label(valid_df, table),
        lambda: rejected_df.write.saveAsTable(rejects_table, mode="overwrite"),
    )

    reason = col("reason")
    reasons_df = spark.table(rejects_table).select(*_SOURCE_COLUMNS, reason)
    return (
        spark.table(table)
        .unionByName(reasons_df, allowMissingColumns=True)
        .groupBy(*_SOURCE_COLUMNS)
        .agg(
            count("*").alias("source_rows"),
            count_if(reason == "bad_arrays").alias("bad_array_rows"),
            count_if(reason == "bad_label").alias("bad_label_rows"),
            count_if(reason.isNull()).alias("kept_rows"),
            positives(),
            token_count(),
        )
    )


def _with_source(df: DataFrame, origin: str, name_column: str) -> DataFrame:
    return df.select(
        lit(origin).alias("origin"),
        col(name_column).alias("source_name"),
        *_STAGED_COLUMNS,
    )


def write_partitioned_by_label(examples: DataFrame, table: str) -> None:
    """Overwrite a catalog table, partitioned by label. There is no shuffle, so label skew is not a bottleneck."""
    examples.write.saveAsTable(table, mode="overwrite", partitionBy="labels")


def read_label_partition(spark: SparkSession, table: str, label: int) -> DataFrame:
    """Read one label's rows from a table written by ``write_partitioned_by_label``. Other partitions are pruned."""
    return spark.table(table).filter(col("labels") == label)


def refresh_statistics(
    spark: SparkSession, table: str, columns: list[str] | None = None
) -> DataFrame:
    """Recompute a table's column statistics, overwrite ``<table>_statistics`` and return them.

    Also runs ``ANALYZE TABLE`` for the query optimizer on the column types it supports, which excludes arrays.
    """
    df = spark.table(table)
    columns = columns or df.columns
    compute_column_statistics(df, columns).write.saveAsTable(
        f"{table}_statistics", mode="overwrite"
    )
    scalar_columns = ", ".join(
        f"`{name}`"
        for name in columns
        if isinstance(df.schema[name].dataType, AtomicType)
    )
    spark.sql(
        f"ANALYZE TABLE {table} COMPUTE STATISTICS"
        + (f" FOR COLUMNS {scalar_columns}" if scalar_columns else "")
    )
    return spark.table(f"{table}_statistics")
