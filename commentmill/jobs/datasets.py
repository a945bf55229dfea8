"""Jobs that export training sets, split them into padded mini-batches, or build them directly from raw CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from commentmill.functions.wordpiece import WordPiece
from commentmill.jobs.ingest import ingest_files, read_csv_folder
from commentmill.jobs.production import validate_and_build
from commentmill.jobs.reports import per_table
from commentmill.jobs.staging import staged_rows
from commentmill.model.settings import TrainingSettings
from commentmill.operators.batches import padded_batches
from commentmill.operators.csv_records import CsvFiles
from commentmill.operators.ordering import Ordering
from commentmill.operators.splits import epoch_ordering, split_exact, with_content_ids
from commentmill.operators.tokens import (
    positives,
    token_count,
    token_sum,
    with_typed_arrays,
)
from commentmill.runtime import storage
from commentmill.runtime.concurrency import run_concurrently
from commentmill.runtime.sizing import collect_table_names
from commentmill.schemas import TOKEN_COLUMNS
from commentmill.sources.exports import (
    read_training_set,
    write_training_set,
    write_training_sets,
)
from commentmill.sources.lake import Lake
from commentmill.sources.warehouse import Warehouse


def export_training_set(production_df: DataFrame, output_folder: str) -> DataFrame:
    """Export a production table's training columns as CSV, overwriting any previous export, and read them back."""
    write_training_set(production_df, output_folder)
    return read_training_set(production_df.sparkSession, output_folder)


def to_examples(df: DataFrame) -> DataFrame:
    """Select ``example_id``, ``labels`` and typed token arrays from a production table or its export.

    If ``example_id`` is missing, it is derived from row content and the result is materialized for later passes.
    """
    if "example_id" in df.columns:
        return with_typed_arrays(df.select("example_id", "labels", *TOKEN_COLUMNS))
    keyed_df = with_content_ids(with_typed_arrays(df.select("labels", *TOKEN_COLUMNS)))
    return storage.materialize_to_parquet(
        keyed_df, storage.new_temp_path(df.sparkSession, "examples")
    )


def prepare_batches(
    df: DataFrame, output_folder: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Write ``train`` and ``val`` splits as padded mini-batches under a new folder, shuffling the training split.

    Returns both splits as written, with ``split_name``, ``batch_no``, ``slot_no`` and ``width``.
    """
    examples_df = to_examples(df)
    split_df = split_exact(
        examples_df, val_share=settings.val_share, seed=settings.seed
    )
    orderings = {
        "train": epoch_ordering(examples_df, "example_id", settings.seed, epoch_no=1),
        "val": Ordering.ascending(examples_df, col("example_id")),
    }

    def write_split(name: str) -> DataFrame:
        batches_df = padded_batches(
            split_df.filter(col("split_name") == name),
            orderings[name],
            settings.batch_size,
        )
        columns = [
            "example_id",
            "labels",
            "split_name",
            "batch_no",
            "slot_no",
            "width",
            *TOKEN_COLUMNS,
        ]
        return storage.materialize_to_parquet(
            batches_df.select(*columns), f"{output_folder}/{name}"
        )

    train_df, val_df = run_concurrently(
        df.sparkSession, lambda: write_split("train"), lambda: write_split("val")
    )
    return train_df.union(val_df)


def folder_to_training_sets(
    spark: SparkSession,
    source_folder: str,
    tokenizer: WordPiece,
    lake_root: str,
    warehouse: Warehouse,
    output_folder: str,
) -> DataFrame:
    """Run the full batch pipeline on a folder of CSV files; see ``files_to_training_sets``."""
    return files_to_training_sets(
        read_csv_folder(spark, source_folder),
        tokenizer,
        lake_root,
        warehouse,
        output_folder,
    )


def files_to_training_sets(
    csv_files: CsvFiles,
    tokenizer: WordPiece,
    lake_root: str,
    warehouse: Warehouse,
    output_folder: str,
) -> DataFrame:
    """Load each CSV file through the lake, staging and validated production layers, and export its training set.

    Returns one row per file: ``status`` (``unreadable``, ``skipped`` if validation failed, or ``exported``),
    ``staged_rows``, and counts computed from the export. Each stage runs as one Spark job for all files.
    """
    ingest_report_df = ingest_files(csv_files, lake_root).select(
        "table_name", col("status").alias("ingest_status")
    )
    ingested_tables = collect_table_names(
        ingest_report_df.filter(col("ingest_status") == "written")
    )

    staging_tables = warehouse.staging
    clean_tables = warehouse.clean()
    staging_tables.replace(
        staged_rows(Lake(warehouse.spark, lake_root, ingested_tables).rows, tokenizer),
        ingested_tables,
    )
    build_report_df = validate_and_build(
        staging_tables.read(ingested_tables), clean_tables, ingested_tables
    )
    built_tables = collect_table_names(build_report_df.filter(col("status") == "built"))

    exported_df = with_typed_arrays(
        write_training_sets(
            clean_tables.read(built_tables), built_tables, output_folder
        )
    )
    aggregations = [
        count("*").alias("exported_rows"),
        positives(),
        token_count(),
        token_sum(),
    ]
    status = when(col("status") == "built", "exported").otherwise(
        coalesce("status", lit("unreadable"))
    )
    return (
        ingest_report_df.join(build_report_df, "table_name", "left")
        .select(
            "table_name",
            status.alias("status"),
            col("source_rows").alias("staged_rows"),
        )
        .join(
            per_table(
                built_tables, exported_df.groupBy("table_name").agg(*aggregations)
            ),
            "table_name",
            "left",
        )
    )
