"""CSV exports of tokenized rows. Values contain no line breaks, so Spark's built-in reader can split the files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from commentmill import schemas
from commentmill.functions.arrays import to_json_text
from commentmill.operators.tokens import with_array_text
from commentmill.runtime import storage
from commentmill.runtime.sizing import collect_table_names

TRAINING_COLUMNS = ["input_ids", "attention_mask", "labels"]
# Each export has its own subfolder, so overwriting it does not affect the rest of the output folder.
EXPORT_FOLDER = "training_set"
EXPORTS_FOLDER = "training_sets"
STREAM_EXPORT = "streaming.csv"
STREAM_EXPORT_PATTERN = f".*{re.escape(STREAM_EXPORT)}"
_CSV_OPTIONS = {"header": True, "escape": '"'}


def write_training_set(examples: DataFrame, output_folder: str) -> None:
    """Export the three training columns with arrays serialized as JSON, overwriting any previous export."""
    df = with_array_text(examples.select(*TRAINING_COLUMNS), to_json_text)
    df.write.csv(f"{output_folder}/{EXPORT_FOLDER}", "overwrite", **_CSV_OPTIONS)


def read_training_set(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read an exported training set, leaving arrays as JSON strings."""
    path = storage.escape_glob(f"{output_folder}/{EXPORT_FOLDER}")
    return spark.read.csv(
        path,
        schemas.TRAINING_EXPORT,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def write_training_sets(
    examples: DataFrame, table_names: Sequence[str], output_folder: str
) -> DataFrame:
    """Overwrite each named table's export partition in a single job, and read the exported rows back."""
    folder = f"{output_folder}/{EXPORTS_FOLDER}"
    df = with_array_text(examples.select(*TRAINING_COLUMNS, "table_name"), to_json_text)
    writer = df.write.partitionBy("table_name").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.csv(folder, "overwrite", **_CSV_OPTIONS)
    header_writer = df.drop("table_name").limit(0).write
    for empty_table in set(table_names) - set(collect_table_names(examples)):
        header_writer.csv(
            f"{folder}/{storage.format_partition_folder('table_name', empty_table)}",
            "overwrite",
            **_CSV_OPTIONS,
        )
    exported = examples.sparkSession.read.csv(
        storage.escape_glob(folder), df.schema, mode="FAILFAST", **_CSV_OPTIONS
    )
    return exported.fillna("", "table_name").filter(
        col("table_name").isin(list(table_names))
    )


def write_stream_export(staging_df: DataFrame, output_folder: str) -> None:
    """Export the stream staging table as ``streaming.csv`` in a folder that has none yet."""
    columns = schemas.column_names(schemas.STREAM_STAGED)
    staging_df.select(*columns).write.csv(
        f"{output_folder}/{STREAM_EXPORT}", **_CSV_OPTIONS
    )


def read_files(
    spark: SparkSession, folder: str, schema: str, file_format: str = "csv"
) -> DataFrame:
    """Recursively read the CSV or Parquet files under a folder, adding a relative ``file_path`` column.

    A Spark output folder of ``part-`` files is treated as a single file. Filters on ``file_path`` are pushed down
    to the file listing, so non-matching files are never opened.
    """
    options = {**_CSV_OPTIONS, "enforceSchema": False} if file_format == "csv" else {}
    df = spark.read.load(
        storage.escape_glob(folder),
        file_format,
        schema,
        recursiveFileLookup=True,
        **options,
    )
    return df.withColumn(
        "file_path",
        regexp_replace(storage.relative_path_column(spark, folder), "/part-[^/]*$", ""),
    )


def filter_by_file_path(df: DataFrame, path_pattern: str) -> DataFrame:
    """Keep rows whose ``file_path`` fully matches a regular expression."""
    return df.filter(col("file_path").rlike(rf"(?s)\A(?:{path_pattern})\z"))
