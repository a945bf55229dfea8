"""Size-aware helpers for collecting, broadcasting and repartitioning DataFrames and slicing Arrow batches."""

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    count,
    explode,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from commentmill.runtime import storage

MAX_TABLES = 100_000
MAX_FILES = 5_000_000
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 << 20
# Minimum size of a Spark file split.
_MIN_SPLIT_BYTES = 4 << 20
# A scan of this many files has enough parallelism, and fetching metadata for each would be too slow.
_MAX_FILES_TO_INSPECT = 256
# Intermediate arrays are many times larger than the input text, so tasks process batches in slices of about this size.
SLICE_BYTES = 1 << 19
# Added to each row's text size so that slices of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 128


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table. Raise ``ValueError`` rather than truncate if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return table


def collect_table_names(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``table_name`` values for per-table catalog and directory operations."""
    return sorted(
        collect_bounded(df.select("table_name").distinct(), MAX_TABLES, "tables")[
            0
        ].to_pylist()
    )


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_text_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is within the row and text size limits.

    Larger inputs fall back to a shuffle join. Non-numeric columns are measured by their byte length as strings.
    """
    non_numeric_cols = [
        df[i]
        for i, field in enumerate(df.schema)
        if not isinstance(field.dataType, NumericType)
    ]
    size_exprs = [
        coalesce(F.sum(octet_length(col.cast("string"))), lit(0))
        for col in non_numeric_cols
    ]
    ((n_rows, *text_bytes),) = df.agg(count("*"), *size_exprs).collect()
    return (
        broadcast(df)
        if n_rows <= max_rows and sum(text_bytes) <= max_text_bytes
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it appears in the plan as a local relation of known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_if_needed(
    df: DataFrame, stored_as: DataFrame | None = None, min_task_bytes: int = 1
) -> DataFrame:
    """Repartition before expensive per-row work if the scan has too few splits to use every core.

    Large inputs already have enough tasks and are returned without a shuffle. For a stream, pass its backing table
    as ``stored_as`` to estimate the size. Increase ``min_task_bytes`` when each task writes many files.
    """
    spark = df.sparkSession
    scan_df = df if stored_as is None else stored_as
    parallelism = spark.sparkContext.defaultParallelism
    if storage.count_input_files(scan_df) >= min(parallelism, _MAX_FILES_TO_INSPECT):
        return df
    file_sizes = {
        path: storage.get_size_in_bytes(spark, path)
        for path in storage.get_input_files(scan_df)
    }
    n_splits = sum(
        _count_file_splits(spark, path, size) for path, size in file_sizes.items()
    )
    target_partitions = min(parallelism, sum(file_sizes.values()) // min_task_bytes)
    return df.repartition(target_partitions) if n_splits < target_partitions else df


def _count_file_splits(spark: SparkSession, path: str, size: int) -> int:
    """Return how many tasks can read a file in parallel. A Parquet row group cannot be split across tasks."""
    n_splits = math.ceil(size / _MIN_SPLIT_BYTES)
    return (
        min(n_splits, storage.count_row_groups(spark, path))
        if n_splits > 1 and path.endswith(".parquet")
        else n_splits
    )


def compute_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return contiguous row slices of about ``slice_bytes`` each. A slice may be larger if its last string is long."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    start_indices = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*start_indices.tolist(), len(texts)])
    ]


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Spark does not push predicates on a generator's output below the generator.
    """
    return explode(array(expr))
