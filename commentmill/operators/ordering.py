"""Global row numbers and running totals without sorting an entire table or group in a single task.

Rows are range-partitioned into consecutive buckets. Each bucket is sorted independently, then offset using
aggregates of the preceding buckets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from commentmill.functions.arrays import collection_literal
from commentmill.functions.scores import is_finite
from commentmill.runtime.sizing import collect_bounded

_MAX_BUCKET_BITS = 16
_BUCKETS_PER_TASK = 8
_SAMPLES_PER_BUCKET = 64


def _bucket_bits(spark: SparkSession) -> int:
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(_MAX_BUCKET_BITS, (_BUCKETS_PER_TASK * num_tasks - 1).bit_length())


def bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets to use at the cluster's current parallelism."""
    return 1 << _bucket_bits(spark)


def _estimate_bucket_bounds(
    df: DataFrame, num_buckets: int, row_count: int | None
) -> list[float]:
    """Estimate balanced bucket boundaries for a column from a fixed-size random sample, as range partitioning does.

    The boundaries only affect load balancing, never results. A quantile sketch at this resolution would cost
    megabytes per input task, all merged on a single node.
    """
    sample_size = num_buckets * _SAMPLES_PER_BUCKET
    total = df.count() if row_count is None else row_count
    sample = collect_bounded(
        df.sample(sample_size / max(total, sample_size), seed=0),
        2 * sample_size,
        "probes",
    )
    values = np.sort(sample[0].to_numpy())
    return (
        values[np.arange(1, num_buckets) * len(values) // num_buckets].tolist()
        if len(values)
        else []
    )


@dataclass(frozen=True, eq=False)
class Ordering:
    """Sort keys and a bucket number that is non-decreasing in sort order."""

    bucket: Column
    keys: Sequence[Column]

    @classmethod
    def ascending(
        cls, df: DataFrame, value: Column, row_count: int | None = None
    ) -> "Ordering":
        """Order by a numeric value, bucketed by its quantiles in ``df`` to stay balanced for any distribution.

        Pass ``row_count``, if known, to avoid an extra scan to count the rows.
        """
        bits = _bucket_bits(df.sparkSession)
        number = value.cast("double")
        bounds = collection_literal(
            _estimate_bucket_bounds(
                df.filter(is_finite(number)).select(number), 1 << bits, row_count
            ),
            "array<double>",
        )
        strides = lit([1 << bit for bit in reversed(range(bits))])

        def bisect_step(index: Column, stride: Column) -> Column:
            return when(
                get(bounds, index + stride - 1) <= number, index + stride
            ).otherwise(index)

        return cls(aggregate(strides, lit(0), bisect_step), [value])

    @classmethod
    def shuffled(
        cls, spark: SparkSession, key: Column, *seed: Column | int | str
    ) -> "Ordering":
        """Return a pseudo-random ordering that depends only on the seed and each row's unique key."""
        bits = _bucket_bits(spark)
        key_hash = seeded_hash(key, *seed)
        return cls(shiftright(key_hash, 64 - bits) + (1 << (bits - 1)), [key_hash, key])


def seeded_hash(key: Column, *seed: Column | int | str) -> Column:
    """Hash each key to a uniform 64-bit integer. Unlike ``rand``, this is deterministic across task retries."""
    return xxhash64(*map(lit, seed), key)


def compute_bucket_offsets(df: DataFrame, ordering: Ordering) -> list[int]:
    """Return the starting row offset of each bucket, followed by the total row count."""
    counts_df = df.groupBy(ordering.bucket.alias("bucket")).count()
    sizes = dict(
        zip(
            *collect_bounded(counts_df, 1 << _MAX_BUCKET_BITS, "buckets")
            .to_pydict()
            .values()
        )
    )
    return [
        0,
        *accumulate(
            sizes.get(bucket, 0) for bucket in range(max(sizes, default=-1) + 1)
        ),
    ]


def number_rows(df: DataFrame, ordering: Ordering) -> tuple[DataFrame, int]:
    """Add ``position_no``, a zero-based global row number, and also return the total row count."""
    offsets = compute_bucket_offsets(df, ordering)
    return (
        with_positions(with_buckets(df, ordering), ordering, offsets).drop("_bucket"),
        offsets[-1],
    )


def with_buckets(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Add ``_bucket``, each row's bucket number under ``ordering``."""
    return df.withColumn("_bucket", ordering.bucket.cast("int"))


def with_positions(
    bucketed_df: DataFrame, ordering: Ordering, offsets: Sequence[int]
) -> DataFrame:
    """Add ``position_no`` to complete buckets, given ``compute_bucket_offsets`` of the full dataset."""
    row_in_bucket = row_number().over(
        Window.partitionBy("_bucket").orderBy(*ordering.keys)
    )
    offset = get(collection_literal(offsets, "array<bigint>"), col("_bucket"))
    return bucketed_df.withColumn("position_no", offset + row_in_bucket - 1)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    ordering: Ordering,
    so_far: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
    before: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add inclusive (``so_far``) and exclusive (``before``) running sums, and totals (``overall``), per group.

    Totals from other buckets are unioned in as an offset row that sorts first in each bucket, which avoids a join.
    ``df`` is read twice; checkpoint it first if it is expensive to compute.
    """
    overall, before = overall or {}, before or {}
    sum_cols = [*so_far, *overall, *before]
    bucketed_df = df.withColumns(
        {**so_far, **overall, **before, "_bucket": ordering.bucket}
    )

    group_window = Window.partitionBy(*by).orderBy("_bucket")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*by, "_bucket")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumns(
            {
                name: F.sum(name).over(
                    full_window if name in overall else preceding_window
                )
                for name in sum_cols
            }
        )
    )

    data_df = bucketed_df.withColumns(
        {"_is_row": lit(True), **{name: lit(None) for name in overall}}
    )
    bucket_window = Window.partitionBy(*by, "_bucket").orderBy(
        col("_is_row").asc_nulls_first(), *ordering.keys
    )
    inclusive_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    exclusive_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        data_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(
                    exclusive_window if name in before else inclusive_window
                )
                for name in sum_cols
            }
        )
        .fillna(0, list(before))
        .filter("_is_row")
        .drop("_is_row", "_bucket")
    )
