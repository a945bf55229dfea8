"""Table profiling: previews, column statistics and content fingerprints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    md5,
    percentile_approx,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType

from commentmill.functions.arrays import to_json_text


def preview(
    df: DataFrame, order_by: str, limit: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows, overall or per group. Each task emits only its local top rows."""
    if not by:
        return df.orderBy(order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def compute_skipping_statistics(
    df: DataFrame, by: Sequence[str], column_aliases: Mapping[str, str]
) -> DataFrame:
    """Compute each group's ``row_count``, plus ``min_<alias>``, ``max_<alias>`` and ``null_<alias>s`` per column."""
    agg_exprs = [F.count("*").alias("row_count")]
    for column, alias in column_aliases.items():
        agg_exprs += [
            F.min(column).alias(f"min_{alias}"),
            F.max(column).alias(f"max_{alias}"),
            count_if(col(column).isNull()).alias(f"null_{alias}s"),
        ]
    return df.groupBy(*by).agg(*agg_exprs)


def compute_column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with row and null counts, min, max and approximate distinct count, in a single scan.

    Min and max use the value for integers and the length for arrays and strings. They are null for other types.
    """

    def build_stats(name: str) -> Column:
        value = col(name)
        match df.schema[name].dataType:
            case IntegralType():
                value_or_length = value
            case ArrayType():
                value_or_length = array_size(value)
            case StringType():
                value_or_length = length(value)
            case _:
                value_or_length = lit(None)
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)))
        return struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            F.min(value_or_length.cast("bigint")).alias("min_value"),
            F.max(value_or_length.cast("bigint")).alias("max_value"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return df.agg(array(*map(build_stats, columns)).alias("columns")).select(
        inline("columns")
    )


def fingerprint() -> Column:
    """Return an aggregate checksum of training examples that is independent of row order and file layout.

    The checksum is the exact sum of a 60-bit digest per example, so duplicates count and no examples are shuffled.
    """
    arrays = [to_json_text(col("input_ids")), to_json_text(col("attention_mask"))]
    digest = conv(
        substring(md5(concat_ws("|", *arrays, col("labels").cast("string"))), 1, 15),
        16,
        10,
    )
    return coalesce(
        F.sum(digest.cast("decimal(38, 0)")).cast("string"), lit("0")
    ).alias("fingerprint")


def estimate_percentiles(
    df: DataFrame, by: Sequence[str], value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the exact ``row_count`` and an ``estimate`` from a mergeable sketch per group and ``percentile_no``.

    Each estimate is an actual input value within 0.1 percentage points of the requested rank.
    """
    estimates_df = df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        percentile_approx(
            value, [percentile / 100 for percentile in percentiles], 1000
        ).alias("estimate"),
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percentile_no"), "estimate")
    return estimates_df.select(*by, "row_count", inline(pairs)).select(
        *by, "percentile_no", "row_count", "estimate"
    )


def compute_histogram_percentiles(
    df: DataFrame, by: Sequence[str], value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Like ``estimate_percentiles``, for low-cardinality values (e.g. lengths) whose histogram is smaller than a sketch."""
    group_window = Window.partitionBy(*by)
    count = col("count")
    percentile = col("percentile_no")
    histogram_df = df.groupBy(*by, value.alias("estimate")).count()
    return (
        histogram_df.withColumn("row_count", F.sum(count).over(group_window))
        .withColumn("so_far", F.sum(count).over(group_window.orderBy("estimate")))
        .withColumn("percentile_no", explode(lit(list(percentiles))))
        .filter(100 * col("so_far") >= percentile * col("row_count"))
        .groupBy(*by, percentile, "row_count")
        .agg(F.min("estimate").alias("estimate"))
    )
