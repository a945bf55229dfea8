"""Split an ordered dataset into consecutive mini-batches, each padded to its longest sequence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from commentmill.functions.arrays import pad_right
from commentmill.functions.grid import integer_divide
from commentmill.operators.ordering import (
    Ordering,
    compute_bucket_offsets,
    with_buckets,
    number_rows,
    with_positions,
)

BATCH_SIZE = 64
_PADDED_ROWS_PER_TASK = 250_000


def with_batches(
    examples_df: DataFrame, ordering: Ordering, batch_size: int = BATCH_SIZE
) -> tuple[DataFrame, int]:
    """Add ``batch_no``, ``slot_no`` and ``batch_size``, and also return the number of examples.

    Only the last batch can be partial.
    """
    numbered_df, num_rows = number_rows(examples_df, ordering)
    return _with_batch_columns(numbered_df, num_rows, batch_size), num_rows


def _with_batch_columns(
    numbered_df: DataFrame, num_rows: int, batch_size: int
) -> DataFrame:
    position = col("position_no")
    batch_no = integer_divide(position, batch_size)
    columns = {
        "batch_no": batch_no,
        "slot_no": (position % batch_size).cast("int"),
        "batch_size": least(lit(batch_size), num_rows - batch_no * batch_size).cast(
            "int"
        ),
    }
    return numbered_df.withColumns(columns).drop("position_no")


def padded_batches(
    examples_df: DataFrame,
    ordering: Ordering,
    batch_size: int = BATCH_SIZE,
    pad_id: int = 0,
) -> DataFrame:
    """Assign batches, add each batch's ``width``, and right-pad ids and masks to that width without truncation.

    The arrays are shuffled once, by ordering bucket. A batch that spans buckets gets its width from a separate pass
    over the lengths only. There are fewer such batches than buckets, so their widths can be broadcast.
    """
    ids = col("input_ids")
    mask = col("attention_mask")
    width = col("width")
    bucket_offsets = compute_bucket_offsets(examples_df, ordering)
    bucketed_df = with_buckets(examples_df, ordering).withColumn(
        "length", greatest(F.size(ids), F.size(mask))
    )

    def assign_batches(df: DataFrame) -> DataFrame:
        return _with_batch_columns(
            with_positions(df, ordering, bucket_offsets), bucket_offsets[-1], batch_size
        )

    grouped = assign_batches(bucketed_df).groupBy("_bucket", "batch_no", "batch_size")
    cross_bucket_df = grouped.agg(
        F.max("length").alias("longest"), count("*").alias("rows")
    ).filter("rows < batch_size")
    shared_widths_df = cross_bucket_df.groupBy("batch_no").agg(
        F.max("longest").alias("shared_width")
    )
    # Padding inflates the rows, so adaptive query execution would choose too few partitions.
    num_partitions = max(
        examples_df.sparkSession.sparkContext.defaultParallelism,
        bucket_offsets[-1] // _PADDED_ROWS_PER_TASK,
    )
    batched_df = assign_batches(bucketed_df.repartition(num_partitions, "_bucket"))
    return (
        batched_df.withColumn(
            "width", F.max("length").over(Window.partitionBy("_bucket", "batch_no"))
        )
        .join(broadcast(shared_widths_df), "batch_no", "left")
        .select(
            *batched_df.drop("_bucket", "length").columns,
            greatest("width", "shared_width").alias("width"),
        )
        .withColumns(
            {
                "input_ids": pad_right(ids, width, pad_id),
                "attention_mask": pad_right(mask, width),
            }
        )
    )


def compute_padding_cost(
    examples_df: DataFrame, ordering: Ordering, batch_sizes: Sequence[int]
) -> DataFrame:
    """Compute the batch count, token count, padded encoder input size and padding fraction for each batch size."""
    numbered_df, _ = number_rows(
        examples_df.withColumn("length", F.size("input_ids")), ordering
    )
    batch_assignments = [
        struct(
            lit(size).alias("batch_size"),
            integer_divide(col("position_no"), size).alias("batch_no"),
        )
        for size in batch_sizes
    ]
    token_count = F.sum("tokens")
    padded_cells = F.sum("cells")
    return (
        numbered_df.select("length", inline(array(*batch_assignments)))
        .groupBy("batch_size", "batch_no")
        .agg(
            F.sum("length").alias("tokens"),
            (count("*") * F.max("length")).alias("cells"),
        )
        .groupBy("batch_size")
        .agg(
            count("*").alias("batches"),
            token_count.alias("token_count"),
            padded_cells.alias("padded_cells"),
            try_divide(padded_cells - token_count, padded_cells).alias("padding_share"),
        )
    )
