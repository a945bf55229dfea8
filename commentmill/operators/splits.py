"""Reproducible splits and shuffles. Randomness comes from a hash of each example's key, never from row order."""

import math
import sys
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    md5,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from commentmill.operators.ordering import (
    Ordering,
    bucket_count,
    compute_bucket_offsets,
    seeded_hash,
    with_running_totals,
)
from commentmill.runtime.observer import Observer

VAL_FRACTION = 0.3
_DUPLICATES_PER_CHUNK = 100_000
_CUTOFF_MARGIN_BUCKETS = 4


def with_content_ids(
    df: DataFrame, key: str = "example_id", copies_per_run: int = _DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Add a surrogate key: a 64-bit hash of the row's content and its index among its duplicates.

    Keys do not depend on row order or file layout. Duplicates are counted and then expanded again in chunks of
    ``copies_per_run``, so that a heavily duplicated row does not cause task skew.
    """
    content_cols = df.columns
    chunk_start = col("first_copy")
    last_index = col("count") - 1
    duplicate_index = explode(
        sequence(chunk_start, least(chunk_start + (copies_per_run - 1), last_index))
    )
    return (
        df.groupBy(*content_cols)
        .count()
        .withColumn("digest", md5(to_json(struct(*content_cols))))
        .withColumn(
            "first_copy", explode(sequence(lit(0), last_index, lit(copies_per_run)))
        )
        .repartition("digest", chunk_start)
        .withColumn("copy_no", duplicate_index)
        .select(xxhash64("digest", "copy_no").alias(key), *content_cols)
    )


def _split_name(is_val: Column) -> Column:
    return when(is_val, "val").otherwise("train")


class SplitCounter:
    """Collects bucket offsets during a write, which usually lets ``split_exact`` skip its first pass.

    Hashes are uniformly distributed, so the cutoff is likely to be in a bucket near the ``val_share`` quantile.
    """

    def __init__(
        self,
        spark: SparkSession,
        key: Column,
        val_share: float = VAL_FRACTION,
        seed: int = 0,
    ):
        self.ordering = Ordering.shuffled(spark, key, "split", seed)
        self._likeliest = round(_to_fraction(val_share) * bucket_count(spark))
        self._observer = Observer()

    def counting(self, examples: DataFrame) -> DataFrame:
        """Attach the count metrics without changing the rows. Write the result without further transformations."""
        candidate_buckets = range(
            self._likeliest - _CUTOFF_MARGIN_BUCKETS,
            self._likeliest + _CUTOFF_MARGIN_BUCKETS + 1,
        )
        offset_exprs = [
            count_if(self.ordering.bucket < bucket).alias(str(bucket))
            for bucket in {0, *candidate_buckets, sys.maxsize}
        ]
        return self._observer.watching(examples, *offset_exprs)

    def starts(self) -> dict[int, int]:
        """Return row offsets for the first bucket, the candidate buckets and an end sentinel. Call after the write."""
        return {
            int(bucket): offset for bucket, offset in self._observer.figures().items()
        }


def split_exact(
    examples: DataFrame,
    key: str = "example_id",
    val_share: float = VAL_FRACTION,
    seed: int = 0,
    tally: SplitCounter | None = None,
) -> DataFrame:
    """Add ``split_name``: ``val`` for exactly ``ceil(val_share * n)`` random examples, ``train`` for the rest.

    Two passes over the keys find the cutoff, the last validation example in hash order. Each row is then compared
    with the cutoff, which avoids shuffling the examples themselves. A ``tally`` for the same examples, key and
    seed replaces the first pass if the cutoff falls in a bucket that it counted.
    """
    ordering = (
        tally.ordering
        if tally
        else Ordering.shuffled(examples.sparkSession, col(key), "split", seed)
    )
    offsets = (
        tally.starts()
        if tally
        else dict(enumerate(compute_bucket_offsets(examples, ordering)))
    )
    val_count = math.ceil(_to_fraction(val_share) * max(offsets.values()))
    if val_count == 0:
        return examples.withColumn("split_name", lit("train"))
    cutoff_bucket = max(
        bucket for bucket, offset in offsets.items() if offset < val_count
    )
    if cutoff_bucket + 1 not in offsets:
        return split_exact(examples, key, val_share, seed)
    rank_in_bucket = row_number().over(
        Window.partitionBy(ordering.bucket).orderBy(*ordering.keys)
    )
    cutoff_hash, cutoff_key, _ = (
        examples.filter(ordering.bucket == cutoff_bucket)
        .select(*ordering.keys, rank_in_bucket.alias("place"))
        .filter(col("place") == val_count - offsets[cutoff_bucket])
        .first()
    )
    key_hash = ordering.keys[0]
    is_val = (key_hash < cutoff_hash) | (
        (key_hash == cutoff_hash) & (col(key) <= cutoff_key)
    )
    return examples.withColumn("split_name", _split_name(is_val))


def split_stable(
    examples: DataFrame,
    key: str = "example_id",
    val_share: float = VAL_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Add ``split_name`` from the key's hash alone, so assignments are stable as examples are added or removed."""
    max_val_hash = math.floor(_to_fraction(val_share) * (2**64 - 1)) - 2**63
    return examples.withColumn(
        "split_name", _split_name(seeded_hash(col(key), "split", seed) <= max_val_hash)
    )


def epoch_ordering(
    examples: DataFrame, key: str, seed: int, epoch_no: Column | int
) -> Ordering:
    """Return the shuffled ordering of the training examples for an epoch."""
    return Ordering.shuffled(examples.sparkSession, col(key), "epoch", seed, epoch_no)


def compute_epoch_positions(
    examples: DataFrame, num_epochs: int, key: str = "example_id", seed: int = 0
) -> DataFrame:
    """Return ``epoch_no`` (1-based), the key and ``position_no`` (0-based) for each example in each epoch."""
    if num_epochs < 1:
        raise ValueError("there must be at least one epoch")
    epoch_keys_df = examples.select(
        explode(sequence(lit(1), lit(num_epochs))).alias("epoch_no"), key
    )
    ordering = epoch_ordering(examples, key, seed, col("epoch_no"))
    ranked_df = with_running_totals(
        epoch_keys_df, ["epoch_no"], ordering, {"visited": lit(1)}
    )
    return ranked_df.select("epoch_no", key, (col("visited") - 1).alias("position_no"))


def _to_fraction(share: float) -> Fraction:
    """Convert to an exact decimal fraction, so that 0.07 of 100 rows is 7 rather than just over 7 as with floats."""
    if not 0 <= share <= 1:
        raise ValueError("val_share must lie between 0 and 1")
    return Fraction(str(share))
