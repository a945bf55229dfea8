"""Queries that export, split, shuffle, batch and profile the ``training_examples`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size

from commentmill.functions.arrays import to_json_text
from commentmill.jobs.datasets import export_training_set, prepare_batches
from commentmill.operators.batches import (
    padded_batches,
    compute_padding_cost,
    with_batches,
)
from commentmill.operators.ordering import Ordering
from commentmill.operators.profiling import fingerprint, compute_histogram_percentiles
from commentmill.operators.splits import (
    compute_epoch_positions,
    split_exact,
    split_stable,
)
from commentmill.operators.tokens import with_array_text
from commentmill.runtime.sizing import repartition_if_needed
from commentmill.runtime.storage import new_temp_path
from commentmill.schemas import TOKEN_COLUMNS
from commentmill.sources.tables import read_table


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_examples")


def _order_by_id(examples: DataFrame) -> Ordering:
    return Ordering.ascending(examples, col("example_id"))


def training_set_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training columns as CSV and return the rows read back from the export.

    The export is intended for tools outside Spark. It includes a header, serializes arrays as JSON and overwrites
    any previous export.
    """
    return export_training_set(
        repartition_if_needed(_read_examples(spark, data_dir)),
        new_temp_path(spark, "export"),
    )


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's row count and an order-independent content hash.

    IDs and load timestamps are excluded, so a rebuild with the same content has the same fingerprint and needs no
    retraining.
    """
    return repartition_if_needed(_read_examples(spark, data_dir)).agg(
        count("*").alias("row_count"), fingerprint()
    )


def train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70/30 train/validation split with an exact validation size.

    The validation set contains 30% of the examples, rounded up. They are selected by a hash of their IDs, so the
    split is independent of labels and file layout.
    """
    return split_exact(_read_examples(spark, data_dir).select("example_id", "labels"))


def train_val_split_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 70/30 train/validation split whose assignments stay stable as the dataset grows.

    Models trained at different times remain comparable because validation examples never leak into training.
    """
    return split_stable(_read_examples(spark, data_dir).select("example_id", "labels"))


def epoch_shuffle(
    spark: SparkSession, data_dir: str, epochs: int = 3, seed: int = 0
) -> DataFrame:
    """Return each example's position in a deterministic per-epoch shuffle.

    The order depends only on the seed, epoch and example IDs, so a resumed run reproduces it.
    """
    return compute_epoch_positions(_read_examples(spark, data_dir), epochs, seed=seed)


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example a mini-batch and slot, in ID order with a batch size of 64.

    Only the last batch may be partial, and no examples are dropped.
    """
    examples = _read_examples(spark, data_dir).select("example_id")
    batched, _ = with_batches(examples, _order_by_id(examples))
    return batched


def pad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad each example's token IDs and attention mask to the longest sequence in its mini-batch.

    Dynamic padding needs far fewer tokens than padding to the maximum length. Sequences are never truncated.
    """
    examples = _read_examples(spark, data_dir)
    padded = with_array_text(
        padded_batches(examples, _order_by_id(examples)), to_json_text
    )
    return padded.select("example_id", "batch_no", "width", "labels", *TOKEN_COLUMNS)


def padding_cost_by_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the encoder's input size under dynamic padding for batch sizes from 16 to 128.

    Larger batches are more likely to contain a long sequence. ``padding_share`` is the fraction of the encoder's
    work spent on padding.
    """
    examples = _read_examples(spark, data_dir)
    return compute_padding_cost(examples, _order_by_id(examples), [16, 32, 64, 128])


def training_batch_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, shuffle, batch and pad the examples, then write and return the mini-batches.

    The output is ready for an external trainer. Training rows are shuffled deterministically, and validation rows
    are ordered by ID.
    """
    return with_array_text(
        prepare_batches(
            _read_examples(spark, data_dir), new_temp_path(spark, "batches")
        ),
        to_json_text,
    )


def sequence_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sequence length percentiles per label to help choose the maximum length.

    Returns one row per label and percentile. Uses a histogram of the lengths to avoid sorting the examples.
    """
    percentiles = compute_histogram_percentiles(
        _read_examples(spark, data_dir), ["labels"], size("input_ids"), [50, 90, 95, 99]
    )
    return percentiles.withColumnRenamed("estimate", "length_estimate")
