"""Tests for global ordering, train/validation splits, shuffling and mini-batching."""

import json
import math
import random
import re
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, desc, floor, lit

from commentmill.jobs.datasets import export_training_set, prepare_batches
from commentmill.operators.batches import padded_batches, with_batches
from commentmill.operators.ordering import Ordering, number_rows, with_running_totals
from commentmill.operators.profiling import fingerprint
from commentmill.operators.splits import (
    compute_epoch_positions,
    split_exact,
    split_stable,
    with_content_ids,
)
from commentmill.plans import datasets
from commentmill.runtime.sizing import create_local_df
from commentmill.sources.tables import read_table
from tests.support import assert_rows, get_physical_plan

EXAMPLE_SCHEMA = "example_id bigint, input_ids array<int>, attention_mask array<int>"


def make_numbered_examples(spark, count, partitions=None):
    return spark.range(0, count, 1, partitions).toDF("example_id")


def order_by_id(examples):
    return Ordering.ascending(examples, col("example_id"))


def test_number_rows_orders_skewed_ids(spark):
    ids = sorted([-(2**63), -5, *range(500), *range(2**62, 2**62 + 300), 2**63 - 1])
    examples = create_local_df(
        spark, [(value,) for value in ids], "example_id bigint"
    ).repartition(5)
    numbered_df, total = number_rows(examples, order_by_id(examples))
    assert total == len(ids)
    assert_rows(numbered_df, [(value, index) for index, value in enumerate(ids)])


def test_buckets_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(30_000).selectExpr("id * if(id < 10, 1e300D, 1e-12D) AS x")
    bucket_sizes = skewed_df.groupBy(
        Ordering.ascending(skewed_df, col("x")).bucket
    ).count()
    assert bucket_sizes.agg(F.max("count")).first()[0] < 30_000 / 30


def test_running_totals_span_buckets_and_treat_null_as_separate_group(spark):
    amounts = {
        group: [random.Random(index).randrange(-5, 9) for index in range(40)]
        for group in ("a", None)
    }
    rows = [
        (group, index, amount)
        for group in amounts
        for index, amount in enumerate(amounts[group])
    ]
    df = create_local_df(spark, rows, "group string, place int, amount int")
    order_col = col("place")
    ordering = Ordering(floor(order_col / 7), [order_col])
    totals = with_running_totals(
        df, ["group"], ordering, {"sum": col("amount")}, {"n": lit(1)}
    )
    expected_sums = [total for group in amounts for total in accumulate(amounts[group])]
    assert_rows(totals, [(*row, total, 40) for row, total in zip(rows, expected_sums)])


@pytest.mark.parametrize(
    ("count", "share", "val_rows"),
    [(0, 0.3, 0), (1, 0.3, 1), (11, 0.3, 4), (100, 0.07, 7), (9, 1, 9), (9, 0, 0)],
)
def test_exact_split_has_expected_row_counts(spark, count, share, val_rows):
    split_df = split_exact(make_numbered_examples(spark, count), val_share=share)
    assert (split_df.count(), split_df.where("split_name = 'val'").count()) == (
        count,
        val_rows,
    )


def test_exact_split_avoids_shuffle_and_prunes_columns(spark, small_data):
    plan = get_physical_plan(datasets.train_val_split(spark, small_data.path))
    assert "Exchange" not in plan
    assert "ReadSchema: struct<example_id:bigint,labels:bigint>" in plan


def test_randomness_depends_on_seed_not_partitioning(spark):
    examples = make_numbered_examples(spark, 500, 1)
    repartitioned_df = examples.orderBy(desc("example_id")).repartition(7)
    assert_rows(split_exact(examples), split_exact(repartitioned_df))
    assert_rows(
        compute_epoch_positions(examples, 2),
        compute_epoch_positions(repartitioned_df, 2),
    )
    assert split_exact(examples).subtract(split_exact(examples, seed=1)).count() > 100


def test_content_ids_preserve_duplicates_and_are_independent_of_partitioning(spark):
    df = spark.range(100).selectExpr(
        "array(if(id < 50, 0, id % 20)) AS ids", "if(id = 99, NULL, 1) AS labels"
    )
    keyed_df = with_content_ids(df, copies_per_run=7)
    assert_rows(keyed_df.drop("example_id"), df)
    assert_rows(keyed_df, with_content_ids(df.repartition(3)))
    assert keyed_df.select("example_id").distinct().count() == 100


def test_stable_split_preserves_assignments_as_dataset_grows(spark):
    assert (
        split_stable(make_numbered_examples(spark, 300))
        .subtract(split_stable(make_numbered_examples(spark, 900)))
        .isEmpty()
    )


@pytest.mark.parametrize(
    "query", [datasets.train_val_split, datasets.train_val_split_stable]
)
def test_splits_are_unbiased_across_labels_and_id_ranges(spark, data, query):
    split_pdf = query(spark, data.path).toPandas().sort_values("example_id")
    is_val = split_pdf.split_name == "val"
    for subset in (
        is_val,
        is_val[split_pdf.labels == 0],
        is_val[split_pdf.labels == 1],
        *np.array_split(is_val.to_numpy(), 2),
    ):
        assert subset.mean() == pytest.approx(0.3, abs=2 / math.sqrt(len(subset)))


def test_epochs_are_uncorrelated_permutations(spark, data):
    positions = datasets.epoch_shuffle(spark, data.path).toPandas()
    permutations = positions.pivot(
        index="example_id", columns="epoch_no", values="position_no"
    )
    assert list(permutations.columns) == [1, 2, 3]
    assert all(
        sorted(permutations[epoch]) == list(range(len(permutations)))
        for epoch in permutations
    )
    for left, right in combinations(
        [np.arange(len(permutations)), *permutations.to_numpy().T], 2
    ):
        assert abs(np.corrcoef(left, right)[0, 1]) < 4 / math.sqrt(len(permutations))


def test_only_last_batch_is_partial(spark):
    examples = make_numbered_examples(spark, 130)
    batched_df, _ = with_batches(examples, order_by_id(examples))
    assert_rows(
        batched_df.groupBy("batch_no", "batch_size").agg(F.max("slot_no")),
        [(0, 64, 63), (1, 64, 63), (2, 2, 1)],
    )


@pytest.mark.parametrize("size", [1, 3, 50])
def test_arrays_are_padded_to_max_length_per_batch(spark, size):
    rng = random.Random(size)
    rows = [
        (index * 3, [7] * rng.randint(1, 40), [1] * rng.randint(1, 40))
        for index in range(400)
    ]
    expected = []
    for start in range(0, len(rows), size):
        batch = rows[start : start + size]
        width = max(len(array) for _, *arrays in batch for array in arrays)
        for example_id, ids, mask in batch:
            expected.append(
                (
                    example_id,
                    width,
                    (ids + [9] * width)[:width],
                    (mask + [0] * width)[:width],
                )
            )
    examples = create_local_df(spark, rows, EXAMPLE_SCHEMA)
    padded_df = padded_batches(examples, order_by_id(examples), size, pad_id=9)
    assert_rows(
        padded_df.select("example_id", "width", "input_ids", "attention_mask"), expected
    )


def test_padding_shuffles_arrays_once(spark, small_data, capsys):
    datasets.pad_batches(spark, small_data.path).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("input_ids" in columns for columns in exchange_inputs) == 1


def test_prepared_batches_contain_each_example_once(spark, data):
    examples_by_id = {
        row["example_id"]: row
        for row in data.records("SELECT * EXCLUDE (loaded_at) FROM training_examples")
    }
    prepared_pdf = (
        datasets.training_batch_preparation(spark, data.path)
        .toPandas()
        .sort_values(["batch_no", "slot_no"])
    )
    assert sorted(prepared_pdf.example_id) == sorted(examples_by_id)
    assert (prepared_pdf.split_name == "val").sum() == math.ceil(
        3 * len(examples_by_id) / 10
    )
    for split_name, split_pdf in prepared_pdf.groupby("split_name"):
        assert list(zip(split_pdf.batch_no, split_pdf.slot_no)) == [
            divmod(index, 64) for index in range(len(split_pdf))
        ]
        assert split_pdf.example_id.is_monotonic_increasing == (split_name == "val")
    for _, batch in prepared_pdf.groupby(["split_name", "batch_no"]):
        examples = [examples_by_id[example_id] for example_id in batch.example_id]
        width = max(
            len(example[column])
            for example in examples
            for column in ("input_ids", "attention_mask")
        )
        assert set(batch.width) == {width}
        assert list(batch.labels) == [example["labels"] for example in examples]
        for column in ("input_ids", "attention_mask"):
            assert list(batch[column]) == [
                json.dumps((example[column] + [0] * width)[:width])
                for example in examples
            ]


def test_batches_can_be_prepared_from_export(spark, small_data, tmp_path):
    examples = read_table(spark, small_data.path, "training_examples")
    prepared_df = prepare_batches(
        export_training_set(examples, str(tmp_path / "export")),
        str(tmp_path / "batches"),
    )
    content_cols = ["labels", array_remove("input_ids", 0).alias("ids")]
    assert_rows(prepared_df.select(*content_cols), examples.select(*content_cols))
    assert spark.read.parquet(str(tmp_path / "batches" / "val")).count() == 30


def test_length_quantiles_are_within_rank_error(spark, data):
    lengths = data.sql(
        "SELECT labels, len(input_ids) AS length FROM training_examples"
    ).to_pandas()
    estimates = datasets.sequence_length_quantiles(spark, data.path).collect()
    assert len(estimates) == 8
    for label, percentile, row_count, estimate in estimates:
        label_lengths = lengths.length[lengths.labels == label]
        assert row_count == len(label_lengths)
        assert (
            100 * (label_lengths < estimate).mean() - 0.1
            <= percentile
            <= 100 * (label_lengths <= estimate).mean() + 0.1
        )


def test_fingerprint_depends_on_duplicates_and_element_order_but_not_row_order(spark):
    def compute_fingerprint(*sequences):
        examples = create_local_df(
            spark, [(0, ids, [1]) for ids in sequences], EXAMPLE_SCHEMA
        ).withColumn("labels", lit(0))
        return examples.agg(fingerprint()).first()[0]

    assert compute_fingerprint() == "0"
    assert compute_fingerprint([1, 2], [3]) == compute_fingerprint([3], [1, 2])
    assert (
        len(
            {
                compute_fingerprint([1, 2]),
                compute_fingerprint([2, 1]),
                compute_fingerprint([1, 2], [1, 2]),
                compute_fingerprint([1, 2], [1, 2], [1, 2]),
            }
        )
        == 4
    )
