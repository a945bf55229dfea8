"""Tests for source mixing: targets, sampling, permutations and consistency of blocks with their source documents."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col

from commentmill.llm.mixing import (
    MixSettings,
    capped_targets,
    mix_sources,
    permute_indexes,
    shard_counts,
)
from commentmill.llm.queries import rotating_weights, source_mix
from commentmill.llm.queries_sql import MIX_TARGETS
from commentmill.runtime.sizing import create_local_df
from tests.llm.texts import TEXT_BY_ID, reference_words
from tests.support import assert_rows, with_failing_tasks

SMALL_BLOCKS = MixSettings(block_words=8, blocks_per_shard=16)
WEIGHTS = {"large": 1, "small": 3, "middle": 1}


@pytest.fixture(scope="module")
def numbered_words(spark):
    """Build documents whose words are ``doc_id:position``. One source dominates and one has no weight."""
    sources = ["large"] * 40 + ["small"] * 3 + ["middle"] * 10 + ["unwanted"]
    rows = [
        (
            doc_id,
            " ".join(f"{doc_id}:{position}" for position in range(5 + doc_id % 30)),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    return create_local_df(
        spark, rows, "doc_id long, text string, source string"
    ).coalesce(2)


def test_capped_targets_redistribute_excess_within_source_limits():
    assert capped_targets([10, 90, 900, 0, 0], [2, 1, 1, 1, 0], MixSettings()) == [
        30,
        270,
        700,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="not negative"):
        capped_targets([1], [-1], MixSettings())


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_different_keys_produce_independent_permutations(size):
    first, second = (
        permute_indexes(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 64 or (first == second).mean() < 0.1


def test_shard_counts_have_sampling_variance_and_exact_totals():
    draws = np.array([60_000, 30_000, 9_990, 3, 0])
    settings = MixSettings(blocks_per_shard=1000)
    offsets, counts = map(
        np.array, zip(*(shard_counts(shard, draws, settings) for shard in range(100)))
    )
    assert counts.sum(axis=1).tolist() == [1000] * 99 + [993]
    np.testing.assert_equal(counts.sum(axis=0), draws)
    np.testing.assert_equal(offsets, counts.cumsum(axis=0) - counts)
    assert 10 < counts[:, 0].std() < 30


def test_sample_source_totals_are_within_half_a_block_of_targets(spark, data):
    usage = source_mix(spark, data.path)
    assert_rows(usage.drop("taken", "source"), data.sql(MIX_TARGETS))
    source_totals = usage.groupBy("source", "target").agg(
        F.sum("taken"), bool_and(col("taken") <= 3 * col("size"))
    )
    assert all(
        abs(taken - target) <= 65 and within_epoch_limit
        for _, target, taken, within_epoch_limit in source_totals.collect()
    )


def test_blocks_passages_and_usage_are_consistent(numbered_words):
    mix = mix_sources(numbered_words, WEIGHTS, SMALL_BLOCKS)
    blocks = mix.blocks(numbered_words).collect()
    usage = mix.usage().collect()
    assert sorted(16 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.tokens) != 8 for block in blocks) <= 5
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == Counter({row.doc_id: row.taken for row in usage})
    assert all(row.taken == 3 * row.size for row in usage if row.source == "small")
    assert all(row.taken == 0 for row in usage if row.source == "unwanted")

    text_by_id = {row.doc_id: row.text for row in numbered_words.collect()}
    passages = mix.passages(numbered_words).collect()
    assert all(row.text in text_by_id[row.doc_id] for row in passages)
    assert Counter(word for row in passages for word in row.text.split()) == word_counts


def test_mix_depends_on_seed_but_not_partitioning_or_retries(numbered_words):
    spans = mix_sources(numbered_words, WEIGHTS, SMALL_BLOCKS).spans
    assert_rows(
        mix_sources(
            with_failing_tasks(numbered_words.repartition(5)), WEIGHTS, SMALL_BLOCKS
        ).spans,
        spans,
    )
    reseeded_mix = mix_sources(
        numbered_words, WEIGHTS, MixSettings(block_words=8, blocks_per_shard=16, seed=1)
    )
    assert not reseeded_mix.spans.exceptAll(spans).isEmpty()


def test_edge_case_rows_are_emitted_intact_once_per_epoch(odd_docs):
    assert rotating_weights(odd_docs) == {"": 1, "books": 2, "web": 3, None: 1}
    mix = mix_sources(
        odd_docs, rotating_weights(odd_docs), MixSettings(budget=2, max_epochs=2)
    )
    sizes = {doc_id: len(reference_words(text)) for doc_id, text in TEXT_BY_ID.items()}
    assert_rows(
        mix.usage().select("doc_id", "size", "taken"),
        [(doc_id, size, 2 * size) for doc_id, size in sizes.items()],
    )
    passages = mix.passages(odd_docs)
    assert passages.columns == odd_docs.columns
    assert_rows(
        passages.select("doc_id", "text"),
        [row for row in TEXT_BY_ID.items() if sizes[row[0]]] * 2,
    )


def test_handles_empty_input(no_docs):
    mix = mix_sources(no_docs, {})
    assert mix.usage().count() == mix.blocks(no_docs).count() == 0
