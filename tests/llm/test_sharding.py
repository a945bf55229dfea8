"""Tests for shard balance, co-location of linked documents and contiguous slot numbering."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from commentmill.llm.queries import balanced_shards
from commentmill.llm.sharding import propagate_labels, shard_documents
from commentmill.runtime.sizing import create_local_df
from tests.llm.texts import TEXT_BY_ID, collect_by_id, documents
from tests.support import assert_rows, with_failing_tasks


def get_shard_totals(rows):
    totals = Counter()
    for row in rows.values():
        totals[row.shard] += row.size
    return list(totals.values())


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows.values():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, odd_data):
    rows = collect_by_id(balanced_shards(spark, odd_data.path))
    groups = odd_data.records(
        "SELECT list(doc_id) AS ids FROM documents WHERE text IS NOT NULL GROUP BY text"
    )
    assert len(rows) == odd_data.sql("FROM documents").num_rows
    assert all(
        len({rows[doc_id].shard for doc_id in group["ids"]}) == 1 for group in groups
    )
    assert len(get_shard_totals(rows)) == 8
    assert max(get_shard_totals(rows)) < 1.02 * min(get_shard_totals(rows))
    assert_contiguous_slots(rows)


def test_oversized_group_is_split_deterministically(spark):
    docs = documents(
        spark,
        [f"{doc_id:09d}" if doc_id % 3 else "same text" for doc_id in range(1200)],
    )
    sharded_df = shard_documents(docs)
    rows = collect_by_id(sharded_df)
    assert max(get_shard_totals(rows)) <= 1.01 * sum(get_shard_totals(rows)) / 8
    assert (
        max(Counter(rows[doc_id].shard for doc_id in range(0, 1200, 3)).values()) > 140
    )
    assert_rows(shard_documents(with_failing_tasks(docs.repartition(5))), sharded_df)


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 6 * 6 + rng.randrange(6))
        for node in range(600)
        for _ in range(3)
    ] + [(0, 9999)]
    nodes = create_local_df(
        spark, [(node, 10) for node in range(600)], "doc_id long, size long"
    )
    rows = collect_by_id(
        propagate_labels(
            nodes,
            create_local_df(spark, edges, "doc_id long, other_id long"),
            4,
            max_steps=5,
        )
    )
    assert sum(
        rows[src].shard != rows[dst].shard for src, dst in edges[:-1]
    ) < 0.2 * len(edges)
    assert max(get_shard_totals(rows)) <= 1515


def test_handles_edge_case_rows(odd_docs):
    sharded_df = shard_documents(odd_docs, shards=3)
    encoded = {doc_id: (text or "").encode() for doc_id, text in TEXT_BY_ID.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert_rows(sharded_df.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_slots(collect_by_id(sharded_df))


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert shard_documents(no_docs).count() == 0
    with pytest.raises(ValueError, match="number of shards"):
        propagate_labels(no_docs, no_docs, 0)
