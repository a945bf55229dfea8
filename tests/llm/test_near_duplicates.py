"""Tests for HyperMinHash sketches, connected components, and near-duplicate clusters against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from commentmill.llm import hyperminhash, near_duplicates
from commentmill.llm.components import connected_components
from commentmill.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from commentmill.llm.queries import near_duplicate_components
from commentmill.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from commentmill.runtime.sizing import create_local_df
from tests.llm.texts import (
    TEXT_BY_ID,
    documents,
    replace_words,
    reference_lowercase_words,
    generate_text,
)
from tests.support import assert_rows, with_failing_tasks

EDGE_SCHEMA = "doc_id long, other_id long"


def reference_clusters(text_by_id, settings):
    shingles, width = {}, settings.shingle_words
    for doc_id, text in text_by_id.items():
        words = reference_lowercase_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(filter(shingles.get, shingles), 2):
        if 100 * len(shingles[left] & shingles[right]) >= settings.min_percent * len(
            shingles[left] | shingles[right]
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(cluster), min(cluster) == doc_id)
        for doc_id, cluster in clusters.items()
    ]


def make_overlapping_sketches(size, n_shared, pairs=400):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(pairs, 2 * size - n_shared), dtype=np.uint64
    )
    return [
        hyperminhash.build_sketches(list(np.sort(hash_sets)))
        for hash_sets in (hashes[:, :size], hashes[:, -size:])
    ]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 3 << 56 | 0b0001_1010101011 << 42
    (registers,) = hyperminhash.build_sketches(
        [np.array([min_hash, min_hash + (1 << 55)], np.uint64)]
    )
    assert registers[3] == 4 << 10 | 0b1010101011
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize(("size", "shared"), [(30, 20), (400, 368), (5000, 2500)])
def test_jaccard_estimate_is_unbiased_and_within_error_margin(size, shared):
    sizes = np.full(400, size)
    similarity = shared / (2 * size - shared)
    estimates, used_registers = hyperminhash.estimate_jaccard(
        *make_overlapping_sketches(size, shared), sizes, sizes
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert (
        estimates > similarity - hyperminhash.error_margin(used_registers, 1e-6)
    ).all()


def test_disjoint_sets_match_expected_collision_rate():
    left, right = make_overlapping_sketches(1000, 0, pairs=3000)
    (expected,) = hyperminhash.expected_collisions(np.array([1000]), np.array([1000]))
    assert ((left == right) & (left != 0)).sum(axis=1).mean() == pytest.approx(
        expected, rel=0.25
    )


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_lsh_band_and_disjoint_pairs_do_not(size):
    banding = hyperminhash.Banding.for_similarity(0.8, 1e-6)
    assert (
        np.equal(*map(banding.keys, make_overlapping_sketches(size, size * 8 // 9)))
        .any(axis=1)
        .all()
    )
    assert not np.equal(*map(banding.keys, make_overlapping_sketches(size, 0))).any()


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
        (100, 999),
    ]
    components = connected_components(create_local_df(spark, edges, EDGE_SCHEMA))
    assert_rows(
        components,
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in (*range(101, 300), 999)],
    )


def test_sample_document_components_match_reference_sql(spark, odd_data):
    assert_rows(
        near_duplicate_components(spark, odd_data.path),
        odd_data.sql(NEAR_DUPLICATE_COMPONENTS),
    )


def test_large_cluster_matches_reference_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    original = generate_text(0, 150)
    settings = SimilaritySettings(3, 85)
    texts = [
        replace_words(original, rng.sample(range(150), rng.randint(1, 9)), marker)
        for marker in range(500)
    ]
    # Near-duplicate pairs that differ too much from the original to match anything but each other.
    distant_texts = [
        replace_words(original, range(marker, 150, 25), f"far{marker}")
        for marker in range(2, 20)
    ]
    texts += [
        *distant_texts,
        *(replace_words(text, [0, 149], "twin") for text in distant_texts),
        *[original] * 300,
    ]
    pair_counts = []
    original_similar = near_duplicates._similar

    def spy_on_similar(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_similar", spy_on_similar)
    assert_rows(
        near_duplicate_groups(documents(spark, texts), settings),
        reference_clusters(dict(enumerate(texts)), settings),
    )
    assert sum(pair_counts) < 5 * len(texts)


def test_exact_search_finds_edges_missed_by_hubs(spark, monkeypatch):
    rng = random.Random(1)
    settings = SimilaritySettings(3, 85)
    texts = [
        replace_words(
            generate_text(0, rng.randint(90, 100)), rng.sample(range(90), 2), marker
        )
        for marker in range(60)
    ]
    monkeypatch.setattr(
        near_duplicates,
        "_pairs_with_hubs",
        lambda *_: create_local_df(spark, [], EDGE_SCHEMA),
    )
    expected = reference_clusters(dict(enumerate(texts)), settings)
    assert 1 < sum(is_representative for *_, is_representative in expected) < len(texts)
    assert_rows(near_duplicate_groups(documents(spark, texts), settings), expected)


def test_threshold_short_texts_and_case_folding_with_task_retries(spark):
    words = [f"w{i}" for i in range(24)]
    other_words = [f"v{i}" for i in range(24)]
    texts = [
        *map(" ".join, (words, words[:20], other_words, other_words[:19])),
        "A b",
        "a\nB",
        "a b c",
        "É",
        "é",
    ]
    components = near_duplicate_groups(
        with_failing_tasks(documents(spark, texts))
    ).select("doc_id", "component_id")
    assert_rows(components, list(enumerate([0, 0, 2, 3, 4, 4, 6, 7, 8])))


def test_handles_edge_case_rows(odd_docs):
    assert_rows(
        near_duplicate_groups(odd_docs),
        reference_clusters(TEXT_BY_ID, SimilaritySettings()),
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [row for row in TEXT_BY_ID.items() if row[0] != 5],
    )


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0
