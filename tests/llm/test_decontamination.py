"""Tests for the latent space against a dense SVD, and for leak detection against exhaustive comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from commentmill.llm import latent_space
from commentmill.llm.corpus import checkpoint
from commentmill.llm.decontamination import (
    BenchmarkItem,
    LeakSearchSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from commentmill.llm.queries import benchmark_contamination
from commentmill.llm.words import KeyIndex, Words
from commentmill.runtime.sizing import create_local_df
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    reference_words,
)
from tests.support import assert_rows

ITEM_SCHEMA = "item_id long, text string"


def longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for word in left:
        prev_lengths, lengths = lengths, [0]
        for i, candidate in enumerate(right):
            lengths.append(
                prev_lengths[i] + 1
                if word == candidate
                else max(prev_lengths[i + 1], lengths[-1])
            )
    return lengths[-1]


@given(
    st.lists(st.integers(0, 5), max_size=90), st.lists(st.integers(0, 7), max_size=90)
)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    item = BenchmarkItem(0, np.array(left, np.uint64), np.array([], np.uint64))
    assert item.common_subsequence(
        np.array(right, np.uint64)
    ) == longest_common_subsequence(left, right)


def test_randomised_svd_approximates_exact_svd(spark):
    texts = [generate_text(seed, 70) for seed in range(40)]
    docs = documents(spark, texts).repartition(3)
    vocabulary = KeyIndex.of(
        np.unique(Words.without_punctuation(pa.array(texts[:10])).keys())
    )
    idf, n_words = latent_space.compute_idf(docs, vocabulary)
    passages = checkpoint(latent_space.build_passage_table(docs, vocabulary, idf))
    rows = passages.collect()
    matrix = np.zeros((len(rows), len(idf)))
    for matrix_row, row in zip(matrix, rows):
        np.add.at(matrix_row, row.terms, idf[row.terms] * row.scale)
    directions = latent_space.term_directions(passages, idf, rank=20, power_steps=3)
    assert (n_words, (matrix**2).sum()) == (2800, pytest.approx(40))
    np.testing.assert_allclose(directions.T @ directions, np.eye(20), atol=1e-4)
    assert ((matrix[:, :-1] @ directions) ** 2).sum() > 0.95 * (
        np.linalg.svdvals(matrix)[:20] ** 2
    ).sum()


@pytest.mark.parametrize("n_terms", [300, 5000])
def test_term_directions_recover_top_singular_values_across_vocabulary_sizes(
    spark, n_terms
):
    rng = np.random.default_rng(0)
    used_terms = rng.choice(n_terms, 60, replace=False)
    idf = np.append(1 + rng.random(n_terms), 0)
    rows = [
        (sorted(rng.choice(used_terms, length).tolist()), 0.5 + rng.random())
        for length in range(2, 33, 2)
    ]
    matrix = np.stack(
        [np.bincount(terms, idf[terms] * scale, n_terms) for terms, scale in rows]
    )
    directions = latent_space.term_directions(
        create_local_df(spark, rows, "terms array<int>, scale double"), idf, rank=5
    )
    np.testing.assert_allclose(
        np.linalg.norm(matrix @ directions, axis=0),
        np.linalg.svdvals(matrix)[:5],
        rtol=1e-4,
    )


def test_latent_space_is_fitted_on_all_passages(spark, fitted_passages):
    item = generate_text("item", 32)
    docs = documents(spark, [f"{reference_words(item)[0]} {'other ' * 15}" * 101] * 300)
    flag_contaminated(docs, create_local_df(spark, [(1, item)], ITEM_SCHEMA))
    assert fitted_passages == [300 * 100 + 1]


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, data):
    expected = data.sql(
        "SELECT DISTINCT doc_id FROM documents JOIN benchmark b ON contains(documents.text, b.text)"
    )
    assert expected.num_rows > 10
    assert_rows(
        benchmark_contamination(spark, data.path)
        .filter("contaminated")
        .select("doc_id"),
        expected,
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchSettings(), LeakSearchSettings(block_bytes=100_000)],
    ids=["one block", "two blocks"],
)
def test_paraphrase_recall_with_more_items_than_dimensions(spark, search):
    rng = random.Random(0)
    items = [generate_text(f"item {i}", rng.randint(10, 90)) for i in range(500)]
    texts = [generate_text(f"clean {i}", 300) for i in range(200)]
    expected_shares = {}
    for item_id, item in enumerate(items[:400]):
        length = len(reference_words(item))
        edit_positions = rng.sample(
            range(length), int(length * rng.choice([0, 0.1, 0.2, 0.3, 0.39]))
        )
        expected_shares[len(texts), item_id] = 1 - len(edit_positions) / length
        texts.append(
            f"{generate_text(item_id, rng.randrange(80))} {replace_words(item, edit_positions, 'new').title()}, {generate_text(-item_id)}"
        )
    leaks = find_leaks(
        documents(spark, texts),
        create_local_df(spark, enumerate(items), ITEM_SCHEMA),
        search,
    ).collect()
    actual_shares = {(row.doc_id, row.item_id): row.common_share for row in leaks}
    assert actual_shares.keys() <= expected_shares.keys()
    assert len(actual_shares) >= 0.97 * len(expected_shares)
    assert all(
        actual_shares.get(pair) == 1
        for pair, share in expected_shares.items()
        if share == 1
    )


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = " ".join(f"q{i}" for i in range(30))
    paraphrase = replace_words(question, range(1, 28, 2), "new")
    benchmark = create_local_df(
        spark, [(1, question, "Forty-two")], f"{ITEM_SCHEMA}, answer string"
    )
    docs = documents(
        spark,
        [
            f"{paraphrase}: forty two.",
            f"{paraphrase}: forty one.",
            f"{generate_text(0)} forty two",
        ],
    )
    assert_rows(
        find_leaks(docs, benchmark).select("doc_id", "common_share", "has_answer"),
        [(0, 16 / 30, True)],
    )


def test_handles_edge_case_rows_and_benchmark_items(spark, odd_docs):
    last_words = " ".join(reference_words(LONG_TEXT)[-20:])
    repeated_text = generate_text(7, 30)
    items = [
        (1, last_words),
        (3, repeated_text),
        (2, repeated_text),
        (2, repeated_text),
        (None, generate_text(10, 24)),
        (4, None),
        (5, "?!"),
    ]
    benchmark = create_local_df(spark, items, ITEM_SCHEMA)
    expected_by_id = {6: (True, 1, 1), 7: (True, 2, 2), None: (True, 1, None)}
    flagged_df = flag_contaminated(odd_docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id"
    )
    assert_rows(
        flagged_df,
        [
            (doc_id, *expected_by_id.get(doc_id, (False, 0, None)))
            for doc_id, *_ in EDGE_CASE_ROWS
        ],
    )
    assert_rows(
        drop_contaminated(odd_docs, benchmark), odd_docs.filter("doc_id NOT IN (6, 7)")
    )


def test_long_item_is_compared_without_truncation(spark):
    item = generate_text("item", 10_000)
    docs = documents(
        spark,
        [
            f"{generate_text(0, 999)} {replace_words(item, range(0, 10_000, 10), 'new')}",
            item[:5000],
        ],
    )
    leaks = find_leaks(docs, create_local_df(spark, [(1, item)], ITEM_SCHEMA))
    lcs_length = longest_common_subsequence(
        reference_words(item[:5000]), reference_words(item)
    )
    assert_rows(
        leaks.select("doc_id", "common_share"), [(0, 0.9), (1, lcs_length / 10_000)]
    )


def test_quotation_is_flagged_regardless_of_item_coverage(spark):
    short_words = [f"s{i}" for i in range(59)]
    long_words = [f"l{i}" for i in range(400)]
    quotes = [
        " ".join(short_words[:35]),
        " ".join(long_words[100:116]),
        replace_words(" ".join(long_words[64:96]), {8, 16, 24}, "new"),
    ]
    below_threshold = [
        " ".join(long_words[100:115]),
        replace_words(" ".join(long_words[64:96]), range(0, 32, 4), "new"),
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(0, 50)} {excerpt} {generate_text(1)}"
            for excerpt in quotes + below_threshold
        ],
    )
    benchmark = create_local_df(
        spark, [(1, " ".join(short_words)), (2, " ".join(long_words))], ITEM_SCHEMA
    )
    leaks = find_leaks(docs, benchmark).select("doc_id", "item_id", "common_share")
    assert_rows(leaks, [(0, 1, 35 / 59), (1, 2, 16 / 400), (2, 2, 29 / 400)])


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    assert (
        flag_contaminated(
            no_docs, create_local_df(spark, [(1, generate_text(0))], ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert_rows(
        drop_contaminated(odd_docs, create_local_df(spark, [], ITEM_SCHEMA)), odd_docs
    )
