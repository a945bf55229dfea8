"""Tests for word statistics against a pure-Python reference, and for quality filtering by compression-ratio bands."""

import base64
import random
from collections import Counter
from pydoc_data.topics import topics

import numpy as np
import pytest
import zstandard

from commentmill.llm.quality import (
    CompressionBands,
    fit_bands,
    judge_quality,
    judge_within_corpus,
)
from commentmill.llm.queries import compression_quality, read_corpus_table
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    replace_words,
    generate_text,
    reference_words,
)
from tests.support import assert_rows, get_physical_plan

STATISTICS_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(doc_id, text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_random_text(n_words):
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def counting(n_words):
    """Return highly compressible text in which every word is unique."""
    return " ".join(f"catalogue/products/item-number-{i}" for i in range(n_words))


def test_sample_document_statistics_match_reference(spark, data):
    expected = [
        reference_statistics(*row.values())
        for row in data.records("SELECT doc_id, text FROM documents")
    ]
    quality_df = compression_quality(spark, data.path)
    assert_rows(quality_df.select(STATISTICS_COLUMNS), expected)
    default_quality_df = judge_quality(read_corpus_table(spark, data.path, "documents"))
    assert (
        default_quality_df.filter("kept = base_failed").count() <= len(expected) / 200
    )


def test_fitted_bands_reject_low_quality_and_keep_high_quality_documents(spark, data):
    labels = {row["doc_id"]: row["quality"] for row in data.records("FROM labels")}
    rows = compression_quality(spark, data.path).filter("NOT base_failed").collect()
    assert np.mean([row.kept for row in rows if labels.get(row.doc_id) == 1]) >= 0.995
    assert np.mean([row.kept for row in rows if labels.get(row.doc_id) == 0]) < 0.7


def test_large_near_duplicate_cluster_does_not_skew_fitted_bands(spark):
    normal_texts = [generate_text(seed, 400 + seed) for seed in range(300)]
    symbol_heavy_text = "## ".join(reference_words(generate_text("strewn", 420)))
    near_duplicates = [
        replace_words(symbol_heavy_text, {i % 420}, i) for i in range(600)
    ]
    docs = documents(spark, normal_texts + near_duplicates)
    assert judge_quality(docs).filter("NOT kept").count() == 0
    expected = [
        (doc_id, None if doc_id < len(normal_texts) else "repetitive")
        for doc_id in range(900)
    ]
    assert_rows(judge_within_corpus(docs).select("doc_id", "reason"), expected)


def test_low_quality_text_of_outlier_length_is_rejected_at_chunk_level(spark):
    normal_texts = [generate_text(seed, 500) for seed in range(100)]
    docs = documents(
        spark,
        [
            "## ".join(reference_words(generate_text("strewn", 5000))),
            generate_text("long", 20_000),
            *normal_texts,
        ],
    )
    assert judge_quality(docs).filter("NOT kept").count() == 0
    assert_rows(
        judge_within_corpus(docs).filter("NOT kept").select("doc_id", "reason"),
        [(0, "repetitive_chunks")],
    )


def test_fitting_narrows_bands_only_at_observed_lengths(spark, no_docs):
    default_bands = CompressionBands()
    quality_df = judge_quality(
        documents(spark, [generate_text(seed, 500) for seed in range(100)])
    )
    fitted_bands = fit_bands(quality_df)
    length = quality_df.first().n_bytes
    assert (
        default_bands.at(length)[0]
        < fitted_bands.at(length)[0]
        < fitted_bands.at(length)[1]
        < default_bands.at(length)[1]
    )
    unobserved_lengths = np.array([0, 100, 700, 20_000, 10**7])
    assert np.allclose(
        fitted_bands.at(unobserved_lengths), default_bands.at(unobserved_lengths)
    )
    assert fit_bands(quality_df.repartition(7)) == fitted_bands
    assert fit_bands(judge_quality(no_docs)) == default_bands


@pytest.mark.parametrize(
    "bands",
    [CompressionBands(), CompressionBands(limits=([500, 0, 1],))],
    ids=["prose", "flat"],
)
def test_ratio_bounds_match_band_for_document_length(odd_docs, bands):
    for row in judge_quality(odd_docs, bands).collect():
        assert (row.min_ratio, row.max_ratio) == pytest.approx(bands.at(row.n_bytes))


@pytest.mark.parametrize("judge", [judge_quality, judge_within_corpus])
def test_returns_one_result_per_edge_case_row(odd_docs, no_docs, judge):
    quality_df = judge(odd_docs)
    assert_rows(
        quality_df.select(STATISTICS_COLUMNS),
        [reference_statistics(*row[:2]) for row in EDGE_CASE_ROWS],
    )
    rows = collect_by_id(quality_df)
    assert (rows[1].compression_ratio, rows[2].compression_ratio, rows[2].reason) == (
        None,
        None,
        "too_short",
    )
    assert rows[6].kept and rows[None].kept
    assert judge(no_docs).count() == 0


def test_each_rule_reports_its_rejection_reason(spark):
    cases = {
        generate_text(0, 60): None,
        generate_text(0, 5000): None,
        generate_text(0, 49): "too_short",
        generate_text(0, 30) + " " + generate_text(0, 30): "repeated_words",
        counting(300): "repetitive",
        make_random_text(300): "incompressible",
        counting(200) + " " + make_random_text(400): "repetitive_chunks",
        generate_text(0, 1500) + " " + make_random_text(400): "incompressible_chunks",
        generate_text(0, 5000) + " " + make_random_text(100): None,
    }
    quality_df = judge_quality(documents(spark, cases)).select(
        "doc_id", "reason", "kept"
    )
    assert_rows(
        quality_df,
        [
            (doc_id, reason, reason is None)
            for doc_id, reason in enumerate(cases.values())
        ],
    )


@pytest.mark.parametrize("n_bytes", [300, 1000, 4000, 10_000])
def test_english_prose_is_within_default_bands_across_lengths(n_bytes):
    text = topics["execmodel"].encode()[:n_bytes]
    min_ratio, max_ratio = CompressionBands().at(n_bytes)
    assert min_ratio < len(zstandard.compress(text, 3)) / n_bytes < max_ratio


def test_quality_filter_evaluates_udf_once_without_shuffle(odd_docs):
    plan = get_physical_plan(judge_quality(odd_docs).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
