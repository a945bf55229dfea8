"""Tests for language identification on held-out texts."""

import random
import string
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from commentmill.llm import language as identification
from commentmill.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    keep_languages,
)
from commentmill.llm.queries import language_predictions
from commentmill.llm.words import GOLDEN_GAMMA
from commentmill.runtime.sizing import create_local_df
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import assert_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def filters(spark):
    """Fit filters for three languages on data with some incorrect and missing labels."""
    rows = [
        (generate_text(seed, 200, language), language)
        for seed in range(30)
        for language in SYLLABLES
    ]
    rows += [
        (generate_text(0, 200, "zh"), "ka"),
        (generate_text(1, 200, "el"), None),
        (None, "ka"),
    ]
    return fit_language_filters(
        create_local_df(
            spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], LABELLED_SCHEMA
        )
    )


def test_accuracy_on_held_out_sample_documents(spark, data):
    languages = {
        row["doc_id"]: row["lang"]
        for row in data.records("FROM documents WHERE text IS NOT NULL")
    }
    held_out = {
        row.doc_id: row
        for row in language_predictions(spark, data.path).collect()
        if row.held_out
    }
    assert (
        np.mean(
            [
                row.lang_pred == languages[doc_id]
                for doc_id, row in held_out.items()
                if languages.get(doc_id)
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in held_out.values())


def test_identifies_short_texts_and_majority_language_of_mixed_text(spark, filters):
    cases = {
        generate_text("new", 4, language).upper(): language for language in SYLLABLES
    }
    cases[generate_text("new", 2000, "ka") + " " + generate_text("new", 5000, "el")] = (
        "el"
    )
    predictions = identify_languages(documents(spark, cases), filters)
    assert_rows(predictions.drop("score"), list(enumerate(cases.values())))
    assert 0.6 < collect_by_id(predictions)[3].score < 0.8


def test_false_positives_from_saturated_filter_do_not_change_prediction(spark, filters):
    noise = np.random.default_rng(0).random(filters.slots.shape) < 0.9
    extra_bits = noise.astype(np.uint8) << filters.languages.index("zh")
    saturated_filters = LanguageFilters(filters.languages, filters.slots | extra_bits)
    unknown_text = "".join(random.Random(0).choices("бвгджзлмнп ", k=3000))
    (row,) = identify_languages(
        documents(spark, [generate_text("new", 500, "el") + unknown_text]),
        saturated_filters,
    ).collect()
    assert saturated_filters.false_positive_rates().max() > row.score
    assert row.lang_pred == "el"


def test_fits_more_than_eight_languages_from_bounded_sample(spark):
    alphabets = [string.ascii_lowercase[start : start + 2] for start in range(0, 22, 2)]
    texts = [
        "".join(random.Random(seed).choices(alphabets[seed % 11], k=80))
        for seed in range(660)
    ]
    labelled_df = create_local_df(
        spark,
        [(seed, text, alphabets[seed % 11]) for seed, text in enumerate(texts)],
        LABELLED_SCHEMA,
    )
    predictions = identify_languages(
        labelled_df, fit_language_filters(labelled_df, max_documents=10)
    )
    assert_rows(
        predictions.drop("score"), [(seed, alphabets[seed % 11]) for seed in range(660)]
    )


def test_returns_one_result_per_edge_case_row(odd_docs, filters):
    ids_without_letters = (1, 2, 3, -(2**63))
    predictions = identify_languages(odd_docs, filters)
    assert_rows(
        predictions.drop("score"),
        [
            (row[0], "und" if row[0] in ids_without_letters else "ka")
            for row in EDGE_CASE_ROWS
        ],
    )
    assert_rows(
        predictions.filter("score = 0").select("doc_id"),
        list(zip([*ids_without_letters, 2**63 - 1])),
    )
    filtered_df = keep_languages(odd_docs, filters)
    assert_rows(
        filtered_df,
        odd_docs.filter(col("doc_id").between(4, 8) | col("doc_id").isNull()),
    )
    assert keep_languages(odd_docs, filters, wanted=["el"]).count() == 0


def reference_hashes(text):
    """Yield the unsigned hash of each n-gram in the text, computed character by character."""
    words = "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    ).split()
    padded_text = " ".join(["", *words, ""])
    for length in identification.NGRAM_LENGTHS:
        for start in range(len(padded_text) - length + 1):
            ngram_hash = 0
            for char in padded_text[start : start + length]:
                ngram_hash = (ngram_hash + ord(char)) * int(GOLDEN_GAMMA) % 2**64
            yield ngram_hash


def collect_ngram_counts(texts, languages):
    batch = pa.record_batch(
        {"language": languages, "text": pa.array(texts, pa.string())}
    )
    output_batches = identification._count_ngrams(
        [batch], cache(identification._build_case_fold_table)
    )
    return [row for output_batch in output_batches for row in output_batch.to_pylist()]


@pytest.fixture
def odd_texts(monkeypatch):
    """Return null, empty, duplicate, very short and regular texts, with byte limits lowered to force many chunks."""
    monkeypatch.setattr(identification, "_PIECE_BYTES", 500)
    monkeypatch.setattr(identification, "_COUNTED_BYTES", 2000)
    # Synthetic edge-case texts.
    texts = [
        None,
        "",
        "a",
        "12 ?",
        "İß ǅ",
        "a\0b",
        "𐐀😀字",
        *(generate_text(1, 300, language) for language in SYLLABLES),
    ]
    return [None] * 20 + random.Random(0).choices(texts, k=200)


@pytest.mark.parametrize("held", [1, 1000, 10**6])
def test_ngram_counts_are_exact_regardless_of_buffer_size(odd_texts, monkeypatch, held):
    monkeypatch.setattr(identification, "_MAX_HELD_NGRAMS", held)
    languages = random.Random(1).choices([0, 1, 255], k=len(odd_texts))
    counts = Counter()
    for row in collect_ngram_counts(odd_texts, languages):
        counts[row["ngram"] % 2**64 >> 8, row["language"]] += row["count"]
    labelled_texts = zip(odd_texts, languages)
    assert counts == Counter(
        (ngram_hash >> 8, language)
        for text, language in labelled_texts
        for ngram_hash in reference_hashes(text)
    )
    assert not collect_ngram_counts([None, "", "1"], [0, 0, 0])


def test_batched_filter_hits_match_per_text_reference(odd_texts):
    slots = np.random.default_rng(0).integers(
        0, 256, (2, 1 << identification.SLOT_BITS), np.uint8
    )
    actual = identification._count_filter_hits(
        pa.array(odd_texts), slots, identification._build_case_fold_table()
    )
    for text, hits, n_ngrams in zip(odd_texts, *actual, strict=True):
        masks = [
            slots[:, ngram_hash >> 43] & slots[:, (ngram_hash >> 22) % 2**21]
            for ngram_hash in reference_hashes(text)
        ]
        assert n_ngrams == len(masks)
        np.testing.assert_equal(
            hits,
            sum(np.unpackbits(mask, bitorder="little").astype(int) for mask in masks),
        )


def test_task_emits_one_row_per_distinct_ngram():
    text = generate_text(0, 2000, "ka")
    assert len(collect_ngram_counts([text] * 1000, [0] * 1000)) == len(
        set(reference_hashes(text))
    )


def test_language_is_undetermined_without_training_data(spark, no_docs):
    filters = fit_language_filters(no_docs)
    assert_rows(
        identify_languages(documents(spark, ["ka ki"]), filters), [(0, "und", 0.0)]
    )
    assert identify_languages(no_docs, filters).count() == 0
