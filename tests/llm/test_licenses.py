"""Tests for license detection, license precedence and lossless size-based pruning."""

import random
import textwrap
from itertools import pairwise

import pytest

from commentmill.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from commentmill.llm.licenses import LicenseScanner, normalised_words, scan_licenses
from commentmill.llm.queries import license_scan
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import assert_rows

SCANNER = LicenseScanner(TEMPLATES, 0.85)
LICENSE_TEXTS = {
    template.license: template.text
    for template in TEMPLATES
    if len(template.text) > 150
}


@pytest.mark.parametrize("spdx", LICENSE_TEXTS)
def test_detects_standard_license_text_in_comment_block(spdx):
    block = textwrap.indent(textwrap.fill(LICENSE_TEXTS[spdx].upper(), 50), " * ")
    assert [
        (license_id, dice)
        for license_id, _, dice, *_ in SCANNER.matches(
            f"{generate_text(0)}\n{block}\n{generate_text(1)}"
        )
    ] == [(spdx, 1)]


@pytest.mark.parametrize(
    ("text", "spdx"),
    [
        ("This photo is licenced under a CC-BY-NC-SA 4.0 licence", "CC-BY-NC-SA-4.0"),
        ("ka ki (distributed under the GNU GPLv2) ku", "GPL-2.0"),
        ("// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        (LICENSE_TEXTS["MIT"].replace("free of charge", "at no cost"), "MIT"),
        ("She was released under the care of a doctor and lost her license.", None),
        ("All rights are equal, and the table is reserved.", None),
    ],
)
def test_detects_license_notices_and_ignores_similar_prose(text, spdx):
    assert [match[0] for match in SCANNER.matches(text)] == ([spdx] if spdx else [])


def test_pruning_has_no_false_negatives():
    rng, n_similar = random.Random(0), 0
    template_bigram_sets = [
        set(pairwise(normalised_words(template.text))) for template in TEMPLATES
    ]
    for text in [*LICENSE_TEXTS.values()] * 20 + [
        template.text for template in TEMPLATES
    ]:
        line = " ".join(
            word if rng.random() > 0.06 else "ka" for word in normalised_words(text)
        )
        bigrams = set(pairwise(line.split()))
        if (
            max(
                2 * len(bigrams & candidate) / (len(bigrams) + len(candidate))
                for candidate in template_bigram_sets
            )
            >= 0.85
        ):
            n_similar += 1
            assert SCANNER.matches(line)
    assert n_similar > 200


@pytest.mark.parametrize("min_dice", [0.7, 0.85])
def test_license_with_inserted_clause_matches_unless_below_dice_threshold(min_dice):
    scanner = LicenseScanner([("MIT", "permissive", LICENSE_TEXTS["MIT"])], min_dice)
    words = normalised_words(LICENSE_TEXTS["MIT"])
    template_bigrams = set(pairwise(words))
    midpoint = len(words) // 2
    for n_inserted in range(100):
        edited_words = [
            *words[:midpoint],
            *map(str, range(1000, 1000 + n_inserted)),
            *words[midpoint:],
        ]
        bigrams = set(pairwise(edited_words))
        dice = (
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
        )
        assert [match[2] for match in scanner.matches(" ".join(edited_words))] == (
            [dice] if dice >= min_dice else []
        )


def test_selects_strictest_license_with_all_rights_reserved_as_fallback(spark):
    reserved_notice = "İ © 2020. All rights reserved."
    mit_notice = "Released under the MIT License"
    texts = [
        reserved_notice,
        f"{reserved_notice}\n{mit_notice}",
        f"{mit_notice}. Images: licensed under CC BY-NC 4.0",
        f"{LONG_TEXT} {mit_notice}",
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [rows[doc_id].license for doc_id in range(4)] == [
        ALL_RIGHTS_RESERVED,
        "MIT",
        "CC-BY-NC-4.0",
        "MIT",
    ]
    assert [texts[1][match.start : match.end] for match in rows[1].matches] == [
        "All rights reserved",
        mit_notice,
    ]


def test_supports_custom_templates(spark):
    templates = [LicenseTemplate("House", "restricted", "for use in this house only")]
    scanned_df = scan_licenses(
        documents(spark, ["For use in this house only!"]), templates
    )
    assert_rows(scanned_df.drop("matches"), [(0, "House", "restricted", 1.0)])


def test_returns_one_result_per_edge_case_row(odd_docs, no_docs):
    assert_rows(
        scan_licenses(odd_docs),
        [(row[0], None, None, None, []) for row in EDGE_CASE_ROWS],
    )
    assert scan_licenses(no_docs).count() == 0


def test_matches_exactly_the_sample_documents_with_license_notices(spark, data):
    expected = data.sql(
        "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)(ed under|rights reserved)')"
    )
    assert_rows(
        license_scan(spark, data.path).filter("n_matches > 0").select("doc_id"),
        expected,
    )
