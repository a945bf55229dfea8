"""Detect licenses in documents using the Dice coefficient between passage and template word bigrams.

Sets of sizes m and n can reach a coefficient of t only if m / n lies between t / (2 - t) and its inverse. This size
filter prunes nearly all templates at the document level, and most of the rest at the passage level.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, lit, struct, transform

from commentmill.llm.corpus import describe_texts, cache_per_worker
from commentmill.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    TEMPLATES,
    LicenseTemplate,
)

MIN_DICE = 0.85

_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+")
_SENTENCE_BREAK_PATTERN = re.compile(r"\n|[.!?;:]\s")
# Canonical forms of equivalent spellings in license text. Articles carry no meaning there and are dropped.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "https": "http",
    **dict.fromkeys(["a", "an", "the"], ""),
}
_MATCHES_SCHEMA = "matches array<struct<license string, category string, dice double, start long, end long>>"

Bigram = tuple[str, str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's ``matches`` with character offsets, and its primary ``license``, ``category`` and ``dice``.

    The primary match is the most restrictive license, with ties broken by Dice coefficient. "All rights reserved"
    precedes many open licenses, so it is selected only if nothing else matches. Matching ignores case, punctuation,
    articles and line breaks.

    Texts are scanned in full, without a shuffle. Null, empty and unmatched texts get an empty list and nulls.
    Duplicate rows and rows with null IDs each get a result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    get_scanner = cache_per_worker(
        docs.sparkSession,
        LicenseScanner,
        [tuple(template) for template in templates],
        min_dice,
    )

    def scan_batch(texts: pa.Array) -> list:
        return [[get_scanner().matches(text or "") for text in texts.to_pylist()]]

    def build_sort_key(match: Column) -> Column:
        restrictiveness = array_position(lit(list(CATEGORIES)), match["category"])
        return struct(
            match["license"] != ALL_RIGHTS_RESERVED,
            restrictiveness,
            match["dice"],
            match.alias("match"),
        )

    scanned_df = describe_texts(docs, scan_batch, _MATCHES_SCHEMA)
    resolved_df = scanned_df.withColumn(
        "counts", array_max(transform("matches", build_sort_key))["match"]
    )
    return resolved_df.select(
        "doc_id", "counts.license", "counts.category", "counts.dice", "matches"
    )


def normalised_words(text: str) -> list[str]:
    """Tokenize text into lowercase runs of letters or digits, canonicalizing spellings and dropping articles."""
    words = _WORD_PATTERN.findall(_lower_preserving_offsets(text))
    return list(filter(None, map(_CANONICAL_SPELLINGS.get, words, words)))


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase text without shifting offsets. U+0130 is replaced first because it lowercases to two characters."""
    return text.replace("İ", "I").lower()


class _CompiledTemplate(NamedTuple):
    license: str
    category: str
    bigrams: frozenset[Bigram]
    n_words: int


class _PassageMatch(NamedTuple):
    """A match between a template and a text's bigrams from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    wording: _CompiledTemplate
    shared: int
    dice: float


class LicenseScanner:
    """Matches text against license templates, stored as bigram sets sorted by size."""

    def __init__(self, templates: Sequence[tuple[str, str, str]], min_dice: float):
        self._min_dice = min_dice
        self._min_size_ratio = min_dice / (2 - min_dice) * (1 - 1e-12)
        tokenized = (
            (spdx, category, normalised_words(text))
            for spdx, category, text in sorted(templates)
        )
        compiled = [
            _CompiledTemplate(spdx, category, frozenset(pairwise(words)), len(words))
            for spdx, category, words in tokenized
        ]
        self._wordings = sorted(compiled, key=lambda template: len(template.bigrams))
        self._wordings_with = defaultdict(list)
        for index, template in enumerate(self._wordings):
            for bigram in template.bigrams:
                self._wordings_with[bigram].append(index)
        self._known = frozenset(self._wordings_with)

    def matches(self, text: str) -> list[tuple[str, str, float, int, int]]:
        """Return ``(license, category, dice, start, end)`` for each match.

        Where matches overlap, keep the one with the highest product of shared bigram count and Dice coefficient.
        """
        words = normalised_words(text)
        candidates = self._possible_wordings(words)
        if not candidates:
            return []
        spans = [
            word.span()
            for word in _WORD_PATTERN.finditer(_lower_preserving_offsets(text))
            if _CANONICAL_SPELLINGS.get(word[0], word[0])
        ]
        has_break = [
            bool(_SENTENCE_BREAK_PATTERN.search(text, end, start))
            for (_, end), (start, _) in pairwise(spans)
        ]
        passages = self._close_passages(list(pairwise(words)), has_break, candidates)
        is_matched, results = [False] * len(words), []
        for first, last, template, _, dice in sorted(
            passages, key=lambda passage: -passage.shared * passage.dice
        ):
            if not any(is_matched[first : last + 2]):
                is_matched[first : last + 2] = [True] * (last + 2 - first)
                results.append(
                    (
                        template.license,
                        template.category,
                        dice,
                        spans[first][0],
                        spans[last + 1][1],
                    )
                )
        return sorted(results, key=lambda match: match[3])

    def _possible_wordings(self, words: list[str]) -> list[_CompiledTemplate]:
        """Return candidate templates that share enough bigrams with the full text for a passage to match."""
        known_bigrams = self._known.intersection(pairwise(words))
        overlap_counts = Counter(
            chain.from_iterable(self._wordings_with[bigram] for bigram in known_bigrams)
        )
        candidate_indices = (
            i
            for i, count in overlap_counts.items()
            if count >= self._min_size_ratio * len(self._wordings[i].bigrams)
        )
        return [self._wordings[index] for index in sorted(candidate_indices)]

    def _close_passages(
        self,
        bigrams: list[Bigram],
        has_break: list[bool],
        templates: list[_CompiledTemplate],
    ) -> Iterator:
        """Yield passage-template matches that meet the Dice threshold.

        Passages start and end at a sentence break or at the boundary of a run of template bigrams.
        """
        template_bigrams = frozenset().union(
            *(template.bigrams for template in templates)
        )
        is_known = [bigram in template_bigrams for bigram in bigrams]
        is_boundary = [
            is_break or not known for is_break, known in zip(has_break, is_known)
        ] + [True]
        sizes = [len(template.bigrams) for template in templates]
        max_known = int(
            max(template.n_words for template in templates) / self._min_size_ratio
        )
        # With more non-template bigrams than this, even a full match of the largest template is below the threshold.
        max_unknown = sizes[-1] / self._min_size_ratio - sizes[-1]
        for first in (
            position
            for position, known in enumerate(is_known)
            if known and is_boundary[position - 1]
        ):
            passage, n_known, n_unknown = set(), 0, 0
            for last in range(first, len(bigrams)):
                n_known += is_known[last]
                n_unknown += not is_known[last] and bigrams[last] not in passage
                passage.add(bigrams[last])
                if n_unknown > max_unknown or n_known > max_known:
                    break
                if not is_known[last] or not is_boundary[last + 1]:
                    continue
                min_size = len(passage) * self._min_size_ratio
                max_size = len(passage) / self._min_size_ratio
                for template in templates[
                    bisect_left(sizes, min_size) : bisect_right(sizes, max_size)
                ]:
                    n_shared = len(passage & template.bigrams)
                    dice = 2 * n_shared / (len(passage) + len(template.bigrams))
                    if dice >= self._min_dice:
                        yield _PassageMatch(first, last, template, n_shared, dice)
