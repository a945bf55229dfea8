"""Weighted lexicon matching on normalized, deobfuscated text using an Aho-Corasick automaton."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa

# Common abusive English terms, weighted higher when rarely benign. A trailing * matches any suffix.
ABUSE_TERM_WEIGHTS = {
    **dict.fromkeys(
        [
            "asshole*",
            "bastard*",
            "bitch*",
            "dickhead*",
            "dumbass*",
            "fuck*",
            "motherfuck*",
        ],
        1.0,
    ),
    **dict.fromkeys(
        ["cretin*", "idiot*", "imbecil*", "moron", "moronic", "morons", "scumbag*"], 1.0
    ),
    **dict.fromkeys(
        ["drop dead", "go to hell", "hope you die", "kill yourself", "piece of shit"],
        1.0,
    ),
    **dict.fromkeys(
        ["dumb", "jerk", "loser", "losers", "scum", "shit*", "shut up", "stupid*"], 0.6
    ),
}
# Allowlist of benign phrases that contain potentially abusive terms.
HARMLESS_PHRASES = (
    "class clown",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "shitake",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Cyrillic and Greek homoglyphs of Latin letters, plus leetspeak digit and symbol substitutions.
_HOMOGLYPHS = {
    "a": "АаΑα4",
    "b": "ВвΒβ8",
    "c": "Ссϲ",
    "d": "ԁ",
    "e": "ЕеΕε3",
    "g": "ɡ9",
    "h": "НнһΗ",
    "i": "ІіΙιı1",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο0",
    "p": "РрΡρ",
    "s": "Ѕѕ5",
    "t": "ТтΤτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
_SYMBOL_TO_LETTER = str.maketrans("@$!", "asi")
_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
# At the end of a word, these symbols are treated as punctuation.
_SYMBOL_RUN_PATTERN = re.compile(r"[@$!]++\w?")


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and prefixes (trailing ``*``), plus exception phrases in which matches are ignored."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES


def fold(texts: pa.Array) -> list[str]:
    """Lowercase and deobfuscate each text, leaving a single space around every word. Nulls are treated as empty.

    Accents are preserved because they distinguish words in many languages.
    """
    nfkc_texts = (
        unicodedata.normalize("NFKC", text or "") for text in texts.to_pylist()
    )
    padded = [
        f"  {_SYMBOL_RUN_PATTERN.sub(_replace_symbols, text)} " for text in nfkc_texts
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    lookup_table = np.bincount(code_points).astype("<u4")
    unique_code_points = np.flatnonzero(lookup_table)
    lookup_table[unique_code_points] = [
        ord(_normalize_character(chr(code))) for code in unique_code_points
    ]
    normalized = lookup_table.take(code_points)
    lengths = np.array([len(text) for text in padded], np.int64)
    normalized[np.cumsum(lengths) - lengths] = ord("\n")
    normalized = normalized[normalized != 0]
    is_space = normalized == ord(" ")
    return (
        normalized[~(is_space & np.roll(is_space, 1))]
        .tobytes()
        .decode("utf-32-le")
        .split("\n")[1:]
    )


def _replace_symbols(signs: re.Match) -> str:
    return signs[0].translate(_SYMBOL_TO_LETTER) if signs[0][-1].isalnum() else signs[0]


def _normalize_character(character: str) -> str:
    """Return the normalized character, a space for separators, or NUL for format and combining characters."""
    if character in _HOMOGLYPH_TO_LETTER:
        return _HOMOGLYPH_TO_LETTER[character]
    if unicodedata.category(character) == "Cf" or unicodedata.combining(character):
        return "\0"
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "


class LexiconMatcher:
    """Matches all lexicon entries in a single pass over each text normalized by ``fold``."""

    def __init__(self, weights: Mapping[str, float], exceptions: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        # If phrases normalize to the same pattern, keep the last: an exception (no weight), else the highest weight.
        phrases = dict(
            sorted(weights.items(), key=lambda entry: entry[1])
        ) | dict.fromkeys(exceptions)
        for phrase, normalized in zip(
            phrases, fold(pa.array(list(phrases), pa.string()))
        ):
            if normalized.strip():
                pattern = normalized.rstrip() if phrase.endswith("*") else normalized
                # "1" normalizes to "i" but is also used in place of "l", so add both variants.
                for variant in (pattern, pattern.replace("l", "i")):
                    self._automaton.add_word(variant, (phrases[phrase], len(pattern)))
        self._automaton.make_automaton()

    def weigh(self, text: str) -> tuple[int, float]:
        """Return the match count and total weight, ignoring matches contained in an exception phrase.

        Only the highest-weighted match starting at each word is counted.
        """
        matches = list(self._automaton.iter(text)) if len(self._automaton) else []
        exception_end_by_offset: dict[int, int] = {}
        for end, (weight, length) in matches:
            if weight is None:
                exception_end_by_offset.update(
                    dict.fromkeys(range(end - length, end), end)
                )
        max_weights: dict[int, float] = {}
        for end, (weight, length) in matches:
            start = end - length
            if (
                weight is not None
                and exception_end_by_offset.get(start, -1) < end
                and weight > max_weights.get(start, 0)
            ):
                max_weights[start] = weight
        return len(max_weights), float(sum(max_weights.values()))
