"""Synthetic text and the edge-case rows that every corpus operator must handle."""

import random
import re
from itertools import accumulate

from commentmill.runtime.sizing import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "ka": "ka ki ku ta to na ni mo ra ri su se yo wa".split(),
    "zh": "zhe brz szy czo wie dla prz ych owy ość nie ych ła".split(),
    "el": "το και να πο λυ με ρα θε ση κο ντα ει".split(),
}
CLASHING_COLUMNS = [
    *"size count kept score shard slot target taken row found measured component_id listed_id".split(),
    *"span spans piece name language start n_tokens matches toxic item_id a.b".split(),
]


def generate_text(seed, n_words=120, language="ka"):
    """Generate text in a synthetic language with Zipf-like word frequencies, twelve words per line."""
    vocabulary_rng = random.Random(language)
    vocabulary = [
        "".join(
            vocabulary_rng.choices(SYLLABLES[language], k=vocabulary_rng.randint(1, 4))
        )
        for _ in range(2000)
    ]
    cum_weights = list(accumulate(1 / rank for rank in range(5, 2005)))
    words = random.Random(seed).choices(vocabulary, cum_weights=cum_weights, k=n_words)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def reference_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_lowercase_words(text):
    """Split the text into words, lowercasing ASCII letters only."""
    return reference_words((text or "").encode().lower().decode())


def replace_words(text, positions, prefix):
    """Replace the words at the given positions with unique placeholders."""
    return " ".join(
        f"{prefix}x{position}" if position in positions else word
        for position, word in enumerate(reference_words(text))
    )


def documents(spark, texts):
    """Create a DataFrame of the texts with sequential document IDs starting at 0."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


LONG_TEXT = generate_text("long", 120_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "ka", "web"),
    (3, " \t\r\n\x0b\x0c", "ka", "web"),
    (4, generate_text(4), None, "web"),
    (5, generate_text(4), "ka", None),
    (6, LONG_TEXT, "ka", "books"),
    (7, generate_text(7), "ka", "web"),
    (7, generate_text(7), "ka", "web"),
    (8, "a " + generate_text(8), "ka", "web"),
    (8, "z " + generate_text(9), "ka", "books"),
    (None, generate_text(10), "ka", "web"),
    (-(2**63), "12   😀\x00 3", "ka", ""),
    (2**63 - 1, "x" * 70_000, "ka", "web"),
]
# The edge-case rows as seen by operators keyed on doc_id: deduplicated, with null IDs dropped.
TEXT_BY_ID = {doc_id: text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id is not None}
