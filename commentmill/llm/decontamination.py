"""Detect verbatim or paraphrased benchmark items in a corpus.

Every corpus passage is compared with the item passages by cosine similarity in a latent space. Each candidate is
verified by the word-level longest common subsequence (LCS) of its context and the full item, with the item's answer as
supporting evidence. A quotation from an item also counts as a leak, however small a fraction of the item it covers.
Items are processed in blocks of bounded size, each with its own latent space and corpus scan; no text is shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    floor,
    inline,
    lit,
    min_by,
    octet_length,
    struct,
)

from commentmill.llm import latent_space
from commentmill.llm.corpus import (
    describe_texts,
    cache_per_worker,
    checkpoint,
    text_column,
    anti_join_ids,
)
from commentmill.llm.latent_space import PASSAGE_WORDS, Passages
from commentmill.llm.words import KeyIndex, Words, hash_windows
from commentmill.operators.ordering import Ordering, with_running_totals
from commentmill.runtime.sizing import collect_bounded, create_local_df

_MATCH_SCHEMA = "item_id long, common_share double, has_answer boolean, cosine double, word_offset long"
# Number of passage dot products held in memory at a time.
_PRODUCTS_PER_BATCH = 1 << 19
# Maximum length of a paraphrase relative to its item.
_MAX_SPAN_RATIO = 1.5


@dataclass(frozen=True)
class LeakSearchSettings:
    """Settings for benchmark leak detection.

    A corpus passage is a candidate for an item passage if their latent cosine similarity reaches ``min_cosine`` and it
    covers ``min_coverage`` of that passage's weight. A document leaks the item if it contains ``copy_share`` of the
    item's words in order and close together, or ``reworded_share`` of them plus the answer. If the answer is missing,
    the item's last ``closing_words`` words are used instead. Matches shorter than ``min_common_words`` are treated as
    coincidental unless they cover the whole item. Regardless of item length, ``quoted_words`` consecutive words also
    count as a leak, as does ``passage_share`` of a passage in order.

    The latent space is fitted on all item and corpus passages. ``block_bytes`` of item text are searched at a time.
    """

    rank: int = 256
    min_cosine: float = 0.35
    min_coverage: float = 0.25
    copy_share: float = 0.6
    reworded_share: float = 0.4
    min_common_words: int = 8
    closing_words: int = 3
    block_bytes: int = 1 << 19
    quoted_words: int = 16
    passage_share: float = 0.85


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return one row per document row and leaked item, with the approximate offset and similarity of the match.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. Case and punctuation are ignored,
    and texts are never truncated. Texts and items that are null or have no words never match. Items are deduplicated.
    """
    texts = docs.select("doc_id", text_column())
    leaks = docs.sparkSession.createDataFrame(
        [], f"doc_id {dict(texts.dtypes)['doc_id']}, {_MATCH_SCHEMA}"
    ).limit(0)
    for items in _iter_item_blocks(benchmark, search.block_bytes):
        if Words.without_punctuation(items["text"]).counts.any():
            leaks = leaks.union(_search_block(texts, items, search))
    return leaks


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return each row's ``contaminated`` flag, number of leaked items and best match, breaking ties by lowest item id.

    Rows with the same id, including a null id, get the same result.
    """
    match = struct("item_id", "common_share", "has_answer", "word_offset")
    best_match = min_by(match, struct(-col("common_share"), match))
    leaks_by_doc = find_leaks(docs, benchmark, search).groupBy(
        col("doc_id").alias("leaking_id")
    )
    leak_stats = leaks_by_doc.agg(
        count_distinct(struct("item_id")).alias("n_items"), best_match.alias("closest")
    )
    joined = docs.select("doc_id").join(
        checkpoint(leak_stats), col("doc_id").eqNullSafe(col("leaking_id")), "left"
    )
    n_items = coalesce("n_items", lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "closest.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    return anti_join_ids(
        docs,
        checkpoint(find_leaks(docs, benchmark, search).select("doc_id").distinct()),
    )


def _iter_item_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    answer = (
        (col("answer") if "answer" in benchmark.columns else lit(None))
        .cast("string")
        .alias("answer")
    )
    items = (
        benchmark.select(col("item_id").cast("long"), text_column(), answer)
        .filter("text != ''")
        .distinct()
    )
    size = octet_length(concat_ws("", "text", "answer")).cast("long")
    order = Ordering.shuffled(benchmark.sparkSession, struct(*items.columns))
    offsets_df = with_running_totals(items, [], order, {"end": size})
    blocks = checkpoint(
        offsets_df.select(
            *items.columns, floor((col("end") - size) / block_bytes).alias("block")
        )
    )
    for block_id in range(blocks.agg(coalesce(F.max("block") + 1, lit(0))).first()[0]):
        table = collect_bounded(
            blocks.filter(col("block") == block_id).drop("block"),
            block_bytes,
            "items in a block",
        )
        yield from table.sort_by(
            [(name, "ascending") for name in items.columns]
        ).combine_chunks().to_batches()


def _search_block(
    texts: DataFrame, items: pa.RecordBatch, search: LeakSearchSettings
) -> DataFrame:
    spark = texts.sparkSession
    # Limit the vocabulary to the items' words, since no other word can make a passage more similar to an item.
    term_keys = np.unique(Words.without_punctuation(items["text"]).keys())
    vocab = KeyIndex.of(term_keys)
    corpus = texts.select("text")
    idf, _ = latent_space.compute_idf(corpus, vocab)

    # Scale the corpus so that its total weight matches that of the items, regardless of their row counts.
    weight = math.sqrt(len(items) / max(corpus.count(), len(items)))
    background = latent_space.build_passage_table(corpus, vocab, idf).withColumn(
        "scale", col("scale") * weight
    )
    item_texts = create_local_df(spark, zip(items["text"].to_pylist()), "text string")
    passages = checkpoint(
        latent_space.build_passage_table(item_texts, vocab, idf).union(background)
    )
    term_vectors = latent_space.apply_idf_weights(
        idf, latent_space.term_directions(passages, idf, search.rank)
    )

    get_index = cache_per_worker(
        spark, lambda *args: _ItemIndex(search, *args), items, term_keys, term_vectors
    )
    matches = describe_texts(
        texts,
        lambda batch: [get_index().matches(batch)],
        f"matches array<struct<{_MATCH_SCHEMA}>>",
    )
    return matches.select("doc_id", inline("matches"))


class _ItemIndex:
    """A search index over one block of benchmark items and the latent vectors of their passages."""

    def __init__(
        self,
        search: LeakSearchSettings,
        items: pa.RecordBatch,
        term_keys: np.ndarray,
        term_vectors: np.ndarray,
    ):
        self._search = search
        self._vocabulary = KeyIndex.of(term_keys)
        self._term_vectors = term_vectors
        words = Words.without_punctuation(items["text"])
        answers = Words.without_punctuation(items["answer"])
        self._items = [
            BenchmarkItem(
                item_id, keys, answer if len(answer) else keys[-search.closing_words :]
            )
            for item_id, keys, answer in zip(
                items["item_id"].to_pylist(),
                _word_keys_per_text(words),
                _word_keys_per_text(answers),
            )
        ]
        self._passages = Passages.of(self._vocabulary.find(words.keys()), words.counts)
        vectors = latent_space.project(self._passages.terms, term_vectors)
        self._norms = np.maximum(
            np.linalg.norm(vectors, axis=1), np.finfo(np.float32).tiny
        )
        self._directions = np.ascontiguousarray((vectors / self._norms[:, None]).T)

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best match per leaked item for each text."""
        words = Words.without_punctuation(texts)
        search = self._search
        keys, text_starts = words.keys(), words.firsts()
        best_matches = [{} for _ in range(len(texts))]
        buckets = defaultdict(list)
        passages = Passages.of(self._vocabulary.find(keys), words.counts)
        for text_idx, item_idx, offset, item_pos, cosine in self._candidates(passages):
            # The passages of a long item all imply roughly the same offset, so bucket them and compare only once.
            buckets[
                text_idx, item_idx, offset // max(self._items[item_idx].n_words // 8, 1)
            ].append((offset, item_pos, cosine))
        for (text_idx, item_idx, _), hits in buckets.items():
            item, (offset, _, cosine) = self._items[item_idx], hits[0]
            text_keys = keys[
                text_starts[text_idx] : text_starts[text_idx] + words.counts[text_idx]
            ]
            start = max(offset - PASSAGE_WORDS - item.n_words // 4, 0)
            context = text_keys[start : offset + item.longest_rewording + PASSAGE_WORDS]
            min_lcs = max(
                min(search.min_common_words, item.n_words),
                search.reworded_share * item.n_words,
            )
            context_lcs, min_passage_lcs = (
                item.common_subsequence(context),
                search.passage_share * PASSAGE_WORDS,
            )
            is_quoted = context_lcs >= search.quoted_words and item.shares_run(
                context, search.quoted_words
            )
            if not is_quoted and context_lcs >= min_passage_lcs:
                is_quoted = any(
                    item.of_passage(text_keys, pos, item_pos) >= min_passage_lcs
                    for pos, item_pos, _ in hits
                )
            if context_lcs < min_lcs and not is_quoted:
                continue
            window_lcs, window_start = item.closest_stretch(context)
            lcs_ratio = window_lcs / item.n_words
            has_answer = item.is_answered_in(context)
            if is_quoted or (
                window_lcs >= min_lcs and (lcs_ratio >= search.copy_share or has_answer)
            ):
                match = (
                    item.item_id,
                    lcs_ratio,
                    has_answer,
                    cosine,
                    start + window_start,
                )
                best_matches[text_idx][item_idx] = max(
                    match, best_matches[text_idx].get(item_idx, match)
                )
        return [list(text_matches.values()) for text_matches in best_matches]

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield a tuple for each pair of similar passages.

        It holds the text index, item index, estimated item offset in the text, passage offset in the item, and cosine.
        """
        search = self._search
        batch_size = max(_PRODUCTS_PER_BATCH // len(self._norms), 64)
        for start in range(0, len(passages.owners), batch_size):
            vectors = latent_space.project(
                passages.terms[start : start + batch_size], self._term_vectors
            )
            products = vectors @ self._directions
            rows, columns = np.divmod(
                np.flatnonzero(products >= search.min_coverage * self._norms),
                len(self._norms),
            )
            cosines = products[rows, columns] / np.linalg.norm(vectors, axis=1)[rows]
            is_similar = cosines >= search.min_cosine
            rows = start + rows[is_similar]
            columns = columns[is_similar]
            item_positions = self._passages.offsets[columns]
            offsets = passages.offsets[rows] - item_positions
            pairs = (
                passages.owners[rows],
                self._passages.owners[columns],
                offsets,
                item_positions,
                cosines[is_similar],
            )
            yield from zip(*(values.tolist() for values in pairs))


def _word_keys_per_text(words: Words) -> list[np.ndarray]:
    return np.split(words.keys(), np.cumsum(words.counts)[:-1])


class BenchmarkItem:
    """A benchmark item, preprocessed for word-level matching against spans of text."""

    def __init__(self, item_id: int | None, keys: np.ndarray, answer: np.ndarray):
        self.item_id = item_id
        self.n_words = len(keys)
        self._answer = answer.tobytes()
        self._keys = keys
        self.longest_rewording = math.ceil(_MAX_SPAN_RATIO * len(keys))
        self._places: dict[int, int] = {}
        for position, key in enumerate(keys.tolist()):
            self._places[key] = self._places.get(key, 0) | 1 << position

    def common_subsequence(self, keys: np.ndarray) -> int:
        """Return the LCS length, using a bit-parallel algorithm that stores a DP row as one integer (Hyyrö, 2004)."""
        full_mask = unmatched = (1 << self.n_words) - 1
        for position_mask in filter(None, map(self._places.get, keys.tolist())):
            matched = unmatched & position_mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return self.n_words - unmatched.bit_count()

    def closest_stretch(self, keys: np.ndarray) -> tuple[int, int]:
        """Return the LCS length and approximate offset of the best-matching window of maximum paraphrase length.

        The window is needed because frequent words eventually occur in every order, which inflates the LCS of a long text.
        """
        starts = range(0, len(keys), max(self.n_words // 8, 1))
        return max(
            (
                self.common_subsequence(keys[start : start + self.longest_rewording]),
                start,
            )
            for start in starts
        )

    def shares_run(self, keys: np.ndarray, n: int) -> bool:
        """Return whether the item and ``keys`` share an n-gram of ``n`` words."""
        item_ngrams, text_ngrams = (
            hash_windows(seq, n)[: max(len(seq) - n + 1, 0)]
            for seq in (self._keys, keys)
        )
        return bool(np.isin(item_ngrams, text_ngrams).any())

    def of_passage(self, keys: np.ndarray, offset: int, item_pos: int) -> int:
        """Return the LCS length of a text and the item passage at ``item_pos``, if the item starts near ``offset``."""
        start = max(min(item_pos, self.n_words - PASSAGE_WORDS), 0)
        passage = BenchmarkItem(
            self.item_id, self._keys[start : start + PASSAGE_WORDS], self._keys[:0]
        )
        text_pos = offset + item_pos
        margin = passage.longest_rewording
        return passage.closest_stretch(
            keys[max(text_pos - margin, 0) : text_pos + PASSAGE_WORDS + margin]
        )[0]

    def is_answered_in(self, keys: np.ndarray) -> bool:
        """Return whether the answer's words appear consecutively in ``keys``."""
        return self._answer in keys.tobytes()
