"""Uncased WordPiece tokenization (Devlin et al. 2019) as column expressions."""

import unicodedata
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, concat, lit
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from commentmill.functions.arrays import JSON_FORMAT, ArrayTextFormat
from commentmill.runtime.memory import release_freed_memory
from commentmill.runtime.session import use_small_batches
from commentmill.runtime.sizing import compute_slice_bounds

MAX_LENGTH = 512
MAX_WORD_CHARACTERS = 100
# Tokens that map to their own id wherever they appear in the text.
SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
_MAX_CACHED_WORDS = 250_000
# In writing systems without spaces a word is a whole line, so a word limit alone does not bound the cache size.
_MAX_CACHED_BYTES = 1 << 23
# Cached words are rehashed for every slice of text, so slices are large enough to amortize that cost.
_SLICE_BYTES = 1 << 21
# Marks a word that cannot be normalized character by character, as it may contain a special token.
_NEEDS_CONTEXT = "["


class WordPiece:
    """Tokenization expressions backed by a vocabulary that is broadcast once. Null text is treated as empty.

    Applies ``use_small_batches`` to the session, since a worker holds a whole batch in memory regardless of slice size.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: Mapping[str, int],
        max_length: int = MAX_LENGTH,
    ):
        missing_tokens = [
            token for token in ("[UNK]", "[CLS]", "[SEP]") if token not in vocabulary
        ]
        if missing_tokens:
            raise ValueError(f"the vocabulary lacks {', '.join(missing_tokens)}")
        if max_length < 2:
            raise ValueError("max_length must leave room for [CLS] and [SEP]")
        tokenizer = Tokenizer(
            models.WordPiece(
                dict(vocabulary),
                unk_token="[UNK]",
                max_input_chars_per_word=MAX_WORD_CHARACTERS,
            )
        )
        tokenizer.normalizer = normalizers.BertNormalizer(lowercase=True)
        tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
        tokenizer.add_special_tokens(
            [token for token in SPECIAL_TOKENS if token in vocabulary]
        )
        self.max_length = max_length
        self.max_pieces = max_length - 2
        self.unknown_id = vocabulary["[UNK]"]
        self.highest_id = max(vocabulary.values())
        self._first_id = vocabulary["[CLS]"]
        self._last_id = vocabulary["[SEP]"]
        use_small_batches(spark)
        self._spark = spark
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    def pieces(self, text: Column, max_tokens: int | None = None) -> Column:
        """Return the text's token ids without [CLS] and [SEP], optionally truncated to ``max_tokens``."""
        tokenizer = self._tokenizer

        @arrow_udf("array<int>")
        def wordpiece(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _tokenize_batches(tokenizer.value, batches, max_tokens)

        # Mark as nondeterministic so filters on the ids are not pushed below the projection, tokenizing twice.
        return wordpiece.asNondeterministic()(text)

    def input_ids(self, text: Column) -> Column:
        """Return token ids wrapped in [CLS] and [SEP], truncated to fit ``max_length``, without padding."""
        token_ids = self.pieces(text, self.max_pieces)
        return concat(array(lit(self._first_id)), token_ids, array(lit(self._last_id)))

    def text_function(
        self, array_format: ArrayTextFormat
    ) -> Callable[[Column], Column]:
        """Build a UDF mapping text to a struct of ``input_ids`` and ``attention_mask``, serialized in ``array_format``.

        This avoids intermediate Spark arrays when the output is stored as strings anyway.
        """
        tokenizer, max_tokens, (opening, separator, closing) = (
            self._tokenizer,
            self.max_pieces,
            array_format,
        )
        prefix = f"{opening}{self._first_id}"
        suffix = f"{self._last_id}{closing}"

        @arrow_udf("struct<input_ids: string, attention_mask: string>")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for token_ids in _tokenize_batches(tokenizer.value, batches, max_tokens):
                token_counts = pc.list_value_length(token_ids)
                joined_ids = pc.binary_join(
                    token_ids.cast(pa.list_(pa.string())), separator
                )
                body = pc.if_else(pc.greater(token_counts, 0), joined_ids, None)
                input_ids = pc.binary_join_element_wise(
                    prefix, body, suffix, separator, null_handling="skip"
                )
                ones = pc.binary_repeat(f"1{separator}", pc.add(token_counts, 1))
                mask = pc.binary_join_element_wise(opening, ones, f"1{closing}", "")
                yield pa.StructArray.from_arrays(
                    [input_ids, mask], ["input_ids", "attention_mask"]
                )

        return tokenize

    def register(self, name: str = "tokenize") -> None:
        """Register the SQL UDF ``name(text)``, returning a struct of ``input_ids`` and ``attention_mask`` JSON text."""
        self._spark.udf.register(name, self.text_function(JSON_FORMAT))


class _NormalizationTable(dict):
    """Lazy ``str.translate`` table of normalized characters, with spaces around those that are tokenized separately."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalise = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code_point: int) -> str:
        pre_tokens = self._split(self._normalise(f"a{chr(code_point)}a"))
        normalized = " ".join(word for word, _ in pre_tokens)[1:-1]
        # Combining marks that survive normalization can be reordered with adjacent marks, so they need context.
        self[code_point] = (
            _NEEDS_CONTEXT
            if any(map(unicodedata.combining, normalized))
            else normalized
        )
        return self[code_point]


def _truncate_cache(words: pa.Array, token_ids: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Truncate the cached words and their token ids to the per-task byte and word limits."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(words).to_numpy() + 4 * token_ids.value_lengths().to_numpy()
    )
    n_words = min(
        int(np.searchsorted(cumulative_bytes, _MAX_CACHED_BYTES)), _MAX_CACHED_WORDS
    )
    return words[:n_words], token_ids[:n_words]


def _tokenize_batches(
    tokenizer: Tokenizer, batches: Iterator[pa.Array], max_tokens: int | None
) -> Iterator[pa.Array]:
    """Tokenize whole texts in slices of bounded size, regardless of batch size.

    Tokens never span a space, so each task caches token ids per distinct word and normalization per distinct character.
    """
    normalization_table, split_subwords = (
        _NormalizationTable(tokenizer),
        tokenizer.model.tokenize,
    )

    def encode_word(word: str) -> list[int]:
        normalized = word.translate(normalization_table)
        if _NEEDS_CONTEXT in normalized:
            return tokenizer.encode(word, add_special_tokens=False).ids
        return [
            token.id for part in normalized.split() for token in split_subwords(part)
        ]

    cached_words, cached_ids = pa.array([], pa.string()), pa.array(
        [], pa.list_(pa.int32())
    )

    def encode_word_lists(words: pa.Array) -> pa.Array:
        nonlocal cached_words, cached_ids
        # Dictionary indices follow first occurrence, so cached words keep their indices and new words are appended.
        encoded = pa.concat_arrays([cached_words, words.flatten()]).dictionary_encode()
        new_words = encoded.dictionary[len(cached_words) :].to_pylist()
        ids_lookup = pa.concat_arrays(
            [cached_ids, pa.array(map(encode_word, new_words), cached_ids.type)]
        )
        ids_per_word = ids_lookup.take(encoded.indices[len(cached_words) :])
        cached_words, cached_ids = _truncate_cache(encoded.dictionary, ids_lookup)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in compute_slice_bounds(batch, _SLICE_BYTES)
    ):
        words = pc.split_pattern(
            pc.replace_substring(texts.cast(pa.string()).fill_null(""), "\n", " "), " "
        )
        if max_tokens is None:
            yield encode_word_lists(words)
            continue
        # The first max_tokens words yield enough ids, unless some of them produce no tokens.
        ids = encode_word_lists(pc.list_slice(words, 0, max_tokens))
        needs_more_words = (ids.value_lengths().to_numpy() < max_tokens) & (
            words.value_lengths().to_numpy() > max_tokens
        )
        if needs_more_words.any():
            ids = pc.if_else(
                needs_more_words,
                encode_word_lists(
                    pc.if_else(needs_more_words, words, pa.scalar([], words.type))
                ),
                ids,
            )
        yield pc.list_slice(ids, 0, max_tokens)
    release_freed_memory()
