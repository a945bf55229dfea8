"""Byte-level BPE encoding from a ``tokenizers`` file, with a cache to avoid re-tokenizing repeated words."""

import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from commentmill.llm.words import (
    KeyIndex,
    is_space,
    concat_ranges,
    hash_spans,
    encode_utf8,
)

MAX_CACHED_PIECES = 1 << 21
_CACHED_IDS_PER_PIECE = 6
_PIECES_PER_CALL = 64
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A)


def require_byte_level(tokenizer_json: str) -> None:
    """Raise ``ValueError`` if tokenizing a text piece by piece could give different ids than tokenizing it whole."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_added_words = any(
        not token["special"] for token in config.get("added_tokens", [])
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or has_added_words
    ):
        raise ValueError(
            "the tokenizer must be byte-level BPE without a normalizer, prefix space or added words"
        )


class BytePairEncoder:
    """Splits texts at pre-tokenizer boundaries and keeps the pieces' token ids in a bounded cache.

    Special token strings are encoded as ordinary text, so a document cannot inject a control token id.
    """

    def __init__(self, tokenizer_json: str, cached_pieces: int = MAX_CACHED_PIECES):
        # Spark already runs one task per core, so tokenizer threads would only add CPU contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._id_type = np.min_scalar_type(max(vocabulary.values()))
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._cached_pieces = cached_pieces
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text. Nulls are treated as empty."""
        data, text_offsets = encode_utf8(texts)
        is_boundary = _is_split_point(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        cache_indices = self._piece_numbers(data, piece_offsets[:-1], piece_offsets[1:])
        id_starts = self._firsts.take(cache_indices)
        counts = self._firsts[1:].take(cache_indices) - id_starts
        id_offsets = np.append(0, np.cumsum(counts))
        return self._ids.take(concat_ranges(id_starts, counts)), np.diff(
            id_offsets[np.searchsorted(piece_offsets, text_offsets)]
        )

    def _forget(self, min_pieces: int = 0, min_ids: int = 0) -> None:
        """Reset the cache, with capacity for at least ``min_pieces`` pieces and ``min_ids`` token ids."""
        capacity = max(self._cached_pieces, min_pieces)
        self._index = KeyIndex(capacity)
        self._firsts = np.zeros(capacity + 1, np.int32)
        self._ids = np.zeros(
            max(capacity * _CACHED_IDS_PER_PIECE, min_ids), self._id_type
        )

    def _piece_numbers(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the cache index of each piece, tokenizing and caching any misses."""
        keys = hash_spans(data, starts, ends)
        cache_indices = self._index.find(keys)
        misses = np.flatnonzero(cache_indices < 0)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        if not len(new_keys):
            return cache_indices
        lengths = (ends - starts)[misses[first_indices]]
        cache_size = self._index.size
        piece_offsets = np.append(0, np.cumsum(lengths))
        num_cached_ids = self._firsts[cache_size]
        if cache_size + len(new_keys) >= len(
            self._firsts
        ) or num_cached_ids + piece_offsets[-1] > len(self._ids):
            self._forget(len(keys), len(data))
            return self._piece_numbers(data, starts, ends)

        ids = self._tokenize(
            data[concat_ranges(starts[misses[first_indices]], lengths)], piece_offsets
        )
        self._ids[num_cached_ids : num_cached_ids + len(ids)] = ids
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), piece_offsets, side="right"
        )
        self._firsts[cache_size : cache_size + len(piece_offsets)] = (
            num_cached_ids + id_offsets
        )
        self._index.add(new_keys)
        cache_indices[misses] = cache_size + inverse
        return cache_indices

    def _tokenize(self, pieces: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize concatenated pieces. Pieces that meet at a safe split point are batched to reduce call overhead."""
        is_boundary = ~_is_split_point(pieces)[offsets]
        is_boundary[::_PIECES_PER_CALL] = True
        texts = [
            pieces[start:end].tobytes().decode()
            for start, end in pairwise(offsets[is_boundary].tolist())
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )


def _is_split_point(data: np.ndarray) -> np.ndarray:
    """Return a mask of the interior offsets that no token spans.

    These are where whitespace begins, and between a letter and a period or comma.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    is_boundary[1:-1] = (is_space(after) & (before > 0x20)) | (
        is_letter & ((after == ord(",")) | (after == ord(".")))
    )
    for byte in _WIDE_SPACE_BYTES:
        is_boundary[2:] &= before != byte
    return is_boundary
