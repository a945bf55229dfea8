"""Vectorised hashing of the words and n-grams in a text batch to 64-bit keys, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer spans are rare and are hashed individually.
_SHORT_SPAN_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def encode_utf8(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Append the terminator to each text and return the concatenated bytes and offsets. Nulls are treated as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), terminator, b""
    )
    _, offsets_buffer, data = terminated.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(terminated) + 1).astype(
        np.int64
    )
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    keys = mix64(
        (uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = uint64_windows[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        keys[pending] = mix64(keys[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        keys[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return keys


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _is_punctuation_or_space(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of non-alphanumeric ASCII, Latin-1 and General Punctuation characters in lowercase text."""
    mask = (
        (data < 0x80)
        & ((data < ord("a")) | (data > ord("z")))
        & ((data < ord("0")) | (data > ord("9")))
    )
    latin1_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data == 0xE2)
    punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
    mask[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = True
    return mask


@dataclass(frozen=True)
class Words:
    """Word offsets into ``data``, the bytes of a batch of texts. ``counts`` holds the word count of each text."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array, lower_ascii: bool = False) -> "Words":
        """Split the texts on ASCII whitespace."""
        data, offsets = encode_utf8(
            pc.ascii_lower(texts) if lower_ascii else texts, b"\n"
        )
        return cls._between(is_space(data), data, offsets)

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and split them on punctuation and whitespace."""
        data, offsets = encode_utf8(pc.utf8_lower(texts), b"\n")
        return cls._between(_is_punctuation_or_space(data), data, offsets)

    @classmethod
    def _between(
        cls, is_delimiter: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(is_delimiter, prepend=True))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
        )

    def keys(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def firsts(self) -> np.ndarray:
        """Return the index of each text's first word."""
        return np.cumsum(self.counts) - self.counts


def hash_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` keys starting at each position, zero-padding past the end."""
    padded = np.concatenate([keys, np.zeros(width, np.uint64)])
    combined = keys
    for offset in range(1, width):
        combined = combined * GOLDEN_GAMMA + padded[offset : offset + len(keys)]
    return mix64(combined)


class KeyIndex:
    """A vectorised linear-probing hash table that assigns IDs, in insertion order, to up to ``capacity`` hashed keys."""

    def __init__(self, capacity: int):
        self.size = 0
        self._keys = np.zeros(capacity + 1, np.uint64)
        self._numbers = np.full(
            1 << max(16, (2 * capacity - 1).bit_length()), -1, np.int32
        )

    @classmethod
    def of(cls, keys: np.ndarray) -> "KeyIndex":
        """Build an index from distinct keys."""
        index = cls(len(keys))
        index.add(keys)
        return index

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, which must be distinct and not already in the index."""
        ids = np.arange(self.size, self.size + len(keys))
        self._keys[ids] = keys
        self.size += len(keys)
        slots = self._slots(keys)
        while len(ids):
            is_free = self._numbers[slots] < 0
            self._numbers[slots[is_free]] = ids[is_free]
            collided = self._numbers[slots] != ids
            ids = ids[collided]
            slots = self._slots(slots[collided] + 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the ID of each key, or -1 if it is missing."""
        slots = self._slots(keys)
        ids = self._numbers.take(slots).astype(np.int64)
        pending = np.flatnonzero((ids >= 0) & (self._keys.take(ids) != keys))
        while len(pending):
            slots[pending] = next_slots = self._slots(slots[pending] + 1)
            ids[pending] = candidate_ids = self._numbers.take(next_slots)
            pending = pending[
                (candidate_ids >= 0) & (self._keys.take(candidate_ids) != keys[pending])
            ]
        return ids

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & (len(self._numbers) - 1)
