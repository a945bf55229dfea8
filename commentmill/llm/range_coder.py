"""An adaptive context-mixing range coder for token ids.

Ids are encoded in blocks. Each block starts from a fresh model and has its own checksums, so it can be decoded
independently and corruption does not affect other blocks. Block layout (little-endian):

    crc32 of the rest | crc32 of the ids | number of ids | length of the alphabet | alphabet | 32-bit code digits

The alphabet is a compressed bitmap of the ids that occur; the model works on their ranks, called symbols here.
Coding within a block is sequential, so the coder is vectorized across blocks, with one array element per block.
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np
import zstandard

BLOCK_IDS = 4096
MAX_BLOCKS_IN_STEP = 2048
CHECKSUM_BYTES = 4

_HEADER_FORMAT = "<IHI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

# Renormalization keeps the range between 2**30 and 2**62 by writing or reading one 32-bit digit at a time.
_LOW_BITS, _DIGIT_BITS = 30, 32
_MAX_DIGITS = BLOCK_IDS * 3 // 4 + 4

# Mixing weights are updated at 16-bit precision and quantized to 10 bits. The cap keeps the order-0 weight positive.
_WEIGHT_BITS, _SPARE_BITS = 10, 6
_MAX_WEIGHT = (1 << 16) - 256
_INITIAL_WEIGHT = 1 << 12
_LEARNING_SHIFT = 6
_NUM_MIXING_CONTEXTS = 4
_PAIR_SLOTS, _PAIR_MULTIPLIER = 4096, 1237
# Maps each refresh step to the previous one. The symbols in between are added to the order-0 frequencies.
_REFRESH_SCHEDULE = {64: 0, 256: 64, 768: 256, 2048: 768}


class CorruptDataError(ValueError):
    """Raised when stored tokens fail checksum or format validation."""


class _ContextMixingModel:
    """Models the next symbol in each block as a weighted mixture of three predictions.

    Order 0 uses the symbol frequencies so far. Orders 1 and 2 predict the symbol that most recently followed the
    previous one or two symbols. Their weights track their hit rates per mixing context, which is defined by whether
    they agree and whether order 2 has seen its context.
    """

    def __init__(self, alphabet_sizes: np.ndarray, symbols: np.ndarray):
        block_indices = np.arange(len(alphabet_sizes))
        self._symbols = symbols
        self._alphabet_sizes = alphabet_sizes
        self._first = np.cumsum(alphabet_sizes) - alphabet_sizes
        self._counts = np.ones(alphabet_sizes.sum(), np.int32)
        self._first_pair = len(self._counts) + block_indices * _PAIR_SLOTS
        self._successors = np.zeros(
            len(self._counts) + len(block_indices) * _PAIR_SLOTS, np.int16
        )
        self._contexts = np.stack([self._first, self._first_pair])
        self._previous = np.zeros(len(block_indices), np.int16)
        self._first_weight = (
            np.arange(2 * len(block_indices)).reshape(2, -1) * _NUM_MIXING_CONTEXTS
        )
        self._weights = np.full(
            self._first_weight.size * _NUM_MIXING_CONTEXTS, _INITIAL_WEIGHT, np.int32
        )
        self._refresh(0, 0)

    def _refresh(self, previous_step: int, step: int) -> None:
        for symbols in self._symbols[previous_step:step]:
            self._counts[self._first + symbols] += 1
        self._cumulative = np.zeros(len(self._counts) + 1, np.int32)
        np.cumsum(self._counts, out=self._cumulative[1:])
        self._origin = self._cumulative[self._first]
        self._counted = (self._alphabet_sizes + step).astype(np.int32)
        self._symbol_at = None
        self.total = self._counted.astype(np.int64) << _WEIGHT_BITS

    def predict(self, step: int) -> None:
        """Compute the symbol distribution for this step. Its frequencies sum to ``total``."""
        if step in _REFRESH_SCHEDULE:
            self._refresh(_REFRESH_SCHEDULE[step], step)
        self._named = predicted = self._successors.take(self._contexts)
        self._situation = self._first_weight + (
            (predicted[0] == predicted[1]) + (predicted[1] > 0) * np.int8(2)
        )
        self._learned = self._weights.take(self._situation)
        weights = self._learned >> _SPARE_BITS
        self._scale = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._extra = weights * self._counted

    def locate(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``target``. A predicted symbol's extra frequency comes first."""
        if self._symbol_at is None:
            ranks = np.concatenate(
                [np.arange(size, dtype=np.int16) for size in self._alphabet_sizes]
            )
            self._symbol_at = np.repeat(ranks, self._counts)
        predicted, extra = self._named, self._extra
        starts = (
            self._cumulative.take(self._first + predicted) - self._origin
        ) * self._scale
        order2_first = predicted[1] < predicted[0]
        starts[0] += extra[1] * order2_first
        starts[1] += extra[0] * ~order2_first
        extra_below = np.minimum(np.maximum(target - starts, 0), extra)
        return self._symbol_at.take(
            self._origin + (target - extra_below[0] - extra_below[1]) // self._scale
        )

    def take(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol's interval start and frequency, and update the model."""
        index = self._first + symbol
        cum_freq = self._cumulative.take(index)
        hits = self._named == symbol
        extra_below = self._extra * (self._named < symbol)
        extra_freq = self._extra * hits
        start = (
            (cum_freq - self._origin) * self._scale + extra_below[0] + extra_below[1]
        )
        freq = (
            (self._cumulative[1:].take(index) - cum_freq) * self._scale
            + extra_freq[0]
            + extra_freq[1]
        )

        # If both predictions hit, credit only order 2 so that the sum of the weights stays under the cap.
        hits[0] &= ~hits[1]
        error = hits * np.int32(_MAX_WEIGHT) - self._learned
        self._weights[self._situation] = self._learned + (error >> _LEARNING_SHIFT)
        order1_ctx, order2_ctx = self._contexts
        self._successors[order1_ctx] = self._successors[order2_ctx] = symbol
        order1_ctx[:] = index
        np.add(
            self._first_pair,
            (self._previous * _PAIR_MULTIPLIER + symbol) & (_PAIR_SLOTS - 1),
            out=order2_ctx,
        )
        self._previous = symbol
        return start, freq


def checksum_bytes(content: bytes) -> bytes:
    """Return the CRC-32 of ``content`` as little-endian bytes."""
    return zlib.crc32(content).to_bytes(CHECKSUM_BYTES, "little")


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids, serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Split the ids into blocks and encode each block."""
    blocks = [ids[start : start + BLOCK_IDS] for start in range(0, len(ids), BLOCK_IDS)]
    return [
        encoded for group in _group_blocks(blocks) for encoded in _encode_group(group)
    ]


def decode_blocks(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode any sequence of blocks and concatenate their ids. A corrupt block raises ``CorruptDataError``."""
    return np.concatenate(
        [
            np.zeros(0, np.uint32),
            *(ids for group in _group_blocks(blocks) for ids in _decode_group(group)),
        ]
    )


def _group_blocks(blocks: Sequence) -> list[Sequence]:
    return [
        blocks[start : start + MAX_BLOCKS_IN_STEP]
        for start in range(0, len(blocks), MAX_BLOCKS_IN_STEP)
    ]


def _encode_group(blocks: Sequence[np.ndarray]) -> list[bytes]:
    compress = zstandard.ZstdCompressor(1).compress
    # Pad short blocks with symbol 0. The padding has negligible cost and is never returned by the decoder.
    symbols = np.zeros((len(blocks), max(map(len, blocks))), np.int16)
    bitmaps, alphabet_sizes = [], []
    for row, ids in zip(symbols, blocks):
        ids = ids.astype(np.intp)
        is_present = np.zeros(ids.max() + 1, bool)
        is_present[ids] = True
        alphabet = np.flatnonzero(is_present)
        ranks = np.empty(len(is_present), np.int16)
        ranks[alphabet] = np.arange(len(alphabet), dtype=np.int16)
        row[: len(ids)] = ranks.take(ids)
        bitmaps.append(compress(np.packbits(is_present)))
        alphabet_sizes.append(len(alphabet))

    codes = _encode_symbols(np.ascontiguousarray(symbols.T), np.array(alphabet_sizes))
    bodies = (
        struct.pack(_HEADER_FORMAT, ids_crc32(ids), len(ids), len(bitmap))
        + bitmap
        + code
        for ids, bitmap, code in zip(blocks, bitmaps, codes)
    )
    return [checksum_bytes(body) + body for body in bodies]


def _encode_symbols(symbols: np.ndarray, alphabet_sizes: np.ndarray) -> list[bytes]:
    """Range-encode each column of symbols."""
    model = _ContextMixingModel(alphabet_sizes, symbols)
    n_blocks = len(alphabet_sizes)
    low, width = np.zeros(n_blocks, np.int64), np.full(
        n_blocks, 1 << (_LOW_BITS + _DIGIT_BITS)
    )
    digits, cursor = np.zeros(_MAX_DIGITS * n_blocks, np.int64), np.arange(n_blocks)

    def emit_digit(block_indices: np.ndarray) -> None:
        value = low[block_indices]
        position = cursor[block_indices]
        digits[position] = value >> _LOW_BITS
        cursor[block_indices] = position + n_blocks
        low[block_indices] = (value & ((1 << _LOW_BITS) - 1)) << _DIGIT_BITS

    for step, symbol in enumerate(symbols):
        model.predict(step)
        start, freq = model.take(symbol)
        unit = width // model.total
        low += unit * start
        width = unit * freq
        renorm_indices = (width < 1 << _LOW_BITS).nonzero()[0]
        emit_digit(renorm_indices)
        width[renorm_indices] <<= _DIGIT_BITS
    for _ in range(2):
        emit_digit(np.arange(n_blocks))

    lengths = cursor // n_blocks
    digits = digits.reshape(-1, n_blocks)[: lengths.max()]
    # An emitted digit may include a carry, so propagate it to the preceding digit.
    for position in range(len(digits) - 1, 0, -1):
        digits[position - 1] += digits[position] >> _DIGIT_BITS
    return [
        code[:length].tobytes() for code, length in zip(digits.astype("<u4").T, lengths)
    ]


def _decode_group(blocks: Sequence[bytes]) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    checksums = []
    counts = []
    alphabets = []
    codes = []
    for block in blocks:
        body = memoryview(block)[CHECKSUM_BYTES:]
        if len(body) < _HEADER_BYTES or block[:CHECKSUM_BYTES] != checksum_bytes(body):
            raise CorruptDataError("a block does not match its checksum")
        checksum, count, bitmap_bytes = struct.unpack_from(_HEADER_FORMAT, body)
        bitmap = np.frombuffer(
            decompress(body[_HEADER_BYTES : _HEADER_BYTES + bitmap_bytes]), np.uint8
        )
        checksums.append(checksum)
        counts.append(count)
        alphabets.append(
            np.flatnonzero(np.unpackbits(bitmap).view(bool)).astype(np.uint32)
        )
        codes.append(np.frombuffer(body[_HEADER_BYTES + bitmap_bytes :], "<u4"))

    symbols = _decode_symbols(
        codes, np.array([len(alphabet) for alphabet in alphabets]), max(counts)
    )
    decoded = [
        alphabet.take(column[:count])
        for alphabet, column, count in zip(alphabets, symbols.T, counts)
    ]
    if [ids_crc32(ids) for ids in decoded] != checksums:
        raise CorruptDataError("a block decodes to other ids than were written")
    return decoded


def _decode_symbols(
    codes: Sequence[np.ndarray], alphabet_sizes: np.ndarray, steps: int
) -> np.ndarray:
    """Decode each code into a column of symbols."""
    n_blocks = len(codes)
    symbols = np.zeros((steps, n_blocks), np.int16)
    model = _ContextMixingModel(alphabet_sizes, symbols)
    lengths = np.array([len(code) for code in codes])
    digits = np.concatenate(codes)
    cursor = np.cumsum(lengths) - lengths
    # The range is two bits narrower than two digits, so each decoder digit spans two encoder digits.
    bit_shift = _DIGIT_BITS - _LOW_BITS
    offset = (
        digits[cursor].astype(np.int64) << _LOW_BITS | digits[cursor + 1] >> bit_shift
    )
    digits = np.append(
        digits[1:-1] << _LOW_BITS | digits[2:] >> bit_shift, np.uint32(0)
    )
    width = np.full(n_blocks, 1 << (_LOW_BITS + _DIGIT_BITS))

    for step in range(steps):
        model.predict(step)
        unit = width // model.total
        # Clamping only affects blocks that are decoded past their end.
        symbols[step] = symbol = model.locate(
            np.minimum(offset // unit, model.total - 1).astype(np.int32)
        )
        start, freq = model.take(symbol)
        width = unit * freq
        offset = np.minimum(offset - unit * start, width - 1)
        renorm_indices = (width < 1 << _LOW_BITS).nonzero()[0]
        position = cursor[renorm_indices]
        offset[renorm_indices] = offset[renorm_indices] << _DIGIT_BITS | digits.take(
            position, mode="clip"
        )
        cursor[renorm_indices] = position + 1
        width[renorm_indices] <<= _DIGIT_BITS
    return symbols
