"""Quality rules: word statistics, and bands for how far natural text of a given length compresses."""

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, log, log2, when

from commentmill.llm.corpus import describe_texts, to_list_array, checkpoint
from commentmill.llm.words import (
    Words,
    is_space,
    concat_ranges,
    encode_utf8,
    hash_windows,
)
from commentmill.runtime.sizing import collect_bounded

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Length in bytes, and the least and greatest ratio of compressed to raw size that prose of that length shows at
# zstandard's level 3. Short texts hardly compress, so both limits fall with the length.
PROSE_LIMITS = (
    (64, 0.50, 1.30),
    (128, 0.45, 1.15),
    (256, 0.42, 1.00),
    (512, 0.38, 0.86),
    (1024, 0.33, 0.76),
    (4096, 0.27, 0.68),
    (16384, 0.22, 0.62),
    (65536, 0.18, 0.58),
)

_MEASURES_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, family long, "
    "n_bytes long, compression_ratio double, n_chunks long, chunk_ratios array<double>"
)

# The histogram that bands are fitted on has so many steps per doubling of the length, and per unit of the ratio.
_LENGTH_STEPS = 2
_RATIO_STEPS = 1000
_MAX_CELLS = 1 << 20
# Weights are integers, so that they add up to the same in any order.
_FAMILY_WEIGHT = 1 << 16
# The given limits count as much as so many texts of each length, so a few texts cannot narrow a band around themselves.
_PRIOR_TEXTS = 10
# A quartile is taken to lie at least this share of the median away from it.
_MIN_SPREAD = 0.015


@dataclass(frozen=True)
class CompressionBands:
    """The accepted compression ratios by length, and the share of a text's chunks that may lie outside them."""

    limits: tuple[tuple[float, float, float], ...] = PROSE_LIMITS
    level: int = 3
    chunk_bytes: int = 1024
    max_outlying_share: float = 0.3
    chunk_limits: tuple[float, float] | None = None

    def for_chunks(self) -> tuple[float, float]:
        """The least and greatest ratio of a chunk: ``chunk_limits``, or else those of a text of its length."""
        least, greatest = self.chunk_limits or self.at(self.chunk_bytes)
        return float(least), float(greatest)

    def at(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest ratio, interpolated on the logarithm of the length."""
        lengths, least, greatest = zip(*sorted(self.limits))
        position = np.log(np.maximum(n_bytes, 1))
        return np.interp(position, np.log(lengths), least), np.interp(
            position, np.log(lengths), greatest
        )

    def columns_at(self, n_bytes: Column) -> tuple[Column, Column]:
        """``at`` for a column of lengths."""
        limits = sorted(self.limits)
        position = log(F.greatest(n_bytes, lit(1)))

        def interpolated(side: int) -> Column:
            limit = when(n_bytes <= limits[0][0], float(limits[0][side]))
            for short, long in pairwise(limits):
                way = (position - math.log(short[0])) / math.log(long[0] / short[0])
                limit = limit.when(
                    n_bytes <= long[0], short[side] + way * (long[side] - short[side])
                )
            return limit.otherwise(float(limits[-1][side]))

        return interpolated(1), interpolated(2)


def judge_quality(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Measure every text and decide whether it is ``kept``; ``reason`` names the first rule that it breaks.

    The base rules fail a text with too few words, or with too many of them in three-word windows that occur twice.
    The bands then reject a text that compresses too well or too badly for its length, as a whole or in too many of
    its fixed-size chunks. Chunks find the text whose repetitive and random parts average out to a normal ratio.

    There is one result per input row, also for repeated rows and null ids, and no shuffle. A null or empty text has
    no words and no ratio, and fails the base rules. Texts of any length are measured whole.
    """
    measures = describe_texts(docs, partial(_measure, bands), _MEASURES_SCHEMA)
    return _apply_quality_rules(measures, bands, min_words, max_repeat_percent)


def judge_within_corpus(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """``judge_quality``, with the bands for whole texts and for chunks narrowed to what is usual in these documents.

    That also rejects junk which would pass for prose of some other kind, such as words strewn with separators.
    Texts are read once; only their measures are stored and shuffled. Null, empty, long and repeated rows get a
    result each, as in ``judge_quality``.
    """
    judged = checkpoint(judge_quality(docs, bands, min_words, max_repeat_percent))
    return _apply_quality_rules(
        judged, fit_bands(judged, bands), min_words, max_repeat_percent
    )


def fit_bands(
    judged: DataFrame,
    start: CompressionBands = CompressionBands(),
    reach_below: float = 4.0,
    reach_above: float = 8.0,
) -> CompressionBands:
    """Narrow the bands to fit all the rows that ``judge_quality`` kept. No limit is ever widened.

    At each length the band reaches from the median ratio so many times as far as the quartile on that side. It is
    wider above, where the texts in rarer languages lie. Copies and near copies mostly share their ``family``, which
    has the weight of one text, so a crowd of them cannot draw a band to itself. Without rows nothing changes.
    The band for chunks is fitted in the same way on all chunks, so it also holds at lengths that few texts have.
    """
    kept = judged.filter("kept AND n_bytes > 0")
    reaches = [-reach_below, reach_above]
    length_steps, ratios, weights = _histogram(kept)

    def limits_at(step: int) -> tuple[float, float, float]:
        length = 2 ** (step / _LENGTH_STEPS)
        here = length_steps == step
        return length, *_narrow_limits(
            start.at(length), ratios[here], weights[here], reaches
        )

    chunks = kept.select("family", explode("chunk_ratios").alias("compression_ratio"))
    _, chunk_ratios, chunk_weights = _histogram(
        chunks.withColumn("n_bytes", lit(start.chunk_bytes))
    )
    if len(chunk_ratios):
        start = replace(
            start,
            chunk_limits=_narrow_limits(
                start.for_chunks(), chunk_ratios, chunk_weights, reaches
            ),
        )

    # The steps next to those with texts lead back to the given limits, which hold wherever there are no texts.
    fitted_steps = {
        step + offset for step in set(length_steps.tolist()) for offset in (-1, 0, 1)
    }
    untouched = [
        tuple(at)
        for at in start.limits
        if round(math.log2(at[0]) * _LENGTH_STEPS) not in fitted_steps
    ]
    return replace(
        start, limits=tuple(sorted([*untouched, *map(limits_at, fitted_steps)]))
    )


def _histogram(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The length step, ratio and weight of each cell, in the order of the ratios."""
    steps = {
        "length": log2("n_bytes") * _LENGTH_STEPS,
        "ratio": col("compression_ratio") * _RATIO_STEPS,
    }
    cell = [F.round(step).cast("long").alias(name) for name, step in steps.items()]
    families = rows.groupBy("family", *cell).count()
    share = col("count") / F.sum("count").over(Window.partitionBy("family", "length"))
    weights = (
        families.withColumn("weight", ceil(share * _FAMILY_WEIGHT))
        .groupBy(*steps)
        .sum("weight")
    )
    histogram = collect_bounded(
        weights, _MAX_CELLS, "cells of length and ratio"
    ).sort_by("ratio")
    length_steps, ratio_steps, cell_weights = (
        column.to_numpy() for column in histogram.columns
    )
    return length_steps, ratio_steps / _RATIO_STEPS, cell_weights


def _narrow_limits(
    limits: tuple, ratios: np.ndarray, weights: np.ndarray, reaches: list[float]
) -> tuple[float, float]:
    band = np.array(limits)
    texts = np.cumsum(weights) / _FAMILY_WEIGHT
    if not len(ratios):
        return tuple(band.tolist())
    low, median, high = ratios[np.searchsorted(texts / texts[-1], [0.25, 0.5, 0.75])]
    spreads = np.maximum([median - low, high - median], _MIN_SPREAD * median)
    fences = np.clip(median + spreads * reaches, *band)
    return tuple(
        (band + (fences - band) * texts[-1] / (texts[-1] + _PRIOR_TEXTS)).tolist()
    )


def _apply_quality_rules(
    measures: DataFrame,
    bands: CompressionBands,
    min_words: int,
    max_repeat_percent: int,
) -> DataFrame:
    least, greatest = bands.columns_at(col("n_bytes"))
    too_short = col("n_words") < min_words
    repeats = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    repetitive = col("repetitive_chunks")
    incompressible = col("incompressible_chunks")
    outlying = repetitive + incompressible > bands.max_outlying_share * col("n_chunks")
    reason = (
        when(too_short, "too_short")
        .when(repeats, "repeated_words")
        .when(col("compression_ratio") < col("min_ratio"), "repetitive")
        .when(col("compression_ratio") > col("max_ratio"), "incompressible")
        .when(outlying & (repetitive >= incompressible), "repetitive_chunks")
        .when(outlying, "incompressible_chunks")
    )
    chunk_least, chunk_greatest = bands.for_chunks()
    banded = measures.withColumns(
        {
            "repetitive_chunks": F.size(
                F.filter("chunk_ratios", lambda of: of < chunk_least)
            ).cast("long"),
            "incompressible_chunks": F.size(
                F.filter("chunk_ratios", lambda of: of > chunk_greatest)
            ).cast("long"),
            "min_ratio": least,
            "max_ratio": greatest,
        }
    )
    return banded.withColumns(
        {"base_failed": too_short | repeats, "kept": reason.isNull(), "reason": reason}
    )


def _measure(bands: CompressionBands, texts: pa.Array) -> list:
    return [
        *_word_statistics(Words.between_spaces(texts)),
        *_compression_statistics(bands, texts),
    ]


def _word_statistics(words: Words) -> list:
    data = words.data

    def per_text(is_counted: np.ndarray) -> np.ndarray:
        return np.add.reduceat(is_counted, words.text_bounds[:-1], dtype=np.int64)

    begins_character = (data & 0xC0) != 0x80
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    repeated_lines = [
        _count_repeated_lines(data[start:end].tobytes())
        for start, end in pairwise(words.text_bounds)
    ]
    word_chars = per_text(begins_character & ~is_space(data))
    return [
        words.counts,
        word_chars,
        per_text(is_symbol),
        repeated_lines,
        *_window_statistics(words),
    ]


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _window_statistics(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the words that lie in a window which it has more than once, and the least hash of any window."""
    owners = words.owners()
    places = concat_ranges(
        words.firsts(), np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    hashes = hash_windows(words.keys(), REPEAT_WINDOW)[places]
    families = np.full(len(words.counts), np.iinfo(np.int64).max)
    np.minimum.at(families, owners[places], hashes.view(np.int64))
    windows = hashes + owners[places].view(np.uint64)
    order = np.argsort(windows)
    twins = np.flatnonzero(np.diff(windows[order]) == 0)
    repeated = places[order[np.concatenate([twins, twins + 1])]]
    covered = np.zeros(len(owners), bool)
    covered[repeated[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(owners[covered], minlength=len(words.counts)), families


def _compression_statistics(bands: CompressionBands, texts: pa.Array) -> list:
    data, bounds = encode_utf8(texts)
    compress = zstandard.ZstdCompressor(bands.level, write_content_size=False).compress
    view = memoryview(data)

    def ratios(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sizes = [
            len(compress(view[start:end]))
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.array(sizes) / np.maximum(ends - starts, 1)

    lengths, size = np.diff(bounds), bands.chunk_bytes
    n_chunks = np.where(lengths > size, -(-lengths // size), 0)
    owners = np.repeat(np.arange(len(lengths)), n_chunks)
    # The last chunk ends with the text and overlaps the one before, so that one band fits all chunks.
    starts = np.minimum(
        bounds[owners] + size * concat_ranges(np.zeros_like(n_chunks), n_chunks),
        bounds[owners + 1] - size,
    )
    return [
        lengths,
        pa.array(ratios(bounds[:-1], bounds[1:]), mask=lengths == 0),
        n_chunks,
        to_list_array(ratios(starts, starts + size), n_chunks),
    ]
