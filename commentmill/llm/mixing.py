"""Mix corpus sources according to target weights by sampling fixed-size blocks of words.

Each source's documents are shuffled and split into blocks. Every output shard samples its per-source block counts
from a multinomial distribution. A source's samples are numbered consecutively across shards, and a per-epoch
pseudo-random permutation maps each sample number to a block. Slots are then joined to blocks on source and block
index. No step sorts or collects an entire source, and the result is deterministic for a given seed.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
)

from commentmill.llm.corpus import (
    describe_texts,
    deduplicate_by_id,
    checkpoint,
    compute_slice_bounds,
    text_column,
)
from commentmill.llm.words import GOLDEN_GAMMA, Words, concat_ranges, mix64
from commentmill.operators.ordering import Ordering, with_running_totals
from commentmill.runtime.sizing import collect_bounded, create_local_df

MAX_SOURCES = 100_000
_FEISTEL_ROUNDS = 4
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. ``budget`` is a multiple of the corpus word count; ``max_epochs`` caps repeats of each source."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 128
    blocks_per_shard: int = 1 << 14
    seed: int = 0


@dataclass(frozen=True, eq=False)
class MixPlan:
    """The sampling plan for a mix.

    ``documents`` has each document's ``source`` and ``size``, and its source's ``source_size`` and ``target``.
    ``spans`` describes the contents of each ``shard`` and ``slot``: ``n_words`` words of ``doc_id`` starting at
    ``first_word``, placed at ``block_offset`` and sampled in the given ``epoch`` of their source.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats."""
        sampled_counts = self.spans.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_counts, "doc_id", "left").fillna(
            0, ["taken"]
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the ``tokens`` for each ``shard`` and ``slot``. Only a source's last block can be partial."""
        span_texts = _with_span_texts(docs.select("doc_id", "text"), self.spans)
        tokens = struct(
            "span.block_offset",
            regexp_extract_all("piece", lit(_WORD_PATTERN), 0).alias("tokens"),
        )
        ordered_tokens = flatten(sort_array(collect_list(tokens))["tokens"])
        return span_texts.groupBy("span.shard", "span.slot").agg(
            ordered_tokens.alias("tokens")
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return the mix with the schema of ``docs``, one row per contiguous passage sampled in an epoch.

        A fully sampled document appears unchanged, once per epoch.
        """
        doc_window = Window.partitionBy("doc_id").orderBy("epoch", "first_word")
        skipped_words = (
            col("first_word") + col("n_words") - F.sum("n_words").over(doc_window)
        )
        merged_spans = self.spans.withColumn("skipped", skipped_words).groupBy(
            "doc_id", "epoch", "skipped"
        )
        merged_spans = merged_spans.agg(
            F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words")
        )
        rows = _with_span_texts(docs, merged_spans).select(
            col("row").withField("text", col("piece")).alias("row")
        )
        return rows.select("row.*")


def source_names(docs: DataFrame) -> list[str | None]:
    """Return the distinct ``source`` values sorted by code point, nulls last."""
    names = collect_bounded(docs.select("source").distinct(), MAX_SOURCES, "sources")[
        0
    ].to_pylist()
    return sorted(names, key=_nulls_last_key)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Plan a mix in which each source contributes its target word count, to within half a block.

    Words are delimited by ASCII whitespace. Null is treated as a regular source, and sources without a weight are
    not sampled. Null or empty texts have size 0 and are never sampled; long texts span multiple blocks.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text.
    """
    spark = docs.sparkSession
    block_words = settings.block_words
    deduplicated = deduplicate_by_id(docs.select("doc_id", "source", "text"))
    doc_sizes = checkpoint(
        describe_texts(
            deduplicated, _word_counts, "size long", keep=["doc_id", "source"]
        )
    )
    totals = collect_bounded(
        doc_sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources"
    )
    size_by_source = dict(zip(*totals.to_pydict().values()))
    names = sorted(size_by_source, key=_nulls_last_key)
    sizes = [size_by_source[name] for name in names]
    targets = capped_targets(sizes, [weights.get(name, 0) for name in names], settings)

    source_rows = zip(names, range(len(names)), sizes, targets)
    sources = create_local_df(
        spark,
        source_rows,
        "name string, source_no long, source_size long, target double",
    )
    documents = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    ).drop("name")
    draws = [
        _num_blocks_to_sample(size, target, block_words)
        for size, target in zip(sizes, targets)
    ]
    spans = _slots(spark, sizes, draws, settings).join(
        _block_contents(documents, settings), ["source_no", "block"]
    )
    return MixPlan(documents.drop("source_no"), spans.drop("source_no", "block"))


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], settings: MixSettings
) -> list[float]:
    """Allocate the word budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    targets = [0.0] * len(sizes)
    words_left = settings.budget * sum(sizes)
    weight_left = sum(weights)
    for source in sorted(
        np.flatnonzero(weights), key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = float(
            min(
                settings.max_epochs * sizes[source],
                words_left * weights[source] / weight_left,
            )
        )
        words_left = words_left - targets[source]
        weight_left = weight_left - weights[source]
    return targets


def _nulls_last_key(name: str | None) -> tuple[bool, str]:
    return name is None, name or ""


def _word_counts(texts: pa.Array) -> list:
    return [Words.between_spaces(texts).counts]


def _num_blocks_to_sample(size: int, target: float, block_words: int) -> int:
    """Count all blocks for each full epoch, plus the remainder of the target rounded to the nearest block."""
    if not size:
        return 0
    full_epochs, remainder = divmod(round(target), size)
    return full_epochs * -(-size // block_words) + round(remainder / block_words)


def _block_contents(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the document spans that make up each block of each source."""
    order = Ordering.shuffled(documents.sparkSession, col("doc_id"), settings.seed)
    non_empty = documents.filter("size > 0").select("source_no", "doc_id", "size")
    doc_offsets = with_running_totals(
        non_empty, ["source_no"], order, {"end": col("size")}
    )
    block_words = settings.block_words
    start = col("end") - col("size")
    end = col("end")

    def to_block_index(word_offset: Column) -> Column:
        return call_function("div", word_offset, lit(block_words))

    spans = doc_offsets.withColumn(
        "block", explode(sequence(to_block_index(start), to_block_index(end - 1)))
    )
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return spans.select(
        "source_no",
        "block",
        (span_start - block_start).alias("block_offset"),
        "doc_id",
        (span_start - start).alias("first_word"),
        (least(end, block_start + block_words) - span_start).alias("n_words"),
    )


def _slots(
    spark: SparkSession,
    sizes: Sequence[int],
    draws: Sequence[int],
    settings: MixSettings,
) -> DataFrame:
    """Assign a block to each slot of each shard. Shards are computed independently."""
    sizes, draws = np.array(sizes, np.int64), np.array(draws, np.int64)
    full_blocks = sizes // settings.block_words
    total_blocks = -(-sizes // settings.block_words)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = shard_counts(shard, draws, settings)
            order = np.random.default_rng([settings.seed, shard]).permutation(
                counts.sum()
            )
            sources = np.repeat(np.arange(len(draws)), counts)[order]
            epochs, blocks = np.divmod(
                concat_ranges(offsets, counts)[order], total_blocks[sources]
            )
            # Keep the partial block last in its epoch so that an incomplete epoch samples only full blocks.
            is_full = blocks < full_blocks[sources]
            keys = mix64(
                (epochs * MAX_SOURCES + sources).view(np.uint64) * GOLDEN_GAMMA
                + np.uint64(settings.seed)
            )
            blocks[is_full] = permute_indexes(
                blocks[is_full], full_blocks[sources[is_full]], keys[is_full]
            )
            slots = {"shard": np.full(len(order), shard), "slot": np.arange(len(order))}
            yield pa.record_batch(
                {**slots, "source_no": sources, "epoch": epochs, "block": blocks}
            )

    n_shards = -(-int(draws.sum()) // settings.blocks_per_shard)
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    shards = spark.range(n_shards, numPartitions=max(min(n_shards, max_partitions), 1))
    # Force a sort-merge join: Spark estimates the output size from the small shard list and would broadcast it.
    return shards.mapInArrow(
        assign_blocks, "shard long, slot long, source_no long, epoch long, block long"
    ).hint("merge")


def shard_counts(
    shard: int, draws: np.ndarray, settings: MixSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-source block counts for all earlier shards and for this shard, given the totals in ``draws``.

    The shard range is bisected repeatedly: the first half gets a multinomial sample of the blocks and the second
    half gets the remainder. Totals are therefore exact, and a shard only replays the splits on its own path.
    """
    start = 0
    end = -(-int(draws.sum()) // settings.blocks_per_shard)
    offsets, counts = np.zeros_like(draws), draws
    while end - start > 1:
        middle = (start + end) // 2
        rng = np.random.default_rng([settings.seed, start, end])
        left_counts = np.zeros_like(draws)
        # Resample any draws that exceed a source's capacity from the sources that still have blocks.
        while (
            shortfall := (middle - start) * settings.blocks_per_shard
            - left_counts.sum()
        ):
            available = counts - left_counts
            left_counts += np.minimum(
                rng.multinomial(shortfall, available / available.sum()), available
            )
        if shard < middle:
            end, counts = middle, left_counts
        else:
            start = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, using a Feistel network with cycle walking."""
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = key + GOLDEN_GAMMA
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.view(np.int64)


def _with_span_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each ``span`` with its document ``row`` and text ``piece``. Each text is shuffled and split only once."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct(*spans.columns)).alias("spans")
    )
    rows = (
        deduplicate_by_id(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(checkpoint(spans_by_doc), "doc_id")
    )
    extract_spans_udf = arrow_udf(_extract_spans, "array<string>").asNondeterministic()
    span_texts = extract_spans_udf(
        text_column("row.text"), "spans.first_word", "spans.n_words"
    )
    zipped = rows.select("row", arrays_zip("spans", span_texts).alias("pairs"))
    return zipped.select("row", inline("pairs").alias("span", "piece"))


def _extract_spans(
    texts: pa.Array, first_words: pa.Array, lengths: pa.Array
) -> pa.Array:
    """Extract word spans from each text. Whitespace attaches to the preceding word, or to the first if leading."""
    arrays = []
    for rows in compute_slice_bounds(texts):
        words, parts = Words.between_spaces(texts[rows]), []
        spans = zip(first_words[rows].to_pylist(), lengths[rows].to_pylist())
        for text_idx, (first, count, (starts, sizes)) in enumerate(
            zip(words.firsts(), words.counts, spans)
        ):
            bounds = np.append(
                words.starts[first : first + count], words.text_bounds[text_idx + 1] - 1
            )
            bounds[0] = words.text_bounds[text_idx]
            parts.append(
                [
                    words.data[bounds[start] : bounds[start + n]].tobytes()
                    for start, n in zip(starts, sizes)
                ]
            )
        arrays.append(pa.array(parts, pa.list_(pa.string())))
    return pa.concat_arrays(arrays)
