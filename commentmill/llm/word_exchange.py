"""Distributed exchange clustering of the full vocabulary (Uszkoreit and Brants, 2008).

Words are partitioned into blocks by key. Each block stores its words' bigram counts, which are shuffled only once.
Each step reassigns a subset of the words, and the blocks exchange the classes of their words' rare neighbours.
Only the class bigram counts and the classes of a bounded list of common words are collected and sent to every task.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from commentmill.llm.corpus import cache_per_worker, checkpoint, slice_text_batches
from commentmill.llm.exchange import find_best_classes, log_likelihood
from commentmill.llm.words import KeyIndex, concat_ranges, mix64
from commentmill.runtime.memory import with_memory_release

# Words that occur only once keep their initial class, so the model can use them as a proxy for unseen words.
MIN_COUNT = 2
_BLOCK_TOKENS = 1 << 20
_COUNTING_BYTES = 1 << 22
_WORDS_PER_BATCH = 1024


class _NeighbourCounts(NamedTuple):
    """Left or right ``neighbours`` and their bigram counts, stored as one contiguous run per word."""

    run_lengths: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray

    def bounds(self) -> np.ndarray:
        return np.append(0, np.cumsum(self.run_lengths, dtype=np.int64))


class _Bigrams(NamedTuple):
    """Sorted ``words`` with initial classes and bigram counts. Neighbours are stored by ID if common, else by key."""

    words: np.ndarray
    classes: np.ndarray
    after: _NeighbourCounts
    before: _NeighbourCounts


class _BlockVocabulary(NamedTuple):
    """The words of a block, sorted by key. ``numbers`` holds their common-word IDs, or -1 for rare words."""

    keys: np.ndarray
    numbers: np.ndarray
    first_classes: np.ndarray
    counts: np.ndarray
    with_itself: np.ndarray


def cluster_words(
    texts: DataFrame,
    tokens_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    common_keys: np.ndarray,
    n_tokens: int,
    n_classes: int,
    max_sweeps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the vocabulary and return each word's ``key``, ``count`` and ``class``, plus the class bigram counts.

    ``tokens_of`` returns the key and initial class of each token in a batch. Key 0 marks end of text and keeps class 0.
    Moves that raise the likelihood individually can lower it together. Such a step is retried on each half of its
    words, so the likelihood never decreases.
    The ``common_keys`` occur in nearly every block, so they are encoded as compact IDs. They do not affect the result.
    """
    spark = texts.sparkSession
    n_blocks = max(-(-n_tokens // _BLOCK_TOKENS), spark.sparkContext.defaultParallelism)
    # The end token's key would be mistaken for an ID, so make it the first common word regardless of frequency.
    common_keys = np.insert(common_keys[common_keys != 0], 0, 0)
    common = cache_per_worker(spark, KeyIndex.of, common_keys)
    count_bigrams = with_memory_release(
        partial(_count_bigrams, tokens_of, common, n_blocks)
    )
    partial_counts = (
        texts.mapInArrow(count_bigrams, "block long, piece binary")
        .rdd.map(tuple)
        .partitionBy(n_blocks)
    )
    bigrams = partial_counts.mapPartitions(
        with_memory_release(partial(_add_up, common)), True
    ).persist(StorageLevel.DISK_ONLY)
    requests = (
        _cogroup_by_block(bigrams)
        .flatMap(partial(_ask, n_blocks))
        .partitionBy(n_blocks)
    )
    routes = (
        _cogroup_by_block(bigrams, requests)
        .mapValues(_build_routing_table)
        .partitionBy(n_blocks)
    )

    def run_step(
        choose: Callable[[dict], np.ndarray], *state: RDD
    ) -> tuple[RDD, np.ndarray, np.ndarray]:
        updates = (
            _cogroup_by_block(bigrams, routes, *state)
            .flatMap(partial(_emit_class_updates, choose))
            .partitionBy(n_blocks)
        )
        common_classes = np.zeros(len(common_keys), np.min_scalar_type(n_classes))
        for common_ids, classes in (
            _cogroup_by_block(updates).values().map(itemgetter("common")).collect()
        ):
            common_classes[common_ids] = classes
        block_counts = (
            _cogroup_by_block(bigrams, updates)
            .values()
            .map(partial(_count_class_bigrams, common_classes, n_classes))
        )
        return (
            updates,
            common_classes,
            block_counts.fold(np.zeros((n_classes, n_classes)), np.add),
        )

    try:
        # Materialise the blocks first: building one inside the task that reads it starts a second, long-lived
        # Python worker per core.
        bigrams.count()
        state, common_classes, pairs = run_step(
            lambda block: block["words"].first_classes
        )
        for sweep in range(max_sweeps):
            previous_state, pending_shares = state, [(1, 2), (0, 2)]
            while pending_shares:
                share, n_shares = pending_shares.pop()
                reassign = partial(
                    _reassign_classes, common_classes, pairs, sweep, share, n_shares
                )
                new_state, new_classes, new_pairs = run_step(reassign, state)
                gain = log_likelihood(new_pairs) - log_likelihood(pairs)
                if gain > 0:
                    state, common_classes, pairs = new_state, new_classes, new_pairs
                elif gain < 0 and n_shares < n_tokens:
                    pending_shares += [
                        (share + n_shares, 2 * n_shares),
                        (share, 2 * n_shares),
                    ]
            if state is previous_state:
                break
        word_lists = _cogroup_by_block(bigrams, state).values().map(_to_word_lists)
        words_df = spark.createDataFrame(
            word_lists,
            "key array<long>, count array<long>, class array<int>",
            verifySchema=False,
        )
        return checkpoint(words_df.select(inline(arrays_zip(*words_df.columns)))), pairs
    finally:
        bigrams.unpersist()


def _cogroup_by_block(*rdds: RDD) -> RDD:
    """Cogroup the RDDs into one dict per block, with state keyed by name and messages keyed by sender.

    The RDDs are co-partitioned, one block per partition, so there is no shuffle and a task holds one block at a time.
    """

    def group_by_block(rows: Iterable[tuple]) -> Iterator[tuple[int, dict]]:
        for block_id, entries in groupby(rows, itemgetter(0)):
            yield block_id, dict(map(itemgetter(1), entries))

    # Union on the JVM: the RDDs already hold pickled batches, but RDD.union would re-pickle them in a Python worker.
    sc = rdds[0].context
    union_jrdd = reduce(lambda acc, jrdd: acc.union(jrdd), [rdd._jrdd for rdd in rdds])
    return (
        RDD(union_jrdd, sc)
        .coalesce(sc.defaultParallelism)
        .mapPartitions(with_memory_release(group_by_block))
    )


def _messages_by_sender(block: dict) -> dict[int, np.ndarray]:
    return {
        sender: block[sender]
        for sender in sorted(key for key in block if isinstance(key, int))
    }


def _block_ranges(keys: np.ndarray, n_blocks: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(block_id, start, stop)`` for each block that owns a non-empty range of the sorted keys."""
    offsets = np.searchsorted(
        ((keys >> 32) * n_blocks >> 32).view(np.int64), np.arange(n_blocks + 1)
    ).tolist()
    return (
        (block_id, start, stop)
        for block_id, (start, stop) in enumerate(pairwise(offsets))
        if start < stop
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse[encoded.indices.to_numpy()]


def _downcast(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise and compress unsigned integer arrays, split into byte planes because the high bytes are mostly zero."""
    downcast_arrays = list(map(_downcast, arrays))
    planes = np.concatenate(
        [
            values.view(np.uint8).reshape(-1, values.itemsize).T.ravel()
            for values in downcast_arrays
        ]
    )
    shapes = [(values.itemsize, len(values)) for values in downcast_arrays]
    return pickle.dumps((shapes, pa.compress(planes, "zstd", asbytes=True)))


def _unpack_arrays(packed: bytes) -> Iterator[np.ndarray]:
    shapes, compressed = pickle.loads(packed)
    planes = np.frombuffer(
        pa.decompress(compressed, sum(width * size for width, size in shapes), "zstd"),
        np.uint8,
    )
    for width, size in shapes:
        array_planes = planes[: width * size]
        planes = planes[width * size :]
        yield np.stack(list(array_planes.reshape(width, size)), axis=1).ravel().view(
            f"u{width}"
        )


def _count_bigrams(
    tokens_of: Callable,
    common: Callable[[], KeyIndex],
    n_blocks: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _COUNTING_BYTES):
        yield _partition_bigrams(
            _build_bigrams(*tokens_of(batch["text"]), common()), n_blocks
        )


def _build_bigrams(
    keys: np.ndarray, token_classes: np.ndarray, common: KeyIndex
) -> _Bigrams:
    words, right = _unique_with_inverse(keys)
    left = np.roll(right, 1)
    classes = np.zeros(len(words), token_classes.dtype)
    classes[right] = token_classes
    common_ids = common.find(words)
    neighbour_ids = np.where(common_ids >= 0, common_ids.view(np.uint64), words)

    def count_neighbours(
        word_indices: np.ndarray, neighbour_indices: np.ndarray
    ) -> _NeighbourCounts:
        bigram_keys, counts = np.unique(
            word_indices << 32 | neighbour_indices, return_counts=True
        )
        return _NeighbourCounts(
            np.bincount(bigram_keys >> 32),
            neighbour_ids[bigram_keys & 0xFFFFFFFF],
            _downcast(counts),
        )

    return _Bigrams(
        words, classes, count_neighbours(left, right), count_neighbours(right, left)
    )


def _partition_bigrams(bigrams: _Bigrams, n_blocks: int) -> pa.RecordBatch:
    block_ids = []
    pieces = []
    sides = [(side, side.bounds()) for side in (bigrams.after, bigrams.before)]
    for block_id, start, stop in _block_ranges(bigrams.words, n_blocks):
        arrays = [bigrams.words[start:stop], bigrams.classes[start:stop]]
        for side, offsets in sides:
            runs = slice(offsets[start], offsets[stop])
            arrays += (
                side.run_lengths[start:stop],
                side.neighbours[runs],
                side.counts[runs],
            )
        block_ids.append(block_id)
        pieces.append(_pack_arrays(*arrays))
    return pa.record_batch({"block": block_ids, "piece": pieces})


def _add_up(
    common: Callable[[], KeyIndex], pieces: Iterable[tuple[int, bytes]]
) -> Iterator[tuple]:
    """Incrementally merge each block's partial bigram counts, then yield its state entries."""
    buffers = defaultdict(list)
    unmerged_sizes = defaultdict(int)
    for block_id, piece in pieces:
        words, classes, *sides = _unpack_arrays(piece)
        buffers[block_id].append(
            _Bigrams(
                words.astype(np.uint64),
                classes,
                _NeighbourCounts(*sides[:3]),
                _NeighbourCounts(*sides[3:]),
            )
        )
        unmerged_sizes[block_id] += len(buffers[block_id][-1].after.counts)
        if unmerged_sizes[block_id] > max(
            _BLOCK_TOKENS, len(buffers[block_id][0].after.counts)
        ):
            buffers[block_id], unmerged_sizes[block_id] = [
                _merge_bigrams(buffers[block_id], common().size)
            ], 0
    for block_id in list(buffers):
        for entry in _build_block_state(
            _merge_bigrams(buffers.pop(block_id), common().size), common()
        ).items():
            yield block_id, entry


def _merge_bigrams(pieces: list[_Bigrams], n_common: int) -> _Bigrams:
    words, classes, after, before = zip(*pieces)
    words, first_indices, word_indices = np.unique(
        np.concatenate(words), return_index=True, return_inverse=True
    )

    def merge_counts(sides: tuple[_NeighbourCounts, ...]) -> _NeighbourCounts:
        combined = _NeighbourCounts(*map(np.concatenate, zip(*sides)))
        order, starts, run_lengths = _group_bigrams(word_indices, combined, n_common)
        counts = _downcast(
            np.add.reduceat(combined.counts[order], starts, dtype=np.int64)
        )
        return _NeighbourCounts(run_lengths, combined.neighbours[order[starts]], counts)

    return _Bigrams(
        words,
        np.concatenate(classes)[first_indices],
        merge_counts(after),
        merge_counts(before),
    )


def _group_bigrams(
    word_indices: np.ndarray, side: _NeighbourCounts, n_common: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal bigrams and return the sort order, each group's start offset and the number of groups per word."""
    bigram_keys = np.repeat(word_indices << 32, side.run_lengths)
    bigram_keys |= _reindex_neighbours(side.neighbours, n_common)[1]
    order = _downcast(np.argsort(bigram_keys))
    bigram_keys = bigram_keys[order]
    starts = np.flatnonzero(np.append(True, bigram_keys[1:] != bigram_keys[:-1]))
    word_offsets = np.searchsorted(bigram_keys, np.arange(word_indices.max() + 2) << 32)
    return order, starts, np.diff(np.searchsorted(starts, word_offsets))


def _reindex_neighbours(
    neighbours: np.ndarray, n_common: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted rare neighbour keys and each neighbour's index into the common words followed by those keys."""
    indices = neighbours.astype(np.int32)
    is_rare = neighbours >= n_common
    rare_keys, rare_indices = np.unique(
        neighbours[is_rare].astype(np.uint64), return_inverse=True
    )
    indices[is_rare] = n_common + rare_indices
    return rare_keys, indices


def _build_block_state(bigrams: _Bigrams, common: KeyIndex) -> dict:
    """Build a block's state. Neighbours become indices into the common words followed by the rare keys in ``met``."""
    words, classes, after, before = bigrams
    common_ids = common.find(words)
    run_starts = after.bounds()[:-1]
    is_self_bigram = (
        np.repeat(
            np.where(common_ids >= 0, common_ids.view(np.uint64), words),
            after.run_lengths,
        )
        == after.neighbours
    )
    sums = (
        np.add.reduceat(counts, run_starts, dtype=np.int64)
        for counts in (after.counts, after.counts * is_self_bigram)
    )
    rare_keys, indices = _reindex_neighbours(
        np.concatenate([after.neighbours, before.neighbours]), common.size
    )
    return {
        "words": _BlockVocabulary(
            words, common_ids.astype(np.int32), classes, *map(_downcast, sums)
        ),
        "met": rare_keys,
        "after": _pack_arrays(*after._replace(neighbours=indices[: len(after.counts)])),
        "before": _pack_arrays(
            *before._replace(neighbours=indices[len(after.counts) :])
        ),
    }


def _ask(n_blocks: int, numbered: tuple[int, dict]) -> Iterator[tuple]:
    block_id, block = numbered
    for owner_id, start, stop in _block_ranges(block["met"], n_blocks):
        yield owner_id, (block_id, block["met"][start:stop])


def _build_routing_table(block: dict) -> tuple[str, dict]:
    """Map each requesting block to the indices of the local words whose classes it needs."""
    words = block["words"].keys
    return "routes", {
        requester_id: _downcast(np.searchsorted(words, keys))
        for requester_id, keys in _messages_by_sender(block).items()
    }


def _emit_class_updates(
    choose: Callable[[dict], np.ndarray], numbered: tuple[int, dict]
) -> Iterator[tuple]:
    block_id, block = numbered
    classes = _downcast(choose(block))
    common_ids = block["words"].numbers
    yield block_id, ("classes", classes)
    yield block_id, ("common", (common_ids[common_ids >= 0], classes[common_ids >= 0]))
    for requester_id, indices in block["routes"].items():
        yield requester_id, (block_id, classes[indices])


def _map_neighbours_to_classes(
    common_classes: np.ndarray, block: dict, name: str
) -> _NeighbourCounts:
    """Return the block's ``after`` or ``before`` counts with each neighbour replaced by its class."""
    side = _NeighbourCounts(*_unpack_arrays(block[name]))
    classes = np.concatenate([common_classes, *_messages_by_sender(block).values()])
    return side._replace(neighbours=classes.take(side.neighbours))


def _count_class_bigrams(
    common_classes: np.ndarray, n_classes: int, block: dict
) -> np.ndarray:
    after = _map_neighbours_to_classes(common_classes, block, "after")
    flat_indices = np.repeat(
        block["classes"].astype(np.int64) * n_classes, after.run_lengths
    )
    flat_indices += after.neighbours
    return np.bincount(flat_indices, after.counts, n_classes**2).reshape(
        n_classes, n_classes
    )


def _reassign_classes(
    common_classes: np.ndarray,
    pairs: np.ndarray,
    sweep: int,
    share: int,
    n_shares: int,
    block: dict,
) -> np.ndarray:
    """Return the block's classes after moving each eligible word in hash bucket ``share`` to its best class.

    The hash is salted with ``sweep``, so the buckets change on every sweep.
    """
    words = block["words"]
    classes = block["classes"].astype(np.int64)
    in_share = mix64(words.keys + sweep) % n_shares == share
    candidates = np.flatnonzero(
        in_share & (words.keys != 0) & (words.counts >= MIN_COUNT)
    )
    sides = [
        _map_neighbours_to_classes(common_classes, block, name)
        for name in ("after", "before")
    ]
    offsets = [side.bounds() for side in sides]
    for start in range(0, len(candidates), _WORDS_PER_BATCH):
        batch = candidates[start : start + _WORDS_PER_BATCH]
        contexts = np.stack(
            [
                _contexts(*side_and_offsets, batch, len(pairs))
                for side_and_offsets in zip(sides, offsets)
            ],
            axis=1,
        )
        classes[batch] = find_best_classes(
            contexts, words.with_itself[batch], classes[batch], pairs
        )
    return classes


def _contexts(
    side: _NeighbourCounts, offsets: np.ndarray, words: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return a word-by-class matrix of neighbour counts for one side of the given words."""
    lengths = offsets[words + 1] - offsets[words]
    indices = concat_ranges(offsets[words], lengths)
    flat_indices = np.repeat(
        np.arange(len(words)) * n_classes, lengths
    ) + side.neighbours.take(indices)
    return np.bincount(
        flat_indices, side.counts.take(indices), len(words) * n_classes
    ).reshape(-1, n_classes)


def _to_word_lists(block: dict) -> tuple[list, list, list]:
    words = block["words"]
    return (
        words.keys.view(np.int64).tolist(),
        words.counts.tolist(),
        block["classes"].tolist(),
    )
