"""Co-locate linked documents in evenly sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start with a balanced, pseudo-random assignment. Each iteration proposes moving them to the shard
with most of their neighbours, and accepts moves subject to shard capacity. Unlinked documents can go in any shard,
so they are assigned last to balance the shard sizes.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    floor,
    inline,
    least,
    length,
    lit,
    log2,
    max_by,
    md5,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from commentmill.functions.arrays import collection_literal
from commentmill.llm.corpus import deduplicate_by_id, checkpoint
from commentmill.operators.ordering import Ordering, with_running_totals
from commentmill.runtime.sizing import collect_bounded, create_local_df

MAX_SHARDS = 256
# Approximate number of move groups. Moves are accepted in groups keyed by source shard, target shard, gain rank
# and a hash bucket (``lane``).
_MOVE_GROUPS = 1 << 14
_RANKS = 8
_MOVE_GROUP_COLUMNS = ["shard", "target", "rank", "lane"]


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    links: DataFrame | None = None,
    slack: float = 0.01,
) -> DataFrame:
    """Return each document's ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and 0-based ``slot`` in it.

    ``links`` has ``doc_id`` and ``other_id``; by default, documents with identical text are linked. Balance takes
    priority, so a group too large for one shard is split. Null text is treated as empty, and text is never truncated.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the maximum text value.
    """
    content = coalesce("text", lit("")).cast("binary")
    size = length(content).cast("long") + 1
    metadata_cols = (
        size.alias("size"),
        crc32(content).alias("text_crc32"),
        unhex(md5(content)).alias("digest"),
    )
    nodes = checkpoint(
        deduplicate_by_id(docs.select("doc_id", "text")).select(
            "doc_id", *metadata_cols
        )
    )
    assigned = propagate_labels(
        nodes.drop("digest"),
        _link_duplicate_texts(nodes) if links is None else links,
        shards,
        slack,
    )
    order = Ordering.shuffled(docs.sparkSession, col("doc_id"), "slot")
    numbered = with_running_totals(assigned, ["shard"], order, {"slot": lit(1)})
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (col("slot") - 1).alias("slot")
    )


def propagate_labels(
    nodes: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.01,
    max_steps: int = 20,
) -> DataFrame:
    """Add a ``shard`` column to nodes, which must have a unique ``doc_id`` and a positive ``size``.

    No move grows a shard more than ``slack`` above the mean size, and every iteration reduces the edge cut.
    Iteration stops early when no move can be accepted. Self-loops and links to unknown ids are ignored.
    """
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    total_size, mean_size = nodes.agg(
        coalesce(F.sum("size"), lit(0)), coalesce(avg("size"), lit(0))
    ).first()
    edges = checkpoint(_symmetrize_links(links, nodes))
    linked_ids = edges.select("doc_id").distinct()
    assigned, loads = _assign_by_water_filling(
        nodes.join(linked_ids, "doc_id", "semi"), np.zeros(shards, np.int64)
    )

    for step in range(max_steps):
        moves = checkpoint(
            _propose_moves(
                assigned, edges, step, lanes=max(_MOVE_GROUPS // shards**2, 1)
            )
        )
        move_groups = collect_bounded(
            moves.groupBy(*_MOVE_GROUP_COLUMNS).sum("size"),
            max(_MOVE_GROUPS, shards**2) * _RANKS,
            "lots of moves",
        )
        accepted, loads = _accept_moves(
            sorted(zip(*move_groups.to_pydict().values())),
            loads,
            (1 + slack) * total_size / shards,
        )
        if not accepted:
            break
        accepted_df = create_local_df(
            nodes.sparkSession, accepted, "shard int, target int, rank int, lane int"
        )
        moved = assigned.join(
            moves.join(broadcast(accepted_df), _MOVE_GROUP_COLUMNS).select(
                "doc_id", "target"
            ),
            "doc_id",
            "left",
        )
        assigned = checkpoint(
            moved.withColumn("shard", coalesce("target", "shard")).drop("target")
        )

    # Assign small nodes last so that shard sizes differ by at most two small nodes.
    unlinked = nodes.join(linked_ids, "doc_id", "anti")
    large_nodes, loads = _assign_by_water_filling(
        unlinked.filter(col("size") > mean_size), loads
    )
    small_nodes, _ = _assign_by_water_filling(
        unlinked.filter(col("size") <= mean_size), loads
    )
    return assigned.unionByName(large_nodes).unionByName(small_nodes)


def _link_duplicate_texts(nodes: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest ``doc_id`` with the same text, keeping the link count linear in group size."""
    groups = nodes.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), count("*").alias("copies")
    )
    return checkpoint(
        nodes.join(checkpoint(groups.filter("copies > 1")), "digest").select(
            "doc_id", "other_id"
        )
    )


def _symmetrize_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    valid_links = links.select("doc_id", "other_id").filter("doc_id != other_id")
    for join_key in ("doc_id", "other_id"):
        valid_links = valid_links.join(
            nodes.select(col("doc_id").alias(join_key)), join_key, "semi"
        )
    reverse_link = struct(
        col("other_id").alias("doc_id"), col("doc_id").alias("other_id")
    )
    return valid_links.select(
        inline(array(struct("doc_id", "other_id"), reverse_link))
    ).distinct()


def _assign_by_water_filling(
    nodes: DataFrame, loads: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Assign nodes to equalize the least-loaded shards, and return the assignments and updated loads."""
    total_size = nodes.agg(F.sum("size")).first()[0] or 0
    target_load = (
        (total_size + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    ).min()
    bounds = collection_literal(
        np.cumsum(np.maximum(target_load - loads, 0))[:-1].tolist(), "array<double>"
    )
    order = Ordering.shuffled(nodes.sparkSession, col("doc_id"), "shard")
    with_offsets = with_running_totals(nodes, [], order, {"end": col("size")})
    shard = F.size(
        F.filter(bounds, lambda bound: bound <= col("end") - col("size") / 2)
    )
    assigned = checkpoint(with_offsets.withColumn("shard", shard).drop("end"))
    added_loads = collect_bounded(
        assigned.groupBy("shard").sum("size"), len(loads), "shards"
    )
    loads = loads.copy()
    loads[added_loads[0].to_numpy()] += added_loads[1].to_numpy()
    return assigned, loads


def _propose_moves(
    assigned: DataFrame, edges: DataFrame, step: int, lanes: int
) -> DataFrame:
    """Return moves that each reduce the edge cut, regardless of which other moves are accepted."""
    neighbours = edges.join(
        assigned.select("doc_id", "shard").toDF("other_id", "target"), "other_id"
    )
    neighbour_counts = (
        neighbours.groupBy("doc_id", "target")
        .count()
        .join(assigned.select("doc_id", "shard", "size"), "doc_id")
    )
    same_shard_count = F.max(
        when(col("target") == col("shard"), col("count")).otherwise(0)
    )
    best_moves = neighbour_counts.groupBy("doc_id", "shard", "size").agg(
        max_by(
            "target", struct("count", xxhash64("doc_id", "target", lit(step)))
        ).alias("target"),
        (F.max("count") - same_shard_count).alias("gain"),
    )
    candidates = checkpoint(
        best_moves.filter("gain > 0").withColumn("draw", xxhash64("doc_id", lit(step)))
    )

    # Neighbours could oscillate if one left the shard that the other is entering, so defer the lower-gain move.
    priority = struct("gain", "draw", "doc_id")
    other_moves = candidates.select("doc_id", "shard", "target", priority).toDF(
        "other_id", "leaves", "enters", "priority"
    )
    neighbour_moves = (
        edges.join(other_moves, "other_id")
        .groupBy("doc_id", "leaves", "enters")
        .agg(F.max("priority").alias("best"))
    )
    deferred = (
        candidates.join(neighbour_moves, "doc_id")
        .filter("target = leaves OR shard = enters")
        .filter(priority < col("best"))
    )
    moves = candidates.join(deferred.select("doc_id"), "doc_id", "anti")
    group_cols = {
        "rank": least(floor(log2("gain")), lit(_RANKS - 1)),
        "lane": pmod("draw", lit(lanes)),
    }
    return moves.withColumns(
        {name: value.cast("int") for name, value in group_cols.items()}
    )


def _accept_moves(
    move_groups: Sequence[tuple], loads: np.ndarray, capacity: float
) -> tuple[list[tuple], np.ndarray]:
    """Accept all move groups, then roll back the lowest-gain incoming groups of any shard that exceeds capacity.

    Unlike accepting one group at a time, this allows full shards to swap documents.
    """
    limits = np.maximum(loads, capacity)
    loads = loads.copy()
    incoming = defaultdict(list)
    for shard, target, rank, lane, size in sorted(
        move_groups, key=lambda group: (-group[2], group[3])
    ):
        incoming[target].append(((shard, target, rank, lane), size))
        loads[shard] -= size
        loads[target] += size
    while (loads > limits).any():
        (shard, target, *_), size = incoming[int((loads - limits).argmax())].pop()
        loads[shard] += size
        loads[target] -= size
    return [group for accepted in incoming.values() for group, _ in accepted], loads
