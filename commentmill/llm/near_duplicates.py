"""Group near-duplicate documents using HyperMinHash, verifying candidates against their full shingle sets.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Representatives are bucketed by the LSH bands of their sketches. Each is paired only with its bucket's hub (the
   most central member), so a bucket yields fewer pairs than it has members.
3. Pairs with too low an estimated similarity are pruned and the rest are compared exactly. Verified pairs are the
   edges from which connected components are computed.
4. A bucket that still spans several components may contain a missed edge between two non-hub members. Those members
   are searched again for cross-component edges, using a prefix filter that has no false negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from commentmill.llm import hyperminhash
from commentmill.llm.components import connected_components, with_components
from commentmill.llm.corpus import (
    describe_texts,
    to_list_array,
    deduplicate_by_id,
    checkpoint,
    semi_join_ids,
    anti_join_ids,
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents are near duplicates if their shingle sets have a Jaccard similarity of at least ``min_percent``.

    ``miss_rate`` is the accepted false negative rate of the sketches for pairs exactly at that threshold. The rate
    falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")


def near_duplicate_groups(
    docs: DataFrame, rule: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.
    Null, empty or blank texts have no shingles, match nothing and are kept. Long texts are not truncated.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text.
    """
    return _compute_groups(deduplicate_by_id(docs.select("doc_id", "text")), rule)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row, with all input columns, for each document that ``near_duplicate_groups`` keeps."""
    docs = deduplicate_by_id(docs)
    return anti_join_ids(
        docs,
        checkpoint(
            _compute_groups(docs.select("doc_id", "text"), rule)
            .filter("NOT kept")
            .select("doc_id")
        ),
    )


def _compute_groups(docs: DataFrame, rule: SimilaritySettings) -> DataFrame:
    sketches = checkpoint(_compute_sketches(docs, rule))
    exact_duplicates = checkpoint(_find_exact_duplicates(sketches))
    members = checkpoint(
        _bucket_members(
            anti_join_ids(sketches.filter("n_shingles > 0"), exact_duplicates)
        )
    )
    candidates = checkpoint(
        members.groupBy("doc_id").agg(F.sum("bucket_size").alias("company"))
    )
    registers = semi_join_ids(sketches, candidates).select(
        "doc_id", "n_shingles", "registers"
    )
    sets = checkpoint(_compute_shingle_sets(semi_join_ids(docs, candidates), rule))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _similar(_filter_candidate_pairs(pairs, registers, rule), sets, rule)

    components = connected_components(
        verify_pairs(_pairs_with_hubs(members, candidates))
    )
    unresolved = checkpoint(_unresolved_bucket_members(members, components))
    if not unresolved.isEmpty():
        cross_component_edges = verify_pairs(
            _pairs_across_components(sets.join(unresolved, "doc_id"), rule)
        )
        components = connected_components(cross_component_edges.union(components))

    exact_groups = with_components(
        sketches.select("doc_id", "n_shingles"), exact_duplicates
    )
    groups = with_components(
        exact_groups.withColumnRenamed("component_id", "original_id"),
        components,
        "original_id",
    )
    is_representative = col("doc_id") == col("component_id")
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def _compute_sketches(docs: DataFrame, rule: SimilaritySettings) -> DataFrame:
    banding = hyperminhash.Banding.for_similarity(
        rule.min_percent / 100, rule.miss_rate
    )

    def sketch_batch(texts: pa.Array) -> list:
        sets = hyperminhash.shingle_sets(texts, rule.shingle_words)
        registers = hyperminhash.build_sketches(sets)
        return [
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            [row.tobytes() for row in registers],
            to_list_array(
                banding.keys(registers).ravel(), np.full(len(sets), banding.bands)
            ),
        ]

    return describe_texts(
        docs,
        sketch_batch,
        "n_shingles long, fingerprint binary, registers binary, bands array<long>",
    )


def _compute_shingle_sets(docs: DataFrame, rule: SimilaritySettings) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> list:
        return [
            [
                shingles.view(np.int64)
                for shingles in hyperminhash.shingle_sets(texts, rule.shingle_words)
            ]
        ]

    return describe_texts(docs, shingle_batch, "shingles array<long>")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate to the smallest id with an identical shingle set, excluding that document itself."""
    non_empty = sketches.filter("n_shingles > 0")
    groups = non_empty.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original_id"), count("*").alias("copies")
    )
    duplicates = non_empty.join(checkpoint(groups.filter("copies > 1")), "fingerprint")
    return duplicates.filter("doc_id != original_id").select("doc_id", "original_id")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    entries = sketches.select("doc_id", explode("bands").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("bucket_size"))
    return entries.join(checkpoint(bucket_sizes.filter("bucket_size > 1")), "bucket")


def _pairs_with_hubs(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's hub, the member whose buckets have the largest total size.

    Among edited copies of a document, the hub tends to be the least edited one.
    """
    hub = max_by("doc_id", struct("company", "doc_id"))
    hubs = checkpoint(
        members.join(candidates, "doc_id").groupBy("bucket").agg(hub.alias("other_id"))
    )
    return (
        members.join(hubs, "bucket")
        .filter("doc_id != other_id")
        .select("doc_id", "other_id")
        .distinct()
    )


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join document attributes to both sides of each pair.

    The hub side is joined last, when the rows are wide enough for Spark to detect and split a skewed partition.
    """
    other_attributes = attributes.toDF(
        "other_id", *(f"other_{name}" for name in attributes.columns[1:])
    )
    return pairs.join(attributes, "doc_id").join(other_attributes, "other_id")


def _filter_candidate_pairs(
    pairs: DataFrame, registers: DataFrame, rule: SimilaritySettings
) -> DataFrame:
    """Keep pairs whose estimated similarity is at least the threshold minus the sketch error margin."""

    def is_candidate(
        left: pa.Array, right: pa.Array, left_sizes: pa.Array, right_sizes: pa.Array
    ) -> pa.Array:
        sketches = [
            np.frombuffer(b"".join(side.to_pylist()), "<u2").reshape(len(side), -1)
            for side in (left, right)
        ]
        estimate, n_used = hyperminhash.estimate_jaccard(
            *sketches, left_sizes.to_numpy(), right_sizes.to_numpy()
        )
        return pa.array(
            estimate
            >= rule.min_percent / 100
            - hyperminhash.error_margin(n_used, rule.miss_rate)
        )

    predicate = arrow_udf(is_candidate, "boolean")(
        "registers", "other_registers", "n_shingles", "other_n_shingles"
    )
    return (
        _join_pair_attributes(pairs, registers)
        .filter(predicate)
        .select("doc_id", "other_id")
    )


def _similar(pairs: DataFrame, sets: DataFrame, rule: SimilaritySettings) -> DataFrame:
    intersection_size = size(array_intersect("shingles", "other_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("other_shingles")
    meets_threshold = (
        100 + rule.min_percent
    ) * intersection_size >= rule.min_percent * total_size
    return (
        _join_pair_attributes(pairs, sets)
        .filter(meets_threshold)
        .select("doc_id", "other_id")
    )


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets in which an unchecked pair could still merge two components."""
    labelled = with_components(members.filter("bucket_size > 2"), components)
    is_split = F.min("component_id") != F.max("component_id")
    split_buckets = checkpoint(
        labelled.groupBy("bucket").agg(is_split.alias("is_split")).filter("is_split")
    )
    return (
        labelled.join(split_buckets, "bucket", "semi")
        .select("doc_id", "component_id")
        .distinct()
    )


def _pairs_across_components(sets: DataFrame, rule: SimilaritySettings) -> DataFrame:
    """Return all cross-component pairs that pass the positional prefix filter (Xiao et al., 2008).

    At least one side of such a pair is outside any given component, so only documents outside a shingle's main
    component probe for matches. This avoids self-joining a large group that is already connected.
    """
    prefixes = checkpoint(_prefix_shingles(sets, rule))
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        max_by("component_id", struct(col("reach") - col("size"), "doc_id")).alias(
            "main_component"
        ),
    )
    probe_filter = "component_id != main_component AND reach >= least_size"
    probes = checkpoint(
        prefixes.join(checkpoint(shingle_stats), "shingle").filter(probe_filter)
    )
    pairs = probes.alias("one").join(prefixes.alias("other"), "shingle")
    pair_filter = "one.component_id != other.component_id AND one.size <= other.reach AND other.size <= one.reach"
    return (
        pairs.filter(pair_filter)
        .select("one.doc_id", col("other.doc_id").alias("other_id"))
        .distinct()
    )


def _prefix_shingles(sets: DataFrame, rule: SimilaritySettings) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest one it shares with a near duplicate.

    In that case no rarer shingle is shared, which gives an upper bound, ``reach``, on the other document's size.
    """
    doc_cols = ["doc_id", "component_id", "size"]
    with_size = sets.withColumn("size", size("shingles").cast("long"))
    entries = with_size.select(*doc_cols, explode("shingles").alias("shingle"))
    frequencies = checkpoint(entries.groupBy("shingle").count().filter("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared_shingles = (
        entries.join(frequencies, "shingle")
        .groupBy(*doc_cols)
        .agg(rarest_first.alias("shingles"))
    )

    percent = rule.min_percent
    with_counts = shared_shingles.withColumn(
        "n_shareable", size("shingles").cast("long")
    )
    prefix_length = greatest(
        col("n_shareable") - ceil(col("size") * percent / 100) + 1, lit(0)
    ).cast("int")
    exploded_prefix = posexplode(F.slice("shingles", 1, prefix_length)).alias(
        "at", "shingle"
    )
    prefixes = with_counts.select(*doc_cols, "n_shareable", exploded_prefix)
    max_match_size = floor(
        (col("n_shareable") - col("at")) * (100 + percent) / percent
    ) - col("size")
    return prefixes.select("shingle", *doc_cols, max_match_size.alias("reach"))
