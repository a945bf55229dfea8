"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from commentmill.llm.corpus import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Label each id in the edge list ``(doc_id, other_id)`` with its component's minimum id, as ``component_id``.

    The minimum id itself gets no row. Every step is an aggregation and a join, so no task holds a full adjacency list.
    The edge count never grows, and the number of iterations scales with the logarithm of the component size.
    """
    endpoints = greatest("doc_id", "other_id").alias("node"), least(
        "doc_id", "other_id"
    ).alias("parent")
    edges = checkpoint(links.select(*endpoints).filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.toDF("doc_id", "component_id")


def with_components(
    df: DataFrame, components: DataFrame, join_key: str = "doc_id"
) -> DataFrame:
    """Add ``component_id`` by joining on ``join_key``, defaulting to the key itself if no smaller id is reachable."""
    joined = df.join(components.toDF(join_key, "component_id"), join_key, "left")
    return joined.withColumn("component_id", coalesce("component_id", join_key))


def _min_parents(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = edges.join(_min_parents(edges).toDF("parent", "least"), "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and its other parents, to its minimum parent."""
    source_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    joined = edges.join(_min_parents(edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("degree")
    )
    return degrees.filter("has_parent = 1 AND degree > 1").isEmpty()
