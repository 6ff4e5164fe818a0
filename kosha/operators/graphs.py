"""Connected components of very large graphs, and customer groups built on them.

The component search alternates two steps over the edge table. The large-star
step points every larger neighbour of a node at the node's smallest neighbour;
the small-star step points a node and its smaller neighbours at the smallest of
them. Both keep components as they are and flatten them towards one star each,
so a chain's length shrinks by a factor per round rather than by one hop. Each
round is written to the shared checkpoint folder; the only figures that reach
the Spark driver are a row count and a checksum, by which the loop ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.sources.sinks import materialize


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent")),
        F.sum(F.xxhash64("parent", "child").cast("decimal(38,0)")),
    ).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge; ``component`` is the smallest node reachable.

    Edges with a null end and self-loops are ignored, so a node that has no
    other edge gives no row. Repeated edges do no harm.
    """
    pair = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a <> b")
    e = materialize(pair.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct(),
                    "component-edges")
    seen = _digest(e)
    while seen[0]:
        low = e.union(e.select("parent", "child")).toDF("parent", "near").groupBy("parent").agg(F.min("near").alias("low"))
        large = e.join(low, "parent").select("child", F.least("parent", "low").alias("parent")).distinct()
        least = large.groupBy("child").agg(F.min("parent").alias("low"))
        small = large.join(least, "child").filter("parent <> low").select(F.col("parent").alias("child"), "low")
        e = materialize(least.union(small).distinct().toDF("child", "parent"), "component-edges")
        now = _digest(e)
        if now == seen:
            break
        seen = now
    return e.union(e.select("parent", "parent").distinct()).toDF("node", "component")


def connected_groups(edges: DataFrame, node: str, key: str) -> DataFrame:
    """``(node, group_id, group_size, links)`` for nodes in groups of two or more.

    ``edges`` holds (node, key) pairs, both non-null. ``group_id`` is the
    smallest node of the group; ``links`` counts keys of the group used by two
    or more of its nodes. Each key links its holders to the smallest one, so a
    key shared by very many nodes costs one edge per holder.
    """
    e = materialize(edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct(), "group-edges")
    shared = materialize(e.groupBy("k").agg(F.count(F.lit(1)).alias("holders"), F.min("n").alias("first"))
                         .filter("holders >= 2").select("k", "first"), "group-keys")
    labels = connected_components(e.join(shared, "k"), "n", "first")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    links = shared.join(labels, F.col("first") == F.col("node")).groupBy("component").agg(
        F.count(F.lit(1)).alias("links"))
    return labels.join(sizes.join(links, "component"), "component").select(
        F.col("node").alias(node), F.col("component").alias("group_id"), "group_size", F.col("links").cast("long"))
