"""Connected components of a graph held as an edge table.

Alternating star contractions (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): the large-star step links every neighbour above
a node to the smallest node around it, the small-star step does the same for
the neighbours below. Each step is a grouping and a join, no task ever holds a
node's neighbours, and the number of rounds grows with the logarithm of a
chain's length. The loop ends only when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.storage import drop, save


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free checksum, equal when two rounds have the same edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    return (
        both.join(low, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    linked = edges.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return linked.where(F.col("a") != F.col("b")).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """(node, component): every node of ``edges`` (a, b) but the smallest of each component.

    The component is named after its smallest node. Loops and NULL ends are
    ignored; a node without a link to another is not listed.
    """
    stars = save(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before = _state(stars)
    while before[0]:
        fresh = save(_small_star(_large_star(stars)))
        drop(stars)
        stars, after = fresh, _state(fresh)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """(node, component) for every distinct row of ``nodes``, single nodes included."""
    stars = component_stars(edges).withColumnRenamed("node", node)
    return nodes.select(node).distinct().join(stars, node, "left").select(node, F.coalesce("component", node).alias("component"))
