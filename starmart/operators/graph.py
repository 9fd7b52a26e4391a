"""Graph algorithms as iterated DataFrame joins and aggregations.

PageRank runs power iteration: each round joins the ranks to the weighted
edges on the source node and sums contributions per target node. The edges
are hash-partitioned once, those of a hot node over several partitions, and
stay there; a round moves only ranks and contributions. Every round's ranks
are written to the shared folder and the last round's deleted, so the plan
stays one round deep and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.warehouse import cut_lineage
from starmart.storage import drop, save

DAMPING = 0.85
# Iterate until no rank changes by more than this fraction of itself; the
# remaining error is a small multiple of it.
RELATIVE_TOLERANCE = 1e-6
# Edges per partition of the nodes, and per block of one node's links: small
# graphs use few tasks, and a hot node's links are spread over several.
EDGES_PER_PARTITION = 200_000


def pagerank(
    edges: DataFrame,
    node_cols: list[str],
    weight: str,
    damping: float = DAMPING,
    tolerance: float = RELATIVE_TOLERANCE,
) -> DataFrame:
    """Rank of every node of a weighted directed graph; ranks sum to 1.

    ``edges`` has source columns ``src_<c>``, target columns ``dst_<c>`` for
    each c in ``node_cols``, and a positive ``weight``. A node without
    outgoing weight spreads its rank evenly over all nodes.
    """
    edges = edges_saved = save(edges)
    most = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(most, -(-edges.count() // EDGES_PER_PARTITION)))
    nodes = (
        edges.select(*[F.col(f"src_{c}").alias(c) for c in node_cols])
        .unionByName(edges.select(*[F.col(f"dst_{c}").alias(c) for c in node_cols]))
        .distinct()
    )
    # Rounds move the nodes' numbers, which are shorter than their names.
    names = save(nodes.coalesce(parts).withColumn("_node", F.monotonically_increasing_id()))
    for end in ("src", "dst"):
        edges = edges.join(names.withColumnsRenamed({c: f"{end}_{c}" for c in node_cols} | {"_node": f"_{end}"}), [f"{end}_{c}" for c in node_cols], "left")
    numbered = save(edges.select(F.col("_src").alias("_node"), "_dst", weight))
    # A node's links fill so many blocks; zero means that it has none.
    blocks = F.ceil(F.count(F.lit(1)) / EDGES_PER_PARTITION).cast("int")
    sources = save(numbered.groupBy("_node").agg(F.sum(weight).alias("_out"), blocks.alias("_blocks")))
    shares = save(
        numbered.join(sources, "_node").select(
            "_node", F.pmod(F.xxhash64("_dst"), "_blocks").cast("int").alias("_block"), "_dst", (F.col(weight) / F.col("_out")).alias("_p")
        )
    )
    # With fewer partitions than a shuffle makes, Spark would shuffle the links again in every round.
    links = cut_lineage(shares.repartition(most if parts > 1 else 1, "_node", "_block"), keep_partitioning=True)
    drop(edges_saved, numbered, shares)
    nodes = save(names.join(sources, "_node", "left").select("_node", F.coalesce("_blocks", F.lit(0)).alias("_blocks")))
    n = nodes.count()
    ranks = save(nodes.withColumn("rank", F.lit(1.0 / n if n else 0.0)).coalesce(parts))
    base = (1.0 - damping) / n if n else 0.0
    dangling = ranks.where("_blocks = 0").agg(F.sum("rank")).first()[0] or 0.0
    while n:  # the change shrinks by the damping factor each round
        sent = ranks.where("_blocks > 0").withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        contrib = (
            sent.join(links, ["_node", "_block"])
            .groupBy(F.col("_dst").alias("_node"))
            .agg(F.sum(F.col("rank") * F.col("_p")).alias("_in"))
        )
        fresh = ranks.join(contrib, "_node", "left").select(
            "_node",
            "_blocks",
            (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        # Each round starts from written ranks, so plans stay one round deep.
        fresh = save(fresh)
        # One pass gives both the convergence test and the next round's dangling mass.
        stats = fresh.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("_blocks") == 0, F.col("rank"))).alias("dangling"),
        ).first()
        drop(ranks)
        ranks = fresh
        dangling = stats["dangling"] or 0.0
        if stats["change"] < tolerance:
            break
    return names.join(ranks, "_node").select(*node_cols, "rank")
