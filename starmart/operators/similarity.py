"""Which artists share listeners: exact top lists without comparing every two artists.

Two artists are similar by the Jaccard similarity of their sets of listeners.
Shared listeners are counted by pairing the artists that each user heard. A
shared account may have heard nearly every artist and would link nearly all of
them, so the busiest users make no pairs: with ``fewest`` shared listeners
required, ``fewest - 1`` users can be left out and every similar pair still has
another listener in common. Who of those few heard an artist is a bit in the
artist's number, so the ones that two artists share are added to the count
without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.sequence import top_k_per_group
from starmart.storage import save, saved_rows

BUSIEST = 8  # users left out of the pairing at most; each takes a bit of an artist's number


def _bits(users: list) -> Column:
    """A bit of its own for each of ``users``, 0 for all others."""
    bit = F.lit(0)
    for i, user in enumerate(users):
        bit = F.when(F.col("user_id") == user, F.lit(1 << i)).otherwise(bit)
    return bit.cast("long")


def _shared_listeners(facts: DataFrame, fewest: int) -> tuple[DataFrame, DataFrame]:
    """(number, artist_id, size) of artists, and (a, b, shared_listeners) of every two numbers that share enough."""
    listens = facts.where(F.col("artist_id").isNotNull() & F.col("user_id").isNotNull()).select("artist_id", "user_id").distinct()
    with saved_rows(listens) as listens:
        heard = listens.groupBy("user_id").agg(F.count(F.lit(1)).alias("artists"))
        busiest = [r["user_id"] for r in heard.orderBy(F.desc("artists"), "user_id").head(min(fewest - 1, BUSIEST))]
        sizes = listens.groupBy("artist_id").agg(F.count(F.lit(1)).alias("size"), F.sum(_bits(busiest)).alias("bits"))
        number = F.shiftleft(F.monotonically_increasing_id(), len(busiest)) + F.col("bits")
        artists = save(sizes.select(number.alias("number"), "artist_id", "size"))
        others = listens.where(~F.col("user_id").isin(busiest)).join(artists, "artist_id")
        a, b = (others.select("user_id", F.col("number").alias(name)) for name in ("a", "b"))
        together = a.join(b, "user_id").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("others"))
        busy = F.bit_count(F.col("a").bitwiseAND(F.col("b")).bitwiseAND(F.lit((1 << len(busiest)) - 1)))
        shared = together.select("a", "b", (F.col("others") + busy).alias("shared_listeners"))
        return artists, save(shared.where(F.col("shared_listeners") >= fewest))


def similar_artists(facts: DataFrame, k: int = 10, fewest: int = 3) -> DataFrame:
    """(artist_id, rank, similar_artist_id, shared_listeners, similarity): each artist's ``k`` most similar ones.

    Similar artists share at least ``fewest`` listeners; how often a user
    played an artist does not matter.
    """
    artists, shared = _shared_listeners(facts, fewest)
    ours = artists.toDF("a", "artist_id", "size")
    theirs = artists.toDF("b", "similar_artist_id", "similar_size")
    both_ways = shared.unionByName(shared.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared_listeners"))
    either = F.col("size") + F.col("similar_size") - F.col("shared_listeners")
    compared = both_ways.join(ours, "a").join(theirs, "b").select(
        "artist_id", "similar_artist_id", "shared_listeners", (F.col("shared_listeners") / either).alias("similarity")
    )
    best = top_k_per_group(compared, ["artist_id"], [F.desc("similarity"), F.asc("similar_artist_id")], k, ["similar_artist_id"])
    return best.select("artist_id", F.col("rank").cast("int").alias("rank"), "similar_artist_id", "shared_listeners", "similarity")
