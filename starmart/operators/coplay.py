"""Artist clusters: artists linked when enough users played both.

Two artists are linked when at least ``min_shared`` distinct users played
both; clusters are the connected components of those links.

Counting shared users pair by pair is quadratic in what a user played, and a
shared account may have played most of the catalogue. Three things keep the
pairs few, for all users alike and without missing a link:

* First only artists in the same random slice of the catalogue are paired, so
  the work grows in line with the plays. That already joins artists of
  similar taste, and fresh slices join their clusters, until a round merges
  few of them. A last round pairs all artists.
* Every round pairs only artists of different clusters, and none within the
  largest one.
* Each artist leaves out its ``min_shared - 1`` busiest listeners. Of the users
  that two linked artists share, the least busy one is never left out on
  either side, so every link is found; the few users left out are then looked
  up for the pairs that still need them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import component_stars
from starmart.operators.sequence import top_k_per_group
from starmart.storage import drop, save

MIN_SHARED = 3

#: Artists of the busiest user that one slice should hold.
ARTISTS_PER_SLICE = 1000


class _Plays:
    """Distinct (user_id, artist_id) rows, and the same without each artist's busiest listeners."""

    def __init__(self, fact: DataFrame, min_shared: int):
        self.min_shared = min_shared
        self.all = save(fact.select("user_id", "artist_id").dropna().distinct())
        artists = save(self.all.groupBy("user_id").agg(F.count(F.lit(1)).alias("artists")))
        self.most_artists = artists.agg(F.max("artists")).first()[0] or 0
        by_artists = [F.desc("artists"), F.asc("user_id")]
        ranked = top_k_per_group(self.all.join(artists, "user_id"), ["artist_id"], by_artists, min_shared - 1, ["user_id"])
        self.busiest = save(ranked.select("user_id", "artist_id"))
        self.others = save(self.all.join(self.busiest, ["user_id", "artist_id"], "left_anti"))
        drop(artists)

    def links(self, clusters: DataFrame, slices: int, seed: int) -> DataFrame:
        """(a, b): linked artists of different clusters that share one of ``slices`` slices."""
        sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
        largest = F.lit(sizes.agg(F.max_by("cluster", "size")).first()[0])
        place = F.pmod(F.xxhash64(F.lit(seed), "artist_id"), F.lit(slices))
        rows = self.others.join(clusters, "artist_id").withColumn("slice", place)
        one, other = rows.where(F.col("cluster") != largest).alias("one"), rows.alias("other")
        once = (F.col("one.artist_id") < F.col("other.artist_id")) | (F.col("other.cluster") == largest)
        met = (F.col("one.user_id") == F.col("other.user_id")) & (F.col("one.slice") == F.col("other.slice"))
        ends = [F.col("one.artist_id").alias("a"), F.col("other.artist_id").alias("b")]
        pairs = one.join(other, met & (F.col("one.cluster") != F.col("other.cluster")) & once).groupBy(*ends)
        counted = save(pairs.agg(F.count(F.lit(1)).alias("n")))
        enough = F.col("n") >= self.min_shared
        return counted.where(enough).select("a", "b").unionByName(self._completed(counted.where(~enough)))

    def _completed(self, pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b, n) that reach ``min_shared`` with the listeners left out."""
        left_out = [pairs.join(self.busiest.withColumnRenamed("artist_id", end), end) for end in ("a", "b")]
        asked = left_out[0].unionByName(left_out[1]).distinct()
        for end in ("a", "b"):
            asked = asked.join(self.all.withColumnRenamed("artist_id", end), ["user_id", end], "left_semi")
        return asked.groupBy("a", "b", "n").agg(F.count(F.lit(1)).alias("more")).where(F.col("n") + F.col("more") >= self.min_shared).select("a", "b")


def _merge(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """The saved table ``clusters`` (artist_id, cluster) replaced by one with linked clusters joined under the smallest name."""
    for end in ("a", "b"):
        links = links.join(clusters.withColumnRenamed("artist_id", end), end).drop(end).withColumnRenamed("cluster", f"{end}_cluster")
    stars = component_stars(links.select(F.col("a_cluster").alias("a"), F.col("b_cluster").alias("b")))
    merged = clusters.join(stars, F.col("cluster") == F.col("node"), "left")
    merged = save(merged.select("artist_id", F.coalesce("component", "cluster").alias("cluster")))
    drop(clusters)
    return merged


def artist_components(fact: DataFrame, min_shared: int = MIN_SHARED, per_slice: int = ARTISTS_PER_SLICE) -> DataFrame:
    """(artist_id, component_id, component_size) for every artist of the fact rows."""
    plays = _Plays(fact, min_shared)
    clusters = save(fact.select("artist_id").dropna().distinct().withColumn("cluster", F.col("artist_id")))
    slices = math.ceil(plays.most_artists / per_slice)
    before, seed = clusters.count(), 0
    while slices > 1:
        clusters = _merge(clusters, plays.links(clusters, slices, seed))
        now = clusters.where("artist_id = cluster").count()
        if 2 * now > before:
            break
        before, seed = now, seed + 1
    clusters = _merge(clusters, plays.links(clusters, 1, seed))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("component_size"))
    return clusters.join(sizes, "cluster").select("artist_id", F.col("cluster").alias("component_id"), "component_size")
