"""Play rows that outside researchers may have: users under pseudonyms, places shared by several."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.plays import SURROUNDING_SPACE
from starmart.operators.quality import union_all

#: A place is shown only if at least this many listeners of one gender share it.
MIN_GROUP = 5


def home_location(fact: DataFrame) -> DataFrame:
    """(user_id, location) with the location on most of a listener's plays, ties to the smallest; NULL if none has one."""
    counts = fact.groupBy("user_id", "location").agg(F.count(F.lit(1)).alias("n"))
    usual = F.min(F.when(F.col("location").isNotNull(), F.struct((-F.col("n")).alias("n"), "location")))
    return counts.groupBy("user_id").agg(usual.alias("_u")).select("user_id", F.col("_u.location").alias("location"))


def _region(location: Column) -> Column:
    """The text after the last comma; NULL without one."""
    return F.when(F.contains(location, F.lit(",")), F.regexp_replace(F.substring_index(location, ",", -1), SURROUNDING_SPACE, ""))


def shared_places(listeners: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """(user_id, gender, place) of the listeners who can hide in a group of at least ``min_group``.

    ``listeners`` has user_id, gender and location and is read several times.
    Those who share gender and location keep the location. The others are
    grouped by gender and region, then by gender alone, where the place is
    NULL. Whoever is left then has no row.
    """
    location, region = F.col("location"), _region(F.col("location"))
    levels = [
        (location, F.when(location.isNotNull(), F.struct("gender", location))),
        (region, F.when(region.isNotNull(), F.struct("gender", region))),
        (F.lit(None).cast("string"), F.struct("gender")),
    ]
    placed, rest = [], listeners
    for place, group in levels:
        grouped = rest.withColumn("_group", group)
        sizes = grouped.where(F.col("_group").isNotNull()).groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
        large = sizes.where(F.col("_n") >= min_group)
        placed.append(grouped.join(large, "_group", "left_semi").select("user_id", "gender", place.alias("place")))
        rest = grouped.join(large, "_group", "left_anti").drop("_group")
    return union_all(placed)


def research_plays(fact: DataFrame, listeners: DataFrame, secret: str, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per play of every listener whom ``shared_places`` keeps, without user ids, times of day or sessions.

    A pseudonym is a digest of the user id keyed with ``secret``: the same
    secret gives the same pseudonyms again, and without it nobody can try out
    ids. Spark shows the secret in query plans and event logs, so guard those
    as well.
    """
    if len(secret) < 32:
        raise ValueError("the secret needs at least 32 characters")
    pseudonym = F.sha2(F.concat(F.lit(secret), F.col("user_id").cast("string")), 256)
    named = shared_places(listeners, min_group).withColumn("listener", pseudonym)
    return fact.join(named, "user_id").select(
        "listener", "gender", "place", F.to_date("start_time").alias("play_date"), "song_id", "artist_id"
    )
