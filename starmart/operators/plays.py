"""Listening analytics over song-play fact rows and the catalogue.

Fact rows have the columns of ``songplays`` (the id is not needed). Every
report here is an aggregation that combines map-side; top-k lists go through
Spark's global top-k (per-task top-k, then a merge) or the salted per-group
top-k of ``operators.sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import calendar as C
from starmart.operators import star
from starmart.operators.sequence import top_k_per_group

# Unicode white space around text, for the near-miss comparison.
SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k (global top-k, then rank)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def song_titles(songs_dim: DataFrame) -> DataFrame:
    """One title per song id: the smallest among its dimension rows."""
    return songs_dim.groupBy("song_id").agg(F.min("title").alias("title"))


def top_songs(fact: DataFrame, songs_dim: DataFrame, k: int = 10) -> DataFrame:
    """The k most played songs with their title."""
    counts = fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = _ranked(counts, [F.desc("plays"), F.asc("song_id")], k)
    return top.join(song_titles(songs_dim), "song_id", "left").select("rank", "song_id", "title", "plays")


def top_artists(fact: DataFrame, artists_one: DataFrame, k: int = 10) -> DataFrame:
    """The k artists with the most fact rows, with distinct listeners and name."""
    counts = fact.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    top = _ranked(counts, [F.desc("plays"), F.asc("artist_id")], k)
    return top.join(artists_one.select("artist_id", "name"), "artist_id", "left").select(
        "rank", "artist_id", "name", "plays", "listeners"
    )


def top_songs_by_month(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k most played songs of each 'YYYY-MM' month."""
    counts = fact.groupBy(C.month_label(F.col("start_time")).alias("month"), "song_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    ranked = top_k_per_group(counts, ["month"], [F.desc("plays"), F.asc("song_id")], k, ["song_id"])
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "song_id", "plays")


def plays_by_hour_weekday(fact: DataFrame) -> DataFrame:
    """Fact rows and listeners per (weekday, hour) of the time dimension.

    The time dimension's parts are a function of ``start_time`` alone and it
    holds exactly one row per start_time, so the parts are derived in place
    rather than joined; over written tables, ``plays_by_hour_weekday_joined``
    joins the bucketed tables without a shuffle.
    """
    parts = fact.select(
        star.time_parts(F.col("start_time"))[6], star.time_parts(F.col("start_time"))[1], "user_id"
    )
    return parts.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users")
    )


def plays_by_hour_weekday_joined(songplays: DataFrame, time_dim: DataFrame) -> DataFrame:
    """The same report through a join of the written fact and time tables."""
    joined = songplays.join(time_dim, "start_time")
    return joined.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users")
    )


def plays_by_level_daily(fact: DataFrame) -> DataFrame:
    """Fact rows and listeners per calendar date and level."""
    return fact.groupBy(F.to_date("start_time").alias("play_date"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users")
    )


def plays_by(fact: DataFrame, column: str) -> DataFrame:
    """Fact rows and listeners per exact value of a column (NULL is a group)."""
    return fact.groupBy(column).agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users"))


def artist_listener_counts(fact: DataFrame) -> DataFrame:
    """Per artist: plays, listeners, distinct songs and share of paid plays."""
    return fact.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("song_id").alias("songs"),
        (F.count_if(F.col("level") == "paid") / F.count(F.lit(1))).alias("paid_share"),
    )


def repeat_listens(fact: DataFrame) -> DataFrame:
    """(user, song) pairs played more than once, with sessions and first/last play."""
    return (
        fact.groupBy("user_id", "song_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.countDistinct("session_id").alias("sessions"),
            F.min("start_time").alias("first_play"),
            F.max("start_time").alias("last_play"),
        )
        .where(F.col("plays") >= 2)
    )


def catalogue_by_year(songs_dim: DataFrame) -> DataFrame:
    """Per release year (0 = unknown): songs, artists, mean duration."""
    return songs_dim.groupBy("year").agg(
        F.countDistinct("song_id").alias("songs"),
        F.countDistinct("artist_id").alias("artists"),
        F.avg("duration").alias("mean_duration"),
    )


def artists_one_per_id(songs: DataFrame) -> DataFrame:
    """One row per artist id: each attribute's most frequent value.

    NULLs (and, for location, empty strings) are ignored; ties go to the
    smallest value. ``mode`` keeps a per-group value count, which is small
    because an artist has few attribute variants.
    """
    rows = songs.where(F.col("artist_id").isNotNull())
    location = F.when(F.col("artist_location") != "", F.col("artist_location"))
    return rows.groupBy("artist_id").agg(
        F.mode("artist_name", True).alias("name"),
        F.mode(location, True).alias("location"),
        F.mode("artist_latitude", True).alias("latitude"),
        F.mode("artist_longitude", True).alias("longitude"),
        F.countDistinct("song_id").alias("songs"),
    )


def songplays_enriched(fact: DataFrame, users_one: DataFrame, songs_dim: DataFrame, artists_one: DataFrame) -> DataFrame:
    """Each fact row with one-row-per-key user, song, artist and time attributes.

    Every lookup side is first reduced to one row per key, so the left joins
    neither add nor drop fact rows.
    """
    song_one = songs_dim.groupBy("song_id").agg(F.min(F.struct("title", "year", "duration")).alias("_s")).select(
        "song_id", F.col("_s.title").alias("title"), F.col("_s.year").alias("year")
    )
    users = users_one.select("user_id", "first_name", "last_name")
    artists = artists_one.select("artist_id", F.col("name").alias("artist_name"))
    parts = star.time_parts(F.col("start_time"))
    return (
        fact.join(users, "user_id", "left")
        .join(song_one, "song_id", "left")
        .join(artists, "artist_id", "left")
        .select(
            "start_time",
            "user_id",
            "first_name",
            "last_name",
            "level",
            "song_id",
            "title",
            "year",
            "artist_id",
            "artist_name",
            "session_id",
            "location",
            parts[1],
            parts[6],
        )
    )


def _catalogue_keys(songs: DataFrame) -> DataFrame:
    return songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()).select(
        "title", "artist_name"
    ).distinct()


def unmatched_plays(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Played (song, artist) pairs with no exact catalogue match."""
    p = star.plays(logs)
    keys = _catalogue_keys(songs)
    unmatched = p.join(keys, (p["song"] == keys["title"]) & (p["artist"] == keys["artist_name"]), "left_anti")
    return unmatched.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("userId").alias("users")
    )


def match_rate_by_day(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Per date: plays, plays with at least one exact match, and their share."""
    p = star.plays(logs).where(F.col("ts").isNotNull())
    keys = _catalogue_keys(songs).withColumn("_hit", F.lit(True))
    marked = p.join(keys, (p["song"] == keys["title"]) & (p["artist"] == keys["artist_name"]), "left")
    return (
        marked.groupBy(F.to_date("ts").alias("play_date"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("_hit").isNotNull()).alias("matched"))
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


def normal_text(c):
    """Without outer blanks and in simple lower case: each character by itself, as one character."""
    letters = F.split(F.regexp_replace(c, SURROUNDING_SPACE, ""), "")
    return F.array_join(F.transform(letters, lambda letter: F.substring(F.lower(letter), 1, 1)), "")


def near_miss_matches(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Unmatched plays that match a catalogue row ignoring case and outer blanks.

    Plays are first counted per (song, artist), so the fuzzy join sees one row
    per distinct unmatched pair rather than one per play.
    """
    unmatched = unmatched_plays(logs, songs).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    u = unmatched.select("song", "artist", "plays", normal_text(F.col("song")).alias("_s"), normal_text(F.col("artist")).alias("_a"))
    c = _catalogue_keys(songs).select(
        "title", "artist_name", normal_text(F.col("title")).alias("_s"), normal_text(F.col("artist_name")).alias("_a")
    )
    return u.join(c, ["_s", "_a"]).select("song", "artist", "title", "artist_name", "plays").distinct()


def ambiguous_catalogue_matches(songs: DataFrame) -> DataFrame:
    """(title, artist name) pairs that carry two or more song ids."""
    rows = songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("song_id").isNotNull())
    return (
        rows.groupBy("title", "artist_name")
        .agg(F.array_sort(F.collect_set("song_id")).alias("song_ids"), F.count(F.lit(1)).alias("catalogue_rows"))
        .where(F.size("song_ids") >= 2)
    )


def catalogue_coverage(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """Per 'YYYY-MM': distinct played (song, artist) pairs and the share the catalogue holds.

    Guides catalogue acquisition: a falling share means listeners play more
    songs the catalogue lacks.
    """
    pairs = (
        star.plays(logs)
        .where(F.col("ts").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull())
        .select(C.month_label(F.col("ts")).alias("month"), "song", "artist")
        .distinct()
    )
    keys = _catalogue_keys(songs).withColumn("_hit", F.lit(True))
    marked = pairs.join(keys, (pairs["song"] == keys["title"]) & (pairs["artist"] == keys["artist_name"]), "left")
    return (
        marked.groupBy("month")
        .agg(F.count(F.lit(1)).alias("played_pairs"), F.count_if(F.col("_hit").isNotNull()).alias("catalogued_pairs"))
        .withColumn("coverage", F.col("catalogued_pairs") / F.col("played_pairs"))
    )
