"""The star-schema builders: four dimensions and the song-play fact.

Each builder is a pure ``DataFrame -> DataFrame`` function over staging rows.
Dimensions are whole-row DISTINCT, so a declared key can repeat when its
attributes differ (a user on two levels has two rows); ``reduce`` in
``operators.conform`` turns them into one row per key where a join needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar as C

PLAY_PAGE = "NextSong"


def is_play() -> Column:
    """A song play: page exactly 'NextSong', case-sensitive."""
    return F.col("page") == PLAY_PAGE


def plays(logs: DataFrame) -> DataFrame:
    return logs.where(is_play())


def dim_users(logs: DataFrame) -> DataFrame:
    """Distinct (user, name, gender, level) combinations seen on a play."""
    return (
        plays(logs)
        .where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastname").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Distinct catalogue song rows that have a song id."""
    return (
        songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
    )


def dim_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist attribute combinations that have an artist id."""
    return (
        songs.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def time_parts(ts: Column) -> list[Column]:
    """The time dimension's columns for a timestamp column."""
    return [
        ts.alias("start_time"),
        C.hour(ts).alias("hour"),
        C.as_digits(C.day_of_month(ts)).alias("day"),
        C.as_digits(C.iso_week(ts)).alias("week"),
        C.as_digits(C.month(ts)).alias("month"),
        C.as_digits(C.calendar_year(ts)).alias("year"),
        C.as_digits(C.weekday_sunday_zero(ts)).alias("weekday"),
    ]


def dim_time(logs: DataFrame) -> DataFrame:
    """Every distinct non-NULL event timestamp, of any page, with calendar parts.

    DISTINCT runs before the parts are derived, so the shuffle carries one
    8-byte value per row.
    """
    distinct_ts = logs.where(F.col("ts").isNotNull()).select("ts").distinct()
    return distinct_ts.select(*time_parts(F.col("ts")))


def catalogue_match_condition(play: DataFrame, song: DataFrame) -> Column:
    """Exact match of a play to a catalogue row: title = song, artist_name = artist."""
    return (play["song"] == song["title"]) & (play["artist"] == song["artist_name"])


def matched_plays(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """One row per (play, catalogue row) pair that matches exactly.

    An inner equi-join: NULL keys never match, repeated plays and repeated
    catalogue rows multiply. Catalyst prunes both sides to the needed columns
    and pushes the play filter to the scan. The planner broadcasts the
    catalogue only when its measured size is under the broadcast threshold;
    otherwise it sort-merge joins, and adaptive execution splits a hot
    (title, artist) partition on the play side.
    """
    p = plays(logs).select(
        "ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist"
    )
    s = songs.select("song_id", "artist_id", "title", "artist_name")
    return p.join(s, catalogue_match_condition(p, s), "inner")


def fact_rows(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """The fact table's columns, without the surrogate key."""
    return matched_plays(logs, songs).select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def with_surrogate_key(df: DataFrame, name: str, offset: Column | int = 0) -> DataFrame:
    """Prepend a distinct, non-negative bigint key to every row.

    Ids are made inside each task from its partition number and row position,
    so no row passes through a single partition and no extra shuffle runs.
    ``df`` must read saved rows: a repeated task then gives every row the same
    id, while rows fresh from a join or shuffle may come in another order.
    ``offset`` shifts the range, so an append can start above the largest id
    already written.
    """
    off = offset if isinstance(offset, Column) else F.lit(offset).cast("bigint")
    return df.select((off + F.monotonically_increasing_id()).alias(name), *df.columns)
