"""What listeners do with songs and accounts: reactions, parallel sessions, artists' shares.

Event rows are staging log rows with redelivered copies removed. Ordered logic
runs in hourly buckets (``operators.sequence``), so a shared account with a
large part of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar as C
from starmart.operators.activity import session_summary
from starmart.operators.sequence import last_known, running_sum, time_bucket, with_next
from starmart.operators.star import is_play, plays

SESSION = ["userId", "sessionId"]
REACTIONS = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}


def song_feedback(events: DataFrame) -> DataFrame:
    """Per (song, artist) played: plays, skips, thumbs and playlist adds.

    The log names no song on a reaction. It belongs to the session's latest
    play at or before it; of plays at one moment, to the greatest by
    (itemInSession, song, artist) with NULL lowest. A play is skipped if the
    next later play of its session starts before its length is over.
    """
    rows = events.where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & F.col("ts").isNotNull())
    played = plays(rows).select(*SESSION, "ts", "itemInSession", "song", "artist", "length")
    moments = played.groupBy(*SESSION, "ts").agg(F.max(F.struct("itemInSession", "song", "artist")).alias("play"))
    hour = time_bucket(F.col("ts"))
    following = with_next(moments.select(*SESSION, "ts"), SESSION, ["ts"], ["ts"], hour)
    seconds = F.timestamp_diff("MILLISECOND", F.col("ts"), F.col("next_ts")) / 1000.0
    skipped = F.coalesce(seconds < F.col("length"), F.lit(False))
    per_play = played.join(following, [*SESSION, "ts"]).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(skipped).alias("skips")
    )

    reactions = rows.where(F.col("page").isin(*REACTIONS.values())).select(*SESSION, "ts", "page")
    timeline = moments.withColumn("page", F.lit(None).cast("string")).unionByName(
        reactions.withColumn("play", F.lit(None).cast(moments.schema["play"].dataType))
    )
    # A play comes before the reactions of its own moment.
    timeline = timeline.withColumn("reacts", F.col("page").isNotNull())
    owned = last_known(timeline, SESSION, ["ts", "reacts"], "play", hour, "latest").where("reacts AND latest IS NOT NULL")
    per_reaction = owned.groupBy(F.col("latest.song").alias("song"), F.col("latest.artist").alias("artist")).agg(
        *[F.count_if(F.col("page") == page).alias(name) for name, page in REACTIONS.items()]
    )
    counts = ["plays", "skips", *REACTIONS]
    both = per_play.unionByName(per_reaction, allowMissingColumns=True)
    return both.groupBy("song", "artist").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def concurrent_sessions(logs: DataFrame) -> DataFrame:
    """Per user: sessions, the most open at one moment, when first, and how long two or more were open.

    A sweep over the sessions' starts and ends: each start opens one, each end
    closes one, and at one moment starts come before ends, because a session is
    open at both.
    """
    sessions = session_summary(logs).where(F.col("first_ts").isNotNull())
    edge = lambda ts, change: F.struct(F.col(ts).alias("ts"), F.lit(-change).alias("closes"), F.lit(change).alias("change"))
    edges = sessions.select("user_id", F.inline(F.array(edge("first_ts", 1), edge("last_ts", -1))))
    hour, order = time_bucket(F.col("ts")), ["ts", "closes"]
    swept = running_sum(edges, ["user_id"], order, "change", hour, "open")
    # Rows of one moment stay in the order of the sweep, so that its last row holds what is open until the next one.
    turn = (F.col("open") * F.col("change")).alias("turn")
    timed = with_next(swept.select("*", turn), ["user_id"], [*order, "turn"], ["ts"], hour)
    shared = F.when(F.col("open") >= 2, F.timestamp_diff("MILLISECOND", F.col("ts"), F.col("next_ts"))).otherwise(0)
    levels = timed.groupBy("user_id", "open").agg(
        F.min("ts").alias("first_at"), F.sum(shared).alias("shared"), F.count_if(F.col("change") > 0).alias("started")
    )
    return levels.groupBy("user_id").agg(
        F.sum("started").alias("sessions"),
        F.max("open").cast("bigint").alias("peak_sessions"),
        F.max_by("first_at", "open").alias("peak_at"),
        (F.sum("shared") / 1000.0).alias("overlap_seconds"),
    )


def artist_payout_shares(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per month and artist: paid streams, their share of all streams, and the mean share per subscriber.

    Streams are counted per user, month and song before the catalogue is
    joined, so a heavy user's plays are a few rows by then. A stream that
    matches several artists is split equally among them.
    """
    streams = (
        events.where(is_play() & (F.col("level") == "paid") & F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .groupBy(C.month_label(F.col("ts")).alias("month"), "userId", "song", "artist")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    matches = songs.where(F.col("artist_id").isNotNull()).select("title", "artist_name", "artist_id").distinct()
    split = matches.groupBy("title", "artist_name").agg(F.count(F.lit(1)).alias("artists"))
    shares = matches.join(split, ["title", "artist_name"])
    heard = streams.join(shares, (streams["song"] == shares["title"]) & (streams["artist"] == shares["artist_name"]))
    per_user = heard.groupBy("month", "userId", "artist_id").agg(F.sum(F.col("n") / F.col("artists")).alias("streams"))
    users = per_user.groupBy("month", "userId").agg(F.sum("streams").alias("of_user"))
    months = users.groupBy("month").agg(F.sum("of_user").alias("of_month"), F.count(F.lit(1)).alias("users"))
    return (
        per_user.join(users, ["month", "userId"])
        .groupBy("month", "artist_id")
        .agg(F.sum("streams").alias("streams"), F.sum(F.col("streams") / F.col("of_user")).alias("of_users"))
        .join(months, "month")
        .select(
            "month", "artist_id", "streams",
            (F.col("streams") / F.col("of_month")).alias("pool_share"),
            (F.col("of_users") / F.col("users")).alias("user_share"),
        )
    )
