"""User-activity analytics over staging log rows.

Inputs are staging rows (the columns of ``logs_staging``). Counts and
distinct counts run as two-phase aggregations; ordered per-user logic goes
through ``operators.sequence`` so a heavy account is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar as C
from starmart.operators.sequence import running_sum, time_bucket, with_next, with_previous
from starmart.operators.star import is_play

SESSION_GAP_MINUTES = 30
CANCEL_PAGE = "Cancellation Confirmation"
CANCEL_PAGES = ("Cancel", "Cancellation Confirmation")
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
UPGRADE_PAGES = (UPGRADE_PAGE, SUBMIT_UPGRADE_PAGE)


def _with_user_and_ts(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())


def _millis_between(a: Column, b: Column) -> Column:
    return F.timestamp_diff("MILLISECOND", a, b)


def daily_active_users(logs: DataFrame) -> DataFrame:
    """Per date: distinct users with any event, distinct players, events."""
    return (
        _with_user_and_ts(logs)
        .groupBy(F.to_date("ts").alias("activity_date"))
        .agg(
            F.countDistinct("userId").alias("active_users"),
            F.countDistinct(F.when(is_play(), F.col("userId"))).alias("players"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def monthly_active_users(logs: DataFrame) -> DataFrame:
    """Per 'YYYY-MM': distinct active users and distinct users seen as paid."""
    return (
        _with_user_and_ts(logs)
        .groupBy(C.month_label(F.col("ts")).alias("month"))
        .agg(
            F.countDistinct("userId").alias("active_users"),
            F.countDistinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"),
        )
    )


def listening_time_per_user(logs: DataFrame) -> DataFrame:
    """Per user: plays, seconds listened, distinct (song, artist) pairs."""
    return (
        logs.where(is_play() & F.col("userId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.coalesce(F.sum("length"), F.lit(0.0)).alias("listened_seconds"),
            F.countDistinct("song", "artist").alias("distinct_songs"),
        )
    )


def session_summary(logs: DataFrame) -> DataFrame:
    """Per (user, app session): first and last ts, events, plays, duration."""
    agg = (
        logs.where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull())
        .groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_play()).alias("plays"),
        )
    )
    return agg.withColumn("duration_seconds", _millis_between(F.col("first_ts"), F.col("last_ts")) / 1000.0)


def _inactivity_sessions(logs: DataFrame, gap_minutes: int) -> DataFrame:
    """Rows with a user and a ts, numbered by inactivity session (``session_seq``)."""
    rows = _with_user_and_ts(logs).select("userId", "ts", "page", "sessionId")
    prev = with_previous(rows, ["userId"], ["ts"], ["ts"], time_bucket(F.col("ts")))
    starts = prev.withColumn(
        "_start",
        F.when(
            F.col("prev_ts").isNull()
            | (_millis_between(F.col("prev_ts"), F.col("ts")) > gap_minutes * 60 * 1000),
            1,
        ).otherwise(0),
    )
    # Of rows with equal times, the one that starts the session comes first.
    ordered = starts.withColumn("_follows", 1 - F.col("_start"))
    return running_sum(ordered, ["userId"], ["ts", "_follows"], "_start", time_bucket(F.col("ts")), "session_seq")


def sessionize_by_inactivity(logs: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions derived from event times: a gap over ``gap_minutes`` starts a new one."""
    numbered = _inactivity_sessions(logs, gap_minutes)
    return numbered.groupBy(
        F.col("userId").alias("user_id"), F.col("session_seq").cast("int").alias("session_seq")
    ).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.countDistinct("sessionId").alias("source_sessions"),
    )


def user_level_history(logs: DataFrame) -> DataFrame:
    """Each user's runs of the same level as validity intervals."""
    rows = logs.where(
        F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull()
    ).select(F.col("userId").alias("user_id"), "ts", "level")
    return level_runs(rows)


def level_runs(rows: DataFrame) -> DataFrame:
    """Runs of equal level per user over (user_id, ts, level) rows.

    A run starts where the level differs from the previous row's (ordered by
    ts, then level); ``valid_to`` is the start of the user's next run.
    """
    bucket = time_bucket(F.col("ts"))
    prev = with_previous(rows, ["user_id"], ["ts", "level"], ["level"], bucket)
    starts = prev.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level"))).select(
        "user_id", F.col("ts").alias("valid_from"), "level"
    )
    nxt = with_next(starts, ["user_id"], ["valid_from", "level"], ["valid_from"], time_bucket(F.col("valid_from")))
    return nxt.select(
        "user_id",
        "level",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        F.col("next_valid_from").isNull().alias("is_current"),
    )


def upgrade_funnel(logs: DataFrame) -> DataFrame:
    """Per date: users who viewed upgrade, submitted it, and did both in order."""
    rows = _with_user_and_ts(logs).where(F.col("page").isin(*UPGRADE_PAGES))
    per_user = rows.groupBy(F.to_date("ts").alias("event_date"), "userId").agg(
        F.min(F.when(F.col("page") == UPGRADE_PAGE, F.col("ts"))).alias("first_view"),
        F.max(F.when(F.col("page") == SUBMIT_UPGRADE_PAGE, F.col("ts"))).alias("last_submit"),
    )
    return per_user.groupBy("event_date").agg(
        F.count_if(F.col("first_view").isNotNull()).alias("viewed"),
        F.count_if(F.col("last_submit").isNotNull()).alias("submitted"),
        F.count_if(F.col("first_view") <= F.col("last_submit")).alias("converted"),
    )


def churned_users(logs: DataFrame) -> DataFrame:
    """Users who cancelled: when, their level then, first seen, plays before."""
    rows = _with_user_and_ts(logs)
    cancel = (
        rows.where(F.col("page") == CANCEL_PAGE)
        .groupBy("userId")
        .agg(F.min("ts").alias("cancelled_at"))
    )
    level_then = (
        rows.where(F.col("page") == CANCEL_PAGE)
        .join(cancel, "userId")
        .where(F.col("ts") == F.col("cancelled_at"))
        .groupBy("userId")
        .agg(F.max("level").alias("level"))
    )
    activity = rows.join(cancel, "userId").groupBy("userId").agg(
        F.min("ts").alias("first_seen"),
        F.count_if(is_play() & (F.col("ts") < F.col("cancelled_at"))).alias("plays_before"),
    )
    return (
        cancel.join(level_then, "userId", "left")
        .join(activity, "userId")
        .select(F.col("userId").alias("user_id"), "cancelled_at", "level", "first_seen", "plays_before")
    )


def weekly_retention_cohorts(logs: DataFrame) -> DataFrame:
    """Users by first-seen week, and how many are active each later week."""
    weeks = _with_user_and_ts(logs).select("userId", C.week_start_monday(F.col("ts")).alias("week")).distinct()
    cohorts = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        weeks.join(cohorts, "userId")
        .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users", "cohort_size")


def error_events_daily(logs: DataFrame) -> DataFrame:
    """Failed requests (status 400 or more) per date, page and status."""
    return (
        logs.where(F.col("ts").isNotNull() & (F.col("status") >= 400))
        .groupBy(F.to_date("ts").alias("event_date"), "page", "status")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("userId").alias("users"))
    )


def users_current_level(logs: DataFrame) -> DataFrame:
    """One row per user with the attributes of the latest play."""
    latest = F.max(F.struct("ts", "level", "firstName", "lastname", "gender"))
    agg = (
        logs.where(is_play() & F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .groupBy(F.col("userId").alias("user_id"))
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("plays"))
    )
    return agg.select(
        "user_id",
        F.col("_l.firstName").alias("first_name"),
        F.col("_l.lastname").alias("last_name"),
        F.col("_l.gender").alias("gender"),
        F.col("_l.level").alias("level"),
        F.col("_l.ts").alias("last_play_at"),
        "plays",
    )


def dedupe_events(logs: DataFrame) -> DataFrame:
    """Staging rows with exact copies (all columns, NULLs equal) collapsed."""
    return logs.distinct()


def duplicate_event_report(logs: DataFrame) -> DataFrame:
    """Groups of two or more identical staging rows, with their size."""
    return (
        logs.groupBy(*logs.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.col("userId").alias("user_id"),
            F.col("sessionId").alias("session_id"),
            F.col("itemInSession").alias("item_in_session"),
            "page",
            "ts",
            "copies",
        )
    )


def song_transitions(events: DataFrame) -> DataFrame:
    """Counts of (song, artist) followed by (song, artist) within a session.

    ``events`` are deduplicated staging rows.
    """
    rows = events.where(
        is_play()
        & F.col("userId").isNotNull()
        & F.col("sessionId").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("song").isNotNull()
        & F.col("artist").isNotNull()
    ).select("userId", "sessionId", "ts", "itemInSession", "song", "artist")
    order = ["ts", "itemInSession", "song", "artist"]
    prev = with_previous(rows, ["userId", "sessionId"], order, ["song", "artist"], time_bucket(F.col("ts")))
    return (
        prev.where(F.col("prev_song").isNotNull())
        .groupBy(
            F.col("prev_song").alias("from_song"),
            F.col("prev_artist").alias("from_artist"),
            F.col("song").alias("to_song"),
            F.col("artist").alias("to_artist"),
        )
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def user_activity_features(events: DataFrame, exclude_pages: tuple[str, ...] = ()) -> DataFrame:
    """One row of activity counts per user from deduplicated staging rows.

    ``exclude_pages`` drops rows of those pages from every feature (but not
    from ``churned``), so a model can leave out rows that reveal its label.
    """
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    keep = ~F.col("page").isin(*exclude_pages) | F.col("page").isNull() if exclude_pages else F.lit(True)
    page = F.col("page")

    def n(cond: Column) -> Column:
        return F.count_if(keep & cond)

    return rows.groupBy(F.col("userId").alias("user_id")).agg(
        n(F.lit(True)).alias("events"),
        n(page == "NextSong").alias("plays"),
        n(page == "Thumbs Up").alias("thumbs_up"),
        n(page == "Thumbs Down").alias("thumbs_down"),
        n(page == "Add to Playlist").alias("playlist_adds"),
        n(page == "Add Friend").alias("friend_adds"),
        n(page == "Roll Advert").alias("adverts"),
        n(F.col("status") >= 400).alias("errors"),
        F.countDistinct(F.when(keep, F.col("sessionId"))).alias("sessions"),
        F.countDistinct(F.when(keep, F.to_date("ts"))).alias("active_days"),
        F.min(F.when(keep, F.col("ts"))).alias("first_ts"),
        F.max(F.when(keep, F.col("ts"))).alias("last_ts"),
        (n(F.col("level") == "paid") / F.greatest(n(F.lit(True)), F.lit(1))).alias("paid_share"),
        F.bool_or(F.coalesce(page == CANCEL_PAGE, F.lit(False))).alias("churned"),
    )


def session_funnel(logs: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per day of session start: inactivity sessions and how many reached each step.

    Steps are a song play, a thumbs-up and an add to playlist (pages compared
    exactly), each counted once per session that has at least one such row.
    """
    numbered = _inactivity_sessions(logs, gap_minutes)
    page = F.col("page")
    sessions = numbered.groupBy("userId", "session_seq").agg(
        F.min("ts").alias("_start"),
        F.bool_or(F.coalesce(page == "NextSong", F.lit(False))).alias("_play"),
        F.bool_or(F.coalesce(page == "Thumbs Up", F.lit(False))).alias("_up"),
        F.bool_or(F.coalesce(page == "Add to Playlist", F.lit(False))).alias("_add"),
    )
    return sessions.groupBy(F.to_date("_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("_play").alias("with_play"),
        F.count_if("_up").alias("with_thumbs_up"),
        F.count_if("_add").alias("with_playlist_add"),
    )
