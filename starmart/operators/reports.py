"""Load and data-quality reports over parsed input and built tables.

All of them are aggregations that Spark combines map-side before the
shuffle, so a hot file, user or key costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar as C
from starmart.functions import json as J
from starmart.operators import star
from starmart.operators.quality import duplicate_keys, null_counts, union_all
from starmart.operators.sequence import with_previous
from starmart.operators.staging import BLANK, COLUMN, LOADED, QUARANTINED, REASON, STATUS
from starmart.schema import ARTISTS, LOGS_STAGING, SONGPLAYS, SONGS, SONGS_STAGING, TIME, USERS


def quarantined_lines(parsed_logs: DataFrame) -> DataFrame:
    """(file_path, line_no, reason, column_name, line) of each quarantined line."""
    return parsed_logs.where(F.col(STATUS) == QUARANTINED).select(
        "file_path", "line_no", REASON, COLUMN, "line"
    )


def quarantined_files(parsed_songs: DataFrame) -> DataFrame:
    """(file_path, reason, column_name) of each quarantined catalogue file."""
    return parsed_songs.where(F.col(STATUS) == QUARANTINED).select("file_path", REASON, COLUMN)


def _objects(parsed: DataFrame) -> DataFrame:
    """Records that are exactly one JSON object, whatever their field values."""
    return parsed.where(
        (F.col(STATUS) == LOADED) | ((F.col(STATUS) == QUARANTINED) & (F.col(REASON) != J.MALFORMED))
    )


def _over_width(parsed: DataFrame, spec) -> DataFrame:
    cols = [c for c in spec.columns if c.is_text]
    agg = _objects(parsed).agg(*[F.count_if(J.too_long(F.col(c.name), c.max_bytes)).alias(c.name) for c in cols])
    rows = F.array(
        *[F.struct(F.lit(c.name).alias("column_name"), F.col(c.name).cast("bigint").alias("over_width")) for c in cols]
    )
    return agg.select(F.lit(spec.name).alias("table_name"), F.inline(rows))


def width_report(parsed_logs: DataFrame, parsed_songs: DataFrame) -> DataFrame:
    """(table_name, column_name, over_width) for every text column, zeros included."""
    return _over_width(parsed_logs, LOGS_STAGING).unionByName(_over_width(parsed_songs, SONGS_STAGING))


def load_audit_by_file(parsed_logs: DataFrame) -> DataFrame:
    """Per log file: distinct lines and how the load treated them."""
    status = F.col(STATUS)
    return parsed_logs.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == LOADED).alias("loaded"),
        F.count_if(status == BLANK).alias("blank"),
        F.count_if(status == QUARANTINED).alias("quarantined"),
        F.max("line_no").alias("max_line_no"),
    )


def not_null_report(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """(table_name, column_name, null_count) for every required star column.

    Counts NULLs in the rows each builder would write, before its NULL check.
    """
    built = {
        USERS.name: star.dim_users(logs),
        SONGS.name: star.dim_songs(songs),
        ARTISTS.name: star.dim_artists(songs),
        TIME.name: star.dim_time(logs),
        SONGPLAYS.name: star.fact_rows(logs, songs).withColumn("songplay_id", F.lit(0)),
    }
    frames = [
        null_counts(built[spec.name], spec.name, spec.required)
        for spec in (USERS, SONGS, ARTISTS, TIME, SONGPLAYS)
    ]
    return union_all(frames)


def _as_text(c):
    return c.cast("string")


def duplicate_key_report(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """(table_name, key_value, row_count) of declared keys on two or more rows."""
    return union_all(
        [
            duplicate_keys(star.dim_users(logs), USERS.name, "user_id", _as_text),
            duplicate_keys(star.dim_songs(songs), SONGS.name, "song_id", _as_text),
            duplicate_keys(star.dim_artists(songs), ARTISTS.name, "artist_id", _as_text),
            duplicate_keys(star.dim_time(logs), TIME.name, "start_time", C.ts_text_millis),
        ]
    )


# The day a log file covers, as written in its name.
FILE_DATE = r"(\d{4}-\d{2}-\d{2})"


def late_events_report(parsed_logs: DataFrame) -> DataFrame:
    """Loaded lines filed under a later day than their timestamp, per day pair."""
    rows = parsed_logs.where((F.col(STATUS) == LOADED) & F.col("ts").isNotNull()).select(
        F.to_date(F.regexp_extract("file_path", FILE_DATE, 1)).alias("file_date"),
        F.to_date("ts").alias("event_date"),
    )
    return (
        rows.where(F.col("event_date") < F.col("file_date"))
        .groupBy("file_date", "event_date")
        .agg(F.count(F.lit(1)).alias("late_lines"))
        .select(
            "file_date",
            "event_date",
            F.date_diff("file_date", "event_date").cast("int").alias("delay_days"),
            "late_lines",
        )
    )


def quarantine_trend(parsed_logs: DataFrame) -> DataFrame:
    """Per file day and reason: quarantined lines, the day's non-blank lines, and the share.

    Watches the log producer's health over time; days are those written in
    the file names, so the report does not depend on any time zone.
    """
    rows = parsed_logs.where(F.col(STATUS) != BLANK).select(
        F.to_date(F.regexp_extract("file_path", FILE_DATE, 1)).alias("file_date"), STATUS, REASON
    )
    totals = rows.groupBy("file_date").agg(F.count(F.lit(1)).alias("lines"))
    bad = rows.where(F.col(STATUS) == QUARANTINED).groupBy("file_date", REASON).agg(
        F.count(F.lit(1)).alias("quarantined")
    )
    return bad.join(totals, "file_date").select(
        "file_date", REASON, "quarantined", "lines", (F.col("quarantined") / F.col("lines")).alias("share")
    )


def lost_event_gaps(logs: DataFrame) -> DataFrame:
    """Runs of item numbers that no row of an app session has: events that never arrived.

    The app numbers a session's events from 0, so every number below the
    greatest should be there. ``after_ts`` and ``before_ts`` are the times of the
    events around the gap. Repeated rows change nothing, so copies may stay.
    """
    items = (
        logs.where(F.col("sessionId").isNotNull() & (F.col("itemInSession") >= 0))
        .groupBy("sessionId", "itemInSession")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    block = F.floor(F.col("itemInSession") / 10_000)
    previous = with_previous(items, ["sessionId"], ["itemInSession"], ["itemInSession", "last_ts"], block)
    missing_from = F.coalesce(F.col("prev_itemInSession") + 1, F.lit(0))
    return previous.where(F.col("itemInSession") > missing_from).select(
        F.col("sessionId").alias("session_id"),
        missing_from.alias("missing_from"),
        (F.col("itemInSession") - 1).alias("missing_to"),
        (F.col("itemInSession") - missing_from).cast("long").alias("missing_events"),
        F.col("prev_last_ts").alias("after_ts"),
        F.col("first_ts").alias("before_ts"),
    )
