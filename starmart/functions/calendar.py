"""Calendar parts of a wall-clock timestamp, as the time dimension stores them.

All parts read the stored ``timestamp_ntz`` value, so the session time zone
never changes them. Day, week, month, year and weekday are stored as text of
unpadded decimal digits; hour stays an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour(ts: Column) -> Column:
    return F.hour(ts)


def day_of_month(ts: Column) -> Column:
    return F.dayofmonth(ts)


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number, 1-53; 2018-12-31 falls in week 1."""
    return F.weekofyear(ts)


def month(ts: Column) -> Column:
    return F.month(ts)


def calendar_year(ts: Column) -> Column:
    """Calendar year, not the year of the ISO week."""
    return F.year(ts)


def weekday_sunday_zero(ts: Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(ts) - 1


def as_digits(c: Column) -> Column:
    """An integer part as unpadded decimal text."""
    return c.cast("string")


def week_start_monday(d: Column) -> Column:
    """The Monday that starts the week of a date or timestamp."""
    return F.date_trunc("week", d).cast("date")


def month_label(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def ts_text_millis(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.mmm' of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_to_instant(ts: Column) -> Column:
    """The instant (``timestamp``) whose UTC wall time is the ``timestamp_ntz`` value.

    Zone-independent, unlike a cast, which reads the wall time in the session
    time zone. Event-time operators (watermarks, windows) need instants.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts))


def instant_to_utc_wall(ts: Column) -> Column:
    """The UTC wall time (``timestamp_ntz``) of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())
