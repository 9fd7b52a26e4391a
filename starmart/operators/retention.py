"""How long users stay, and what they do in the weeks before they cancel.

Event rows are staging log rows with redelivered copies removed. Rows are first
summed per user and day, so a shared account with a large part of all events
costs later steps one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import calendar as C
from starmart.operators.activity import CANCEL_PAGE

DAY_MILLIS = 86_400_000

#: A training week's label looks this many days ahead, its features at most ``HISTORY_DAYS`` back.
LABEL_DAYS = 14
HISTORY_DAYS = 28


def _with_user_and_ts(events: DataFrame) -> DataFrame:
    return events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())


def _days_since(registration: Column, ts: Column) -> Column:
    """Full 24-hour periods from a registration in epoch milliseconds to a UTC wall time."""
    return F.floor((F.unix_millis(C.utc_wall_to_instant(ts)) - registration) / DAY_MILLIS)


def user_survival_curve(events: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long users stay after registering.

    A user counts as at risk from the day of the first event, not from
    registration, to the day they cancel or are last seen. Users without a
    registration, or seen before it, are left out. One row per day (since
    registration) on which someone cancels. The running sums go over one row per
    day on which anyone appears or leaves, however many users there are.
    """
    users = (
        _with_user_and_ts(events)
        .groupBy("userId")
        .agg(
            F.min("registration").alias("registration"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(F.when(F.col("page") == CANCEL_PAGE, F.col("ts"))).alias("cancel_ts"),
        )
        .select(
            _days_since(F.col("registration"), F.col("first_ts")).alias("first_day"),
            _days_since(F.col("registration"), F.coalesce("cancel_ts", "last_ts")).alias("last_day"),
            F.col("cancel_ts").isNotNull().cast("long").alias("cancels"),
        )
        .where(F.col("first_day") >= 0)
    )
    # On its day a user enters before anyone leaves; leaving takes effect the day after.
    enters = F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change"), F.lit(0).cast("long").alias("cancelled"))
    cancels = F.struct(F.col("last_day").alias("day"), F.lit(0).alias("change"), F.col("cancels").alias("cancelled"))
    leaves = F.struct((F.col("last_day") + 1).alias("day"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("cancelled"))
    days = (
        users.select(F.inline(F.array(enters, cancels, leaves)))
        .groupBy("day")
        .agg(F.sum("change").alias("change"), F.sum("cancelled").alias("cancelled"))
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = days.withColumn("at_risk", F.sum("change").over(so_far)).where(F.col("cancelled") > 0)
    stay = 1 - F.col("cancelled") / F.col("at_risk")
    return at_risk.select("day", "at_risk", "cancelled", F.product(stay).over(so_far).alias("survival"))


def _next_monday(day: Column) -> Column:
    return F.next_day(day, "Mon")


def _this_monday(day: Column) -> Column:
    return F.date_sub(_next_monday(day), 7)


def _mondays(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))


def cancellation_training_weeks(events: DataFrame) -> DataFrame:
    """Each user's state at the start of each week, labelled by whether they cancel in the two weeks after.

    A week counts if anyone was active in it and the log goes on for the two
    weeks of its label. A user has rows from the week after their first event
    until they cancel. Features use only what was known when the week began.
    ``events`` is read twice; pass saved rows.
    """
    rows = _with_user_and_ts(events)
    log_end = rows.agg(F.max("ts")).first()[0]
    page = F.col("page")
    days = rows.groupBy("userId", F.to_date("ts").alias("day")).agg(
        F.count_if(page == "NextSong").alias("plays"),
        F.count_if(page == "Thumbs Down").alias("thumbs_down"),
        F.count_if(page == "Roll Advert").alias("adverts"),
        F.max(F.struct("ts", "level")).alias("latest"),
        F.coalesce(F.bool_or(page == CANCEL_PAGE), F.lit(False)).alias("cancels"),
    )
    last_week = F.date_sub(F.lit(log_end).cast("date"), LABEL_DAYS)
    users = days.groupBy("userId").agg(
        _next_monday(F.min("day")).alias("first_week"), F.min(F.when(F.col("cancels"), F.col("day"))).alias("cancel_day")
    )
    until = F.least(last_week, _this_monday(F.col("cancel_day")))
    weeks = users.select("userId", "cancel_day", F.explode(_mondays(F.col("first_week"), until)).alias("week_start"))

    # A day lies in the history of the four weeks that follow it, and in the last seven days of the first.
    following = _next_monday(F.col("day"))
    in_history = days.withColumn("week_start", F.explode(_mondays(following, F.date_add(following, HISTORY_DAYS - 7))))
    is_recent = F.col("week_start") == following
    history = in_history.groupBy("userId", "week_start").agg(
        F.sum(F.when(is_recent, F.col("plays"))).alias("plays_7d"),
        *[F.sum(c).alias(f"{c}_28d") for c in ("plays", "thumbs_down", "adverts")],
        F.count(F.lit(1)).alias("active_days_28d"),
        F.max(F.when(is_recent, F.col("latest"))).alias("latest"),
    )
    so_far = Window.partitionBy("userId").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    known = weeks.join(history, ["userId", "week_start"], "left").withColumn("latest", F.last("latest", ignorenulls=True).over(so_far))
    counts = ("plays_7d", "plays_28d", "thumbs_down_28d", "adverts_28d", "active_days_28d")
    active_weeks = days.select(_this_monday(F.col("day")).alias("week_start")).distinct()
    return known.join(active_weeks, "week_start", "left_semi").select(
        F.col("userId").alias("user_id"),
        "week_start",
        F.col("latest.level").alias("level"),
        F.col("latest.ts").alias("last_ts"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.col("cancel_day") < F.date_add("week_start", LABEL_DAYS), F.lit(False)).alias("cancelled"),
    )
