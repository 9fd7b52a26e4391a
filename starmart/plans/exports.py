"""Exports of warehouse tables as Parquet folders: plays by month, and plays for outside researchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.privacy import home_location, research_plays
from starmart.storage import saved_rows


def export_by_month(df: DataFrame, path: str, ts: str = "start_time") -> None:
    """Write rows into ``path/year=YYYY/month=M/`` by the year and month of ``ts``.

    Only the months present in ``df`` are replaced; other month folders stay.
    Rows are rebalanced on the month, so each task writes few folders while
    adaptive execution splits a busy month over several tasks; files are
    sorted on ``ts`` for min/max skipping.
    """
    (
        df.withColumn("year", F.year(ts))
        .withColumn("month", F.month(ts))
        .hint("rebalance", "year", "month")
        .sortWithinPartitions("year", "month", ts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )


def read_months(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def export_research_plays(fact: DataFrame, users: DataFrame, path: str, secret: str) -> None:
    """Write the plays that ``research_plays`` allows to a new folder; ``users`` has each user's gender.

    Rows are sorted by pseudonym, so that their order says nothing about user ids.
    """
    with saved_rows(fact) as plays:
        homes = home_location(plays).join(users.select("user_id", "gender"), "user_id", "left")
        with saved_rows(homes) as listeners:
            rows = research_plays(plays, listeners, secret).hint("rebalance", "listener")
            rows.sortWithinPartitions("listener", "play_date", "song_id").write.parquet(path)
