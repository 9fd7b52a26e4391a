"""Single warehouse steps run on the given tables, for inspecting each on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.inputs import staged_logs, staged_songs
from starmart.operators import star
from starmart.operators.quality import count_rows as count_all
from starmart.operators.quality import union_all
from starmart.schema import LOGS_STAGING


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows that are song plays (page exactly 'NextSong')."""
    return star.plays(staged_logs(spark, data_dir))


def join_events_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (play, catalogue row) pair with equal title and artist name."""
    return star.matched_plays(staged_logs(spark, data_dir), staged_songs(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging log rows with whole-row duplicates removed (NULLs equal)."""
    return staged_logs(spark, data_dir).select(*LOGS_STAGING.names).distinct()


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the two staging tables as the loads would write them."""
    return union_all(
        [
            count_all(staged_songs(spark, data_dir)).select(F.lit("songs_staging").alias("table_name"), "row_count"),
            count_all(staged_logs(spark, data_dir)).select(F.lit("logs_staging").alias("table_name"), "row_count"),
        ]
    )
