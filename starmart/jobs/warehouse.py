"""Jobs that build, refresh and check the star-schema warehouse."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.inputs import fact, new_warehouse, raw_inputs, staged_logs, staged_logs_once, staged_songs, staged_songs_once
from starmart.operators import activity, reports, star
from starmart.plans import etl, exports, history, upkeep
from starmart.schema import ARTISTS, LOGS_STAGING, SONGPLAYS, SONGS, TIME, USERS
from starmart.storage import saved_rows

# Files that landed up to this UTC instant form the first load of an incremental run.
FIRST_BATCH_UNTIL = "2018-12-01T00:00:00Z"
# Catalogue files that landed up to this UTC instant were there when the log was first loaded.
FIRST_SONGS_UNTIL = "2018-10-12T00:00:00Z"

# The faulty delivery of log files: landed from the first UTC instant to before the second.
FAULTY_DELIVERY = ("2018-12-10T00:00:00Z", "2018-12-17T00:00:00Z")


def _build_one(spark: SparkSession, spec, rows: DataFrame) -> DataFrame:
    wh = new_warehouse(spark)
    wh.overwrite(rows, spec)
    return wh.table(spec.name)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the users dimension."""
    return _build_one(spark, USERS, star.dim_users(staged_logs(spark, data_dir)))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the songs dimension."""
    return _build_one(spark, SONGS, star.dim_songs(staged_songs(spark, data_dir)))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artists dimension."""
    return _build_one(spark, ARTISTS, star.dim_artists(staged_songs(spark, data_dir)))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension."""
    return _build_one(spark, TIME, star.dim_time(staged_logs(spark, data_dir)))


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the song-play fact table."""
    wh = new_warehouse(spark)
    etl.write_facts(wh, fact(spark, data_dir))
    return wh.table(SONGPLAYS.name)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging, then build and write the star tables; their row counts."""
    wh = new_warehouse(spark)
    etl.load_staging(wh, raw_inputs(spark, data_dir))
    return etl.build_star(wh)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of all seven tables, then the row-count check."""
    return etl.run_etl(new_warehouse(spark), raw_inputs(spark, data_dir))


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of all seven tables after a full run."""
    wh = new_warehouse(spark)
    etl.run_etl(wh, raw_inputs(spark, data_dir))
    return etl.audit_row_counts(wh)


def run_etl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full run, then a second run that appends to every table what it builds from all of staging."""
    wh = new_warehouse(spark)
    inputs = raw_inputs(spark, data_dir)
    etl.run_etl(wh, inputs)
    return etl.run_etl_append(wh, inputs, whole_staging=True)


def safe_refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all tables under temporary names and publish them together."""
    return etl.safe_refresh(new_warehouse(spark), raw_inputs(spark, data_dir))


def incremental_etl_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two incremental runs split at a landing time; the final fact rows."""
    wh = new_warehouse(spark)
    inputs = raw_inputs(spark, data_dir)
    etl.incremental_load(wh, inputs.landed(until=FIRST_BATCH_UNTIL))
    etl.incremental_load(wh, inputs)
    return wh.table(SONGPLAYS.name)


def load_new_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run with the early song files, then one with those that landed later; the final facts and the run that added each."""
    wh = new_warehouse(spark)
    inputs = raw_inputs(spark, data_dir)
    early = inputs.landed(until=FIRST_SONGS_UNTIL).song_documents
    etl.incremental_load(wh, etl.Inputs(inputs.log_lines, inputs.log_paths, early))
    first_new = etl.next_songplay_id(wh)
    etl.incremental_load(wh, inputs)
    run = F.when(F.col("songplay_id") >= first_new, 2).otherwise(1)
    return wh.table(SONGPLAYS.name).withColumn("load_run", run)


def erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full run, then erasing everyone who cancelled; rows of each table before and after."""
    wh = new_warehouse(spark)
    inputs = raw_inputs(spark, data_dir)
    etl.run_etl(wh, inputs)
    return upkeep.erase_cancelled_users(wh, inputs.log_lines, inputs.log_paths)


def recover_overlong_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full run, then loading what was quarantined only for over-long text; the final facts."""
    wh = new_warehouse(spark)
    inputs = raw_inputs(spark, data_dir)
    etl.run_etl(wh, inputs)
    return upkeep.recover_overlong_rows(wh, inputs)


def withdraw_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full run, then taking one week's faulty delivery of log files back out; rows of each table before and after."""
    wh = new_warehouse(spark)
    inputs = raw_inputs(spark, data_dir)
    etl.run_etl(wh, inputs)
    start, end = (F.lit(t).cast("timestamp") for t in FAULTY_DELIVERY)
    delivery = inputs.log_lines.where((F.col("landed_at") >= start) & (F.col("landed_at") < end))
    return upkeep.withdraw_log_lines(wh, delivery, inputs.log_paths)


def not_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every required star column, before the NULL checks."""
    return reports.not_null_report(staged_logs_once(spark, data_dir), staged_songs_once(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared dimension keys that occur on more than one row."""
    return reports.duplicate_key_report(staged_logs_once(spark, data_dir), staged_songs_once(spark, data_dir))


def export_songplays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact into one folder per year and month; read the export back."""
    wh = new_warehouse(spark)
    path = wh.location().rstrip("/") + "/exports/songplays_by_month"
    with saved_rows(fact(spark, data_dir)) as rows:
        exports.export_by_month(star.with_surrogate_key(rows, "songplay_id"), path)
    return exports.read_months(spark, path)


def research_play_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plays that outside researchers may have, under new pseudonyms; read the export back."""
    wh = new_warehouse(spark)
    path = wh.location().rstrip("/") + "/exports/research_plays"
    logs = staged_logs_once(spark, data_dir)
    facts = star.fact_rows(logs, staged_songs(spark, data_dir))
    exports.export_research_plays(facts, activity.users_current_level(logs), path, secrets.token_hex(32))
    return spark.read.parquet(path)


def merge_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the level history from early files, then merge the later ones into it."""
    wh = new_warehouse(spark)
    inputs = raw_inputs(spark, data_dir)
    first = inputs.landed(until=FIRST_BATCH_UNTIL)
    later = inputs.landed(after=FIRST_BATCH_UNTIL)
    etl.load_logs(wh, first)
    history.build_history(wh, wh.table(LOGS_STAGING.name))
    history.merge_batch(wh, etl.parse_log_lines(later.log_lines, later.log_paths).where("load_status = 'loaded'"))
    return history.history(wh)
