"""Inputs of the named jobs, read from a folder of Parquet landing tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.staging import LOADED, STATUS, parse_log_lines, parse_song_documents
from starmart.operators import star
from starmart.plans.etl import Inputs
from starmart.plans.warehouse import Warehouse, cut_lineage
from starmart.schema import LOGS_STAGING, SONGS_STAGING
from starmart.sources import documents, json_paths, log_lines
from pyspark.sql import functions as F


def landing_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def raw_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """The log lines, the JSON path list and the song files of a data folder."""
    paths = json_paths(landing_table(spark, data_dir, "log_jsonpaths"), len(LOGS_STAGING.columns))
    return Inputs(
        log_lines(landing_table(spark, data_dir, "event_lines")),
        paths,
        documents(landing_table(spark, data_dir, "song_files")),
    )


def parsed_logs(spark: SparkSession, data_dir: str, landing_times: bool = True) -> DataFrame:
    """Every distinct log line with its parse outcome and lineage columns.

    Without ``landing_times`` the landing time is not read at all, which
    keeps it out of the scan and out of the line-dedupe shuffle.
    """
    inputs = raw_inputs(spark, data_dir)
    lines = inputs.log_lines if landing_times else inputs.log_lines.drop("landed_at")
    return parse_log_lines(lines, inputs.log_paths)


def parsed_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_song_documents(documents(landing_table(spark, data_dir, "song_files")))


def staged_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the log staging load writes, computed without writing."""
    return parsed_logs(spark, data_dir, landing_times=False).where(F.col(STATUS) == LOADED).select(*LOGS_STAGING.names)


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the song staging load writes, computed without writing."""
    return parsed_songs(spark, data_dir).where(F.col(STATUS) == LOADED).select(*SONGS_STAGING.names)


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song-play fact rows (without ids), computed without writing."""
    return star.fact_rows(staged_logs(spark, data_dir), staged_songs(spark, data_dir))


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.create(spark)


def staged_logs_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging log rows parsed once and kept, for jobs that read them several times.

    The rows are written to the cluster's checkpoint folder, so each later
    pass reads parsed rows instead of parsing the JSON again.
    """
    return cut_lineage(staged_logs(spark, data_dir))


def staged_songs_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(staged_songs(spark, data_dir))
