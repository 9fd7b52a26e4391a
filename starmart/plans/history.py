"""Subscription-level history kept up to date by merging new log batches.

The history table holds one row per run of equal level per user (validity
intervals). It is partitioned by a hash bucket of the user id. A merge
recomputes the intervals of the users that appear in the new rows, from
their earlier staging rows plus the new ones, and rewrites only the buckets
those users live in (dynamic partition overwrite). Late rows that fall inside
or before existing intervals therefore split or extend them correctly, and
untouched users' rows are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.activity import level_runs
from starmart.plans.warehouse import Warehouse, dynamic_partition_overwrite
from starmart.schema import LOGS_STAGING
from starmart.storage import drop, save

HISTORY = "user_level_history"
BUCKET = "user_bucket"
HISTORY_COLUMNS = ["user_id", "level", "valid_from", "valid_to", "is_current"]
DEFAULT_BUCKETS = 64


def _level_rows(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull()).select(
        F.col("userId").alias("user_id"), "ts", "level"
    )


def _bucketed(history: DataFrame, buckets: int) -> DataFrame:
    return history.select(*HISTORY_COLUMNS, F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int").alias(BUCKET))


def build_history(wh: Warehouse, logs: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Write the history table from staging rows, replacing any earlier one."""
    wh.drop(HISTORY)
    rows = _bucketed(level_runs(_level_rows(logs)), buckets)
    rows.write.format("parquet").partitionBy(BUCKET).saveAsTable(wh.qualified(HISTORY))


def merge_history(wh: Warehouse, old_logs: DataFrame, new_logs: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge new staging rows into the history table in place.

    ``old_logs`` are the staging rows the table was built from. Intervals of
    users without new rows stay as they are; those of users with new rows are
    replaced (updated, split, inserted or deleted) by intervals recomputed
    over their old and new rows.
    """
    new_rows = _level_rows(new_logs)
    users = new_rows.select("user_id").distinct()
    affected = users.select("user_id", F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int").alias(BUCKET))
    redo_rows = _level_rows(old_logs).join(users, "user_id", "left_semi").unionByName(new_rows)
    redone = _bucketed(level_runs(redo_rows), buckets)
    current = wh.table(HISTORY)
    kept = current.join(affected.select(BUCKET).distinct(), BUCKET, "left_semi").join(users, "user_id", "left_anti")
    replacement = kept.select(*HISTORY_COLUMNS, BUCKET).unionByName(redone)
    # The table cannot be read and overwritten by one job, so stage the rows first.
    staged = f"{HISTORY}__merge"
    wh.drop(staged)
    replacement.write.format("parquet").saveAsTable(wh.qualified(staged))
    try:
        with dynamic_partition_overwrite(wh.spark):
            wh.table(staged).select(*HISTORY_COLUMNS, BUCKET).write.mode("overwrite").insertInto(wh.qualified(HISTORY))
    finally:
        wh.drop(staged)


def merge_batch(wh: Warehouse, new_logs: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge a batch of staging rows into the history, then add it to ``logs_staging``.

    Later merges rebuild users from that table, so it must hold every batch. A
    merge that is repeated after a crash gives the same history.
    """
    batch = save(new_logs.select(*LOGS_STAGING.names))
    try:
        merge_history(wh, wh.table(LOGS_STAGING.name), batch, buckets)
        wh.append(batch, LOGS_STAGING)
    finally:
        drop(batch)


def history(wh: Warehouse) -> DataFrame:
    return wh.table(HISTORY).select(*HISTORY_COLUMNS)

