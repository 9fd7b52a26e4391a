"""The whole warehouse kept up to date from two streams: log lines and song files.

Both are read by one query, so a micro-batch holds whatever has landed of each,
in any order: new plays find earlier songs, and new songs find earlier plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans import etl
from starmart.plans.warehouse import Warehouse
from starmart.schema import Column, TableSpec
from starmart.streaming.logs import ROW_GROUP, landed_log_lines, run_available

LANDED_SONGS = "file_path string, landed_at timestamp, body string"

#: Micro-batches whose rows are in the warehouse.
LOADED_BATCHES = TableSpec("loaded_batches", (Column("batch_id", T.LongType(), required=True),))
TABLES = (*(spec for spec in etl.EXTENDED if spec != etl.LEDGER), LOADED_BATCHES)


#: Most song files in a landed Parquet file, about.
SONGS_PER_FILE = 100_000


def land_songs(documents: DataFrame, landing_dir: str) -> None:
    """Add song files (file_path, landed_at, body) to a landing folder.

    Like log lines they go to as few Parquet files as their number allows, so
    that a stream takes them in few micro-batches.
    """
    files = max(1, -(-documents.count() // SONGS_PER_FILE))
    landed = documents.select("file_path", "landed_at", "body").repartition(files, "file_path")
    landed.write.mode("append").option("parquet.block.size", ROW_GROUP).parquet(landing_dir)


def _landed_song_files(wh: Warehouse, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = wh.spark.readStream.schema(LANDED_SONGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def stream_warehouse(
    wh: Warehouse, log_dir: str, song_dir: str, checkpoint: str, paths: list[str], files_per_batch: int | None = None
):
    """Extend all tables and quarantines by what has landed in both folders since the last run.

    Once everything has landed they hold the rows of a full run, however the
    streams were cut into batches; a fact keeps its id. A batch's rows and its
    number are appended together, so a batch repeated after a restart is
    completed or skipped. A warehouse belongs to one checkpoint. Each log line and
    song file must land once; ``land`` and ``land_songs`` add them.
    """
    for spec in TABLES:
        if not wh.exists(spec.name):
            wh.overwrite(wh.spark.createDataFrame([], spec.struct), spec)

    def load(batch: DataFrame, batch_id: int) -> None:
        wh.finish_appends(TABLES)
        if not wh.table(LOADED_BATCHES.name).where(F.col("batch_id") == batch_id).isEmpty():
            return
        lines = batch.where(~F.col("is_song")).select("file_path", "line_no", "landed_at", "line")
        songs = batch.where("is_song").select("file_path", "landed_at", "body")
        number = wh.spark.createDataFrame([(batch_id,)], LOADED_BATCHES.struct)
        etl.load_batch(wh, etl.Inputs(lines, paths, songs), {LOADED_BATCHES: number})

    songs = _landed_song_files(wh, song_dir, files_per_batch).withColumn("is_song", F.lit(True))
    lines = landed_log_lines(wh.spark, log_dir, files_per_batch).withColumn("is_song", F.lit(False))
    return run_available(lines.unionByName(songs, allowMissingColumns=True), load, checkpoint, "warehouse")
