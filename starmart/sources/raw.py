"""Readers that bring raw JSON input into Spark as lines or documents.

The loaders downstream take two shapes of input:

* log lines: ``file_path, line_no, landed_at, line`` -- one row per line of a
  JSON-lines log file;
* documents: ``file_path, landed_at, body`` -- one row per catalogue file,
  whose body may be pretty-printed over many lines.

Those shapes can come from a table that already holds them (for example a
landing table filled by an ingestion service) or straight from a folder tree
of files at any depth, read with ``recursiveFileLookup`` so that folder names
never turn into columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("file_path", "line_no", "landed_at", "line")
DOCUMENT_COLUMNS = ("file_path", "landed_at", "body")


class NoInputFiles(RuntimeError):
    """Raised when a prefix that should hold input files holds none."""


def log_lines(df: DataFrame) -> DataFrame:
    """Project a landing table to the log-line shape."""
    return df.select(*LINE_COLUMNS)


def documents(df: DataFrame) -> DataFrame:
    """Project a landing table to the document shape."""
    return df.select(*DOCUMENT_COLUMNS)


def _whole_files(spark: SparkSession, prefix: str) -> DataFrame:
    df = spark.read.option("recursiveFileLookup", "true").text(prefix, wholetext=True)
    if df.rdd.getNumPartitions() == 0:
        raise NoInputFiles(f"no input files below {prefix}")
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value"),
    )


def scan_log_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Every line of every file below ``prefix``, with its 1-based line number.

    Large files are read in blocks by several tasks. Lines are numbered within
    their block, and the line counts of the file's earlier blocks are added;
    there is one such count per block, so they are small.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(prefix)
    if text.rdd.getNumPartitions() == 0:
        raise NoInputFiles(f"no input files below {prefix}")
    block = ["file_path", "block_start"]
    lines = text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy(*block).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*block, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(starts, block).select("file_path", (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "landed_at", "line")


def scan_documents(spark: SparkSession, prefix: str) -> DataFrame:
    """One row per file below ``prefix``, with the file's whole text as body."""
    return _whole_files(spark, prefix).select("file_path", "landed_at", F.col("value").alias("body"))


def json_paths(df: DataFrame, expected: int) -> list[str]:
    """The JSON path list ordered by position, checked to cover 1..expected.

    The list maps staging columns to JSON keys; it has one row per staging
    column, so fetching it to the driver is bounded by the table width.
    """
    rows = df.select("position", "json_path").limit(expected + 1).collect()
    by_pos = {int(r["position"]): r["json_path"] for r in rows}
    if len(rows) != expected or sorted(by_pos) != list(range(1, expected + 1)):
        raise ValueError(
            f"JSON path list must map positions 1..{expected} exactly once; got {sorted(by_pos)}"
        )
    return [by_pos[i] for i in range(1, expected + 1)]


def key_paths(names: list[str]) -> list[str]:
    """JSON paths that read top-level keys named like the given columns."""
    return [f"$['{n}']" for n in names]
