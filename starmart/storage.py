"""Intermediate tables in the folder that a cluster shares for checkpoints.

``save`` writes a DataFrame as Parquet below ``spark.checkpoint.dir`` and
returns a DataFrame that reads the files: later plans start there, no pass is
computed twice, and a lost executor costs nothing. ``drop`` deletes such a
table as soon as no later step reads it.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Folder of each table saved by this process.
_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder the session names for checkpoints.

    A local session without one gets a new temporary folder; a cluster session
    must name it, because executors do not see each other's local disks.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{shared_folder(spark)}/tables/{uuid.uuid4().hex[:12]}"


def save(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` now and return a DataFrame over the written rows."""
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.option("compression", compression).parquet(path)
    saved = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[saved] = path
    return saved


@contextmanager
def saved_rows(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written as by ``save``, and deleted when the block ends."""
    table = save(df)
    try:
        yield table
    finally:
        drop(table)


def drop(*saved: DataFrame) -> None:
    """Delete tables that ``save`` wrote; other DataFrames are left alone."""
    for df in saved:
        path = _FOLDERS.pop(df, None)
        if path is not None:
            jvm = df.sparkSession._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(target, True)
