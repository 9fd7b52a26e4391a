"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text ever kept, bucketed and
sorted by digest. A new batch is reduced to one candidate per digest, the
candidates already in the index are removed by a sort-merge anti-join, for
which the index needs no shuffle, and the others are appended.

Texts are equal when they are identical after lower-casing A-Z. Edge cases: a
NULL text counts as empty, and all empty texts are one group; of equal texts
the row with the largest key stays, a NULL key being the smallest; of rows
that also share the key, one stays; an empty batch leaves the index as it is.
Adding a batch again changes nothing and gives the same verdicts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import ascii_lower
from starmart.llm.rows import numbered, without_rows
from starmart.storage import save


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text's UTF-8 bytes, as 32 bytes."""
    return F.unhex(F.sha2(ascii_lower(text), 256))


class DigestIndex:
    """The index table ``name`` of a session's catalog, made on first use.

    ``buckets`` fixes the table's layout: about one bucket per 100 million
    distinct texts keeps a bucket's sort within one task's memory.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int = 16):
        self.spark, self.name, self.buckets = spark, name, buckets

    @classmethod
    def new(cls, spark: SparkSession, buckets: int = 16) -> DigestIndex:
        """An empty index under a name that nothing has used yet."""
        return cls(spark, f"digest_index_{uuid.uuid4().hex[:12]}", buckets)

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, buckets: int = 16) -> Iterator[DigestIndex]:
        """An empty index that is dropped when the block ends; the verdicts it gave stay readable."""
        index = cls.new(spark, buckets)
        try:
            yield index
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {index.name}")

    def _create(self, key_type: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id {key_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
        )

    def _append(self, groups: DataFrame) -> None:
        writer = groups.repartition(self.buckets, "digest").write.mode("append").format("parquet")
        writer.bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.name)

    def unknown(self, groups: DataFrame) -> DataFrame:
        """The rows of ``groups`` whose digest the index does not hold yet."""
        known = self.spark.table(self.name).select("digest").hint("merge")
        return groups.join(known, "digest", "left_anti")

    def add(self, batch: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Index a batch; one row per row of it: key, keep_id, group_size, kept, text_sha256.

        ``keep_id`` is the key of the row that stays, from this batch or an
        earlier one; ``group_size`` counts the batch's rows with the text.
        """
        rows = save(
            batch.select(
                F.col(key), text_digest(F.col(text)).alias("digest"), F.monotonically_increasing_id().alias("number")
            )
        )
        return self._judge(rows, key).select(
            key, "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
        )

    def _judge(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` (key, digest, number) with keep_id, group_size and kept."""
        groups = rows.groupBy("digest").agg(
            F.max(F.struct(F.col(key).alias("key"), "number")).alias("last"), F.count(F.lit(1)).alias("group_size")
        )
        groups = save(groups.select("digest", F.col("last.key").alias("keep_id"), F.col("last.number").alias("winner"), "group_size"))
        self._create(groups.schema["keep_id"].dataType.simpleString())
        self._append(self.unknown(groups.select("digest", "keep_id")))
        indexed = self.spark.table(self.name).withColumnRenamed("keep_id", "indexed_id")
        groups = save(groups.join(indexed, "digest"))
        stays = (F.col("number") == F.col("winner")) & F.col("keep_id").eqNullSafe(F.col("indexed_id"))
        return rows.join(groups, "digest").select(
            *rows.columns, F.col("indexed_id").alias("keep_id"), "group_size", stays.alias("kept")
        )


def drop_copies(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose text is new to the index, one row per text, columns as they are."""
    docs, number = numbered(docs)
    rows = save(docs.select(F.col(key).alias("key"), text_digest(F.col(text)).alias("digest"), F.col(number).alias("number")))
    judged = index._judge(rows, "key")
    return without_rows(docs, number, judged.where(~F.col("kept")).select(F.col("number").alias(number)))
