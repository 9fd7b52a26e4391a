"""Warehouse tables in a Spark catalog database, written with their layout.

Every table is a managed Parquet table. A write applies the table's spec:
columns cast to their types in table order, a NULL guard on required columns
that fails the write, and the physical layout:

* sorted tables are range-partitioned and sorted on their sort column, so
  Parquet min/max statistics let readers skip row groups;
* distributed tables (``time`` and ``songplays``) are bucketed and sorted on
  ``start_time`` with the same bucket count, so joining them on it needs no
  shuffle.

An overwrite never exposes a half-written or empty table: rows go to a new
table under a temporary name and replace the published one only after the
write job has succeeded. A failed write leaves the published table as it was.

Three operations change several tables together. ``next_set`` and ``switch_to``
build a whole new set of tables in a database of its own and turn readers to it
by one catalog property. ``append_all`` and ``replace_all`` keep a journal, so
that ``finish_appends`` and ``finish_replacements`` can complete them after a crash.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.quality import guard_not_null, union_all
from starmart.schema import Column, TableSpec
from starmart.storage import save, shared_folder

TEMP_MARK = "__new_"

#: Database property that names the database holding the published tables.
PUBLISHED = "published"

#: Appends that belong together: where the rows wait, where they go, and the target's size before.
JOURNAL = TableSpec(
    "pending_appends",
    (
        Column("written", T.StringType(), required=True),
        Column("target", T.StringType(), required=True),
        Column("rows_before", T.LongType(), required=True),
    ),
)

#: Replacements that belong together: the new table's temporary name and the name it takes.
REPLACEMENTS = TableSpec(
    "pending_replacements",
    (Column("written", T.StringType(), required=True), Column("target", T.StringType(), required=True)),
)


def _token() -> str:
    return uuid.uuid4().hex[:12]


class Warehouse:
    """A database of warehouse tables and the rules for writing them.

    ``home`` is the name users know. ``database`` holds the tables; it is
    looked up once, so a reader keeps to one complete set of tables.
    """

    def __init__(self, spark: SparkSession, home: str, buckets: int | None = None):
        self.spark = spark
        self.home = home
        self.database = self._published()
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    @classmethod
    def create(cls, spark: SparkSession, prefix: str = "music", buckets: int | None = None) -> Warehouse:
        """A new, empty database with a name no earlier run has used."""
        name = f"{prefix}_{_token()}"
        spark.sql(f"CREATE DATABASE {name}")
        return cls(spark, name, buckets)

    @classmethod
    def open(cls, spark: SparkSession, database: str, buckets: int | None = None) -> Warehouse:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        return cls(spark, database, buckets)

    def _published(self) -> str:
        facts = self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.home}`").where("info_name = 'Properties'").first()
        found = re.search(rf"\({PUBLISHED},([^)]+)\)", facts["info_value"] if facts else "")
        return found.group(1) if found else self.home

    def next_set(self) -> Warehouse:
        """A new, empty database for the next set of tables."""
        return Warehouse.create(self.spark, self.home, self.buckets)

    def switch_to(self, other: Warehouse) -> Warehouse:
        """Turn readers to the tables of ``other`` in one step.

        Returns the set that was published until now. It stays complete for
        jobs that still read it; drop its tables when they are done.
        """
        self.spark.sql(f"ALTER DATABASE `{self.home}` SET DBPROPERTIES ('{PUBLISHED}' = '{other.database}')")
        before = Warehouse(self.spark, self.home, self.buckets)
        before.database, self.database = self.database, other.database
        return before

    def location(self) -> str:
        """The folder holding this database's tables."""
        return self.spark.catalog.getDatabase(self.database).locationUri

    # -- names -------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def tables(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.database)]

    def row_count(self, name: str) -> int:
        return self.table(name).count()

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Rows of each named table, counted together; an absent table has none."""
        names = list(names)
        there = [n for n in names if self.exists(n)]
        counted = [self.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("name"), "rows") for n in there]
        return dict.fromkeys(names, 0) | (dict(map(tuple, union_all(counted).collect())) if counted else {})

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    # -- writing -----------------------------------------------------------
    def _buckets_of(self, spec: TableSpec) -> int:
        """Bucket count of the published table, so appends from any session fit; else this warehouse's own."""
        if self.exists(spec.name):
            facts = self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(spec.name)}").where("col_name = 'Num Buckets'").first()
            if facts is not None:
                return int(facts["data_type"])
        return self.buckets

    def _writer(self, df: DataFrame, spec: TableSpec):
        if spec.bucket_by:
            # Rebalance on the bucket column: adaptive execution splits a
            # partition holding a hot value over several tasks (a bucket may
            # have several files) and merges small ones.
            laid = df.hint("rebalance", spec.bucket_by)
            return (
                laid.write.format("parquet")
                .bucketBy(self._buckets_of(spec), spec.bucket_by)
                .sortBy(spec.sort_by or spec.bucket_by)
            )
        if spec.sort_by:
            # Range partitioning samples its input before the write; reading
            # materialized rows keeps that sample from re-running the plan.
            laid = cut_lineage(df).repartitionByRange(spec.sort_by).sortWithinPartitions(spec.sort_by)
            return laid.write.format("parquet")
        return df.write.format("parquet")

    def write_new(self, df: DataFrame, spec: TableSpec, laid_out: bool = True) -> str:
        """Write rows to a fresh table under a temporary name; return that name.

        Rows that wait there for ``append_all`` need not be ``laid_out``, since
        the append does that. On failure the temporary table is dropped and the
        error re-raised.
        """
        tmp = f"{spec.name}{TEMP_MARK}{_token()}"
        guarded = guard_not_null(df, spec)
        try:
            writer = self._writer(guarded, spec) if laid_out else guarded.write.format("parquet")
            writer.mode("errorifexists").saveAsTable(self.qualified(tmp))
        except Exception:
            with suppress(Exception):
                self.drop(tmp)
            raise
        return tmp

    def publish(self, renames: dict[str, str]) -> None:
        """Replace each published table by its temporary table (tmp -> name)."""
        for tmp, name in renames.items():
            self.drop(name)
            self.spark.sql(f"ALTER TABLE {self.qualified(tmp)} RENAME TO {self.qualified(name)}")

    def overwrite(self, df: DataFrame, spec: TableSpec) -> None:
        """Replace a table's rows."""
        tmp = self.write_new(df, spec)
        self.publish({tmp: spec.name})

    def append(self, df: DataFrame, spec: TableSpec) -> None:
        """Append rows with the table's layout; a failed job appends nothing."""
        guarded = guard_not_null(df, spec)
        self._writer(guarded, spec).mode("append").saveAsTable(self.qualified(spec.name))

    def append_all(self, written: Mapping[str, TableSpec]) -> None:
        """Append tables made by ``write_new`` to the published ones, all or, after a crash, all later."""
        before = self.row_counts(spec.name for spec in written.values())
        sizes = [(tmp, spec.name, before[spec.name]) for tmp, spec in written.items()]
        self.overwrite(self.spark.createDataFrame(sizes, JOURNAL.ddl()), JOURNAL)
        self.finish_appends(written.values())

    def finish_appends(self, specs: Iterable[TableSpec]) -> None:
        """Complete the appends that the journal lists; a target that has grown already is left alone."""
        if not self.exists(JOURNAL.name):
            return
        by_name = {spec.name: spec for spec in specs}
        pending = self.table(JOURNAL.name).collect()
        sizes = self.row_counts(name for written, target, _ in pending for name in (written, target))
        for written, target, before in pending:
            if sizes[target] == before:
                self.append(self.table(written), by_name[target])
            elif sizes[target] != before + sizes[written]:
                raise RuntimeError(f"{self.database}.{target} holds part of an interrupted append")
        self.drop(JOURNAL.name)
        for written, _, _ in pending:
            self.drop(written)

    def replace_all(self, written: Mapping[str, str]) -> None:
        """Publish tables made by ``write_new`` (tmp -> name), all or, after a crash, all later."""
        self.overwrite(self.spark.createDataFrame(list(written.items()), REPLACEMENTS.ddl()), REPLACEMENTS)
        self.finish_replacements()

    def finish_replacements(self) -> None:
        """Publish what the journal lists and is still waiting under its temporary name."""
        if self.exists(REPLACEMENTS.name):
            pending = self.table(REPLACEMENTS.name).collect()
            self.publish({written: target for written, target in pending if self.exists(written)})
            self.drop(REPLACEMENTS.name)

    def write(self, df: DataFrame, spec: TableSpec, mode: str = "overwrite") -> None:
        if mode == "overwrite":
            self.overwrite(df, spec)
        elif mode == "append":
            self.append(df, spec)
        else:
            raise ValueError(f"unknown write mode {mode!r}")

    def max_value(self, name: str, column: str) -> int | None:
        """Largest value of a column, or None for an empty or absent table."""
        if not self.exists(name):
            return None
        return self.table(name).agg(F.max(column)).first()[0]


def cut_lineage(df: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Materialize ``df`` and return a DataFrame that reads the materialized rows.

    Rows are written as Parquet in the cluster's shared folder and read back:
    compact, durable when executors are lost, and later plans start from the
    files. With ``keep_partitioning`` a reliable ``checkpoint()`` is used
    instead, which keeps the rows' hash partitioning for joins on the same key.
    """
    if not keep_partitioning:
        return save(df)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    # An adaptive plan does not tell later plans how its rows are partitioned.
    with _setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return df.checkpoint(eager=True)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    """Within the block, the session has this setting."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwrite replaces only the partitions it writes."""
    return _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")
