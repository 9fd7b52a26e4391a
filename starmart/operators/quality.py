"""Constraint checks and data-quality reports.

Parquet accepts NOT NULL and PRIMARY KEY declarations without enforcing them,
so the warehouse enforces required columns itself: ``guard_not_null`` makes
the write fail on the first NULL, inside the same job that writes the rows
(a separate ``count()`` could be pruned away). The reports aggregate instead
of failing, for monitoring.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schema import TableSpec


class RequiredColumnIsNull(RuntimeError):
    """A required column of a table would be written with a NULL."""


NULL_GUARD_MESSAGE = "NULL in required column"


def guard_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with spec's columns in order; a NULL in a required column raises."""
    cols = []
    for c in spec.columns:
        col = F.col(c.name).cast(c.dtype)
        if c.required:
            msg = F.lit(f"{NULL_GUARD_MESSAGE} {spec.name}.{c.name}")
            col = F.when(col.isNull(), F.raise_error(msg)).otherwise(col)
        cols.append(col.alias(c.name))
    return df.select(*cols)


def count_rows(df: DataFrame) -> DataFrame:
    """One row, one column: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_count) per column, from one aggregation pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count")) for c in columns]
    )
    return agg.select(F.lit(table).alias("table_name"), F.inline(rows))


def duplicate_keys(df: DataFrame, table: str, key: str, key_text) -> DataFrame:
    """(table_name, key_value, row_count) for key values on two or more rows.

    Counting combines map-side, so a hot key costs one partial count per task.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), key_text(F.col(key)).alias("key_value"), "row_count")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)

