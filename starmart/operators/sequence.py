"""Ordered per-key computations that stay parallel when one key is huge.

A window partitioned only by a user puts all of that user's rows in one
task; a shared account with a third of all events would then run on one core.
These helpers split each key's sequence into time buckets (an hour by
default), do the ordered work inside each (key, bucket) window, and stitch
bucket boundaries with a per-(key, bucket) summary, which holds one row per
bucket and so is tiny next to the rows.

* ``with_previous`` gives each row the columns of the row before it in its
  key's order, exactly as ``lag`` over the whole key would.
* ``last_known`` gives each row the latest non-NULL value of a column up to and
  including it in its key's order.
* ``running_sum`` gives each row the sum of a column over all rows up to and
  including it in its key's order, exactly as a running window sum would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def time_bucket(ts: Column, unit: str = "hour") -> Column:
    """Bucket of a timestamp: a value that never decreases along the order."""
    return F.date_trunc(unit, ts)


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    cols: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each c in ``cols``: its value on the previous row.

    ``bucket`` must be non-decreasing in ``order`` within a key (a truncation
    of the first order column). The first row of a key gets NULLs. Rows that
    tie on the whole order get some consistent order among them.
    """
    b = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    inside = b.select(
        "*",
        *[F.lag(c).over(w).alias(prefix + c) for c in cols],
        F.row_number().over(w).alias("_pos"),
    )
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), _order_struct(order))
    summary = b.groupBy(*keys, BUCKET).agg(last.alias("_last"))
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    carried = summary.select(*keys, BUCKET, F.lag("_last").over(wk).alias("_carry"))
    joined = inside.join(carried, [*keys, BUCKET], "left")
    out = joined.select(
        *[c for c in df.columns],
        *[
            F.when(F.col("_pos") == 1, F.col("_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
            for c in cols
        ],
    )
    return out


def with_next(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    cols: list[str],
    bucket: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + c`` for each c in ``cols``: its value on the next row.

    The mirror image of ``with_previous``; the last row of a key gets NULLs.
    """
    b = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    whole = Window.partitionBy(*keys, BUCKET)
    inside = b.select(
        "*",
        *[F.lead(c).over(w).alias(prefix + c) for c in cols],
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(whole).alias("_n"),
    )
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), _order_struct(order))
    summary = b.groupBy(*keys, BUCKET).agg(first.alias("_first"))
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    carried = summary.select(*keys, BUCKET, F.lead("_first").over(wk).alias("_carry"))
    joined = inside.join(carried, [*keys, BUCKET], "left")
    return joined.select(
        *[c for c in df.columns],
        *[
            F.when(F.col("_pos") == F.col("_n"), F.col("_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
            for c in cols
        ],
    )


def last_known(df: DataFrame, keys: list[str], order: list[str], col: str, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the latest non-NULL ``col`` per key, up to and including the row."""
    b = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = b.withColumn("_inside", F.last(col, ignorenulls=True).over(w))
    latest = b.where(F.col(col).isNotNull()).groupBy(*keys, BUCKET).agg(F.max_by(col, _order_struct(order)).alias("_latest"))
    summary = b.select(*keys, BUCKET).distinct().join(latest, [*keys, BUCKET], "left")
    wk = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, BUCKET, F.last("_latest", ignorenulls=True).over(wk).alias("_carry"))
    return inside.join(carried, [*keys, BUCKET], "left").select(
        *df.columns, F.coalesce(F.col("_inside"), F.col("_carry")).alias(name)
    )


def running_sum(df: DataFrame, keys: list[str], order: list[str], col: str, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the running sum of ``col`` per key, in ``order``."""
    b = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = b.withColumn("_inside", F.sum(col).over(w))
    totals = b.groupBy(*keys, BUCKET).agg(F.sum(col).alias("_total"))
    wk = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BUCKET, F.coalesce(F.sum("_total").over(wk), F.lit(0)).alias("_before"))
    return inside.join(offsets, [*keys, BUCKET], "left").select(
        *df.columns, (F.col("_before") + F.col("_inside")).alias(name)
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, tie_key: list[str], salt: int = 32
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` 1..k.

    Each group is first cut to its top ``k`` within ``salt`` hash slices of
    ``tie_key``, so no task sorts a whole hot group; the final ranking sees at
    most ``k * salt`` candidates per group. ``order`` must be a total order.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*[F.col(c) for c in tie_key]), F.lit(salt)))
    w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
    cands = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_slice")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return cands.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
