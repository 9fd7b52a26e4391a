"""Cheap estimates and sampling over staging log rows.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary
behind ``percentile_approx``; both merge per-task sketches, so memory per
task is fixed however large the input. The heavy-hitter report counts exactly
with a map-side-combined aggregation, which is already one pass and meets any
error bound. The per-user sample is exact in size and uniform, and never
sorts a whole user's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.star import is_play
from starmart.storage import save

# Relative standard deviation asked of HyperLogLog++; the stated bound is 5%.
LISTENER_RSD = 0.01
# Rank accuracy of the quantile summary: error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_SHARE = 0.01


def approx_listeners_per_day(logs: DataFrame) -> DataFrame:
    """Per date of a play: estimated distinct listeners."""
    return (
        logs.where(is_play() & F.col("userId").isNotNull() & F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("play_date"))
        .agg(F.approx_count_distinct("userId", LISTENER_RSD).alias("listeners"))
    )


def approx_length_quantiles(logs: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of played track length."""
    q = (
        logs.where(is_play() & F.col("length").isNotNull())
        .agg(F.percentile_approx("length", list(QUANTILES), QUANTILE_ACCURACY).alias("v"))
    )
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("quantile"), F.col("v").alias("length_seconds"))
    return q.select(F.inline(pairs))


def approx_top_songs(logs: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """(song, artist) pairs with at least ``share`` of all plays, with play counts."""
    plays = logs.where(is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    counts = save(plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays")))
    total = counts.agg(F.sum("plays")).first()[0] or 0
    return counts.where(F.col("plays") >= F.lit(share * total))


def sample_per_user(rows: DataFrame, user: str, row_id: list[str], fraction_den: int = 10, seed: int = 0) -> DataFrame:
    """Exactly ceil(n_u / fraction_den) rows of each user, uniformly at random.

    Each row gets a random key from a hash of ``seed`` and its unique
    ``row_id`` columns, so a retried task draws the same keys. A user's sample
    is its rows with the smallest keys. To find them without sorting a whole
    user in one task, keys are binned (n rows fall into about sqrt(n) bins);
    per-(user, bin) counts locate the bin holding the cut, and only that one
    bin is sorted.
    """
    u = F.col(user)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in row_id])
    key = (F.pmod(h, F.lit(1 << 53)) / F.lit(float(1 << 53)))
    keyed = rows.where(u.isNotNull()).withColumn("_key", key)
    sizes = keyed.groupBy(user).agg(F.count(F.lit(1)).alias("_n"))
    sized = keyed.join(sizes, user).withColumn(
        "_bins", F.ceil(F.sqrt("_n"))
    ).withColumn("_bin", F.floor(F.col("_key") * F.col("_bins")))
    want = F.ceil(F.col("_n") / fraction_den)
    hist = sized.groupBy(user, "_bin").agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
    cum = hist.withColumn(
        "_cum", F.sum("_c").over(Window.partitionBy(user).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0))
    )
    cut = (
        cum.where(F.col("_cum") >= want)
        .groupBy(user)
        .agg(F.min(F.struct("_bin", (want - (F.col("_cum") - F.col("_c"))).alias("_need"))).alias("_cut"))
        .select(user, F.col("_cut._bin").alias("_cut_bin"), F.col("_cut._need").alias("_need"))
    )
    marked = sized.join(cut, user)
    below = marked.where(F.col("_bin") < F.col("_cut_bin"))
    edge = marked.where(F.col("_bin") == F.col("_cut_bin"))
    w = Window.partitionBy(user, "_bin").orderBy("_key", *row_id)
    edge_pick = edge.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_need"))
    cols = [c for c in rows.columns]
    return below.select(*cols).unionByName(edge_pick.select(*cols))
