"""Bucketed per-key helpers equal plain whole-key windows, including a hot key."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.sequence import running_sum, time_bucket, top_k_per_group, with_next, with_previous


def rows(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2018, 11, 1)
    data = []
    for i in range(n):
        user = 7 if rnd.random() < 0.4 else rnd.randint(1, 30)
        ts = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
        data.append((user, ts, rnd.choice(["free", "paid"]), rnd.randint(0, 3), i))
    return spark.createDataFrame(data, "u int, ts timestamp_ntz, level string, flag int, id int")


def test_with_previous_and_next_equal_lag_and_lead(spark):
    df = rows(spark)
    order = ["ts", "id"]
    got = with_previous(df, ["u"], order, ["level", "id"], time_bucket(F.col("ts")))
    got = with_next(got, ["u"], order, ["id"], time_bucket(F.col("ts")))
    w = Window.partitionBy("u").orderBy(*order)
    want = df.select(
        "*", F.lag("level").over(w).alias("prev_level"), F.lag("id").over(w).alias("prev_id"), F.lead("id").over(w).alias("next_id")
    )
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_running_sum_equals_window_sum(spark):
    df = rows(spark)
    got = running_sum(df, ["u"], ["ts", "id"], "flag", time_bucket(F.col("ts"), "day"), "acc")
    w = Window.partitionBy("u").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.sum("flag").over(w).alias("acc"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_top_k_per_group(spark):
    df = rows(spark).groupBy("u", "flag").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("flag")]
    got = top_k_per_group(df, ["u"], order, 2, ["flag"], salt=3)
    w = Window.partitionBy("u").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 2")
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
