"""Estimates meet their stated bounds; the per-user sample is exact in size."""

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from compare import data_root
from starmart.jobs import analytics
from starmart.jobs.inputs import parsed_logs, staged_logs
from starmart.operators import sketches

FOLDER = "sf0.01"


def test_listener_estimates_within_five_percent(spark):
    d = os.path.join(data_root(), FOLDER)
    logs = staged_logs(spark, d)
    exact = {
        r[0]: r[1]
        for r in logs.where("page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL")
        .groupBy(F.to_date("ts"))
        .agg(F.countDistinct("userId"))
        .collect()
    }
    est = {r["play_date"]: r["listeners"] for r in sketches.approx_listeners_per_day(logs).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark):
    d = os.path.join(data_root(), FOLDER)
    logs = staged_logs(spark, d)
    values = sorted(r[0] for r in logs.where("page = 'NextSong' AND length IS NOT NULL").select("length").collect())
    n = len(values)
    for r in sketches.approx_length_quantiles(logs).collect():
        v, q = r["length_seconds"], r["quantile"]
        below = sum(1 for x in values if x < v) / n
        at_or_below = sum(1 for x in values if x <= v) / n
        assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_heavy_songs(spark):
    d = os.path.join(data_root(), FOLDER)
    logs = staged_logs(spark, d)
    plays = [tuple(r) for r in logs.where("page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL").select("song", "artist").collect()]
    counts, n = Counter(plays), len(plays)
    got = {(r["song"], r["artist"]): r["plays"] for r in sketches.approx_top_songs(logs).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(got[k] - counts[k]) <= 0.005 * n for k in got)


def test_sample_is_exact_per_user(spark):
    d = os.path.join(data_root(), FOLDER)
    rows = parsed_logs(spark, d).where("load_status = 'loaded'")
    sample = sketches.sample_per_user(rows, "userId", ["file_path", "line_no"], seed=11)
    sizes = {r[0]: r[1] for r in rows.where("userId IS NOT NULL").groupBy("userId").count().collect()}
    got = {r[0]: r[1] for r in sample.groupBy("userId").count().collect()}
    assert got == {u: math.ceil(n / 10) for u, n in sizes.items()}
    keys = [tuple(r) for r in sample.select("file_path", "line_no").collect()]
    assert len(keys) == len(set(keys))
    other = sketches.sample_per_user(rows, "userId", ["file_path", "line_no"], seed=12)
    assert set(map(tuple, other.select("file_path", "line_no").collect())) != set(keys)


def test_sample_job_columns(spark):
    df = analytics.sample_events_per_user(spark, os.path.join(data_root(), "sf0.001"))
    assert df.columns[:3] == ["artist", "auth", "firstName"] and df.count() > 0
