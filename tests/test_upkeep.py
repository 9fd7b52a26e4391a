"""Erasing users, recovering over-long rows and new song files, on made-up input and with crashes."""

import pytest
from pyspark.sql import functions as F

from starmart.functions import json as J

TABLES = ("users", "songs", "artists", "time", "logs_staging", "songs_staging", "logs_quarantine", "songs_quarantine")


def rows_of(wh, table):
    return sorted(map(tuple, wh.table(table).collect()), key=str)


def ids_by_play(wh):
    return {(r.songplay_id, r.user_id, r.song_id, r.start_time) for r in wh.table("songplays").collect()}


class Crash(Exception):
    pass


def test_text_is_cut_between_code_points(spark):
    texts = ["a" * 256, "a" * 257, "é" * 129, "a" + "é" * 200, "漢" * 86, "a" + "漢" * 86, "😀" * 65, "ab" + "😀" * 65, "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(J.cut_to_bytes(F.col("t"), 256)).collect()
    assert [r[0] for r in got] == [t if t is None else t.encode()[:256].decode(errors="ignore") for t in texts]
