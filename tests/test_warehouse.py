"""The warehouse run end to end on small made-up input, and its failure rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import history
from starmart.plans.warehouse import Warehouse
from starmart.operators import plays
from starmart.schema import LOGS_STAGING, USERS
from starmart.sources import key_paths

PATHS = key_paths(LOGS_STAGING.names)
PATHS[5] = "$['lastName']"
LANDED = dt.datetime(2018, 12, 2)

# Made-up catalogue: a duplicated song, a song without an id, one title under two artists.
SONGS = [
    '{"song_id":"SO1","title":"Dawn","artist_id":"AR1","artist_name":"Alpha","artist_location":"Oslo","artist_latitude":59.9,"artist_longitude":10.7,"year":2001,"duration":200.5,"num_songs":1}',
    '{"song_id":"SO1","title":"Dawn","artist_id":"AR1","artist_name":"Alpha","artist_location":"Oslo","artist_latitude":59.9,"artist_longitude":10.7,"year":2001,"duration":200.5,"num_songs":1}',
    '{"song_id":"SO2","title":"Dusk","artist_id":"AR1","artist_name":"Alpha","artist_location":"","year":0,"duration":99.0}',
    '{"song_id":"SO3","title":"Dawn","artist_id":"AR2","artist_name":"Beta","year":1999,"duration":150.25,"extra":true}',
    '{"song_id":null,"title":"Lost","artist_id":"AR3","artist_name":"Gamma","year":1980,"duration":10.0}',
]
# Made-up events: two levels for one user, a case-only mismatch, a non-play, a NULL ts.
EVENTS = [
    '{"page":"NextSong","userId":"1","firstName":"Ada","lastName":"One","gender":"F","level":"free","sessionId":10,"song":"Dawn","artist":"Alpha","ts":1541903636796}',
    '{"page":"NextSong","userId":"1","firstName":"Ada","lastName":"One","gender":"F","level":"paid","sessionId":11,"song":"Dusk","artist":"Alpha","ts":1546214400000}',
    '{"page":"NextSong","userId":2,"firstName":"Bo","lastName":"Two","gender":"M","level":"free","sessionId":20,"song":"Dawn","artist":"Beta","ts":1541903636796}',
    '{"page":"NextSong","userId":2,"firstName":"Bo","lastName":"Two","gender":"M","level":"free","sessionId":21,"song":"dawn","artist":"Beta","ts":1609459200000}',
    '{"page":"Home","userId":"","level":"free","sessionId":30,"ts":1542499199999}',
    '{"page":"Home","userId":"3","firstName":"Cy","lastName":"Three","gender":"F","level":"free","sessionId":40,"song":"Dawn","artist":"Alpha","ts":null}',
]


def facts_without_ids(wh):
    return sorted(map(tuple, wh.table("songplays").drop("songplay_id").collect()), key=str)


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


class Crash(Exception):
    pass


def crash_at(monkeypatch, method, call):
    """Let ``Warehouse.method`` fail at the given call, counted from 0."""
    real, calls = getattr(Warehouse, method), iter(range(1000))

    def run(self, *args):
        if next(calls) == call:
            raise Crash()
        return real(self, *args)

    monkeypatch.setattr(Warehouse, method, run)


def test_dimension_files_are_sorted_and_do_not_overlap(spark):
    wh = Warehouse.create(spark)
    keys = [(7919 * i) % 5000 for i in range(5000)]
    users = spark.createDataFrame([(k, "Ada", "One", "F", "free") for k in keys], ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in USERS.columns))
    wh.overwrite(users.repartition(4), USERS)
    ranges = []
    for path in wh.table("users").inputFiles():
        found = [r[0] for r in spark.read.parquet(path).select("user_id").collect()]  # one small file is read by one task, in order
        assert found == sorted(found)
        ranges.append((found[0], found[-1]))
    ranges.sort()
    assert all(last < first for (_, last), (first, _) in zip(ranges, ranges[1:]))
    assert wh.row_count("users") == 5000
