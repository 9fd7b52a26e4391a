"""The export for researchers: who is in it, how coarse places are, and pseudonyms, on made-up listeners."""

import datetime as dt
import hashlib

import pytest

from starmart.operators import privacy
from starmart.plans import exports

SECRET = "made-up secret for this test only"
AT = dt.datetime(2018, 11, 5, 10)
FACT = "start_time timestamp_ntz, user_id int, song_id string, artist_id string, location string"


def test_places_are_shared_by_five(spark, scratch_dir):
    groups = [
        ("F", "Bergen, NO", 5, "Bergen, NO"),
        ("M", "Bergen, NO", 4, "NO"),
        ("M", "Oslo,  NO ", 1, "NO"),
        ("F", "Oslo, NO", 4, None),  # the five of Bergen no longer count for the region
        ("F", "Paris", 1, None),  # no comma: no region
        ("M", None, 4, "left out"),
        (None, None, 5, None),
        ("X", "Rome, IT", 4, "left out"),
    ]
    plays, users, want = [], [], {}
    for gender, location, size, place in groups:
        for _ in range(size):
            user = len(users) + 1
            users.append((user, gender))
            plays += [(AT, user, "S1", "A1", location), (AT, user, "S1", "A1", location), (AT, user, "S2", "A1", "A rare place, XX")]
            # A tie goes to the smallest place, unless one of them is unknown.
            plays += [(AT, user, "S2", "A1", None)] * 5
            if location is None:
                plays = [p if p[1] != user else (*p[:4], None) for p in plays]
            if place != "left out":
                want[hashlib.sha256(f"{SECRET}{user}".encode()).hexdigest()] = (gender, place)
    path = f"{scratch_dir}/research"
    exports.export_research_plays(spark.createDataFrame(plays, FACT), spark.createDataFrame(users, "user_id int, gender string"), path, SECRET)
    got = spark.read.parquet(path)
    assert got.columns == ["listener", "gender", "place", "play_date", "song_id", "artist_id"]
    rows = got.collect()
    assert {r.listener: (r.gender, r.place) for r in rows} == want
    assert len(rows) == 8 * len(want) and {r.play_date for r in rows} == {AT.date()}


def test_home_is_the_usual_location_and_ties_go_to_the_smallest(spark):
    where = [(1, "b"), (1, "a"), (1, None), (1, None), (2, "a"), (2, "b"), (2, "b"), (3, None)]
    fact = spark.createDataFrame([(AT, user, "S", "A", place) for user, place in where], FACT)
    assert dict(map(tuple, privacy.home_location(fact).collect())) == {1: "a", 2: "b", 3: None}


def test_a_short_secret_is_refused(spark):
    with pytest.raises(ValueError):
        privacy.research_plays(None, None, "short")
