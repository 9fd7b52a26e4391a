"""Reactions, parallel sessions, payouts and similar artists on made-up rows; expected rows are worked out by hand."""

import datetime as dt
import random

import pytest

from starmart.operators import listening, similarity
from starmart.schema import LOGS_STAGING, SONGS_STAGING

START = dt.datetime(2018, 11, 5, 10, 59)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def staging(spark, spec, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in spec.names) for r in rows], spec.struct)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reactions_belong_to_the_latest_play(spark):
    def event(ts, page="NextSong", song=None, length=None, item=None, session=1):
        artist = song and "x"
        return {"userId": 1, "sessionId": session, "ts": ts, "page": page, "song": song, "artist": artist, "length": length, "itemInSession": item}

    events = [
        event(at(-1), "Thumbs Up"),  # before any play
        event(at(0), song="a", length=100.0, item=1),
        event(at(0), song="b", length=50.0, item=2),  # same moment, greater item
        event(at(0), "Thumbs Up"),
        event(at(100), song="c", item=3),  # a lasted exactly until here, b was over
        event(at(100), song=None, item=None),
        event(at(7200), "Add to Playlist"),  # two hours later
        event(at(7300), "Thumbs Down", session=2),  # another session
        event(at(7300), song="a", length=10.0, session=2),
        event(at(7309), song="a", length=10.0, session=2),
        event(None, song="a"),
    ]
    got = rows_of(listening.song_feedback(staging(spark, LOGS_STAGING, events)))
    assert got == sorted(
        [("a", "x", 3, 1, 0, 1, 0), ("b", "x", 1, 0, 1, 0, 0), ("c", "x", 1, 0, 0, 0, 1), (None, None, 1, 0, 0, 0, 0)], key=repr
    )


def test_sessions_open_at_the_same_time(spark):
    spans = {
        1: [(0, 10), (10, 20), (30, 30)],  # two touch: both are open at 10
        2: [(0, 100), (50, 4000), (60, 100), (100, 100)],  # all four at 100; the last hour has one
        3: [(5, 5)],
        4: [(0, 7200), (3600, 7200), (3700, 7200)],  # three end together
    }
    events = [{"userId": user, "sessionId": i, "ts": at(t)} for user, own in spans.items() for i, span in enumerate(own) for t in span]
    events.append({"userId": 5, "sessionId": 1})
    got = rows_of(listening.concurrent_sessions(staging(spark, LOGS_STAGING, events)))
    assert got == [(1, 3, 2, at(10), 0.0), (2, 4, 4, at(100), 50.0), (3, 1, 1, at(5), 0.0), (4, 3, 3, at(3700), 3600.0)]


def test_payout_shares_of_a_heavy_and_a_light_listener(spark):
    def paid(user, song, seconds):
        return {"userId": user, "page": "NextSong", "level": "paid", "song": song, "artist": "x", "ts": at(seconds)}

    events = [paid(1, "a", i) for i in range(9)] + [paid(2, "b", 0), paid(2, "none", 1), {**paid(3, "a", 0), "level": "free"}]
    catalogue = [
        {"title": "a", "artist_name": "x", "artist_id": "A1"},
        {"title": "a", "artist_name": "x", "artist_id": "A1", "song_id": "S1"},
        {"title": "a", "artist_name": "x", "artist_id": "A2"},
        {"title": "b", "artist_name": "x", "artist_id": "A1"},
        {"title": "none", "artist_name": "x"},
    ]
    shares = listening.artist_payout_shares(staging(spark, LOGS_STAGING, events), staging(spark, SONGS_STAGING, catalogue))
    assert rows_of(shares) == [("2018-11", "A1", 5.5, 0.55, 0.75), ("2018-11", "A2", 4.5, 0.45, 0.25)]


def similar_by_hand(listens, k):
    best = {}
    for a in listens:
        found = []
        for b in listens:
            shared = len(listens[a] & listens[b])
            if a != b and shared >= 3:
                found.append((-shared / len(listens[a] | listens[b]), b, shared))
        for rank, (similar, b, shared) in enumerate(sorted(found)[:k], 1):
            best[a, rank] = (b, shared, pytest.approx(-similar))
    return best


@pytest.mark.parametrize("k", [2, 10])
def test_similar_artists_equal_comparing_every_two(spark, k):
    draw = random.Random(k)
    # Users 0 and 1 hear nearly everything; ties are frequent.
    listens = {f"A{i:02}": {0, 1} | {draw.randrange(2, 12 + 8 * (i % 4)) for _ in range(draw.randrange(1, 12))} for i in range(60)}
    facts = [(artist, user) for artist, users in listens.items() for user in users] * 2 + [(None, 1), ("A99", None)]
    got = similarity.similar_artists(spark.createDataFrame(facts, "artist_id string, user_id int"), k)
    assert {(r.artist_id, r.rank): tuple(r)[2:] for r in got.collect()} == similar_by_hand(listens, k)


def test_nothing_heard_gives_no_rows(spark):
    logs, songs = staging(spark, LOGS_STAGING, []), staging(spark, SONGS_STAGING, [])
    assert listening.song_feedback(logs).count() == listening.concurrent_sessions(logs).count() == 0
    assert listening.artist_payout_shares(logs, songs).count() == 0
    assert similarity.similar_artists(spark.createDataFrame([], "artist_id string, user_id int")).count() == 0


def test_accounts_that_heard_everything_count_but_make_no_pairs(spark):
    # Made-up plays: users 1 and 2 heard all artists, user 3 only the first two, users 10 on one artist each.
    names = [f"A{i:02d}" for i in range(40)]
    facts = [(a, u) for a in names for u in (1, 2)] + [("A00", 3), ("A01", 3)] + [(a, 10 + i) for i, a in enumerate(names)]
    df = spark.createDataFrame(facts, "artist_id string, user_id int")
    got = {tuple(r) for r in similarity.similar_artists(df).collect()}
    assert got == {("A00", 1, "A01", 3, 3 / 5), ("A01", 1, "A00", 3, 3 / 5)}
    assert similarity._shared_listeners(df, 3)[1].count() == 1
