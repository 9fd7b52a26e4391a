"""Every report on a few made-up rows with ties, NULLs and repeats; the expected rows are worked out by hand."""

import datetime as dt

import pytest

from starmart.operators import activity, plays
from starmart.schema import LOGS_STAGING, SONGS_STAGING

MONDAY = dt.datetime(2018, 11, 5, 10)
FIRST_DAY, NEXT_WEEK = dt.date(2018, 11, 5), dt.date(2018, 11, 12)


def at(minutes):
    return MONDAY + dt.timedelta(minutes=minutes)


WEEK_LATER = at(7 * 24 * 60)

EVENTS = [
    {"userId": 1, "sessionId": 1, "ts": at(0), "level": "free", "page": "NextSong", "song": "a", "artist": "x", "length": 10.0},
    {"userId": 1, "sessionId": 1, "ts": at(0), "level": "free", "page": "NextSong", "song": "a", "artist": "x", "length": 10.0},
    {"userId": 1, "sessionId": 1, "ts": at(5), "level": "free", "page": "NextSong", "song": "b", "artist": "x"},
    {"userId": 1, "sessionId": 1, "ts": at(5), "level": "free", "page": "Home", "status": 404},
    {"userId": 1, "sessionId": 1, "ts": WEEK_LATER, "level": "paid", "page": "NextSong", "song": "a", "artist": "x", "length": 20.0},
    {"userId": 2, "sessionId": 2, "ts": at(10), "level": "free", "page": "Upgrade"},
    {"userId": 2, "sessionId": 2, "ts": at(10), "level": "free", "page": "Submit Upgrade"},
    {"userId": 3, "sessionId": 3, "ts": at(9), "level": "free", "page": "Submit Upgrade"},
    {"userId": 3, "sessionId": 3, "ts": at(20), "level": "free", "page": "Upgrade"},
    {"userId": 3, "sessionId": 3, "ts": at(30), "level": "free", "page": "Cancellation Confirmation"},
    {"userId": 3, "sessionId": 3, "ts": at(30), "level": "paid", "page": "Cancellation Confirmation"},
    {"userId": 3, "sessionId": 3, "ts": at(30), "level": "free", "page": "NextSong", "song": "a", "artist": "x", "length": 1.0},
    {"userId": 4, "sessionId": 1, "level": "free", "page": "NextSong", "song": "a", "length": 2.0},
    {"sessionId": 1, "ts": at(40), "level": "free", "page": "NextSong", "song": "zz", "artist": "x", "status": 500},
]

CATALOGUE = [
    {"title": "a", "artist_name": "x", "song_id": "S1", "artist_id": "A1", "artist_location": "", "artist_longitude": 2.0},
    {"title": "a", "artist_name": "x", "song_id": "S1", "artist_id": "A1", "artist_location": "L", "artist_longitude": 1.0},
    {"title": "a", "artist_name": "x", "song_id": "S2", "artist_id": "A1"},
    {"title": "a", "artist_name": "x", "artist_id": "A2"},
    {"title": "c", "artist_name": "y", "song_id": "S3", "artist_id": "A1"},
]

FACT = [
    (at(0), 1, "free", "S1", "A1", 1),
    (at(0), 1, "free", "S1", "A1", 1),
    (at(60), 1, "paid", "S2", "A1", 2),
    (at(60), 2, "paid", "S2", "A1", 3),
    (at(30 * 24 * 60), 2, "paid", "S3", "A2", 4),
]
DECEMBER = dt.date(2018, 12, 5)


def staging(spark, spec, rows):
    schema = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in spec.columns)
    return spark.createDataFrame([tuple(r.get(c) for c in spec.names) for r in rows], schema)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


EVENT_REPORTS = {
    activity.monthly_active_users: [("2018-11", 3, 2)],
    activity.listening_time_per_user: [(1, 4, 40.0, 2), (3, 1, 1.0, 1), (4, 1, 2.0, 0)],
    activity.session_summary: [
        (1, 1, at(0), WEEK_LATER, 5, 4, 604800.0),
        (2, 2, at(10), at(10), 2, 0, 0.0),
        (3, 3, at(9), at(30), 5, 1, 1260.0),
        (4, 1, None, None, 1, 1, None),
    ],
    activity.user_level_history: [
        (1, "free", at(0), WEEK_LATER, False),
        (1, "paid", WEEK_LATER, None, True),
        (2, "free", at(10), None, True),
        (3, "free", at(9), at(30), False),
        (3, "paid", at(30), None, True),
    ],
    activity.upgrade_funnel: [(FIRST_DAY, 2, 2, 1)],
    activity.churned_users: [(3, at(30), "paid", at(9), 0)],
    activity.weekly_retention_cohorts: [(FIRST_DAY, 0, 3, 3), (FIRST_DAY, 1, 1, 3)],
    activity.error_events_daily: [(FIRST_DAY, "Home", 404, 1, 1), (FIRST_DAY, "NextSong", 500, 1, 0)],
    activity.users_current_level: [(1, None, None, None, "paid", WEEK_LATER, 4), (3, None, None, None, "free", at(30), 1)],
}


@pytest.mark.parametrize("report", EVENT_REPORTS, ids=lambda r: r.__name__)
def test_event_report(spark, report):
    assert rows(report(staging(spark, LOGS_STAGING, EVENTS))) == sorted(EVENT_REPORTS[report], key=repr)


def test_song_transitions_skip_repeated_rows(spark):
    events = activity.dedupe_events(staging(spark, LOGS_STAGING, EVENTS))
    assert rows(activity.song_transitions(events)) == [("a", "x", "b", "x", 1), ("b", "x", "a", "x", 1)]


def test_catalogue_matches(spark):
    logs, songs = staging(spark, LOGS_STAGING, EVENTS), staging(spark, SONGS_STAGING, CATALOGUE)
    assert rows(plays.unmatched_plays(logs, songs)) == [("a", None, 1, 1), ("b", "x", 1, 1), ("zz", "x", 1, 0)]
    assert rows(plays.match_rate_by_day(logs, songs)) == sorted([(FIRST_DAY, 5, 3, 0.6), (NEXT_WEEK, 1, 1, 1.0)], key=repr)
    assert rows(plays.ambiguous_catalogue_matches(songs)) == [("a", "x", ["S1", "S2"], 3)]
    assert rows(plays.artists_one_per_id(songs)) == [("A1", "x", "L", None, 1.0, 3), ("A2", "x", None, None, None, 0)]


FACT_REPORTS = {
    plays.plays_by_hour_weekday: [("1", 10, 2, 1), ("1", 11, 2, 2), ("3", 10, 1, 1)],
    plays.plays_by_level_daily: [(FIRST_DAY, "free", 2, 1), (FIRST_DAY, "paid", 2, 2), (DECEMBER, "paid", 1, 1)],
    plays.artist_listener_counts: [("A1", 4, 2, 2, 0.5), ("A2", 1, 1, 1, 1.0)],
    plays.repeat_listens: [(1, "S1", 2, 1, at(0), at(0))],
}


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame(
        FACT, "start_time timestamp_ntz, user_id int, level string, song_id string, artist_id string, session_id int"
    )


@pytest.mark.parametrize("report", FACT_REPORTS, ids=lambda r: r.__name__)
def test_fact_report(fact, report):
    assert rows(report(fact)) == sorted(FACT_REPORTS[report], key=repr)


def test_rankings_break_ties_by_id(spark, fact):
    titles = spark.createDataFrame([("S1", "later"), ("S1", "first"), ("S2", None)], "song_id string, title string")
    names = spark.createDataFrame([("A1", "name")], "artist_id string, name string")
    assert rows(plays.top_songs(fact, titles, k=2)) == [(1, "S1", "first", 2), (2, "S2", None, 2)]
    assert rows(plays.top_artists(fact, names)) == [(1, "A1", "name", 4, 2), (2, "A2", None, 1, 1)]
    assert rows(plays.top_songs_by_month(fact, k=1)) == [("2018-11", 1, "S1", 2), ("2018-12", 1, "S3", 1)]


def test_catalogue_by_year_keeps_unknown_years(spark):
    songs = [(0, "S1", "A1", 10.0), (0, "S1", "A1", 20.0), (2000, "S2", "A2", None)]
    dim = spark.createDataFrame(songs, "year int, song_id string, artist_id string, duration double")
    assert rows(plays.catalogue_by_year(dim)) == [(0, 1, 1, 15.0), (2000, 1, 1, None)]
