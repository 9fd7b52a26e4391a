"""Report rules on a few made-up events, with the expected rows worked out by hand."""

import datetime as dt

import pytest

from starmart.operators import activity, plays
from starmart.schema import LOGS_STAGING, SONGS_STAGING

START = dt.datetime(2018, 11, 5, 10)


def table(spark, spec, rows):
    schema = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in spec.columns)
    return spark.createDataFrame([tuple(r.get(c) for c in spec.names) for r in rows], schema)


def event(minutes, user=1, page="NextSong", **more):
    return {"userId": user, "page": page, "ts": None if minutes is None else START + dt.timedelta(minutes=minutes), "level": "free", "sessionId": 1} | more


def test_rows_at_the_same_time_share_a_session(spark):
    rows = [event(0), event(0, page="Home"), event(30), event(61), event(61, page="Home"), event(61), event(None), event(5, user=None)]
    got = activity.sessionize_by_inactivity(table(spark, LOGS_STAGING, rows)).orderBy("session_seq").collect()
    assert [(r.session_seq, r.events, r.plays) for r in got] == [(1, 3, 2), (2, 3, 2)]


def test_near_misses_use_simple_lower_case(spark):
    logs = table(spark, LOGS_STAGING, [event(0, song=" \u039f\u0394\u039f\u03a3", artist="ALPHA"), event(1, song="other", artist="x")])
    songs = table(spark, SONGS_STAGING, [{"title": "\u03bf\u03b4\u03bf\u03c3", "artist_name": "alpha", "song_id": "S", "artist_id": "A"}])
    got = plays.near_miss_matches(logs, songs).collect()
    assert [(r.title, r.plays) for r in got] == [("\u03bf\u03b4\u03bf\u03c3", 1)]


def test_daily_users_count_each_user_once_a_day(spark):
    rows = [event(0), event(0), event(1, user=2, page="Home"), event(60 * 24), event(None, user=3), event(3, user=None)]
    got = [tuple(r) for r in activity.daily_active_users(table(spark, LOGS_STAGING, rows)).collect()]
    assert sorted(got) == [(dt.date(2018, 11, 5), 2, 1, 3), (dt.date(2018, 11, 6), 1, 1, 1)]
