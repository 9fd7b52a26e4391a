"""Survival, training weeks and lost events on made-up rows; expected rows are worked out by hand."""

import datetime as dt

import pytest

from starmart.operators import reports, retention
from starmart.schema import LOGS_STAGING
from test_listening import rows_of, staging

MONDAY = dt.datetime(2018, 11, 5)
CANCEL = "Cancellation Confirmation"


def on(day, hour=0):
    return MONDAY + dt.timedelta(days=day, hours=hour)


def event(user, ts, page="Home", **more):
    return {"userId": user, "ts": ts, "page": page, **more}


def test_survival_counts_users_only_while_they_are_seen(spark):
    registered = dt.datetime(2018, 11, 1, 12).replace(tzinfo=dt.timezone.utc).timestamp() * 1000

    def seen(user, first, last, page="Home", registration=registered):
        return [event(user, on(first), registration=registration), event(user, on(last), page, registration=None)]

    # Registration was 3.5 days before the first Monday, so day 0 there is day 3.
    events = [
        *seen(1, 0, 2, CANCEL),  # days 3 to 5
        event(1, on(9)),  # seen again after cancelling
        *seen(2, 0, 2),  # leaves unseen on the day that 1 cancels: still at risk
        *seen(3, 3, 5, CANCEL),  # days 6 to 8, not at risk before
        *seen(4, 0, 5),
        *seen(5, 0, 5, CANCEL, registration=None),
        *seen(6, -9, 5, CANCEL),  # first seen before registering
    ]
    assert rows_of(retention.user_survival_curve(staging(spark, LOGS_STAGING, events))) == [
        (5, 3, 1, pytest.approx(2 / 3)),
        (8, 2, 1, pytest.approx(1 / 3)),
    ]


def test_training_weeks_know_nothing_of_the_future(spark):
    events = [
        event(1, on(0), "NextSong", level="free"),
        event(1, on(1), "Thumbs Down", level="free"),
        event(1, on(1), "Roll Advert", level="paid"),
        event(1, on(21), CANCEL),  # a Monday: not before its own week, and within two weeks of the one before
        event(2, on(6, 23), level=None),
        event(2, on(14)),
        event(3, on(35), "NextSong"),  # ends the log: weeks up to day 21 have their two weeks
        event(None, on(7)),
        event(4, on(7)),
    ]
    got = rows_of(retention.cancellation_training_weeks(staging(spark, LOGS_STAGING, events)))
    week = lambda day: on(day).date()
    assert got == [
        (1, week(7), "paid", on(1), 1, 1, 1, 1, 2, False),
        (1, week(14), "paid", on(1), 0, 1, 1, 1, 2, True),
        (1, week(21), "paid", on(1), 0, 1, 1, 1, 2, True),
        (2, week(7), None, on(6, 23), 0, 0, 0, 0, 1, False),
        (2, week(14), None, on(6, 23), 0, 0, 0, 0, 1, False),
        (2, week(21), None, on(14), 0, 0, 0, 0, 2, False),
        (4, week(14), None, on(7), 0, 0, 0, 0, 1, False),
        (4, week(21), None, on(7), 0, 0, 0, 0, 1, False),
    ]


def test_gaps_in_item_numbers(spark):
    def item(session, number, ts):
        return {"sessionId": session, "itemInSession": number, "ts": ts}

    events = [
        item(1, 2, on(0)), item(1, 2, on(1)), item(1, 3, None), item(1, 30_000, on(2)), item(1, 30_002, on(4)), item(1, 30_002, on(3)),
        item(2, 0, on(0)), item(2, 1, on(0)), item(3, -1, on(0)), item(None, 5, on(0)), item(4, None, on(0)),
    ]
    assert rows_of(reports.lost_event_gaps(staging(spark, LOGS_STAGING, events))) == [
        (1, 0, 1, 2, None, on(0)),
        (1, 30_001, 30_001, 1, on(2), on(3)),
        (1, 4, 29_999, 29_996, None, on(2)),
    ]


def test_nothing_logged_gives_no_rows(spark):
    empty = staging(spark, LOGS_STAGING, [])
    for report in (retention.user_survival_curve, retention.cancellation_training_weeks, reports.lost_event_gaps):
        assert report(empty).count() == 0
