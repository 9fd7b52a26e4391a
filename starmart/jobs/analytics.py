"""Reporting jobs over the staging rows and the song-play fact.

Each job derives staging rows and fact rows from the raw inputs in the same
plan (nothing is written), then runs one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.inputs import fact, parsed_logs, staged_logs, staged_logs_once, staged_songs, staged_songs_once
from starmart.operators import activity, listening, plays, reports, retention, similarity, sketches, spelling, star
from starmart.plans.warehouse import cut_lineage
from starmart.schema import LOGS_STAGING


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.dedupe_events(staged_logs(spark, data_dir))


def _events_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(_events(spark, data_dir))


def late_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded lines filed under a later day than their timestamp, per (file day, event day)."""
    return reports.late_events_report(parsed_logs(spark, data_dir, landing_times=False))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical staging rows (redelivered events) with their number of copies."""
    return activity.duplicate_event_report(staged_logs(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with redelivered copies collapsed to one row each."""
    return _events(spark, data_dir)


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each (song, artist) follows another within a user's app session."""
    return activity.song_transitions(_events_once(spark, data_dir))


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs a user played more than once, with sessions and first and last play."""
    return plays.repeat_listens(fact(spark, data_dir))


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of activity counts per user, as model input."""
    return activity.user_activity_features(_events(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs of the fact table, with their title."""
    return plays.top_songs(fact(spark, data_dir), star.dim_songs(staged_songs(spark, data_dir)))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten artists with the most fact rows, with listeners and name."""
    return plays.top_artists(fact(spark, data_dir), plays.artists_one_per_id(staged_songs(spark, data_dir)))


def top_songs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played songs of each calendar month."""
    return plays.top_songs_by_month(fact(spark, data_dir))


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and listeners per weekday and hour of the time dimension."""
    return plays.plays_by_hour_weekday(fact(spark, data_dir))


def plays_by_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and paid listening per day: fact rows and listeners."""
    return plays.plays_by_level_daily(fact(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users, players and events per day."""
    return activity.daily_active_users(staged_logs(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active and paying users per calendar month."""
    return activity.monthly_active_users(staged_logs(spark, data_dir))


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and listeners per user location string."""
    return plays.plays_by(fact(spark, data_dir), "location")


def plays_by_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and listeners per exact user agent string."""
    return plays.plays_by(fact(spark, data_dir), "user_agent")


def listening_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, seconds listened and distinct songs per user, matched or not."""
    return activity.listening_time_per_user(staged_logs(spark, data_dir))


def users_current_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with the attributes of the latest play."""
    return activity.users_current_level(staged_logs(spark, data_dir))


def artists_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist id with each attribute's most frequent value."""
    return plays.artists_one_per_id(staged_songs(spark, data_dir))


def songplays_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with one-row-per-key user, song, artist and time attributes."""
    logs, songs = staged_logs_once(spark, data_dir), staged_songs_once(spark, data_dir)
    return plays.songplays_enriched(
        star.fact_rows(logs, songs),
        activity.users_current_level(logs),
        star.dim_songs(songs),
        plays.artists_one_per_id(songs),
    )


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played (song, artist) pairs without a catalogue match, with plays and users."""
    return plays.unmatched_plays(staged_logs(spark, data_dir), staged_songs(spark, data_dir))


def match_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plays per day that found their song in the catalogue."""
    return plays.match_rate_by_day(staged_logs(spark, data_dir), staged_songs(spark, data_dir))


def near_miss_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched plays that match a catalogue row ignoring case and outer blanks."""
    return plays.near_miss_matches(staged_logs(spark, data_dir), staged_songs(spark, data_dir))


def ambiguous_catalogue_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """(title, artist name) pairs that carry several song ids."""
    return plays.ambiguous_catalogue_matches(staged_songs(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, events and plays of each logged-in app session."""
    return activity.session_summary(staged_logs(spark, data_dir))


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions derived from event times: a gap over 30 minutes starts a new one."""
    return activity.sessionize_by_inactivity(staged_logs_once(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's subscription level as validity intervals."""
    return activity.user_level_history(staged_logs_once(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: users who viewed upgrade, submitted it, and did both in order."""
    return activity.upgrade_funnel(staged_logs(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who cancelled: when, their level then, first seen and plays before."""
    return activity.churned_users(staged_logs_once(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by first-seen week and how many are active in each later week."""
    return activity.weekly_retention_cohorts(staged_logs_once(spark, data_dir))


def error_events_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests per day, page and status."""
    return activity.error_events_daily(staged_logs(spark, data_dir))


def artist_listener_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners, distinct songs and paid share per artist."""
    return plays.artist_listener_counts(fact(spark, data_dir))


def catalogue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs, artists and mean duration per release year, unknown included."""
    return plays.catalogue_by_year(star.dim_songs(staged_songs(spark, data_dir)))


def approx_listeners_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct listeners per day."""
    return sketches.approx_listeners_per_day(staged_logs(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of played track length."""
    return sketches.approx_length_quantiles(staged_logs(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with at least one percent of all plays, with play counts."""
    return sketches.approx_top_songs(staged_logs(spark, data_dir))


def sample_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One in ten of each user's staging rows, drawn at random."""
    rows = cut_lineage(parsed_logs(spark, data_dir, landing_times=False).where("load_status = 'loaded'"))
    sample = sketches.sample_per_user(rows, "userId", ["file_path", "line_no"])
    return sample.select(*LOGS_STAGING.names)


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined log lines per file day and reason, with the day's share."""
    return reports.quarantine_trend(parsed_logs(spark, data_dir, landing_times=False))


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how many distinct played (song, artist) pairs the catalogue holds."""
    return plays.catalogue_coverage(staged_logs(spark, data_dir), staged_songs(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: inactivity sessions and how many reached a play, a thumbs-up, a playlist add."""
    return activity.session_funnel(staged_logs_once(spark, data_dir))


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (song, artist): plays, skips, and the thumbs and playlist adds that belong to them."""
    return listening.song_feedback(_events_once(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: how many app sessions were open at the same time, when first, and for how long."""
    return listening.concurrent_sessions(staged_logs(spark, data_dir))


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's subscription money split among artists, by total plays and by each subscriber's own."""
    return listening.artist_payout_shares(_events(spark, data_dir), staged_songs_once(spark, data_dir))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every artist the ten artists whose listeners overlap most."""
    return similarity.similar_artists(fact(spark, data_dir))


def lost_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item numbers missing from app sessions: events that never reached the warehouse."""
    return reports.lost_event_gaps(staged_logs(spark, data_dir))


def user_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long users stay after registering, counting those who have not cancelled yet."""
    return retention.user_survival_curve(staged_logs(spark, data_dir))


def cancellation_training_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's state at the start of each week and whether they cancel in the two weeks after."""
    return retention.cancellation_training_weeks(_events_once(spark, data_dir))


def misspelled_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unmatched play the catalogue song it most likely means, typing errors allowed."""
    return spelling.misspelled_plays(staged_logs(spark, data_dir), staged_songs_once(spark, data_dir))
