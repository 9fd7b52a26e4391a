"""DuckDB statements of what the jobs return, for checking them independently.

Each ``sql/<job>.sql`` file states one job's result over the raw landing
tables (``event_lines``, ``song_files``, ``log_jsonpaths``). They share the
staging parse of ``operators/*_parsed.sql`` and the plain star-schema
definitions below, so a file only says what is particular to its job.
"""

from __future__ import annotations

from importlib import resources

from starmart.schema import LOGS_STAGING, SONGS_STAGING

_STAR = """
users AS (
  SELECT DISTINCT userId AS user_id, firstName AS first_name, lastname AS last_name, gender, level
  FROM logs_staging WHERE page = 'NextSong' AND userId IS NOT NULL),
songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM songs_staging WHERE song_id IS NOT NULL),
artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM songs_staging WHERE artist_id IS NOT NULL),
"time" AS (
  SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS VARCHAR) AS day,
         CAST(weekofyear(start_time) AS VARCHAR) AS week, CAST(month(start_time) AS VARCHAR) AS month,
         CAST(year(start_time) AS VARCHAR) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
  FROM (SELECT DISTINCT ts AS start_time FROM logs_staging WHERE ts IS NOT NULL) d),
fact AS (
  SELECT l.ts AS start_time, l.userId AS user_id, l.level, s.song_id, s.artist_id, l.sessionId AS session_id,
         l.location, l.userAgent AS user_agent
  FROM logs_staging l JOIN songs_staging s ON l.song = s.title AND l.artist = s.artist_name
  WHERE l.page = 'NextSong')
"""


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text()


def base_ctes() -> str:
    """The shared CTEs: parsed and staged log and songs, dimensions, fact."""
    log = _read("starmart.operators", "log_lines_parsed.sql")
    song = _read("starmart.operators", "song_files_parsed.sql")
    logs_cols = ", ".join(LOGS_STAGING.names)
    songs_cols = ", ".join(SONGS_STAGING.names)
    return (
        f"logs_parsed AS (\n{log}),\n"
        f"logs_staging AS (SELECT {logs_cols} FROM logs_parsed WHERE load_status = 'loaded'),\n"
        f"songs_parsed AS (\n{song}),\n"
        f"songs_staging AS (SELECT {songs_cols} FROM songs_parsed WHERE load_status = 'loaded'),\n"
        + _STAR
    )


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files("starmart.jobs").joinpath("sql").iterdir() if p.name.endswith(".sql")
    )


def compose(body: str) -> str:
    """A full DuckDB statement from a job's own SQL and the shared CTEs."""
    body = body.strip()
    if body[:4].upper() == "WITH":
        return "WITH " + base_ctes() + ",\n" + body[4:].lstrip()
    return "WITH " + base_ctes() + "\n" + body


def statement(job: str) -> str:
    """The full DuckDB statement for a job."""
    return compose(_read("starmart.jobs", f"sql/{job}.sql"))
