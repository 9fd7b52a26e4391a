"""Table specifications of the music warehouse.

A ``TableSpec`` holds everything a writer or checker needs to know about a
table: its columns and Spark types, the columns that may never be NULL, the
declared key, the byte width of text columns, and the physical layout the
table is written with (sort column, bucket column).

Two staging tables land the raw JSON; four dimensions and one fact form the
star schema built from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Width, in UTF-8 bytes, of every text column unless a column says otherwise.
DEFAULT_TEXT_WIDTH = 256


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    width: int | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, T.StringType)

    @property
    def max_bytes(self) -> int | None:
        if not self.is_text:
            return None
        return self.width if self.width is not None else DEFAULT_TEXT_WIDTH


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    sort_by: str | None = None
    bucket_by: str | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in self.columns)


S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
L = T.LongType()
TS = T.TimestampNTZType()

LOGS_STAGING = TableSpec(
    "logs_staging",
    (
        Column("artist", S),
        Column("auth", S),
        Column("firstName", S),
        Column("gender", S, width=1),
        Column("itemInSession", I),
        Column("lastname", S),
        Column("length", D),
        Column("level", S),
        Column("location", S),
        Column("method", S),
        Column("page", S),
        Column("registration", D),
        Column("sessionId", I),
        Column("song", S),
        Column("status", I),
        Column("ts", TS),
        Column("userAgent", S),
        Column("userId", I),
    ),
)

SONGS_STAGING = TableSpec(
    "songs_staging",
    (
        Column("num_songs", I),
        Column("artist_id", S),
        Column("artist_latitude", D),
        Column("artist_longitude", D),
        Column("artist_location", S),
        Column("artist_name", S),
        Column("song_id", S),
        Column("title", S),
        Column("duration", D),
        Column("year", I),
    ),
)

USERS = TableSpec(
    "users",
    (
        Column("user_id", I, required=True),
        Column("first_name", S, required=True),
        Column("last_name", S, required=True),
        Column("gender", S, required=True),
        Column("level", S, required=True),
    ),
    key=("user_id",),
    sort_by="user_id",
)

SONGS = TableSpec(
    "songs",
    (
        Column("song_id", S, required=True),
        Column("title", S, required=True),
        Column("artist_id", S, required=True),
        Column("year", I, required=True),
        Column("duration", D, required=True),
    ),
    key=("song_id",),
    sort_by="song_id",
)

ARTISTS = TableSpec(
    "artists",
    (
        Column("artist_id", S, required=True),
        Column("name", S, required=True),
        Column("location", S),
        Column("latitude", D),
        Column("longitude", D),
    ),
    key=("artist_id",),
    sort_by="artist_id",
)

TIME = TableSpec(
    "time",
    (
        Column("start_time", TS, required=True),
        Column("hour", I),
        Column("day", S),
        Column("week", S),
        Column("month", S),
        Column("year", S),
        Column("weekday", S),
    ),
    key=("start_time",),
    sort_by="start_time",
    bucket_by="start_time",
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        Column("songplay_id", L, required=True),
        Column("start_time", TS, required=True),
        Column("user_id", I, required=True),
        Column("level", S, required=True),
        Column("song_id", S, required=True),
        Column("artist_id", S, required=True),
        Column("session_id", I, required=True),
        Column("location", S),
        Column("user_agent", S),
    ),
    key=("songplay_id",),
    sort_by="start_time",
    bucket_by="start_time",
)

# Records a staging load could not load, with the reason.
LOG_QUARANTINE = TableSpec(
    "logs_quarantine",
    (
        Column("file_path", S),
        Column("line_no", I),
        Column("reason", S),
        Column("column_name", S),
        Column("line", S, width=2**31 - 1),
    ),
)
SONG_QUARANTINE = TableSpec(
    "songs_quarantine",
    (
        Column("file_path", S),
        Column("reason", S),
        Column("column_name", S),
    ),
)
QUARANTINE_TABLES = (LOG_QUARANTINE, SONG_QUARANTINE)

STAGING_TABLES = (SONGS_STAGING, LOGS_STAGING)
STAR_TABLES = (USERS, SONGS, ARTISTS, TIME, SONGPLAYS)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {t.name: t for t in ALL_TABLES}

# Order of the post-load row-count check.
AUDIT_ORDER = ("songs_staging", "logs_staging", "users", "songs", "artists", "time", "songplays")
