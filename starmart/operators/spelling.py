"""Catalogue songs that unmatched plays most likely mean, allowing for typing errors.

Two texts within k edits share a piece: cut one into k + 1 parts, and at least
one part stands unchanged in the other, moved by no more than the edits before
it. Rows are joined on such a part of the title together with one of the artist
name, so only texts that already agree in both are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.plays import normal_text, unmatched_plays

MAX_EDITS = 2
LETTERS_PER_EDIT = 5


def _allowed(length: Column) -> Column:
    """Edits that a text of this length may differ by."""
    return F.least(F.lit(MAX_EDITS), F.floor(length / LETTERS_PER_EDIT)).cast("int")


def _part(text: Column, length: Column, i: int, edits: int, moved: int = 0) -> Column:
    """Key of part ``i`` of a text of ``length`` letters, read ``moved`` letters further on; NULL outside the text."""
    start = F.floor(length * i / (edits + 1)).cast("int")
    size = F.floor(length * (i + 1) / (edits + 1)).cast("int") - start
    inside = (start + moved >= 0) & (start + moved + size <= F.char_length(text))
    return F.when(inside, F.xxhash64(length, F.lit(i), text.substr(start + moved + 1, size)))


def _own_parts(text: Column) -> Column:
    """The keys of a catalogue text: its k + 1 parts."""
    length = F.char_length(text)
    keys = [F.when(_allowed(length) == k, _part(text, length, i, k)) for k in range(MAX_EDITS + 1) for i in range(k + 1)]
    return F.array_compact(F.array(*keys))


def _possible_parts(text: Column) -> Column:
    """The keys that a catalogue text close to this one can have.

    For every length such a text can have, part i may have moved by at most i
    letters, and the rest of the text by at most the k - i edits left.
    """
    keys = []
    for k in range(MAX_EDITS + 1):
        for longer in range(-k, k + 1):
            length = F.char_length(text) - longer
            for i in range(k + 1):
                for moved in range(-i, i + 1):
                    if abs(moved - longer) <= k - i:
                        keys.append(F.when((length >= 0) & (_allowed(length) == k), _part(text, length, i, k, moved)))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def _edits(a: Column, b: Column) -> Column:
    """Edits between two texts; NULL if they are not close."""
    found = F.levenshtein(a, b, MAX_EDITS)
    return F.when((found >= 0) & (found <= _allowed(F.least(F.char_length(a), F.char_length(b)))), found)


def _keyed(rows: DataFrame, parts) -> DataFrame:
    """Rows with texts ``_title`` and ``_artist``, once for each pair of their parts."""
    titles = rows.withColumn("_t", F.explode(parts(F.col("_title"))))
    return titles.withColumn("_a", F.explode(parts(F.col("_artist")))).withColumn("_key", F.xxhash64("_t", "_a")).drop("_t", "_a")


def misspelled_plays(logs: DataFrame, songs: DataFrame) -> DataFrame:
    """For each unmatched (song, artist) the catalogue row with the fewest edits in title and artist name.

    Case and surrounding white space do not count. Both texts must be close: at
    most two edits, and one for every five letters of the shorter text. Ties go
    to the smallest (title, artist_name, song_id).
    """
    named = F.col("song").isNotNull() & F.col("artist").isNotNull()
    played = unmatched_plays(logs, songs).where(named).select(
        "song", "artist", "plays", normal_text(F.col("song")).alias("_title"), normal_text(F.col("artist")).alias("_artist")
    )
    complete = F.col("song_id").isNotNull() & F.col("title").isNotNull() & F.col("artist_name").isNotNull()
    catalogue = (
        songs.where(complete)
        .groupBy(normal_text(F.col("title")).alias("_title"), normal_text(F.col("artist_name")).alias("_artist"))
        .agg(F.min(F.struct("title", "artist_name", "song_id")).alias("found"))
    )
    other = _keyed(catalogue, _own_parts).withColumnsRenamed({"_title": "_title2", "_artist": "_artist2"})
    edits = _edits(F.col("_title"), F.col("_title2")) + _edits(F.col("_artist"), F.col("_artist2"))
    best = (
        _keyed(played, _possible_parts)
        .join(other, "_key")
        .withColumn("edits", edits)
        .where(F.col("edits").isNotNull())
        .groupBy("song", "artist", "plays")
        .agg(F.min(F.struct("edits", "found")).alias("best"))
    )
    return best.select("song", "artist", "best.found.title", "best.found.artist_name", "best.found.song_id", "best.edits", "plays")
