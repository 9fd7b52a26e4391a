"""Misspelled plays against a comparison of every play with every catalogue row."""

import random

from starmart.operators import spelling
from starmart.schema import LOGS_STAGING, SONGS_STAGING
from test_listening import staging


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def close(a, b):
    a, b = a.strip().lower(), b.strip().lower()
    n = edits(a, b)
    return n if n <= min(2, min(len(a), len(b)) // 5) else None


def by_hand(played, catalogue):
    found = {}
    for song, artist in played:
        if song is None or artist is None or any((song, artist) == row[:2] for row in catalogue):
            continue
        for title, name, song_id in catalogue:
            if None in (title, name, song_id):
                continue
            t, a = close(song, title), close(artist, name)
            if t is not None and a is not None:
                found.setdefault((song, artist), []).append((t + a, title, name, song_id))
    return {key: min(rows) for key, rows in found.items()}


def test_equal_to_comparing_everything(spark):
    draw = random.Random(3)

    def mistype(text):
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(text) + 1)
            text = text[:at] + draw.choice(["", "a", "é", "b漢"]) + text[at + draw.randrange(2):]
        return text

    word = lambda least: "".join(draw.choice("abé漢 ") for _ in range(draw.randrange(least, 16))).strip() or "a"
    catalogue = [(word(1), word(4), f"SO{i % 290}") for i in range(300)]
    played = [(mistype(t), mistype(a).upper()) for t, a, _ in catalogue for _ in range(4)] + [(t + " ", a) for t, a, _ in catalogue]
    catalogue += [("Dawn", None, "SO1"), (None, "Alpha", "SO2"), ("Long enough", "Long enough", None), ("", "", "SO3")]
    played += [("Dawn", None), (None, "Alpha"), ("Long enouhg", "Long enough"), (" ", ""), ("", "a")]
    logs = [{"page": "NextSong", "song": s, "artist": a} for s, a in played] + [{"page": "Home", "song": "Dawn", "artist": "Alpha"}]
    songs = [{"title": t, "artist_name": a, "song_id": i} for t, a, i in catalogue]
    rows = spelling.misspelled_plays(staging(spark, LOGS_STAGING, logs), staging(spark, SONGS_STAGING, songs)).collect()
    want = by_hand(set(played), catalogue)
    assert {(r.song, r.artist): (r.edits, r.title, r.artist_name, r.song_id) for r in rows} == want
    assert len(rows) == len(want) > 500 and {r.edits for r in rows} == {0, 1, 2, 3, 4}
    assert {(r.song, r.artist): r.plays for r in rows} == {key: played.count(key) for key in want}
