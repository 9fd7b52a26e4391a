"""Collocations against counts of all phrases made in plain Python."""

import gc
import random
import re
from collections import Counter

import pytest

from starmart.llm import collocations


def by_hand(rows, fewest, limit):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c < "\x80" else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    result = set()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        kept = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in phrases.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:limit], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return result


def made_up_texts(seed):
    """Texts of few words, so that phrases repeat, tie and contain each other."""
    draw = random.Random(seed)
    words = ["New", "york", "city", "é", "Île", "漢字", "a", "b", "b", "x y", "\x00", "ÉT"]
    glue = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", " ! "]
    rows = [(draw.choice(["en", "en", "fr", None]), "".join(draw.choice(words) + draw.choice(glue) for _ in range(draw.randrange(60)))) for _ in range(120)]
    return rows + [("en", "new york city hall")] * 12 + [("de", None), ("de", ""), ("de", "ein Wort")]


@pytest.mark.parametrize("fewest, limit, goal", [(3, 2000, None), (3, 15, 4), (10, 5, 5)])
def test_equals_counting_every_phrase(spark, fewest, limit, goal):
    rows = made_up_texts(limit)
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int")
    got = {tuple(r) for r in collocations.mine(docs, fewest=fewest, limit=limit, goal=goal).collect()}
    assert got == by_hand(rows, fewest, limit)


def test_a_text_longer_than_a_part(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PART", 50)
    rows = [t.encode() for _, t in made_up_texts(1) if t]
    whole = b"\n".join(rows)
    words = [w for part in collocations._parts([whole]) for w in part]
    monkeypatch.undo()
    assert words == next(collocations._parts([whole]))


def test_numbered_words_are_freed_at_once():
    gc.collect()
    gc.disable()
    try:
        numbers, ids = collocations._numbered([b"a", b"b", b"a"])
        assert (numbers, ids.tolist()) == ({b"a": 0, b"b": 1}, [0, 1, 0])
        del numbers, ids
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**13 + 7, 3 * 10**13 + 1, 2 * 10**13 + 3), (3, 7, 11)]
    got = spark.createDataFrame(rows, "a long, l long, r long").select(collocations._score("a", "l", "r")).collect()
    assert [r[0] for r in got] == [10**6 * a * a // (left * right) for a, left, right in rows]


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    best = collocations.mine(odd_documents, fewest=3).collect()
    assert ("en", "word word word", 29_998) in {(r.lang, r.phrase, r.a) for r in best}
    assert collocations.mine(no_documents).count() == 0
