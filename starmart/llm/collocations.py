"""Collocation mining: phrases of two or three words that occur together more than their parts suggest.

A phrase with ``a`` occurrences, cut in two parts with ``l`` and ``r``
occurrences, scores ``a * a / (l * r)`` millionths; its weakest cut counts. A
phrase that mostly occurs inside a longer one is left out.

Phrases grow best-first. Words are counted, then pairs of frequent words. A
pair's counts bound the score of every longer phrase that begins with it, since
that phrase cannot occur more often than its beginning: at most ``a / l`` for a
pair with ``a`` occurrences whose first word has ``l``. So only the pairs at the
frontier, whose bound reaches the score of a set number of pairs, are extended.
Every surviving phrase from that score on is then known. A language with too few
of them gets a wider frontier; at the latest all its pairs are extended.

Each step is one pass over the texts, in which a task skips what cannot matter.
It looks phrases up in bit tables of a fixed size (``TABLE_BITS``), indexed by
hash. A clash only counts a phrase needlessly, so results are exact, and what
is sent to the tasks does not grow with the corpus.

Edge cases: a NULL or empty text has no words and a NULL language is ``und``;
phrases do not cross punctuation or line breaks; occurrences that overlap all
count; repeated rows count each time; of equally weak cuts the first counts. A
text of any length is read in parts that end at such breaks. An empty table
gives no phrases. Other columns are not read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import by_size
from starmart.operators.sequence import top_k_per_group
from starmart.storage import save, saved_rows

UNKNOWN = "und"
FEWEST = 10
LIMIT = 2000
COVERED_PERCENT = 50
SCALE = 1_000_000
TABLE_BITS = 1 << 24
PART = 1 << 20  # bytes of text that a task takes at once

_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\n" * 10)
_BREAK = b"\xff"  # stands between pieces; no UTF-8 text holds this byte
_COUNTS = "lang string, phrase string, n long"


def _parts(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The words of some texts, A-Z in lower case, with a break between pieces."""
    data = b"\n".join(texts).lower().translate(_BREAKS)
    start = 0
    while start < len(data):
        stop = data.find(b"\n", start + PART)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].replace(b"\n", b" " + _BREAK + b" ").split()
        start = stop


def _count(rows: DataFrame, count: Callable[[str, list[bytes]], tuple[list, list]]) -> DataFrame:
    """(lang, phrase, n) summed over what ``count`` finds in the words of each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1, PART):
            by_language = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language[lang].append(text)
            for lang, texts in by_language.items():
                for words in _parts(texts):
                    phrases, n = count(lang, words)
                    columns = [pa.array([lang] * len(n), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])

    return rows.mapInArrow(run, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _word_counts(rows: DataFrame) -> DataFrame:
    """Occurrences of every word, and under a NULL phrase those of all words."""

    def count(_: str, words: list[bytes]) -> tuple[list, list]:
        found = Counter(words)
        found.pop(_BREAK, None)
        return [*found, None], [*found.values(), found.total()]

    return _count(rows, count)


# -- bit tables ----------------------------------------------------------------


def _word_hash(word: Column) -> Column:
    return F.xxhash64("lang", word)


def _pair_hash(phrase: str) -> Column:
    """Hash of a pair of words, made from theirs."""
    first, second = (_word_hash(F.split_part(phrase, F.lit(" "), F.lit(i))) for i in (1, 2))
    return first.bitwiseXOR(F.shiftrightunsigned(second, 17))


def _bit_table(rows: DataFrame, value: Column) -> np.ndarray:
    """A table with the bits of all hashes in ``rows`` set; at most ``TABLE_BITS`` reach the driver."""
    bit = value.bitwiseAND(F.lit(TABLE_BITS - 1))
    mask = F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")
    found = rows.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("place")).agg(F.bit_or(mask).alias("bits")).toPandas()
    table = np.zeros(TABLE_BITS >> 6, np.int64)
    table[found["place"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(TABLE_BITS - 1)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _numbered(words: list[bytes]) -> tuple[dict[bytes, int], np.ndarray]:
    """A number for each different word, in order of appearance, and the numbers of all words.

    Nothing here refers to itself, so a worker frees the words of each part at once.
    """
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return numbers, np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def _phrase_counts(rows: DataFrame, size: int, tables: tuple[np.ndarray, ...], wanted: Callable[..., np.ndarray]) -> DataFrame:
    """Occurrences of the phrases of ``size`` words that ``wanted`` picks.

    ``wanted(hashes, *tables)`` gets the hash of every word and tells for each
    phrase, by its first word, whether to count it.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tables)

    def count(lang: str, words: list[bytes]) -> tuple[list, list]:
        numbers, ids = _numbered(words)
        if len(ids) < size:
            return [], []
        seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        hashes = np.array([xxhash.xxh64_intdigest(word, seed) for word in numbers], np.uint64)[ids]
        picked = wanted(hashes, *shared.value)
        inside = ids != numbers.get(_BREAK, -1)
        for i in range(size):
            picked &= inside[i : len(ids) - size + 1 + i]
        starts = np.flatnonzero(picked)
        code = ids[starts]
        for i in range(1, size):
            if i > 1:  # renumbered, so that the codes stay within 64 bits
                code = np.unique(code, return_inverse=True)[1]
            code = code * len(numbers) + ids[starts + i]
        _, first, n = np.unique(code, return_index=True, return_counts=True)
        return [b" ".join(words[at : at + size]) for at in starts[first].tolist()], n

    return _count(rows, count)


def _pairs_of_words(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    known = _is_set(frequent, hashes)
    return known[:-1] & known[1:]


def _longer_phrases(hashes: np.ndarray, frequent: np.ndarray, frontier: np.ndarray, doubtful: np.ndarray) -> np.ndarray:
    """Three words made of two frequent pairs, the first at the frontier or the second in doubt."""
    pairs = hashes[:-1] ^ hashes[1:] >> np.uint64(17)
    known = _is_set(frequent, pairs)
    return known[:-1] & known[1:] & (_is_set(frontier, pairs[:-1]) | _is_set(doubtful, pairs[1:]))


# -- scores --------------------------------------------------------------------


def _score(a: str, left: str, right: str) -> Column:
    """Millionths of ``a * a / (left * right)``, rounded down; exact beyond 64 bits."""
    wide = lambda name: f"CAST({name} AS DECIMAL(20, 0))"
    return F.expr(f"CAST({SCALE} * {wide(a)} * {wide(a)} DIV ({wide(left)} * {wide(right)}) AS BIGINT)")


def _with_count(phrases: DataFrame, part: Column, counts: DataFrame, name: str) -> DataFrame:
    """``phrases`` with the occurrences of one of their parts as ``name``."""
    counts = counts.select("lang", F.col("phrase").alias("_part"), F.col("n").alias(name))
    return phrases.withColumn("_part", part).join(counts, ["lang", "_part"]).drop("_part")


def _word(i: int) -> Column:
    return F.split_part("phrase", F.lit(" "), F.lit(i))


def _first_pair() -> Column:
    return F.concat_ws(" ", _word(1), _word(2))


def _last_pair() -> Column:
    return F.concat_ws(" ", _word(2), _word(3))


def _scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score, bound) of pairs; no longer phrase that begins with one scores above ``bound``."""
    rows = pairs.select("lang", "phrase", F.col("n").alias("a"))
    rows = _with_count(_with_count(rows, _word(1), words, "l"), _word(2), words, "r")
    bound = F.expr(f"CAST({SCALE} * CAST(a AS DECIMAL(20, 0)) DIV l AS BIGINT)")
    return rows.select("*", _score("a", "l", "r").alias("score"), bound.alias("bound"))


def _scored_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases of three words, by their weaker cut."""
    rows = triples.select("lang", "phrase", F.col("n").alias("a"))
    pairs = pairs.select("lang", "phrase", F.col("a").alias("n"))
    for name, part, counts in (("l1", _word(1), words), ("r1", _last_pair(), pairs), ("l2", _first_pair(), pairs), ("r2", _word(3), words)):
        rows = _with_count(rows, part, counts, name)
    cut = lambda i: F.struct(_score("a", f"l{i}", f"r{i}").alias("score"), F.lit(i), F.col(f"l{i}").alias("l"), F.col(f"r{i}").alias("r"))
    return rows.select("lang", "phrase", "a", F.least(cut(1), cut(2)).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _frontier(pairs: DataFrame, goal: int) -> DataFrame:
    """(lang, lowest): the score that ``goal`` of a language's pairs reach, 0 if it has fewer.

    Scores are whole numbers up to a million, which bounds the rows per language.
    """
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"))
    scores = pairs.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("pairs"))
    reached = scores.withColumn("reached", F.sum("pairs").over(best_first)).where(F.col("reached") >= goal)
    return pairs.select("lang").distinct().join(reached.groupBy("lang").agg(F.max("score").alias("lowest")), "lang", "left").fillna(0, "lowest")


def _survivors(rows: DataFrame, words: DataFrame, pairs: DataFrame, lowest: DataFrame, fewest: int) -> DataFrame:
    """Every phrase with at least its language's ``lowest`` score that no longer phrase covers."""
    pairs = pairs.join(lowest, "lang")
    frontier, doubtful = (pairs.where(F.col(c) >= F.col("lowest")) for c in ("bound", "score"))
    tables = tuple(_bit_table(p, _pair_hash("phrase")) for p in (pairs, frontier, doubtful))
    with saved_rows(_phrase_counts(rows, 3, tables, _longer_phrases).where(F.col("n") >= fewest)) as triples:
        inside = F.explode(F.array(_first_pair(), _last_pair())).alias("phrase")
        longer = triples.select("lang", "n", inside).groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
        free = doubtful.join(longer, ["lang", "phrase"], "left").where(
            F.col("inside").isNull() | (100 * F.col("inside") < COVERED_PERCENT * F.col("a"))
        )
        long = _scored_triples(triples, pairs, words).join(lowest, "lang").where(F.col("score") >= F.col("lowest"))
        columns = ["lang", "phrase", "a", "l", "r", "score", "lowest"]
        return save(free.select(*columns).unionByName(long.select(*columns)))


def mine(
    docs: DataFrame, text: str = "text", lang: str = "lang", fewest: int = FEWEST, limit: int = LIMIT, goal: int | None = None
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``limit`` best phrases.

    Only phrases with ``fewest`` occurrences count. ``n`` is the number of words
    in the language. The first frontier reaches down to the score of the
    ``goal``-th pair (twice the limit unless given); results do not depend on it.
    """
    goal = goal or 2 * limit
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), body.alias("text"))
    counted = save(_word_counts(rows).where(F.col("phrase").isNull() | (F.col("n") >= fewest)))
    words = counted.where(F.col("phrase").isNotNull())
    sizes = counted.where(F.col("phrase").isNull()).select("lang", "n")
    frequent = (_bit_table(words, _word_hash(F.col("phrase"))),)
    left = pairs = save(_scored_pairs(_phrase_counts(rows, 2, frequent, _pairs_of_words).where(F.col("n") >= fewest), words))
    settled = []
    while not left.isEmpty():
        lowest = save(_frontier(left, goal))
        found = _survivors(rows.join(lowest, "lang", "left_semi"), words, left, lowest, fewest)
        enough = found.groupBy("lang").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= limit)
        done = save(lowest.join(enough, "lang", "left").where((F.col("lowest") == 0) | F.col("found").isNotNull()).select("lang"))
        settled.append(found.join(done, "lang", "left_semi"))
        left = left.join(done, "lang", "left_anti")
        goal *= 8
    if not settled:
        settled = [pairs.withColumn("lowest", F.lit(0))]
    phrases = settled[0].drop("bound")
    for more in settled[1:]:
        phrases = phrases.unionByName(more)
    best = top_k_per_group(phrases, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], limit, ["phrase"])
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
