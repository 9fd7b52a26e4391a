"""Text scoring with a hierarchical Pitman-Yor model of word pairs, words and letters.

Each word of the training texts is a customer in the restaurant of the word
before it. When it opens a new table there, it becomes a customer of the
restaurant without context, which all of them share. When it opens a new table
there too, it is spelled out, and its letters become
customers of letter restaurants: one for each pair of letters before, whose
parent is the restaurant of the last letter alone, whose parent is the
restaurant without context. A word is thus known by what it follows, a new pair
by its word's count, a rare word by its spelling too. All words that training did not see are one word of
the vocabulary, with the probability of everything else that could be spelled.

A sweep seats the customers anew, pair by pair and word by word in Spark, given
all other tables and the current probabilities below; the tables' letters are
summed over the corpus and seated the same way. A pair seen once always has one
table, so only the repeated pairs take part. Letter counts are bounded by the
alphabet (257 symbols, three at a time), word and pair counts stay distributed. After
``BURN_IN`` sweeps the predictive probabilities are averaged.

Tokens are a text's words with A-Z in lower case, then one end, which is the
empty word, which also stands before the first. A text's score is the sum of its
words' scores without context, of the weights at which the words before them
fall back to that, and of the gains of the pairs that training saw. The words
and pairs with at least one in ``COMMON_SHARE`` of all tokens are sent to every
task, which bounds their number; the others meet their scores in a join. Words
are matched in pairs by 64-bit hashes.

Edge cases: a NULL or empty text is just its end; rows with a NULL key train
the model; repeated rows count each time; with no training text all
probability comes from an even spelling model.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.storage import drop, save

SWEEPS = 6
BURN_IN = 2
COMMON_SHARE = 1_000_000
STRENGTH = 1.0
LETTER_DISCOUNT = 0.5

#: The strength after a word is learnt from this start, in so many steps a sweep and up to a limit.
FIRST_STRENGTH = 100.0
STRENGTH_STEPS = 4
MOST_STRENGTH = 1e6

#: Letters are bytes; this symbol stands before a word and ends it.
EDGE = 256
LETTERS = 257
_SPACE = 32

#: Distinct words that a task counts before it passes its counts on.
_HELD_WORDS = 1_000_000

#: Tokens whose pairs a task holds before it passes their counts on.
_HELD_TOKENS = 2_000_000

#: Seed of Spark's ``xxhash64``, and how far the second hash of a pair is turned.
_HASH_SEED = 42
_TURN = 21


class Spelling(NamedTuple):
    """Letter probabilities: ``backoff`` of each letter pair to ``single``, plus ``extra`` at the triples ``keys``."""

    keys: np.ndarray
    extra: np.ndarray
    backoff: np.ndarray
    single: np.ndarray

    def table(self) -> np.ndarray:
        """Probability of each letter after each pair of letters."""
        full = (self.backoff.reshape(LETTERS, LETTERS, 1) * self.single).astype(np.float32).ravel()
        full[self.keys] += self.extra
        return full


class Model(NamedTuple):
    """``words`` has word, score and base: log10 probabilities without context, under the model and by count alone.

    Its ``backoff`` is the log10 weight of ``score`` for what follows the word.
    ``pairs`` has pair and gain: what log10 the pair adds to that. ``unseen_score`` and ``unseen_base`` are those of any word that training
    did not see; ``common`` is true in ``words`` and ``pairs`` for the most frequent ones.
    """

    words: DataFrame
    pairs: DataFrame
    unseen_score: float
    unseen_base: float
    n_tokens: int


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, then the empty word for its end."""
    return [*(text or "").encode().lower().split(), b""]


def _hashes(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word before each token of a text, and of the token."""
    own = np.fromiter(map(xxh64_intdigest, found, repeat(_HASH_SEED)), np.uint64, len(found))
    return np.roll(own, 1), own  # the end also stands before the first word


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before ^ ((word << np.uint64(_TURN)) | (word >> np.uint64(64 - _TURN)))).view(np.int64)


def _pair_key(before: str, word: str) -> Column:
    """The same key as ``_pair_keys`` gives."""
    turned = F.shiftleft(word, _TURN).bitwiseOR(F.shiftrightunsigned(word, 64 - _TURN))
    return F.col(before).bitwiseXOR(turned)


def _triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Index of each letter after its two predecessors, and where each word starts."""
    letters = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.int64)
    letters[letters == _SPACE] = EDGE
    last = np.concatenate(([EDGE], letters[:-1]))
    second = np.concatenate(([EDGE], last[:-1]))
    second[last == EDGE] = EDGE
    ends = np.flatnonzero(letters == EDGE)
    return (second * LETTERS + last) * LETTERS + letters, np.concatenate(([0], ends[:-1] + 1))


def spelled(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """log10 of each word's probability to be spelled like this."""
    triples, starts = _triples(words)
    return np.add.reduceat(np.log10(table[triples], dtype=np.float64), starts)


def _seated(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Tables that ``customers`` of one dish open, and the log weight of the draw.

    ``fresh`` is the weight of a new table. Customers enter one by one; beyond
    twenty they enter in groups of a twentieth of those seated.
    """
    tables, seated, weight = np.ones(len(customers)), np.ones(len(customers)), np.zeros(len(customers))
    left = np.flatnonzero(customers > 1)
    while len(left):
        group = np.minimum(np.maximum(1, seated[left] // 20), customers[left] - seated[left])
        total = fresh[left] + seated[left] - discount * tables[left]
        weight[left] += group * np.log(total)
        tables[left] += rng.binomial(group.astype(np.int64), fresh[left] / total)
        seated[left] += group
        left = left[seated[left] < customers[left]]
    return tables, weight


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Number of tables of each dish, drawn given all others (Metropolis within Gibbs)."""
    tables, weight = _seated(customers, fresh, discount, rng)
    again, its_weight = _seated(customers, fresh, discount, rng)
    better = np.log(rng.random(len(tables))) < its_weight - weight
    return np.where(better, again, tables)


def letter_sweep(keys: np.ndarray, counts: np.ndarray, before: Spelling, rng: np.random.Generator) -> Spelling:
    """Seat all letters anew, from the longest context to the shortest, and return the new probabilities."""
    d, pairs, last, letter = LETTER_DISCOUNT, keys // LETTERS, keys // LETTERS % LETTERS, keys % LETTERS
    single = before.single

    def restaurant(context: np.ndarray, n: np.ndarray, parent: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables by row, then each context's weight of its parent and its total."""
        dishes = np.bincount(context, minlength=size)
        tables = seat(n, (STRENGTH + d * dishes[context]) * parent, d, rng)
        total = STRENGTH + np.bincount(context, n, size)
        return tables, (STRENGTH + d * np.bincount(context, tables, size)) / total, total

    t2, backoff, total2 = restaurant(pairs, counts, single[last, letter], LETTERS**2)
    inner = np.bincount(last * LETTERS + letter, t2, LETTERS**2)
    some = np.flatnonzero(inner)
    even = np.full(LETTERS, 1 / LETTERS)
    root = np.bincount(some % LETTERS, minlength=LETTERS) + even
    t1, backoff1, total1 = restaurant(some // LETTERS, inner[some], (root / root.sum())[some % LETTERS], LETTERS)
    top = np.bincount(some % LETTERS, t1, LETTERS)
    used = np.flatnonzero(top)
    t0, backoff0, total0 = restaurant(np.zeros(len(used), np.int64), top[used], even[used], 1)
    p0 = backoff0[0] * even
    p0[used] += (top[used] - d * t0) / total0[0]
    p1 = backoff1[:, None] * p0
    p1[some // LETTERS, some % LETTERS] += (inner[some] - d * t1) / total1[some // LETTERS]
    return Spelling(keys, ((counts - d * t2) / total2[pairs]).astype(np.float32), backoff, p1)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over a table with one text column."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
                if len(counts) > _HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pair_counts(texts: DataFrame) -> DataFrame:
    """(before, word, n): hashes of each word and the one before it, over a table with one text column."""

    def rows(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        before, word = (np.concatenate([np.empty(0, np.uint64), *side]) for side in (zip(*held) if held else ((), ())))
        _, first, n = np.unique(_pair_keys(before, word), return_index=True, return_counts=True)
        columns = [pa.array(side[first].view(np.int64)) for side in (before, word)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n.astype(np.int64))], names=["before", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(_hashes(tokens(text.as_py())))
                size += len(held[-1][0])
                if size > _HELD_TOKENS:
                    yield rows(held)
                    held, size = [], 0
        yield rows(held)

    return texts.mapInArrow(run, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))


def _discount(customers: DataFrame) -> float:
    """The discount that the numbers of dishes with one and with two customers suggest."""
    once, twice = customers.agg(*(F.count(F.when(F.col("n") == k, 1)) for k in (1, 2))).first()
    return min(0.9, max(0.1, once / max(1, once + 2 * twice)))


def _digamma(x: Column) -> Column:
    return F.log(x + 2.5) + 1 / (24 * (x + 2.5) ** 2) - 1 / x - 1 / (x + 1) - 1 / (x + 2)


def _strength(words: DataFrame, discount: float, strength: float) -> float:
    """The strength of the restaurants after a word that makes their tables likeliest, approached from ``strength``.

    Where the word before says little about the next, it grows, and the
    probabilities without context count for more.
    """
    busy = words.where("count > 1")
    for _ in range(STRENGTH_STEPS):
        ratio = F.lit(strength / discount)
        new = F.sum(ratio * (_digamma(ratio + F.col("opened")) - _digamma(ratio + 1)))
        old = F.sum(_digamma(F.col("count") + strength) - _digamma(F.lit(strength + 1)))
        opened, possible = busy.agg(new, old).first()
        if possible:
            strength = min(MOST_STRENGTH, max(1e-3, opened / possible))
    return strength


def _weighed(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` with p of their word and fresh of the word before.

    ``words`` has id, p, the probability without context, fresh, the weight of
    a new table after the word, and common. The common words, at most
    ``COMMON_SHARE``, are sent to every task, so only pairs with another word
    are shuffled.
    """
    p, fresh = words.select(F.col("id").alias("word"), "p", "common"), words.select(F.col("id").alias("before"), "fresh", "common")
    common = [F.broadcast(side.where("common").drop("common")) for side in (p, fresh)]
    met = pairs.join(common[0], "word", "left").join(common[1], "before", "left")
    others = met.where("p IS NULL OR fresh IS NULL").drop("p", "fresh").join(p.drop("common"), "word").join(fresh.drop("common"), "before")
    return met.where("p IS NOT NULL AND fresh IS NOT NULL").unionByName(others)


def _seat_pairs(pairs: DataFrame, words: DataFrame, discount: float, seed: int, draws: int) -> DataFrame:
    """(before, word, n, tables): the pairs with their mean tables over ``draws``, given ``words`` as for ``_weighed``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            n, weight = batch.column(2).to_numpy().astype(np.float64), batch.column(3).to_numpy()
            tables = sum(seat(n, weight, discount, rng) for _ in range(draws)) / draws
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tables)], names=["before", "word", "n", "tables"])

    rows = _weighed(pairs, words).select("before", "word", "n", (F.col("fresh") * F.col("p")).alias("weight"))
    return rows.mapInArrow(run, "before long, word long, n long, tables double")


def _with_customers(words: DataFrame, seats: DataFrame) -> DataFrame:
    """Add the tables of ``seats`` to ``n``, where they serve the word, and to ``opened``, where they follow it."""
    none = F.lit(0.0)
    sides = F.array(
        F.struct(F.col("word").alias("id"), F.col("tables").alias("served"), none.alias("more")),
        F.struct(F.col("before").alias("id"), none.alias("served"), F.col("tables").alias("more")),
    )
    sums = seats.select(F.inline(sides)).groupBy("id").agg(F.sum("served").alias("served"), F.sum("more").alias("more"))
    return words.join(sums, "id", "left").select(
        "word", "id", "count", (F.col("n") + F.coalesce("served", none)).alias("n"), (F.col("opened") + F.coalesce("more", none)).alias("opened")
    )


def _seat_words(words: DataFrame, spelling: Spelling, fresh: float, discount: float, seed: int, draws: int) -> DataFrame:
    """``words`` with tables, their mean number over ``draws``, and fresh, the weight of one more."""
    shared = words.sparkSession.sparkContext.broadcast(spelling)
    names = [*words.columns, "tables", "fresh"]
    word, n = words.columns.index("word"), words.columns.index("n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.table()
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            if batch.num_rows:
                weight = fresh * 10.0 ** spelled(batch.column(word).to_pylist(), table)
                tables = sum(seat(batch.column(n).to_numpy(), weight, discount, rng) for _ in range(draws)) / draws
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables), pa.array(weight)], names=names)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    return words.mapInArrow(run, f"{kinds}, tables double, fresh double")


def _letter_customers(words: DataFrame) -> DataFrame:
    """(triple, n): letters of all words, once for each of the word's tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                triples, starts = _triples(batch.column(0).to_pylist())
                lengths = np.diff(np.append(starts, len(triples)))
                keys, where = np.unique(triples, return_inverse=True)
                sums = np.bincount(where, np.repeat(batch.column(1).to_numpy(), lengths))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], names=["triple", "n"])

    return words.select("word", "tables").mapInArrow(run, "triple long, n double").groupBy("triple").agg(F.sum("n").alias("n"))


def train(texts: DataFrame, seed: int = 0) -> Model:
    """Learn from every text of a table with one text column."""
    counted, pairs = save(word_counts(texts)), save(pair_counts(texts))
    n_tokens, n_words = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    start = counted.select("word", F.xxhash64("word").alias("id"), F.col("n").alias("count"), F.lit(0.0).alias("n"), F.lit(0.0).alias("opened"))
    once, repeated = pairs.where("n = 1").withColumn("tables", F.lit(1.0)), pairs.where("n > 1")
    settled = save(_with_customers(start, once))
    state = save(_with_customers(settled, repeated.withColumn("tables", F.lit(1.0))))
    discount, pair_discount = _discount(state), _discount(pairs)
    even = np.full((LETTERS, LETTERS), 1 / LETTERS)
    spelling = Spelling(np.empty(0, np.int64), np.empty(0, np.float32), np.ones(LETTERS**2), even)
    n_tables, strength, kept = float(n_words), FIRST_STRENGTH, []
    rng = np.random.default_rng(seed)

    def seated_words(seed: int, draws: int) -> tuple[DataFrame, Column, float, float]:
        """The words with their tables, p over them, all tables, and the probability of any unseen word."""
        fresh = STRENGTH + discount * n_tables
        seats = save(_seat_words(state, spelling, fresh, discount, seed, draws))
        sums = seats.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in ("n", "tables", "fresh"))).first()
        total, grown = STRENGTH + sums[0], (STRENGTH + discount * sums[1]) / fresh  # the new tables change the weight of more
        p = (F.col("n") - F.lit(discount) * F.col("tables") + F.lit(grown) * F.col("fresh")) / F.lit(total)
        return seats, p, sums[1], grown * max(fresh - sums[2], fresh * 1e-9) / total

    common = F.col("count") * COMMON_SHARE >= n_tokens

    def beside(words: DataFrame, p: Column) -> DataFrame:
        """What the seating of pairs needs of each word."""
        return words.select("id", p.alias("p"), (strength + pair_discount * F.col("opened")).alias("fresh"), common.alias("common"))

    for sweep in range(SWEEPS if n_words else 0):
        words, p, n_tables, _ = seated_words(seed + sweep, 1)
        letters = _letter_customers(words).orderBy("triple").toPandas()
        spelling = letter_sweep(letters["triple"].to_numpy(), letters["n"].to_numpy(), spelling, rng)
        if sweep >= BURN_IN:
            kept.append(spelling)
        seats = save(_seat_pairs(repeated, beside(words, p), pair_discount, seed + sweep, 1))
        drop(state, words)
        state = save(_with_customers(settled, seats))
        drop(seats)
        strength = _strength(state, pair_discount, strength)
    if kept:  # every sweep has the same triples, as each word has a table at least
        spelling = Spelling(kept[0].keys, *(np.mean([getattr(s, part) for s in kept], axis=0) for part in Spelling._fields[1:]))
    words, p, _, unseen = seated_words(seed + SWEEPS, SWEEPS - BURN_IN)
    seats = save(_seat_pairs(repeated, beside(words, p), pair_discount, seed + SWEEPS, SWEEPS - BURN_IN))
    opened = _with_customers(settled, seats).select("id", (strength + pair_discount * F.col("opened")).alias("fresh"))
    base_total = n_tokens + 0.5 * (n_words + 1)
    final = save(words.select("word", "id", "count", p.alias("p")).join(opened, "id"))
    scored = final.select(
        "word",
        F.log10("p").alias("score"),
        F.log10(F.col("fresh") / (F.col("count") + strength)).alias("backoff"),
        F.log10((F.col("count") + 0.5) / F.lit(base_total)).alias("base"),
        common.alias("common"),
    )
    weighed = _weighed(seats.unionByName(once), final.select("id", "p", "fresh", common.alias("common")))
    gain = F.log10(1 + (F.col("n") - pair_discount * F.col("tables")) / (F.col("fresh") * F.col("p")))
    gains = save(weighed.select(_pair_key("before", "word").alias("pair"), gain.alias("gain"), (F.col("n") * COMMON_SHARE >= n_tokens).alias("common")))
    drop(counted, pairs, settled, state, words, seats)
    return Model(scored, gains, math.log10(unseen), math.log10(0.5 / base_total), n_tokens)


def _parts(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document with the sums over its common words and pairs, and one for each other word and pair in it.

    Columns: key, row, n_tokens, known, score, base, word, pair; ``word`` and
    ``pair`` are NULL in a document's own row, and the others have only ``row``
    and one of them.
    """
    table = model.words.where("common").toPandas()
    places = dict(zip(map(bytes, table["word"]), range(len(table))))
    pairs = model.pairs.where("common").orderBy("pair").toPandas()
    scores = (table["score"] + table["backoff"]).to_numpy()
    common_pairs = np.append(pairs["pair"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(pairs["gain"].to_numpy(np.float64), 0.0)
    shared = docs.sparkSession.sparkContext.broadcast((places, scores, table["base"].to_numpy(), *common_pairs))
    key = docs.columns[0]
    names = ["key", "row", "n_tokens", "known", "score", "base", "word", "pair"]

    def others(batch: pa.RecordBatch, rows: pa.Array, words: pa.Array, pairs: pa.Array) -> pa.RecordBatch:
        own = [pa.nulls(len(rows), kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
        return pa.RecordBatch.from_arrays([pa.nulls(len(rows), batch.column(0).type), rows, *own, words, pairs], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, scores, bases, keys, gains = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            heads, rare, rare_pairs, owners = [], [], [], []
            for text in batch.column(1):
                found = tokens(text.as_py())
                at = np.fromiter(map(places.get, found, repeat(-1)), np.int64, len(found))
                rare += [(row, found[i]) for i in np.flatnonzero(at < 0)]
                at = at[at >= 0]
                pairs = _pair_keys(*_hashes(found))
                place = np.searchsorted(keys, pairs)
                met = keys[place] == pairs
                rare_pairs.append(pairs[~met])
                owners.append(np.full(len(rare_pairs[-1]), row))
                heads.append((row, len(found), len(at), float(scores[at].sum() + gains[place[met]].sum()), float(bases[at].sum())))
                row += 1
            own = [pa.array(column) for column in zip(*heads)] if heads else [pa.array([], t) for t in ("i8", "i8", "i8", "f8", "f8")]
            none = [pa.nulls(len(heads), kind) for kind in (pa.binary(), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *own, *none], names=names)
            if rare:
                yield others(batch, *map(pa.array, zip(*rare)), pa.nulls(len(rare), pa.int64()))
            if owners:
                rows = np.concatenate(owners)
                yield others(batch, pa.array(rows), pa.nulls(len(rows), pa.binary()), pa.array(np.concatenate(rare_pairs)))

    kind = docs.schema[key].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, row long, n_tokens long, known long, score double, base double, word binary, pair long")


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_tokens, n_known, base_score and score, both log10 probabilities."""
    parts = save(_parts(docs.select(key, text), model))
    rare = parts.where("word IS NOT NULL").select("row", "word")
    found = rare.join(model.words.where("NOT common"), "word", "left").groupBy("row")
    more = found.agg(
        F.count("score").alias("more_known"),
        F.sum(F.coalesce(F.col("score") + F.col("backoff"), F.lit(model.unseen_score))).alias("more_score"),
        F.sum(F.coalesce("base", F.lit(model.unseen_base))).alias("more_base"),
    )
    rare_pairs = parts.where("pair IS NOT NULL").select("row", "pair")
    gains = rare_pairs.join(model.pairs.where("NOT common"), "pair").groupBy("row").agg(F.sum("gain").alias("gain"))
    return (
        parts.where("n_tokens IS NOT NULL")
        .join(more, "row", "left")
        .join(gains, "row", "left")
        .select(
            F.col("key").alias(key),
            "n_tokens",
            (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
            (F.col("score") + F.coalesce("more_score", F.lit(0.0)) + F.coalesce("gain", F.lit(0.0))).alias("score"),
        )
    )
