"""Language identification with one Kneser-Ney model of characters per language.

Texts become words of lower-case letters; everything else ends a word. For
each language an interpolated Kneser-Ney model gives the probability of a
letter, or of the word's end, after the up to three letters before it. A text
belongs to the language whose model spends the fewest nats per character on
it (the cross-entropy, which does not depend on the text's length).

All labelled texts are counted in Spark. A sixteenth of them is kept out of the
counts and calibrates the result: it sets the steepness that turns the
cross-entropies into a probability, and how many times a language's usual
cross-entropy a text may cost before it is rejected as being in none of them.

A model is a pair of sorted arrays per order, n-gram hashes and their weights,
found by binary search. ``MOST_GRAMS`` bounds them over all languages, so a
model can always be sent to every task; if a corpus has more, each language's
rarest n-grams go and their weight passes on to the shorter contexts.

Edge cases: a NULL text or one without a letter is ``und`` with score 0 and
not accepted, as is every text if nothing was learnt; training rows with a NULL
text or language are skipped; of equally good languages the first in
alphabetical order wins; a language without calibration texts rejects none.
Repeated rows get equal results; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import by_size
from starmart.storage import saved_rows

ORDER = 4
BITS = 12  # of a symbol in an n-gram's hash; letters below U+0FFF keep symbols of their own
SYMBOLS = 1 << BITS
MOST_GRAMS = 2_000_000
CALIBRATION = 16
REJECTED = 0.001  # share of texts in a learnt language that are beyond its limit
STEEPNESS = [2.0 ** (i / 2) for i in range(21)]
UNKNOWN = "und"
BATCH = 2 << 20


class Level(NamedTuple):
    """One order of a language's model: weights of n-grams, and what each context leaves to shorter ones."""

    grams: np.ndarray
    weights: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    levels: list[list[Level]]
    steepness: float = 1.0
    limits: tuple[float, ...] = ()


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of every code point: 0 for the end of a word, others for letters, upper and lower case alike."""
    table = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            table[point] = 1 + ord(letter.lower()[0]) % (SYMBOLS - 1)
    return table


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of some texts, one for each letter and word end, and how many each text has.

    An n-gram's hash holds its last symbol in the lowest bits. It never reaches
    back over the start of a word, so texts do not influence each other.
    """
    texts = [t or "" for t in texts]
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    symbols = _symbols()[points]
    used = symbols != 0
    used[1:] |= used[:-1].copy()  # of several ends in a row, the first counts
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.concatenate([[0], np.cumsum(used)[ends - 1]]))
    found = symbols[used].astype(np.int64)
    keys, context = found.copy(), found
    inside = np.ones(len(found), bool)
    for i in range(1, ORDER):
        context = np.concatenate([[0], context[:-1]])
        inside &= context != 0
        keys |= np.where(inside, context, 0) << (BITS * i)
    return keys, counts


def _counts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, gram, n): the n-grams of the highest order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1, BATCH):
            rows = pd.DataFrame({"lang": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
            for name, group in rows.groupby("lang"):
                found, n = np.unique(grams(group["text"].to_list())[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), pa.array(found), pa.array(n)], names=["lang", "gram", "n"])

    return docs.select(lang, text).mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _all_levels(top: DataFrame) -> DataFrame:
    """(lang, level, gram, n) of every order.

    Below the highest one, an n-gram counts once for each different symbol
    before it; nothing precedes a word's first letters, so there its
    occurrences count.
    """
    level = top.select("lang", "gram", "n", F.col("n").alias("seen"))
    levels = [level.withColumn("level", F.lit(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1)).alias("gram")
        level = level.groupBy("lang", shorter).agg(F.sum("seen").alias("seen"), F.count(F.lit(1)).alias("n"))
        if order > 1:
            at_start = F.shiftright("gram", BITS * (order - 1)) == 0
            level = level.withColumn("n", F.when(at_start, F.col("seen")).otherwise(F.col("n")))
        levels.append(level.withColumn("level", F.lit(order)))
    union = levels[0]
    for other in levels[1:]:
        union = union.unionByName(other)
    return union.select("lang", "level", "gram", "n")


def _rules(counted: DataFrame, most: int) -> DataFrame:
    """(lang, level, discount, fewest): what a seen n-gram gives up, and how often the kept ones occur."""
    sizes = counted.groupBy("lang", "level", "n").agg(F.count(F.lit(1)).alias("grams"))
    downwards = Window.partitionBy("lang", "level").orderBy(F.desc("n"))
    once, twice = (F.coalesce(F.sum(F.when(F.col("n") == n, F.col("grams"))), F.lit(0)) for n in (1, 2))
    return sizes.withColumn("kept", F.sum("grams").over(downwards)).groupBy("lang", "level").agg(
        ((once + 1) / (once + 2 * twice + 2)).alias("discount"),
        F.coalesce(F.min(F.when(F.col("kept") <= most, F.col("n"))), F.max("n") + 1).alias("fewest"),
    )


def _fit(top: DataFrame, languages: list[str], most_grams: int) -> Model:
    with saved_rows(_all_levels(top)) as counted:
        rules = _rules(counted, most_grams // (ORDER * max(1, len(languages))))
        judged = counted.join(rules, ["lang", "level"]).select(
            "lang", "level", "gram", F.shiftright("gram", BITS).alias("context"), "n",
            F.when(F.col("n") >= F.col("fewest"), F.col("n") - F.col("discount")).alias("given"),
        )
        with saved_rows(judged) as judged:
            contexts = judged.groupBy("lang", "level", "context").agg(F.sum("n").alias("n"), F.sum("given").alias("given"))
            contexts = contexts.where("given IS NOT NULL").toPandas()
            kept = judged.where("given IS NOT NULL").select("lang", "level", "gram", "given").toPandas()
    kept = dict(list(kept.sort_values("gram").groupby(["lang", "level"])))
    contexts = dict(list(contexts.sort_values("context").groupby(["lang", "level"])))
    levels = []
    for name in languages:
        orders = []
        for order in range(1, ORDER + 1):
            if (name, order) not in kept:
                continue
            own, around = kept[name, order], contexts[name, order]
            keys, totals = around["context"].to_numpy(np.int64), around["n"].to_numpy(np.float64)
            found = own["gram"].to_numpy(np.int64)
            weights = own["given"].to_numpy(np.float64) / totals[np.searchsorted(keys, found >> BITS)]
            orders.append(Level(found, weights, keys, 1 - around["given"].to_numpy(np.float64) / totals))
        levels.append(orders)
    return Model(languages, levels, limits=(float("inf"),) * len(languages))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def probabilities(levels: list[Level], wanted: np.ndarray) -> np.ndarray:
    """Interpolated probability of the last symbol of each n-gram after the symbols before it."""
    result = np.full(len(wanted), 1 / SYMBOLS)
    for order, level in enumerate(levels, 1):
        part = wanted & ((1 << BITS * order) - 1)
        result = _look_up(level.grams, level.weights, part, 0.0) + _look_up(level.contexts, level.rest, part >> BITS, 1.0) * result
    return result


def cross_entropies(texts: list[str | None], model: Model) -> np.ndarray:
    """Nats per character of every text (rows) in every language (columns); infinite without letters."""
    keys, counts = grams(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    total = np.zeros((len(texts), len(model.languages)))
    for start in range(0, len(keys), BATCH):  # only a text longer than a batch takes several steps
        part = slice(start, start + BATCH)
        different, places = np.unique(keys[part], return_inverse=True)
        for i, levels in enumerate(model.levels):
            cost = -np.log(probabilities(levels, different))
            total[:, i] += np.bincount(owner[part], cost[places], len(texts))
    lettered = counts > 1  # a text that starts without a letter may hold one lone word end
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(lettered[:, None], total / counts[:, None], np.inf)


def _with_entropies(docs: DataFrame, model: Model, columns: list[str], text: str) -> DataFrame:
    """``columns`` and ``entropies``, one for each language; NULL for texts without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    last = len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, last, BATCH):
            found = cross_entropies(batch.column(last).to_pylist(), shared.value)
            rows = [row if np.isfinite(row).all() else None for row in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:last], pa.array(rows, pa.list_(pa.float64()))], names=[*columns, "entropies"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*columns, text).mapInArrow(run, f"{kinds}, entropies array<double>")


def _calibrated(model: Model, docs: DataFrame, text: str, lang: str) -> Model:
    """The model with its steepness and limits set by labelled texts that it has not seen."""
    names = F.array(*[F.lit(name) for name in model.languages])
    with saved_rows(_with_entropies(docs, model, [lang], text).where("entropies IS NOT NULL")) as judged:
        own = F.element_at("entropies", F.array_position(names, F.col(lang)).cast("int"))
        best = F.array_min("entropies")

        def log_probability(steepness: float):
            others = F.transform("entropies", lambda h: F.exp((best - h) * steepness))
            return (best - own) * steepness - F.log(F.aggregate(others, F.lit(0.0), lambda a, b: a + b))

        fits = judged.agg(*[F.sum(log_probability(s)) for s in STEEPNESS]).first()
        usual = judged.groupBy(lang).agg(F.avg(own).alias("usual"))
        means = dict(map(tuple, usual.collect()))
        beyond = judged.join(usual, lang).agg(F.percentile_approx(own / F.col("usual"), 1 - REJECTED, 10_000)).first()[0]
    if beyond is None:
        return model
    limits = tuple(means[name] * beyond if name in means else float("inf") for name in model.languages)
    return model._replace(steepness=STEEPNESS[int(np.argmax(fits))], limits=limits)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", most_grams: int = MOST_GRAMS) -> Model:
    """Learn every language of the labelled texts."""
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    kept_out = F.pmod(F.xxhash64(text), F.lit(CALIBRATION)) == 0
    found = sorted(map(tuple, rows.groupBy(lang).agg(F.min(kept_out)).collect()))
    if not found:
        return Model([], [])
    only_there = [name for name, all_kept_out in found if all_kept_out]
    kept_out &= ~F.col(lang).isin(only_there)
    languages = [name for name, _ in found]
    model = _fit(_counts(rows.where(~kept_out), text, lang), languages, most_grams)
    learnt = [i for i, levels in enumerate(model.levels) if levels]
    model = Model([languages[i] for i in learnt], [model.levels[i] for i in learnt], limits=tuple(model.limits[i] for i in learnt))
    return _calibrated(model, rows.where(kept_out & F.col(lang).isin(model.languages)), text, lang) if learnt else model


def identify(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score, cross_entropy, accepted) of every text.

    ``lang_pred`` is always the best language; ``accepted`` is false if even
    that one's model finds the text too strange.
    """
    if not model.languages:
        none = F.lit(None).cast("double")
        return docs.select(key, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), none.alias("cross_entropy"), F.lit(False).alias("accepted"))
    names = F.array(*[F.lit(name) for name in model.languages])
    limits = F.array(*[F.lit(limit) for limit in model.limits])
    best = F.array_min("entropies")
    place = F.array_position("entropies", best).cast("int")
    weights = F.transform("entropies", lambda h: F.exp((best - h) * model.steepness))
    return _with_entropies(docs, model, [key], text).select(
        key,
        F.when(best.isNull(), F.lit(UNKNOWN)).otherwise(F.element_at(names, place)).alias("lang_pred"),
        F.coalesce(1 / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)).alias("score"),
        best.alias("cross_entropy"),
        (best.isNotNull() & (best <= F.element_at(limits, place))).alias("accepted"),
    )
