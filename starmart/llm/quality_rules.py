"""Quality rules: one table of thresholds, compiled into one Spark projection.

``RULES`` lists, for each measure of a text, the range a document must keep
to. ``assess`` turns the table into a single column expression of built-in
functions, so a corpus is judged in the scan that reads it: no shuffle, no
Python, no second pass.

Edge cases: a NULL or empty text has no words and fails; a text of one endless
word or line is judged like any other; equal texts get equal verdicts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import let, words

WINDOW = 8

#: Very frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it for on "
    "der die und das den von zu mit ist ein nicht sich "
    "le la les de et un une est que dans pour pas "
    "el los las y en con por una del se no su"
).split()

SYMBOLS = "#*$%&|<>"


class Rule(NamedTuple):
    """A measure must lie between ``least`` and ``most``; None leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=20),
    Rule("repeat_share", most=0.30),
    Rule("mean_word_chars", least=2, most=20),
    Rule("symbols_per_word", most=0.25),
    Rule("n_stop_words", least=1),
    Rule("dup_line_share", most=0.50),
)

#: Counts that a report lists beside the verdict.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words")

#: The measures whose rules make a document fail outright.
BASE_MEASURES = ("n_words", "repeat_share")


def _covered(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs more than once.

    Window i covers the words i to i + 7. The windows are sorted by hash, so
    equal ones are neighbours; the covered words are the union of intervals.
    """

    def repeated(pairs: Column) -> Column:
        same = lambda e, other: e["hash"].eqNullSafe(other["hash"])
        return F.filter(pairs, lambda e, i: same(e, F.get(pairs, i - 1)) | same(e, F.get(pairs, i + 1)))

    def union(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    starts = let(pairs, lambda p: F.sort_array(F.transform(repeated(p), lambda e: e["at"])))
    return let(starts, union)


def n_repeat_words(word_list: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text, the first included.

    Windows are compared by a 64-bit hash made of their words' hashes.
    """

    def paired(hashes: Column, apart: int) -> Column:
        """Hash of each entry with the one ``apart`` places on: runs of twice the length."""
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))

    def windows(hashed: Column) -> Column:
        eights = let(paired(hashed, 1), lambda twos: let(paired(twos, 2), lambda fours: paired(fours, 4)))
        return F.slice(eights, F.lit(1), F.size(hashed) - (WINDOW - 1))

    def count(found: Column) -> Column:
        unique = F.size(F.array_distinct(found)) == F.size(found)
        return F.when(unique, F.lit(0).cast("long")).otherwise(_covered(found))

    enough = F.size(word_list) > WINDOW
    hashed = F.transform(word_list, lambda w: F.xxhash64(w))
    return F.when(enough, let(let(hashed, windows), count)).otherwise(F.lit(0).cast("long"))


def _counts(text: Column) -> Column:
    """Struct of the counts that the ratios are made of."""

    def of(parts: Column) -> Column:
        body, word_list, lines = parts["body"], parts["words"], parts["lines"]
        return F.struct(
            F.size(word_list).cast("long").alias("n_words"),
            F.length(F.array_join(word_list, "")).cast("long").alias("word_chars"),
            (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            n_repeat_words(word_list).alias("n_repeat_words"),
            F.size(F.array_intersect(word_list, F.lit(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    body = F.coalesce(text, F.lit(""))
    with_words = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")) != "")
    return let(F.struct(body.alias("body"), words(text).alias("words"), with_words.alias("lines")), of)


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))


def _measures(counts: Column) -> dict[str, Column]:
    """The measures that ``RULES`` may name."""
    return {
        "n_words": counts["n_words"],
        "repeat_share": _ratio(counts["n_repeat_words"], counts["n_words"]),
        "mean_word_chars": _ratio(counts["word_chars"], counts["n_words"]),
        "symbols_per_word": _ratio(counts["n_symbols"], counts["n_words"]),
        "n_stop_words": counts["n_stop_words"],
        "dup_line_share": _ratio(counts["n_dup_lines"], counts["n_lines"]),
    }


def _holds(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    """True where every rule holds."""
    parts = [measures[r.measure] >= r.least for r in rules if r.least is not None]
    parts += [measures[r.measure] <= r.most for r in rules if r.most is not None]
    return reduce(and_, parts, F.lit(True))


def assess(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct of a text's counts, ``base_failed`` and ``kept``."""

    def judged(counts: Column) -> Column:
        measures = _measures(counts)
        base = tuple(r for r in rules if r.measure in BASE_MEASURES)
        fields = [counts[c].alias(c) for c in COUNTS]
        return F.struct(*fields, (~_holds(base, measures)).alias("base_failed"), _holds(rules, measures).alias("kept"))

    return let(_counts(text), judged)


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: the key, its counts and the verdict."""
    return docs.select(F.col(key), F.inline(F.array(assess(F.col(text), rules))))


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their columns as they are."""
    return docs.where(assess(F.col(text), rules)["kept"])
