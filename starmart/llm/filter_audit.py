"""How quality filters interact: what each one removes in every order of applying them.

Each document fails or passes five filters. One pass over the texts counts,
for every part of the corpus, the documents with each of the 32 combinations.
Such a count is a 2x2x2x2x2 tensor with one axis per filter, and any question
about an order of filters is a contraction of it: along each axis take the
documents that pass, that fail, or all of them. No filter is ever run again,
and the tensors are tiny however large the corpus is.

The filters, for words that are runs of characters other than ASCII white space:

* ``A``: fewer than 200 words;
* ``B``: fewer than half of the words are different, in their exact case;
* ``C``: more than 3 % of the characters are A-Z;
* ``D``: holds one of ``#$%&*|``;
* ``E``: identical to the text of a smaller key anywhere in the table.

Edge cases: a NULL text counts as empty, which fails only ``A`` (and ``E`` if
repeated); a NULL key is the smallest; of equal texts whose smallest key
repeats, one row passes ``E``; a NULL part is the empty string. Labels that
repeat for one key count as their largest values, missing ones as 0. An empty
table gives no rows. Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import by_size

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]

FEWEST_WORDS = 200
LEAST_DIFFERENT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that begin no character
_SYMBOLS = re.compile(rb"[#$%&*|]")

_RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: bytes) -> int:
    """Which of the first four filters a UTF-8 text fails; filter ``i`` has the bit 16 >> i."""
    words = text.split()
    characters = len(text.translate(None, _CONTINUATION))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        16 * (len(words) < FEWEST_WORDS)
        + 8 * (100 * len(set(words)) < LEAST_DIFFERENT_PERCENT * len(words))
        + 4 * (100 * capitals > MOST_CAPITALS_PERCENT * characters)
        + 2 * (_SYMBOLS.search(text) is not None)
    )


def _judged(docs: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """(key, part, failures, digest): the outcome of the filters that read one text alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 3):
            failures = pa.array([text_failures(t) for t in batch.column(3).to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], failures], names=["key", "part", "digest", "failures"])

    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        F.unhex(F.sha2(body, 256)).alias("digest"),
        body.cast("binary").alias("text"),
    )
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, part string, digest binary, failures int")


def combinations(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """(part, failures, documents, good, toxic): documents by the set of filters they fail.

    Copies of one text fail the same filters, so they are counted together
    before the first of them is looked for; a text with any number of copies
    is a handful of rows by then.
    """
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = _judged(docs, key, text, part).join(marks, "key", "left")
    alike = ["digest", "part", "failures", "good", "bad"]
    is_one = lambda column: F.coalesce(F.col(column) == 1, F.lit(False))
    groups = (
        rows.select("*", is_one("quality").alias("good"), is_one("toxic").alias("bad"))
        .groupBy(*alike)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct("key")).alias("first"))
    )
    copies = Window.partitionBy("digest").orderBy("first", "part", "good", "bad")
    holds_first = (F.row_number().over(copies) == 1).cast("int")
    counted = groups.select("*", holds_first.alias("passes")).select(
        "part", "good", "bad",
        F.inline(F.array(
            F.struct(F.col("failures"), F.col("passes").cast("long").alias("n")),
            F.struct((F.col("failures") + 1).alias("failures"), (F.col("rows") - F.col("passes")).alias("n")),
        )),
    )
    return counted.where("n > 0").groupBy("part", "failures").agg(
        F.sum("n").alias("documents"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("toxic"),
    )


#: What to take along an axis of a tensor whose index is 0 for pass and 1 for fail.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def _choices() -> tuple[np.ndarray, np.ndarray]:
    """The filter judged at every (order, step), and per axis what the steps up to it let through."""
    judged = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])
    kept = np.empty((len(ORDERS), len(FILTERS), len(FILTERS), 2), np.int64)
    for i, order in enumerate(judged):
        for step in range(len(FILTERS)):
            kept[i, step] = [PASS if axis in order[: step + 1] else ALL for axis in range(len(FILTERS))]
    return judged.ravel(), kept.reshape(-1, len(FILTERS), 2)


def contract(tensor: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """One count per row of ``choices``, which selects pass, fail or all along each axis."""
    return np.einsum("abcde,na,nb,nc,nd,ne->n", tensor, *choices.transpose(1, 0, 2))


def order_effects(counts: pd.DataFrame) -> pd.DataFrame:
    """The audit of one part, from its rows of ``combinations``."""
    tensors = np.zeros((3, 32), np.int64)
    tensors[:, counts["failures"]] = counts[["documents", "good", "toxic"]].to_numpy(np.int64).T
    documents, good, toxic = tensors.reshape(3, *[2] * len(FILTERS))

    judged, kept = _choices()
    steps = np.arange(len(judged))
    fails_here = kept.copy()
    fails_here[steps, judged] = FAIL
    fails = np.tile(ALL, (len(FILTERS), len(FILTERS), 1))
    fails_only = np.tile(PASS, (len(FILTERS), len(FILTERS), 1))
    each = np.arange(len(FILTERS))
    fails[each, each] = fails_only[each, each] = FAIL

    removed = contract(documents, fails_here)
    by_filter = np.zeros(len(FILTERS), np.int64)
    np.add.at(by_filter, judged, removed)
    return pd.DataFrame(
        {
            "part": counts["part"].iloc[0],
            "filter_order": np.repeat(ORDERS, len(FILTERS)),
            "step": np.tile(each + 1, len(ORDERS)),
            "kept": contract(documents, kept),
            "removed": removed,
            "redundant": contract(documents, fails)[judged] - removed,
            "unique_fails": contract(documents, fails_only)[judged],
            "good_lost": contract(good, fails_here),
            "toxic_lost": contract(toxic, fails_here),
            "shapley": by_filter[judged],
        }
    )


def audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Per part, order of the filters and step: what the step keeps and removes.

    ``redundant`` documents fail the step's filter but were removed before it,
    ``unique_fails`` fail no other filter. ``shapley`` sums what the filter
    removes over all orders: 120 times its fair share of the removed documents.
    """
    return combinations(docs, labels, key, text, part).groupBy("part").applyInPandas(order_effects, _RESULT)
