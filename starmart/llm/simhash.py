"""Near-duplicate groups by SimHash and meet-in-the-middle ball hashing.

A text's 64-bit fingerprint takes the majority of its shingles' hashes bit by
bit. Two fingerprints are linked when they differ in at most ``RADIUS`` bits;
then some value lies within half the radius of both. So every distinct
fingerprint emits all 2,081 values within two bits of it, and equal values
bring linked fingerprints together.

Shuffling the values themselves would move 2,081 rows per fingerprint. They
are shuffled by their leading bits instead: a fingerprint travels once to
each prefix that one of its values has, and the task of the prefix writes out
the values there, sorts them and compares those that meet. A prefix with too
many values, as near copies of one text share, is split by further bits until
each part fits; every value stays in exactly one part. Fingerprints around
one value are linked in a star, never in all pairs.

Edge cases: a text of fewer than four words is one shingle; a text without
words, NULL included, has fingerprint zero, which is linked like any other;
equal texts always share a group; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.rows import numbered, without_rows
from starmart.operators.components import component_stars
from starmart.storage import save

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42

#: Values that one prefix should hold on average, and at most; bounds a task's memory.
VALUES_PER_PREFIX = 2_000_000
MOST_VALUES = 4_000_000

#: Further bits by which a prefix with more values is split.
SPLIT_BITS = 6

_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of each run of ``words`` words, A-Z in lower case, words joined by one space."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(found) - words + 1)
    stops = ends[min(words, len(found)) - 1 :] - 1
    parts = map(joined.__getitem__, map(slice, starts[:n].tolist(), stops.tolist()))
    return np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64, n)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes, as an unsigned 64-bit number."""
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 255):
        part = hashes[start : start + 255]
        for bit in range(8):  # eight counters of one byte each share a 64-bit sum
            total = np.add.reduce((part >> np.uint64(bit)) & _LANES)
            counts[bit::8] += np.frombuffer(total.tobytes(), np.uint8)
    return sum(1 << int(i) for i in np.flatnonzero(counts * 2 > len(hashes)))


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint) of every row; the fingerprint is the signed long with those bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(shingle_hashes(t.as_py(), words)) for t in batch.column(1)]
            bits = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fingerprint long")


def _masks(bits: int, most: int) -> np.ndarray:
    """All numbers of ``bits`` bits with at most ``most`` ones, by their number of ones."""
    return np.array(
        [sum(1 << b for b in chosen) for ones in range(most + 1) for chosen in combinations(range(bits), ones)], np.uint64
    )


def _values(prints: np.ndarray, prefix: int, low_bits: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """The values with ``prefix`` within ``half`` bits of each fingerprint, and whose they are."""
    high = np.bitwise_count((prints >> np.uint64(low_bits)) ^ np.uint64(prefix))
    low = prints & np.uint64((1 << low_bits) - 1)
    values, owners = [], []
    for used in range(half + 1):
        near = np.flatnonzero(high == used)
        masks = _masks(low_bits, half - used)
        values.append((low[near, None] ^ masks).ravel())
        owners.append(np.repeat(near, len(masks)))
    return np.concatenate(values), np.concatenate(owners)


def links_in_prefix(prints: np.ndarray, prefix: int, prefix_bits: int, radius: int = RADIUS) -> np.ndarray:
    """Pairs of fingerprints that share a value with this prefix, as rows of two.

    A first sort on a shortened hash finds the fingerprints whose values meet
    any other; only their values are sorted again in full.
    """
    low_bits = BITS - prefix_bits
    values, owners = _values(prints, prefix, low_bits, radius // 2)
    room = np.uint64(max(1, int(len(prints)).bit_length()))
    mixed = (values * np.uint64(0x9E3779B97F4A7C15)) >> room
    keys = np.sort((mixed << room) | owners.astype(np.uint64))
    same = (keys[1:] >> room) == (keys[:-1] >> room)
    met = np.concatenate((keys[1:][same], keys[:-1][same])) & ((np.uint64(1) << room) - np.uint64(1))
    some = prints[np.unique(met).astype(np.int64)]
    values, owners = _values(some, prefix, low_bits, radius // 2)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    first = np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]
    heads = owners[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(values) else owners
    pairs = np.unique(np.stack((some[heads], some[owners]), axis=1)[~first], axis=0)
    return pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= radius]


def _prefix_bits(prints: int, radius: int) -> int:
    """Leading bits that spread the values of so many fingerprints over small tasks."""
    values = prints * len(_masks(BITS, radius // 2))
    return min(24, max(8, math.ceil(math.log2(max(2, values) / VALUES_PER_PREFIX + 1))))


def _onward(sent: DataFrame, bits: int, more: int, half: int) -> DataFrame:
    """Send each fingerprint from its prefix of ``bits`` to those with ``more`` bits that have one of its values."""
    own = F.shiftrightunsigned("fingerprint", BITS - bits - more).bitwiseAND((1 << more) - 1)
    masks = F.lit([int(m) for m in _masks(more, half)])
    longer = F.transform(masks, lambda m: F.shiftleft("prefix", more).bitwiseOR(own.bitwiseXOR(m)))
    sent = sent.select("fingerprint", F.explode(longer).alias("prefix"))
    return sent.where(_flipped(bits + more) <= half)


def _flipped(bits: int) -> Column:
    """Bits in which a prefix differs from its fingerprint."""
    return F.bit_count(F.col("prefix").bitwiseXOR(F.shiftrightunsigned("fingerprint", BITS - bits)))


def by_prefix(prints: DataFrame, radius: int = RADIUS, most: int = MOST_VALUES) -> DataFrame:
    """(fingerprint, prefix, bits): where each fingerprint has values, with at most ``most`` values in a prefix.

    Only a prefix of all 64 bits, which is one value, is never split.
    """
    half, bits = radius // 2, _prefix_bits(prints.count(), radius)
    sent, parts = _onward(prints.select("fingerprint", F.lit(0).cast("long").alias("prefix")), 0, bits, half), []
    while bits < BITS:
        held = F.lit([len(_masks(BITS - bits, half - used)) for used in range(half + 1)])
        sizes = sent.groupBy("prefix").agg(F.sum(F.get(held, _flipped(bits))).alias("n"))
        full = save(sizes.where(F.col("n") > most).select("prefix"))
        if full.isEmpty():
            break
        parts.append(sent.join(full, "prefix", "left_anti").select("fingerprint", "prefix", F.lit(bits).alias("bits")))
        more = min(SPLIT_BITS, BITS - bits)
        sent = save(_onward(sent.join(full, "prefix", "left_semi"), bits, more, half))
        bits += more
    return reduce(DataFrame.unionByName, parts, sent.select("fingerprint", "prefix", F.lit(bits).alias("bits")))


def near_links(prints: DataFrame, radius: int = RADIUS, most: int = MOST_VALUES) -> DataFrame:
    """(a, b): links whose components are those of all pairs within ``radius`` bits.

    ``prints`` has one row per distinct ``fingerprint``.
    """
    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        pairs = links_in_prefix(group["fingerprint"].to_numpy().view(np.uint64), int(key[0]) % (1 << BITS), int(key[1]), radius).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return by_prefix(prints, radius, most).groupBy("prefix", "bits").applyInPandas(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One row per document: key, fingerprint (16 hex digits) and component_id.

    The component is named after the smallest key reachable over links, the
    document itself included.
    """
    rows = save(fingerprints(docs, key, text, words))
    prints = save(rows.groupBy("fingerprint").agg(F.min(key).alias("first")))
    links = save(near_links(prints.select("fingerprint"), radius))
    ends = prints.withColumnsRenamed({"fingerprint": "print", "first": "key"})
    edges = (
        links.join(ends, F.col("a") == F.col("print"))
        .select("b", F.col("key").alias("from"))
        .join(ends, F.col("b") == F.col("print"))
        .select(F.col("from").alias("a"), F.col("key").alias("b"))
    )
    stars = component_stars(edges)
    named = prints.join(stars, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return rows.join(save(named), "fingerprint").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each near-duplicate group, columns as they are."""
    docs, number = numbered(docs)
    groups = near_duplicates(docs, number, text, words, radius)
    return without_rows(docs, number, groups.where(F.col(number) != F.col("component_id")))
