"""Sharding by weighted rendezvous hashing of stable record keys.

Every shard bids for a record with a score drawn from the hash of the record's
key and the shard's number, scaled by the shard's weight; the highest bid
wins. A record's shard depends on nothing but its key and the shards, so one
more shard takes only the records for which it bids highest, and no record
moves between the others.

Edge cases: records with equal keys share a shard, all NULL keys among them;
a NULL text has no bytes; a shard of weight zero or less gets nothing; an
empty table gives empty shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import fresh_name
from starmart.operators.sequence import running_sum
from starmart.storage import save

#: Slices of a shard's hash order; slots are numbered slice by slice.
SLICE_BITS = 12


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins ``key``; shard i has weight ``weights[i]``."""

    def bid(shard: int, weight: float) -> Column:
        part = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((F.lit(-weight) / F.log(part)).alias("score"), F.lit(shard).alias("shard"))

    bids = [bid(shard, float(weight)) for shard, weight in enumerate(weights) if weight > 0]
    if not bids:
        raise ValueError("no shard has a weight above zero")
    return F.greatest(*bids)["shard"] if len(bids) > 1 else bids[0]["shard"]


def write_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id") -> tuple[DataFrame, str]:
    """The records written shard by shard and read back, and the shard column's name.

    The rebalance before the write gives a shard as many tasks as its size
    needs, so a heavy shard is neither one task nor a crowd of small files.
    """
    shard = fresh_name(docs, "shard")
    placed = docs.withColumn(shard, shard_of(F.col(key), weights))
    return save(placed.hint("rebalance", F.col(shard))), shard


def with_slots(rows: DataFrame, shard: str = "shard", key: str = "doc_id", slot: str = "slot") -> DataFrame:
    """Add ``slot``: the record's place in its shard, from 0 without gaps, in the order of the key's hash."""
    place = F.xxhash64(key)
    ordered = rows.withColumns({"_place": place, "_one": F.lit(1).cast("long")})
    counted = running_sum(ordered, [shard], ["_place", key], "_one", F.shiftright("_place", 64 - SLICE_BITS), slot)
    return counted.withColumn(slot, F.col(slot) - 1).drop("_place", "_one")
