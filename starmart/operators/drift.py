"""Which keys and value types the raw JSON really holds, and since when.

The loads ignore unknown keys and turn missing ones into NULL, so a producer
that renames a field goes unnoticed there. Each item is reduced to its shape,
the list of its keys with their types. A log has few different shapes, so items
are counted by shape first and only the shapes are taken apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import json as J
from starmart.operators.quality import union_all
from starmart.schema import LOGS_STAGING, SONGS_STAGING
from starmart.storage import save

ABSENT = "absent"


@contextmanager
def _last_of_repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Within the block, JSON objects that name a key twice parse, with its last value."""
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def path_key(path: str) -> str:
    """The top-level key that a JSON path such as ``$['song']`` or ``$.song`` reads."""
    found = re.fullmatch(r"""\$(?:\.([^.\[]+)|\[(['"])(.+)\2\])""", path)
    if not found:
        raise ValueError(f"not a path to a top-level key: {path}")
    return found.group(1) or found.group(3)


def _shape(parsed: Column, loaded: list[str]) -> Column:
    """Sorted (key, json_type) of a JSON object, with the loaded keys that it lacks."""
    fields = F.map_entries(parsed.cast("map<string, variant>"))
    held = F.transform(fields, lambda e: F.struct(e["key"].alias("key"), F.schema_of_variant(e["value"]).alias("kind")))
    lacking = F.array_except(F.array(*[F.lit(k) for k in loaded]), F.transform(fields, lambda e: e["key"]))
    missing = F.transform(lacking, lambda k: F.struct(k.alias("key"), F.lit(ABSENT).alias("kind")))
    return F.array_sort(F.concat(held, missing))


def _json_type(kind: Column) -> Column:
    """The JSON type, as written, behind a variant's schema."""
    plain = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").when(kind == ABSENT, ABSENT)
    return plain.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")


def _keys(items: DataFrame, text: str, copies: list[str], table: str, loaded: list[str]) -> DataFrame:
    """The drift report of one input; rows equal in ``copies`` are one item."""
    with _last_of_repeated_keys(items.sparkSession):
        parsed = items.select(*copies, "landed_at", text, F.try_parse_json(text).alias("parsed"))
        objects = parsed.where(J.is_single_object(F.col(text), F.col("parsed")))
        shaped = save(objects.select(*copies, "landed_at", _shape(F.col("parsed"), loaded).alias("shape")))
    number = F.xxhash64("shape").alias("number")
    single = shaped.select(*copies, "landed_at", number).repartition(*copies).groupBy(*copies).agg(
        F.first("landed_at").alias("landed_at"), F.first("number").alias("number")
    )
    counts = single.groupBy("number").agg(
        F.count(F.lit(1)).alias("items"), F.min("landed_at").alias("first_at"), F.max("landed_at").alias("last_at")
    )
    # Distinct shapes are few and hashed; the first shape of each number would need all rows sorted.
    shapes = shaped.select("shape").distinct().select(number, "shape")
    fields = counts.join(shapes, "number").select("items", "first_at", "last_at", F.inline("shape"))
    return (
        fields.groupBy("key", _json_type(F.col("kind")).alias("json_type"))
        .agg(F.sum("items").alias("items"), F.min("first_at").alias("first_landed_at"), F.max("last_at").alias("last_landed_at"))
        .select(F.lit(table).alias("table_name"), "key", "json_type", F.col("key").isin(loaded).alias("loaded"), "items", "first_landed_at", "last_landed_at")
    )


def schema_drift_report(log_lines: DataFrame, log_paths: list[str], song_documents: DataFrame) -> DataFrame:
    """Per staging table, top-level key and JSON type: how many items hold it, and when they landed first and last.

    Items are texts that are exactly one JSON object. A key that fills a
    staging column has the type 'absent' for the items that lack it.
    """
    return union_all(
        [
            _keys(log_lines, "line", ["file_path", "line_no"], LOGS_STAGING.name, [path_key(p) for p in log_paths]),
            _keys(song_documents, "body", ["file_path"], SONGS_STAGING.name, SONGS_STAGING.names),
        ]
    )
