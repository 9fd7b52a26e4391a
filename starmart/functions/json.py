"""Column expressions that read JSON text exactly, without silent loss.

Spark's JSON readers are lenient in ways a warehouse load must not be: they
keep the first of two objects glued on one line, turn ``"39"`` into NULL for an
integer field, and accept ``5.7`` for an int by truncation. These expressions
parse with ``try_parse_json`` (a variant value), read each field as its JSON
text, and coerce that text with explicit rules, reporting a problem instead of
guessing. Everything stays inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal: a quote, then plain characters or backslash escapes,
# then a quote. Possessive quantifiers keep Java's regex engine from
# backtracking or recursing on long values.
STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
# A line or body that holds nothing but white space.
BLANK = r"^\s*$"
# An integer as text: optional sign and digits, surrounded by optional blanks.
INTEGER_TEXT = r"^\s*([+-]?\d+)\s*$"
# A decimal number as text, with optional fraction and exponent.
NUMBER_TEXT = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# An object whose closing brace is the only one in the text.
FLAT_OBJECT = r"^\s*\{[^}]*+\}\s*$"

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999, the
# range a Spark timestamp can hold.
EPOCH_MS_MIN, EPOCH_MS_MAX = -62135596800000, 253402300799999

BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
MALFORMED = "malformed"


def is_blank(text: Column) -> Column:
    """True for an empty or white-space-only text (NULL stays NULL)."""
    return text.rlike(BLANK)


def _closes_only_at_end(brackets: Column) -> Column:
    """True when a string of brackets returns to depth zero only at its end."""
    chars = F.split(brackets, "")

    def step(acc, c):
        depth = acc["depth"] + F.when(c.isin("{", "["), 1).when(c.isin("}", "]"), -1).otherwise(0)
        zeros = acc["zeros"] + F.when(depth <= 0, 1).otherwise(0)
        return F.struct(depth.alias("depth"), zeros.alias("zeros"))

    init = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("zeros"))
    walked = F.aggregate(chars, init, step)
    return (walked["zeros"] == 1) & (walked["depth"] == 0)


def is_single_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one JSON object, white space around it allowed.

    ``parsed`` is ``try_parse_json(text)``, which validates the first value but
    ignores anything after it. With string literals blanked out, brackets are
    structural, so the object spans the whole text exactly when the text ends
    with ``}`` and the bracket depth first returns to zero at that brace. Most
    objects hold no other ``}``; a valid one then ends there, with no need to
    look at its strings and brackets.
    """
    shape = F.regexp_replace(text, STRING_LITERAL, '""')
    brackets = F.regexp_replace(shape, r"[^\[\]{}]", "")
    one_value = F.when(brackets == "{}", F.lit(True)).otherwise(_closes_only_at_end(brackets))
    nested = shape.rlike(r"(?s)^\s*\{.*\}\s*$") & one_value
    return parsed.isNotNull() & F.when(text.rlike(FLAT_OBJECT), F.lit(True)).otherwise(nested)


def field_text(parsed: Column, path: str) -> Column:
    """The JSON value at ``path`` as text (strings decoded); NULL if absent or null."""
    return F.variant_get(parsed, path, "string")


def integer_text(parsed: Column, path: str) -> Column:
    """Like ``field_text``, but a JSON decimal such as ``5.0`` keeps a point and so is no integer."""
    kind = F.schema_of_variant(F.variant_get(parsed, path, "variant"))
    text = field_text(parsed, path)
    return F.when(kind.startswith("DECIMAL"), F.concat(text, F.lit(".0"))).otherwise(text)


def own_keys(paths: list[str]) -> list[str] | None:
    """The keys that JSON paths such as ``$['song']`` name; None if one leads deeper or two are the same."""
    found = [re.fullmatch(r"\$\['([^'`\\]+)'\]", p) for p in paths]
    keys = [m.group(1) for m in found if m]
    return keys if len(set(keys)) == len(paths) else None


def fields(parsed: Column, keys: list[str], as_variant: list[bool]) -> Column:
    """A struct of the values at ``keys``, each as text like ``field_text`` or else still a variant."""
    types = [f"`{k}` {'variant' if v else 'string'}" for k, v in zip(keys, as_variant)]
    return F.try_variant_get(parsed, "$", f"struct<{', '.join(types)}>")


def _present(text: Column) -> Column:
    """True for text that holds more than white space; False for NULL."""
    return text.rlike(r"\S")


def coerce_integer(text: Column, lo: int, hi: int) -> tuple[Column, Column]:
    """(value, is_bad) for an integer given as JSON number or digit string.

    Empty or blank text gives NULL; any other text that is not an optional sign
    and digits, or lies outside [lo, hi], is bad.
    """
    as_long = F.regexp_extract(text, INTEGER_TEXT, 1).try_cast("bigint")
    value = F.when(as_long.between(lo, hi), as_long)
    bad = value.isNull() & _present(text)
    return value, bad


def coerce_double(text: Column) -> tuple[Column, Column]:
    """(value, is_bad) for a number given as JSON number or numeric string."""
    value = F.regexp_extract(text, NUMBER_TEXT, 1).try_cast("double")
    bad = value.isNull() & _present(text)
    return value, bad


def epoch_millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a wall-clock ``timestamp_ntz`` in UTC.

    Adding to the NTZ epoch keeps the session time zone out of the result.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", ms, epoch)


def too_long(text: Column, max_bytes: int) -> Column:
    """True when ``text`` is longer than ``max_bytes`` UTF-8 bytes."""
    return F.coalesce(F.octet_length(text) > max_bytes, F.lit(False))


def cut_to_bytes(text: Column, max_bytes: int) -> Column:
    """The longest beginning of whole code points within ``max_bytes`` UTF-8 bytes.

    The first byte beyond the limit tells where to cut: at that byte if it
    begins a code point, else before the code point that it continues.
    """
    data = F.encode(text, "UTF-8")
    # Bytes 0x80 to 0xBF continue a code point; one has at most three of them.
    continues = lambda at: F.hex(F.substring(data, at, 1)).between("80", "BF")
    end = F.lit(max_bytes - 3)
    for size in (max_bytes - 2, max_bytes - 1, max_bytes):
        end = F.when(~continues(size + 1), F.lit(size)).otherwise(end)
    return F.when(too_long(text, max_bytes), F.decode(F.substring(data, F.lit(1), end), "UTF-8")).otherwise(text)
