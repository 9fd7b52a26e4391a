"""Parse raw JSON lines and documents into typed staging rows, with quarantine.

Every input record gets one of three outcomes:

* ``blank``: empty or white space only; skipped and counted nowhere else;
* ``quarantined``: not exactly one JSON object (``malformed``), or the first
  offending staging column, in column order, cannot become its type or is out
  of range (``bad_value``) or is wider than its byte width (``too_long``);
* ``loaded``: one typed staging row.

Column ``i`` of the staging table reads JSON path ``i``; keys are
case-sensitive and an absent or null value gives NULL. Integer columns take a
JSON integer or a digit string with optional sign and surrounding blanks,
double columns a number or numeric string, and ``ts`` takes epoch
milliseconds, stored as UTC wall time. Empty strings in numeric columns give
NULL. The whole parse is one narrow projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import json as J
from starmart.schema import DEFAULT_TEXT_WIDTH, LOGS_STAGING, SONGS_STAGING, TableSpec
from starmart.storage import drop, save

LOADED, BLANK, QUARANTINED = "loaded", "blank", "quarantined"
STATUS, REASON, COLUMN = "load_status", "reason", "column_name"


def _typed_value(col, text: Column, cut: bool) -> tuple[Column, Column]:
    """(typed value, problem or NULL) of one staging column read from JSON text."""
    dtype = col.dtype
    if isinstance(dtype, T.IntegerType):
        value, bad = J.coerce_integer(text, J.INT32_MIN, J.INT32_MAX)
        return value.cast("int"), F.when(bad, F.lit(J.BAD_VALUE))
    if isinstance(dtype, T.DoubleType):
        value, bad = J.coerce_double(text)
        return value, F.when(bad, F.lit(J.BAD_VALUE))
    if isinstance(dtype, T.TimestampNTZType):
        ms, bad = J.coerce_integer(text, J.EPOCH_MS_MIN, J.EPOCH_MS_MAX)
        return J.epoch_millis_to_timestamp(ms), F.when(bad, F.lit(J.BAD_VALUE))
    if isinstance(dtype, T.StringType):
        if cut and col.max_bytes == DEFAULT_TEXT_WIDTH:
            text = J.cut_to_bytes(text, col.max_bytes)
        return text, F.when(J.too_long(text, col.max_bytes), F.lit(J.TOO_LONG))
    raise TypeError(f"unsupported staging type {dtype} for {col.name}")


def parse_records(
    df: DataFrame, text_col: str, spec: TableSpec, paths: list[str], strict_integers: bool = True, cut: bool = False
) -> DataFrame:
    """Parse ``text_col`` of every row into ``spec``'s columns.

    With ``strict_integers`` a number with a point, even ``5.0``, does not fit
    an integer column. With ``cut``, text too long for a column of the usual
    width is cut to it instead of being a fault. Returns the other input columns, the staging columns, and ``load_status``,
    ``reason`` and ``column_name`` describing the outcome.
    """
    if len(paths) != len(spec.columns):
        raise ValueError(f"{spec.name} needs {len(spec.columns)} JSON paths, got {len(paths)}")
    carry = [c for c in df.columns if c != text_col]
    text = F.col(text_col)

    # Step 1: parse once and read every field's JSON text. Where all paths name
    # keys of the object itself, one pass over the object finds all of them.
    strict = [strict_integers and isinstance(c.dtype, (T.IntegerType, T.TimestampNTZType)) for c in spec.columns]
    keys = J.own_keys(paths)
    parsed = df.select(*carry, text.alias("_text"), J.is_blank(text).alias("_blank"), F.try_parse_json(text).alias("_v"))
    parsed = parsed.select(*carry, "_text", "_blank", J.is_single_object(F.col("_text"), F.col("_v")).alias("_object"), (J.fields(F.col("_v"), keys, strict) if keys else F.col("_v")).alias("_v"))
    if keys:
        at = [F.col("_v").getField(k) for k in keys]
        found = [J.integer_text(a, "$") if s else a for a, s in zip(at, strict)]
    else:
        found = [(J.integer_text if s else J.field_text)(F.col("_v"), p) for p, s in zip(paths, strict)]
    texts = parsed.select(*carry, "_text", "_blank", "_object", *[f.alias(f"_t{i}") for i, f in enumerate(found)])

    # Step 2: coerce each text to its column type and note its problem, if any.
    values, problems = [], []
    for i, col in enumerate(spec.columns):
        value, problem = _typed_value(col, F.col(f"_t{i}"), cut)
        values.append(value.alias(col.name))
        problems.append(problem.alias(f"_p{i}"))
    typed = texts.select(*carry, "_text", "_blank", "_object", *values, *problems)

    # Step 3: the first offending column, in staging column order, decides.
    problem = F.coalesce(*[F.col(f"_p{i}") for i in range(len(spec.columns))])
    offender = F.coalesce(*[F.when(F.col(f"_p{i}").isNotNull(), F.lit(c.name)) for i, c in enumerate(spec.columns)])
    ranked = typed.select(*carry, "_text", "_blank", "_object", *spec.names, problem.alias("_problem"), offender.alias("_offender"))

    blank = F.coalesce(F.col("_blank"), F.lit(False))
    is_object = F.coalesce(F.col("_object"), F.lit(False))
    status = (
        F.when(blank, F.lit(BLANK))
        .when(~is_object | F.col("_problem").isNotNull(), F.lit(QUARANTINED))
        .otherwise(F.lit(LOADED))
    )
    reason = F.when(~blank, F.when(~is_object, F.lit(J.MALFORMED)).otherwise(F.col("_problem")))
    column = F.when(~blank & is_object, F.col("_offender"))
    # The parsed record leaves through a one-element generator. Filters on
    # parsed columns (load_status, page, ...) then stay above it instead of
    # being inlined below the parse and the line dedupe, where they would
    # re-run the whole parse inside the filter condition.
    record = F.struct(
        F.col("_text").alias(text_col),
        *[F.col(c) for c in spec.names],
        status.alias(STATUS),
        reason.alias(REASON),
        column.alias(COLUMN),
    )
    return ranked.select(*carry, F.inline(F.array(record)))


def parse_log_lines(lines: DataFrame, paths: list[str], cut: bool = False) -> DataFrame:
    """Log lines (file_path, line_no, [landed_at,] line) parsed into staging columns.

    A redelivered copy of a line (same file and line number) is one line. The
    raw text stays on quarantined lines only.
    """
    parsed = parse_records(without_copies(lines), "line", LOGS_STAGING, paths, cut=cut)
    return parsed.withColumn("line", F.when(F.col(STATUS) == QUARANTINED, F.col("line")))


#: Line keys that one task counts to find copies, about.
KEYS_PER_TASK = 500_000


def without_copies(lines: DataFrame) -> DataFrame:
    """Log lines with one row for each file and line number.

    Copies are rare. The lines are counted by a hash of their key first, and
    only those whose hash occurs again are shuffled and compared; all others
    stay where they are, so no task sorts or holds a share of the whole log. The
    hashes are dealt by their number: a task counts as many however long the log is.
    """
    key = ["file_path", "line_no"]
    number = F.xxhash64(*key)
    tasks = max(1, -(-lines.count() // KEYS_PER_TASK))
    keys = lines.select(number.alias("_key")).repartition(tasks, "_key")
    again = save(keys.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_key"))
    if again.isEmpty():
        drop(again)
        return lines
    marked = lines.withColumn("_key", number)
    copies = marked.join(again, "_key", "left_semi").repartition(*key).groupBy(*key).agg(*[F.first(c).alias(c) for c in lines.columns if c not in key])
    return marked.join(again, "_key", "left_anti").select(*lines.columns).unionByName(copies)


def parse_song_documents(docs: DataFrame, paths: list[str] | None = None, cut: bool = False) -> DataFrame:
    """Catalogue documents (file_path, landed_at, body) parsed by key name."""
    if paths is None:
        paths = [f"$['{n}']" for n in SONGS_STAGING.names]
    return parse_records(docs, "body", SONGS_STAGING, paths, strict_integers=False, cut=cut)


def lines_with_users(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Log lines with the user (``userId``) and ``page`` that each names, also if another column is bad.

    ``told`` is false if a line is malformed or its user has no valid id, so
    that nobody can say whose it is. Blank lines are told: they are nobody's.
    """
    path = dict(zip(LOGS_STAGING.names, paths))
    parsed = F.col("_parsed")
    user, bad = J.coerce_integer(J.integer_text(parsed, path["userId"]), J.INT32_MIN, J.INT32_MAX)
    told = J.is_blank(F.col("line")) | (J.is_single_object(F.col("line"), parsed) & ~F.coalesce(bad, F.lit(False)))
    return lines.withColumn("_parsed", F.try_parse_json("line")).select(
        *lines.columns, user.cast("int").alias("userId"), J.field_text(parsed, path["page"]).alias("page"), F.coalesce(told, F.lit(False)).alias("told")
    )


def log_quarantine(parsed: DataFrame) -> DataFrame:
    """Quarantined log lines with file, line number, reason and raw text."""
    return parsed.where(F.col(STATUS) == QUARANTINED).select(
        "file_path", "line_no", REASON, COLUMN, "line"
    )


def song_quarantine(parsed: DataFrame) -> DataFrame:
    """Quarantined catalogue files with path, reason and first offending column."""
    return parsed.where(F.col(STATUS) == QUARANTINED).select("file_path", REASON, COLUMN)
