"""The staging parser against a line-by-line Python parser, and on edge cases."""

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_root
from starmart.operators import staging
from starmart.operators.staging import parse_log_lines, parse_song_documents
from starmart.schema import LOGS_STAGING, SONGS_STAGING
from starmart.sources import json_paths

INT_RE = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*")
NUM_RE = re.compile(r"[ \t\n\x0b\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*")
BLANK_RE = re.compile(r"[ \t\n\x0b\f\r]*")
EPOCH = dt.datetime(1970, 1, 1)


class Malformed(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Malformed("duplicate key")
    return dict(pairs)


def _reject(_):
    raise Malformed("non-finite number")


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, Decimal):
        n = v.normalize()
        return format(n, "f") if n == n.to_integral_value() else format(v, "f")
    return json.dumps(v, separators=(",", ":"))


def line_by_line_parse(text, columns, keys, strict_integers=True):
    """(status, reason, column, values) of one record, by the documented rules."""
    if BLANK_RE.fullmatch(text):
        return "blank", None, None, None
    try:
        obj = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_reject, parse_float=Decimal)
    except (ValueError, Malformed):
        return "quarantined", "malformed", None, None
    if not isinstance(obj, dict):
        return "quarantined", "malformed", None, None
    values, problem = [], None
    for col, key in zip(columns, keys):
        raw = obj.get(key)
        t = None if raw is None else _text(raw)
        kind = col.dtype.simpleString()
        bad = None
        present = t is not None and not BLANK_RE.fullmatch(t)
        if kind in ("int", "timestamp_ntz"):
            if strict_integers and isinstance(raw, Decimal):
                t = f"{raw:f}."  # a number with a point or an exponent is no integer
            m = INT_RE.fullmatch(t) if present else None
            lo, hi = ((-(2**31), 2**31 - 1) if kind == "int" else (-62135596800000, 253402300799999))
            val = int(m.group(1)) if m else None
            if val is not None and not lo <= val <= hi:
                val = None
            if present and val is None:
                bad = "bad_value"
            if kind == "timestamp_ntz" and val is not None:
                val = EPOCH + dt.timedelta(milliseconds=val)
        elif kind == "double":
            m = NUM_RE.fullmatch(t) if present else None
            val = float(m.group(1)) if m else None
            if present and val is None:
                bad = "bad_value"
        else:
            val = t
            if t is not None and len(t.encode("utf-8")) > col.max_bytes:
                bad = "too_long"
        if bad and problem is None:
            problem = (bad, col.name)
        values.append(val)
    if problem:
        return "quarantined", problem[0], problem[1], None
    return "loaded", None, None, tuple(values)


def _keys(paths):
    return [re.fullmatch(r"\$\['(.*)'\]", p).group(1) for p in paths]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_lines_match_line_by_line_parser(spark, folder):
    base = os.path.join(data_root(), folder)
    lines = spark.read.parquet(os.path.join(base, "event_lines.parquet"))
    paths = json_paths(spark.read.parquet(os.path.join(base, "log_jsonpaths.parquet")), 18)
    parsed = parse_log_lines(lines, paths).collect()
    keys = _keys(paths)
    seen = {}
    for r in lines.collect():
        seen[(r["file_path"], r["line_no"])] = r["line"]
    assert len(parsed) == len(seen)
    for row in parsed:
        want = line_by_line_parse(seen[(row["file_path"], row["line_no"])], LOGS_STAGING.columns, keys)
        got_values = tuple(row[c] for c in LOGS_STAGING.names) if row["load_status"] == "loaded" else None
        assert (row["load_status"], row["reason"], row["column_name"], got_values) == want, row["line"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_song_files_match_line_by_line_parser(spark, folder):
    docs = spark.read.parquet(os.path.join(data_root(), folder, "song_files.parquet"))
    bodies = {r["file_path"]: r["body"] for r in docs.collect()}
    for row in parse_song_documents(docs).collect():
        want = line_by_line_parse(bodies[row["file_path"]], SONGS_STAGING.columns, SONGS_STAGING.names, strict_integers=False)
        got_values = tuple(row[c] for c in SONGS_STAGING.names) if row["load_status"] == "loaded" else None
        assert (row["load_status"], row["reason"], row["column_name"], got_values) == want


PATHS = [f"$['{c}']" for c in LOGS_STAGING.names]
PATHS[5] = "$['lastName']"

# Made-up log lines covering each rule, with the outcome each must get.
CASES = [
    ('{"userId":"42","page":"NextSong","ts":1541903636796}', ("loaded", None, None)),
    ('{"userId":" 42 "}', ("loaded", None, None)),
    ('{"userId":42}', ("loaded", None, None)),
    ('{"userId":""}', ("loaded", None, None)),
    ('{"sessionId":5.0}', ("quarantined", "bad_value", "sessionId")),
    ('{"ts":1541903636796.0}', ("quarantined", "bad_value", "ts")),
    ('{"userId":"4 2"}', ("quarantined", "bad_value", "userId")),
    ('{"userId":"abc"}', ("quarantined", "bad_value", "userId")),
    ('{"userId":"2147483648"}', ("quarantined", "bad_value", "userId")),
    ('{"userId":-2147483648}', ("loaded", None, None)),
    ('{"length":""}', ("loaded", None, None)),
    ('{"length":" 1.5e2 "}', ("loaded", None, None)),
    ('{"length":"x1"}', ("quarantined", "bad_value", "length")),
    ('{"ts":"1541903636796"}', ("loaded", None, None)),
    ('{"ts":1.5}', ("quarantined", "bad_value", "ts")),
    ('{"gender":"FM"}', ("quarantined", "too_long", "gender")),
    ('{"gender":"é"}', ("quarantined", "too_long", "gender")),
    ('{"artist":"' + "é" * 129 + '"}', ("quarantined", "too_long", "artist")),
    ('{"artist":"' + "é" * 128 + '"}', ("loaded", None, None)),
    ('{"artist":"' + "x" * 300 + '","userId":"abc"}', ("quarantined", "too_long", "artist")),
    ('{"userId":"abc","artist":"' + "x" * 300 + '"}', ("quarantined", "too_long", "artist")),
    ('{"a":1}{"b":2}', ("quarantined", "malformed", None)),
    ('{"a":1} {"b":2}', ("quarantined", "malformed", None)),
    ('{"a":"}{"}', ("loaded", None, None)),
    ('{"a":1}]', ("quarantined", "malformed", None)),
    ('{"a":1}}', ("quarantined", "malformed", None)),
    ('{"a":1 {"b":2}', ("quarantined", "malformed", None)),
    ('{"a":1,"b":"{"}', ("loaded", None, None)),
    ('{"a":1', ("quarantined", "malformed", None)),
    ("[1, 2]", ("quarantined", "malformed", None)),
    ('"text"', ("quarantined", "malformed", None)),
    ("  ", ("blank", None, None)),
    ("", ("blank", None, None)),
    ('  {"page":"Home"}  ', ("loaded", None, None)),
    ('{"a":{"b":[1,{"c":"]"}]}}', ("loaded", None, None)),
]


def test_edge_cases(spark):
    rows = [("f.json", i + 1, dt.datetime(2018, 11, 2), line) for i, (line, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "file_path string, line_no int, landed_at timestamp, line string")
    got = {r["line_no"]: r for r in parse_log_lines(df, PATHS).collect()}
    for i, (line, want) in enumerate(CASES):
        r = got[i + 1]
        assert (r["load_status"], r["reason"], r["column_name"]) == want, line


def test_values_keys_and_escapes(spark):
    # Made-up lines: case-sensitive keys, escapes, quotes in agents, quoted numbers.
    lines = [
        '{"lastName":"One","lastname":"wrong","firstName":"Ad\\u00e9","userAgent":"\\"Mozilla\\"","sessionId":"7","length":183.74505}',
        '{"lastname":"only-lowercase"}',
    ]
    df = spark.createDataFrame(
        [("f", i + 1, dt.datetime(2018, 11, 2), s) for i, s in enumerate(lines)],
        "file_path string, line_no int, landed_at timestamp, line string",
    )
    rows = {r["line_no"]: r for r in parse_log_lines(df, PATHS).collect()}
    assert rows[1]["lastname"] == "One"
    assert rows[1]["firstName"] == "Adé"
    assert rows[1]["userAgent"] == '"Mozilla"'
    assert rows[1]["sessionId"] == 7
    assert rows[1]["length"] == 183.74505
    assert rows[2]["lastname"] is None


def test_own_keys_are_read_in_one_pass_and_deeper_paths_still_work(spark):
    # Made-up log lines; the second names its song inside another object.
    lines = spark.createDataFrame([('{"song":"Dusk","ts":5,"status":"7","length":1.50,"a":{"b":1}}',), ('{"in":{"song":"Dawn"},"status":5.0}',), ("[1]",)], "line string")
    own = [f"$['{c}']" for c in LOGS_STAGING.names]
    deeper = [p if c != "song" else "$['in']['song']" for c, p in zip(LOGS_STAGING.names, own)]
    flat, deep = (staging.parse_records(lines, "line", LOGS_STAGING, paths) for paths in (own, deeper))
    by_path = ["$['" in df._jdf.queryExecution().optimizedPlan().toString() for df in (flat, deep)]
    assert by_path == [False, True]
    rest = [c for c in flat.columns if c != "song"]
    assert [r[:] for r in flat.select(*rest).collect()] == [r[:] for r in deep.select(*rest).collect()]
    assert [r.song for r in flat.collect()] == ["Dusk", None, None]
    assert [r.song for r in deep.collect()] == [None, "Dawn", None]


def test_repeated_line_is_one_line(spark):
    row = ("f", 1, dt.datetime(2018, 11, 2), '{"page":"Home"}')
    df = spark.createDataFrame([row, row, ("f", 2, row[2], row[3])], "file_path string, line_no int, landed_at timestamp, line string")
    assert parse_log_lines(df, PATHS).count() == 2


def test_copies_are_removed_without_raw_text_or_sorted_input_splits(spark):
    lines = ['{"page":"Home"}', '{"page":']  # made up: one loads, one is broken
    df = spark.createDataFrame(
        [("f", i + 1, dt.datetime(2018, 11, 2), s) for i, s in enumerate(lines)] * 2,
        "file_path string, line_no int, landed_at timestamp, line string",
    )
    parsed = parse_log_lines(df, PATHS)
    assert {r["line_no"]: r["line"] for r in parsed.collect()} == {1: None, 2: lines[1]}
    plan = parsed._jdf.queryExecution().sparkPlan().toString()
    before_the_shuffle = plan.rsplit("RepartitionByExpression", 1)[-1].rsplit("Exchange", 1)[-1]
    assert "Aggregate" not in before_the_shuffle


def test_lines_without_copies_are_not_shuffled(spark):
    df = spark.range(50).selectExpr("'f' AS file_path", "CAST(id AS INT) AS line_no", "'{\"page\":\"Home\"}' AS line")
    parsed = parse_log_lines(df, PATHS)
    assert parsed.where("page = 'Home'").count() == 50
    assert "Exchange" not in parsed._jdf.queryExecution().executedPlan().toString()


def test_only_copies_are_merged(spark):
    # Made-up lines; a missing file name or number is a key like any other.
    rows = [("f", 1, "{}"), ("f", 1, "{}"), ("f", 2, "{}"), (None, 1, "{}"), (None, 1, "{}"), ("g", None, "{}"), (None, None, "{}")]
    df = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    got = parse_log_lines(df, PATHS).select("file_path", "line_no").collect()
    assert sorted(map(str, got)) == sorted({str(r) for r in df.select("file_path", "line_no").collect()})


def test_a_task_counts_a_set_number_of_keys(spark, monkeypatch):
    df = spark.range(100).selectExpr("'f' AS file_path", "CAST(id % 99 AS INT) AS line_no", "'{}' AS line")
    plans, save = [], staging.save

    def noted(keys):
        plans.append(keys._jdf.queryExecution().executedPlan().toString())
        return save(keys)

    monkeypatch.setattr(staging, "save", noted)
    monkeypatch.setattr(staging, "KEYS_PER_TASK", 10)
    assert staging.without_copies(df).count() == 99
    assert re.findall(r"Exchange hashpartitioning\(_key#\d+L?, (\d+)\)", plans[0]) == ["10"]


def test_timestamps_ignore_session_zone(spark):
    df = spark.createDataFrame(
        [("f", 1, dt.datetime(2018, 11, 2), '{"ts":1541903636796}')],
        "file_path string, line_no int, landed_at timestamp, line string",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = parse_log_lines(df, PATHS).select("ts", F.hour("ts").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ts["ts"] == dt.datetime(2018, 11, 11, 2, 33, 56, 796000)
    assert ts["h"] == 2
