"""Keys and types found in made-up JSON: renamed, quoted, repeated, nested and missing fields."""

import datetime as dt

from starmart.operators import drift


def test_keys_types_and_times(spark):
    day = [dt.datetime(2018, 11, d) for d in range(10)[1:]]
    lines = [
        ("f", 1, day[0], '{"song":"a","userId":"7"}'),
        ("f", 1, day[0], '{"song":"a","userId":"7"}'),  # delivered twice
        ("f", 2, day[1], '{"song":null,"userId":7,"extra":{"a":1}}'),
        ("f", 3, day[2], '{"song":"a","song":1.5,"\\u0075serId":true,"extra":[]}'),
        ("f", 4, day[3], '{"Song":"a"} {"song":"b"}'),
        ("f", 5, day[3], '["song"]'),
        ("f", 6, day[3], ""),
        ("f", 7, day[4], "{}"),
    ]
    songs = [("s", day[5], '{\n "title": "a", "year": "1999"\n}'), ("t", day[6], '{"title": ')]
    report = drift.schema_drift_report(
        spark.createDataFrame(lines, "file_path string, line_no int, landed_at timestamp, line string"),
        ["$['song']", "$.userId"],
        spark.createDataFrame(songs, "file_path string, landed_at timestamp, body string"),
    ).collect()
    logs = {(r.key, r.json_type): tuple(r)[3:] for r in report if r.table_name == "logs_staging"}
    assert logs == {
        ("song", "string"): (True, 1, day[0], day[0]),
        ("song", "null"): (True, 1, day[1], day[1]),
        ("song", "number"): (True, 1, day[2], day[2]),
        ("song", "absent"): (True, 1, day[4], day[4]),
        ("userId", "string"): (True, 1, day[0], day[0]),
        ("userId", "number"): (True, 1, day[1], day[1]),
        ("userId", "boolean"): (True, 1, day[2], day[2]),
        ("userId", "absent"): (True, 1, day[4], day[4]),
        ("extra", "object"): (False, 1, day[1], day[1]),
        ("extra", "array"): (False, 1, day[2], day[2]),
    }
    catalogue = {(r.key, r.json_type) for r in report if r.table_name == "songs_staging"}
    assert len(catalogue) == 10 and {("title", "string"), ("year", "string"), ("song_id", "absent")} <= catalogue


def test_no_input_gives_no_rows(spark):
    lines = spark.createDataFrame([], "file_path string, line_no int, landed_at timestamp, line string")
    songs = spark.createDataFrame([], "file_path string, landed_at timestamp, body string")
    assert drift.schema_drift_report(lines, ["$.song"], songs).count() == 0


def test_shapes_are_found_without_sorting_all_rows(spark):
    lines = [("f", 1, dt.datetime(2018, 11, 1), '{"song":"a"}')]  # made up
    report = drift.schema_drift_report(
        spark.createDataFrame(lines, "file_path string, line_no int, landed_at timestamp, line string"),
        ["$['song']"],
        spark.createDataFrame([], "file_path string, landed_at timestamp, body string"),
    )
    assert "SortAggregate" not in report._jdf.queryExecution().sparkPlan().toString()
    assert [(r.key, r.json_type, r["items"]) for r in report.collect()] == [("song", "string", 1)]
