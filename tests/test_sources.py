"""Reading JSON folder trees gives the same lines and documents as the landing tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_root
from starmart.operators.staging import parse_song_documents
from starmart.sources import NoInputFiles, scan_documents, scan_log_files


def test_log_folder_round_trip(spark):
    table = spark.read.parquet(os.path.join(data_root(), "sf0.001", "event_lines.parquet"))
    lines = table.select("file_path", "line_no", "line").distinct()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r["file_path"], []).append((r["line_no"], r["line"]))
    for path, items in by_file.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(items)) + "\n")
    back = scan_log_files(spark, root).select(
        F.regexp_extract("file_path", r"(log_data/.*)$", 1).alias("file_path"), "line_no", "line"
    )
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.collect()))


def test_empty_prefix_fails(spark):
    with pytest.raises(NoInputFiles):
        scan_log_files(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_pretty_printed_song_file_is_one_row(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "A", "B", "C"))
    # A made-up song document, pretty-printed.
    with open(os.path.join(root, "A", "B", "C", "TRABC1.json"), "w") as fh:
        fh.write('{\n  "song_id": "SO1",\n  "title": "Dawn",\n  "year": "1999",\n  "duration": 1.5\n}\n')
    parsed = parse_song_documents(scan_documents(spark, root)).collect()
    assert len(parsed) == 1 and parsed[0]["load_status"] == "loaded" and parsed[0]["year"] == 1999
