"""Named jobs over a data folder: each takes ``(spark, data_dir)``.

``data_dir`` holds the raw inputs as Parquet landing tables:
``event_lines`` (one row per log line), ``song_files`` (one row per catalogue
file) and ``log_jsonpaths`` (the JSON path list of the log). Each job returns
a DataFrame; jobs that write tables create a fresh warehouse database in the
session's catalog, so runs never collide.
"""
