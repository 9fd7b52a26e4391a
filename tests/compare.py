"""Order-free comparison of Spark rows with DuckDB rows."""

import datetime as dt
import math
import os
from collections import Counter


def data_root() -> str:
    """The folder that holds the test tables, one subfolder per size."""
    return os.environ["TEST_DATA_DIR"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    return v


def rows_of_spark(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duckdb(con, sql, columns):
    cur = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) q")
    return Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def diff(a: Counter, b: Counter, limit=5):
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in Spark: {only_a}\nonly in DuckDB: {only_b}"
