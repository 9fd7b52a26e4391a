"""Run a named job from the command line.

    python -m starmart run_etl /path/to/landing
    python -m starmart top_songs /path/to/landing --show 10
    python -m starmart --list

``/path/to/landing`` holds the landing tables ``event_lines``,
``song_files`` and ``log_jsonpaths`` as Parquet. Cluster settings (master,
warehouse and checkpoint folders) come from the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starmart.jobs import analytics, learning, loading, steps, warehouse

MODULES = (loading, warehouse, analytics, learning, steps)


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description="Run a warehouse job by name.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder of the Parquet landing tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name in sorted(known):
            doc = (inspect.getdoc(known[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    result = known[args.job](spark, args.data_dir)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
