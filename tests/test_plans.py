"""Physical plans: filters and columns reach the scan, no Python runs per row."""

import os

from compare import data_root
from starmart.jobs import analytics


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_prunes_columns_and_has_no_python(spark):
    d = os.path.join(data_root(), "sf0.001")
    df = analytics.top_songs(spark, d)
    plan = plan_of(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<file_path:string,line_no:int,line:string>" in plan


def test_report_reads_only_song_bodies(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = plan_of(analytics.catalogue_by_year(spark, d))
    assert "ReadSchema: struct<body:string>" in plan


def test_landing_window_is_pushed_to_scan(spark):
    from starmart.jobs.inputs import raw_inputs

    inputs = raw_inputs(spark, os.path.join(data_root(), "sf0.001")).landed(until="2018-12-01T00:00:00Z")
    plan = plan_of(inputs.log_lines)
    assert "PushedFilters: [IsNotNull(landed_at), LessThanOrEqual(landed_at" in plan


def test_staging_reports_do_not_read_landing_times(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = plan_of(analytics.daily_active_users(spark, d))
    assert "ReadSchema: struct<file_path:string,line_no:int,line:string>" in plan
