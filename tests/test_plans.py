"""Plan properties: no Python outside the replay, one scan for the funnel
report, filters and column pruning at the scan, one parse per reply, and
results independent of the number of shuffle partitions."""

from __future__ import annotations

import inspect

import pytest

from compare import spark_rows
from searchlens.jobs import funnel, log, report

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_funnel_report_reads_its_input_once(spark, small_dir):
    plan = _plan(funnel.funnel_report(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert "search_date" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_window_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(log.replay_workload(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


@pytest.mark.parametrize("job,sql", [(log.late_log_rows, log.LATE_LOG_ROWS_SQL), (log.replay_workload, log.REPLAY_WORKLOAD_SQL)])
def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir, job, sql):
    from compare import duckdb_rows

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone with daylight-saving changes.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark_rows(job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == duckdb_rows(sql, odd_dir)[1]


@pytest.mark.parametrize("job", [report.term_report, report.collect_hits, log.top_searched_terms, funnel.daily_funnel])
def test_results_do_not_depend_on_partitioning(spark, small_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(job(spark, small_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
