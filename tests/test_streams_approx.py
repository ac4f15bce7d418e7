"""Streaming jobs end where the batch jobs are, survive a restart, and the
approximate figures stay within their stated error."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff, rows, spark_rows
from searchlens.functions.terms import search_date
from searchlens.jobs import funnel as funnel_jobs
from searchlens.jobs import streams as stream_jobs
from searchlens.operators import approx, responses
from searchlens.operators.log import unique_searches
from searchlens.sources.tables import SCHEMAS, read_table, table_path
from searchlens.streaming import streams as st


def _kept(log, hours=72):
    on_time = F.col("logged_at") <= F.col("ts") + F.expr(f"INTERVAL {hours} HOURS")
    return log.where(F.col("ts").isNotNull() & on_time)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stream_workload_equals_batch(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = read_table(spark, base, "search_log")
    expected = _kept(log).select("dict_term", "raw_term", search_date(F.col("ts")).alias("d")).distinct()
    got = stream_jobs.stream_workload(spark, base)
    assert spark_rows(got) == spark_rows(expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stream_term_traffic_equals_batch(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = read_table(spark, base, "search_log")
    expected = (
        unique_searches(_kept(log).where(F.col("raw_term").isNotNull()))
        .groupBy(search_date(F.col("ts")).alias("d"), "raw_term")
        .count()
    )
    got = stream_jobs.stream_term_traffic(spark, base)
    a, b = spark_rows(got), spark_rows(expected)
    assert a == b, diff(a, b)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stream_replay_outputs_and_funnel_equal_batch(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = stream_jobs.stream_replay_outputs(spark, base)
    assert spark_rows(got) == spark_rows(responses.replay_outputs(read_table(spark, base, "responses")))
    tree = stream_jobs.stream_funnel(spark, base)
    assert spark_rows(tree) == spark_rows(funnel_jobs.funnel_counts(spark, base))


def test_restart_from_checkpoint_does_not_double_count(spark, small_dir, scratch):
    source = os.path.join(scratch, "log")
    os.makedirs(source)
    shutil.copy(table_path(small_dir, "search_log"), os.path.join(source, "part-0.parquet"))
    unique_sink, unique_ck = os.path.join(scratch, "unique"), os.path.join(scratch, "unique_ck")
    counts_sink, counts_ck = os.path.join(scratch, "counts"), os.path.join(scratch, "counts_ck")
    funnel_sink, funnel_ck = os.path.join(scratch, "funnel"), os.path.join(scratch, "funnel_ck")

    def run():
        st.stream_unique_searches(st.read_stream(spark, source, "search_log"), unique_sink, unique_ck)
        unique = spark.readStream.schema(st.UNIQUE_SEARCH_SCHEMA).parquet(unique_sink)
        st.stream_term_traffic(unique, counts_sink, counts_ck)
        return st.read_term_traffic(spark, counts_sink)

    first = spark_rows(run())
    # A restart with no new input changes nothing.
    assert spark_rows(run()) == first
    total = sum(r.n_searches for r in run().collect())
    assert total == unique_searches(_kept(read_table(spark, small_dir, "search_log")).where(F.col("raw_term").isNotNull())).count()
    comparison = os.path.join(scratch, "comparison")
    os.makedirs(comparison)
    shutil.copy(table_path(small_dir, "comparison"), os.path.join(comparison, "part-0.parquet"))
    for _ in range(2):
        st.stream_funnel(st.read_stream(spark, comparison, "comparison"), funnel_sink, funnel_ck)
    got = {r.node: r.n for r in st.read_funnel(spark, funnel_sink).collect()}
    assert got["total"] == read_table(spark, small_dir, "comparison").count()


def test_workload_stream_restart_emits_each_search_once(spark, small_dir, scratch):
    source = os.path.join(scratch, "log")
    os.makedirs(source)
    log = read_table(spark, small_dir, "search_log")
    # The log arrives in two files; the second run picks up only the new one.
    ordered = log.orderBy("logged_at").collect()
    half = len(ordered) // 2
    schema = log.schema
    spark.createDataFrame(ordered[:half], schema).write.parquet(os.path.join(source, "a"))
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    st.stream_workload(st.read_stream(spark, os.path.join(source, "*"), "search_log"), sink, ck)
    spark.createDataFrame(ordered[half:], schema).write.parquet(os.path.join(source, "b"))
    st.stream_workload(st.read_stream(spark, os.path.join(source, "*"), "search_log"), sink, ck)
    st.stream_workload(st.read_stream(spark, os.path.join(source, "*"), "search_log"), sink, ck)
    got = st.read_workload(spark, sink)
    expected = _kept(log).select("dict_term", "raw_term", search_date(F.col("ts")).alias("d")).distinct()
    assert got.count() == got.distinct().count()
    assert spark_rows(got) == spark_rows(expected)


def test_streams_keep_valid_rows_whatever_the_search_times(spark, scratch):
    # Made-up searches: one dated a year ahead, then one that arrives nine days late.
    day = dt.datetime
    batches = [
        [(1, None, "bujia", day(2025, 5, 1, 9), day(2024, 5, 1, 9)), (2, None, "bujia", day(2024, 5, 1, 8), day(2024, 5, 1, 9))],
        [(3, None, "faro", day(2024, 5, 1, 8), day(2024, 5, 10, 8)), (4, None, "bujia", day(2024, 5, 10, 7), day(2024, 5, 10, 8))],
    ]
    schema = SCHEMAS["search_log"]
    source = os.path.join(scratch, "log")
    log = lambda: st.read_stream(spark, os.path.join(source, "*"), "search_log")
    sinks = {name: os.path.join(scratch, name) for name in ("work", "unique", "counts")}
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(source, str(k)))
        st.stream_workload(log(), sinks["work"], sinks["work"] + "_ck", late_after_hours=240)
        st.stream_unique_searches(log(), sinks["unique"], sinks["unique"] + "_ck", late_after_hours=240)
        unique = spark.readStream.schema(st.UNIQUE_SEARCH_SCHEMA).parquet(sinks["unique"])
        st.stream_term_traffic(unique, sinks["counts"], sinks["counts"] + "_ck")
    assert st.read_workload(spark, sinks["work"]).count() == 4
    assert sum(r.n_searches for r in st.read_term_traffic(spark, sinks["counts"]).collect()) == 4


def test_a_search_logged_over_weeks_is_emitted_once(spark, scratch):
    # Made-up rows: one search dated ahead, logged on four days, with a folding in between.
    source, sink = os.path.join(scratch, "log"), os.path.join(scratch, "sink")
    for n, logged in enumerate((1, 12, 24, 28)):
        row = (n, None, "faro", dt.datetime(2024, 6, 1), dt.datetime(2024, 5, logged))
        spark.createDataFrame([row], SCHEMAS["search_log"]).write.parquet(os.path.join(source, str(n)))
        st.stream_workload(st.read_stream(spark, os.path.join(source, "*"), "search_log"), sink, sink + "_ck")
        assert st.read_workload(spark, sink).count() == 1
        if n == 2:
            st.fold_workload(spark, sink)


def test_later_replies_replace_earlier_ones_over_batches(spark, scratch):
    # Made-up replies: a late failure, then an answer, then an older row that must not win.
    source, sink, day = os.path.join(scratch, "replies"), os.path.join(scratch, "sink"), dt.date(2024, 5, 2)
    body = '{"data": {"results": "<busqueda/>"}}'
    steps = [(None, 2, "failed"), (body, 3, "empty"), (None, 1, "empty")]
    for n, (text, hour, status) in enumerate(steps):
        row = ("r", None, "faro", day, text, 1, None, dt.datetime(2024, 7, 1, hour))
        spark.createDataFrame([row], SCHEMAS["responses"]).write.parquet(os.path.join(source, str(n)))
        for _ in range(2):  # the second run restarts the stream without new replies
            st.stream_replay_outputs(st.read_stream(spark, os.path.join(source, "*"), "responses"), sink, sink + "_ck")
            assert [tuple(r)[1:4] for r in st.read_replay_outputs(spark, sink).collect()] == [("faro", day, status)]
        st.fold_replay_outputs(spark, sink)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approximate_figures_within_bounds(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = read_table(spark, base, "search_log")
    exact = {
        r.d: r.n
        for r in log.where(F.col("ts").isNotNull() & F.col("raw_term").isNotNull())
        .groupBy(search_date(F.col("ts")).alias("d"))
        .agg(F.countDistinct("raw_term").alias("n"))
        .collect()
    }
    est = {r.search_date: r.n_terms for r in approx.approx_distinct_terms_daily(log).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    unique = unique_searches(log)
    n = unique.count()
    counts = {r.raw_term: r["count"] for r in unique.where(F.col("raw_term").isNotNull()).groupBy("raw_term").count().collect()}
    top = {r.raw_term: r.n_searches_est for r in approx.approx_top_terms(log).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[t] >= 0.009 * n and abs(top[t] - counts[t]) <= 0.001 * n for t in top)

    b = read_table(spark, base, "baseline_counts")
    c = read_table(spark, base, "candidate_counts")
    quantiles = {r.engine: r for r in approx.approx_result_quantiles(b, c).collect()}
    for engine, table in (("baseline", b), ("candidate", c)):
        values = sorted(r.n_results for r in table.where(F.col("n_results").isNotNull()).collect())
        for q, got in ((0.5, quantiles[engine].p50), (0.9, quantiles[engine].p90), (0.99, quantiles[engine].p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * len(values)) for r in ranks) <= 0.01 * len(values) + 1


def test_rows_helper_counts_repeats():
    assert rows([(1,), (1,)]) != rows([(1,)])
