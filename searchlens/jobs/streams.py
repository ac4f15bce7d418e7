"""Streaming jobs: each runs its stream over the table's files until the
available input is consumed, then returns the sink's current result.

Sinks and checkpoints live under the session's shared folder, so a restarted
job resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from searchlens.jobs.funnel import FUNNEL_COUNTS_SQL
from searchlens.session import new_output_dir
from searchlens.sources.tables import table_path
from searchlens.streaming import streams as st


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    out = new_output_dir(spark, name)
    return os.path.join(out, "sink"), os.path.join(out, "checkpoint")


def stream_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, checkpoint = _dirs(spark, "stream_workload")
    log = st.read_stream(spark, table_path(base_dir, "search_log"), "search_log")
    st.stream_workload(log, sink, checkpoint)
    return st.read_workload(spark, sink)


def stream_term_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_term_traffic")
    unique_sink = os.path.join(out, "unique")
    log = st.read_stream(spark, table_path(base_dir, "search_log"), "search_log")
    st.stream_unique_searches(log, unique_sink, os.path.join(out, "unique_checkpoint"))
    unique = spark.readStream.schema(st.UNIQUE_SEARCH_SCHEMA).parquet(unique_sink)
    counts_sink = os.path.join(out, "counts")
    st.stream_term_traffic(unique, counts_sink, os.path.join(out, "counts_checkpoint"))
    return st.read_term_traffic(spark, counts_sink)


def stream_replay_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, checkpoint = _dirs(spark, "stream_replay_outputs")
    responses = st.read_stream(spark, table_path(base_dir, "responses"), "responses")
    st.stream_replay_outputs(responses, sink, checkpoint)
    return st.read_replay_outputs(spark, sink)


_KEPT = "ts IS NOT NULL AND logged_at <= ts + INTERVAL 72 HOURS"

STREAM_WORKLOAD_SQL = f"""
SELECT DISTINCT dict_term, raw_term, CAST(ts AS DATE) AS search_date FROM search_log WHERE {_KEPT}
"""

STREAM_TERM_TRAFFIC_SQL = f"""
SELECT CAST(ts AS DATE) AS search_date, raw_term, CAST(count(*) AS BIGINT) AS n_searches
FROM (SELECT DISTINCT ON (search_id) * FROM search_log WHERE {_KEPT} AND raw_term IS NOT NULL) u
GROUP BY ALL
"""


def stream_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, checkpoint = _dirs(spark, "stream_funnel")
    comparison = st.read_stream(spark, table_path(base_dir, "comparison"), "comparison")
    st.stream_funnel(comparison, sink, checkpoint)
    return st.read_funnel(spark, sink)


# The stream's final result is the batch tree.
STREAM_FUNNEL_SQL = FUNNEL_COUNTS_SQL
