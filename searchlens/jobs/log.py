"""Search-log jobs: ingest, traffic figures, the replay workload and request
bodies, and approximate traffic figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.jobs.sql_terms import SAME_SQL, norm_sql
from searchlens.operators import approx
from searchlens.operators import log as op
from searchlens.operators.families import rewrite_families as families
from searchlens.operators.responses import pending_searches
from searchlens.plans import log_store
from searchlens.session import new_output_dir
from searchlens.sources.staging import Staging, finish
from searchlens.sources.tables import read_table, table_path

# Replay window of the standard workload: from the start of 2 May 2024 to the
# midnight that begins 4 May 2024, both bounds included.
WINDOW_START = "2024-05-02 00:00:00"
WINDOW_END = "2024-05-04 00:00:00"

# A delivery that repeats the last day of the log stored before it.
STORED_UNTIL = "2024-06-15 00:00:00"
DELIVERED_FROM = "2024-06-14 00:00:00"


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_log")


def ingest_search_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the log into a day-partitioned table (and a quarantine) under
    the session's shared folder; return the clean log."""
    out = new_output_dir(spark, "search_log")
    return log_store.ingest_search_log(spark, table_path(base_dir, "search_log"), os.path.join(out, "clean"), os.path.join(out, "quarantine"))


def merge_log_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the log up to a day, then merge the delivery that follows and overlaps it."""
    out, log = new_output_dir(spark, "merge_log"), _log(spark, base_dir)
    clean, quarantine = os.path.join(out, "clean"), os.path.join(out, "quarantine")
    log_store.store_log(log.where(F.col("logged_at") < F.lit(STORED_UNTIL).cast("timestamp_ntz")), clean, quarantine)
    delivery = log.where(F.col("logged_at") >= F.lit(DELIVERED_FROM).cast("timestamp_ntz"))
    return log_store.merge_delivery(spark, delivery, clean, quarantine, os.path.join(out, "work"))


def search_log_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.search_log_duplicates(_log(spark, base_dir))


def late_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.late_log_rows(_log(spark, base_dir))


def top_searched_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.top_searched_terms(_log(spark, base_dir))


def rewrite_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.rewrite_pairs(_log(spark, base_dir))


def rewrite_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Query texts that rewrites connect, grouped into families."""
    staging = Staging(spark, "families")
    return finish(families(_log(spark, base_dir), staging), staging)


def term_variant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.term_variant_groups(_log(spark, base_dir))


def replay_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.replay_workload(_log(spark, base_dir), WINDOW_START, WINDOW_END)


def request_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.request_bodies(op.replay_workload(_log(spark, base_dir), WINDOW_START, WINDOW_END, ordered=False))


def replay_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    workload = op.replay_workload(_log(spark, base_dir), WINDOW_START, WINDOW_END, ordered=False)
    return pending_searches(workload, read_table(spark, base_dir, "responses"))


def approx_distinct_terms_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_terms_daily(_log(spark, base_dir))


def approx_top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_top_terms(_log(spark, base_dir))


def approx_result_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_result_quantiles(
        read_table(spark, base_dir, "baseline_counts"), read_table(spark, base_dir, "candidate_counts")
    )


_UNIQUE = "(SELECT DISTINCT ON (search_id) * FROM search_log)"

INGEST_SEARCH_LOG_SQL = f"""
SELECT search_id, dict_term, raw_term, ts, logged_at, CAST(ts AS DATE) AS search_date
FROM {_UNIQUE} u WHERE raw_term IS NOT NULL AND ts IS NOT NULL
"""

MERGE_LOG_DELIVERY_SQL = f"""
SELECT CAST(ts AS DATE) AS search_date,
       CAST(count(*) FILTER (WHERE logged_at < TIMESTAMP '{STORED_UNTIL}') AS BIGINT) AS n_stored,
       CAST(count(*) FILTER (WHERE logged_at >= TIMESTAMP '{STORED_UNTIL}') AS BIGINT) AS n_added,
       CAST(count(*) AS BIGINT) AS n_total
FROM {_UNIQUE} u WHERE raw_term IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

SEARCH_LOG_DUPLICATES_SQL = """
SELECT search_id, CAST(count(*) AS BIGINT) AS copies FROM search_log GROUP BY search_id HAVING count(*) > 1
"""

LATE_LOG_ROWS_SQL = f"""
SELECT CAST(ts AS DATE) AS search_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE logged_at - ts > INTERVAL 24 HOURS) AS BIGINT) AS n_late,
       CAST(floor(max(epoch_us(logged_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM {_UNIQUE} u WHERE ts IS NOT NULL GROUP BY ALL
"""

TOP_SEARCHED_TERMS_SQL = f"""
WITH t AS (SELECT raw_term, count(*) AS n, count(DISTINCT CAST(ts AS DATE)) AS d
           FROM {_UNIQUE} u WHERE raw_term IS NOT NULL GROUP BY raw_term)
SELECT CAST(row_number() OVER (ORDER BY n DESC, raw_term) AS INTEGER) AS rank, raw_term,
       CAST(n AS BIGINT) AS n_searches, CAST(d AS BIGINT) AS n_days
FROM t ORDER BY n DESC, raw_term LIMIT 100
"""

REWRITE_PAIRS_SQL = f"""
SELECT dict_term, raw_term, CAST(count(*) AS BIGINT) AS n_searches,
       CAST(count(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS n_days
FROM (SELECT DISTINCT ON (search_id) * FROM search_log) u
WHERE raw_term IS NOT NULL AND dict_term IS NOT NULL AND dict_term <> '' AND NOT {SAME_SQL}
GROUP BY dict_term, raw_term
"""

TERM_VARIANT_GROUPS_SQL = f"""
WITH s AS (SELECT raw_term, count(*) AS n FROM (SELECT DISTINCT ON (search_id) * FROM search_log) u
           WHERE raw_term IS NOT NULL GROUP BY raw_term)
SELECT {norm_sql('raw_term', True)} AS norm_raw, CAST(count(*) AS BIGINT) AS n_variants, list_sort(list(raw_term)) AS variants,
       CAST(sum(n) AS BIGINT) AS n_searches
FROM s GROUP BY 1 HAVING count(*) >= 2
"""

REPLAY_WORKLOAD_SQL = f"""
SELECT DISTINCT dict_term, raw_term, CAST(ts AS DATE) AS search_date FROM search_log
WHERE ts >= TIMESTAMP '{WINDOW_START}' AND ts <= TIMESTAMP '{WINDOW_END}'
"""

REQUEST_BODIES_SQL = f"""
SELECT dict_term, raw_term, search_date,
       json_object('query', raw_term, 'documents', false, 'id_usuario', 'Test', 'id_cliente', 'Test')::VARCHAR AS body
FROM ({REPLAY_WORKLOAD_SQL}) w
"""

EXACT_DISTINCT_TERMS_DAILY_SQL = """
SELECT CAST(ts AS DATE) AS search_date, CAST(count(DISTINCT raw_term) AS BIGINT) AS n_terms
FROM search_log WHERE ts IS NOT NULL AND raw_term IS NOT NULL GROUP BY ALL
"""

