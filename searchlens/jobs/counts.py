"""Jobs over the stored count and hit tables and the replay's failure log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import counts as op
from searchlens.sources.tables import read_table


def _counts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "baseline_counts"), read_table(spark, base_dir, "candidate_counts")


def build_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.build_comparison(*_counts(spark, base_dir))


def duplicate_count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.duplicate_count_rows(read_table(spark, base_dir, "candidate_counts"))


def hits_without_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.hits_without_counts(
        read_table(spark, base_dir, "candidate_hits"), read_table(spark, base_dir, "candidate_counts")
    )


def hit_count_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.hit_count_consistency(
        read_table(spark, base_dir, "candidate_hits"), read_table(spark, base_dir, "candidate_counts")
    )


def result_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.result_count_histogram(op.engine_counts(*_counts(spark, base_dir)))


def daily_zero_result_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.daily_zero_result_rate(op.engine_counts(*_counts(spark, base_dir)))


def load_error_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.load_error_log(read_table(spark, base_dir, "error_log"))


BUILD_COMPARISON_SQL = """
WITH c AS (SELECT DISTINCT dict_term, raw_term, search_date, n_results FROM candidate_counts),
b AS (SELECT raw_term, search_date, max(n_results) AS n FROM baseline_counts GROUP BY ALL)
SELECT c.dict_term, c.raw_term, c.search_date, b.n AS n_baseline, c.n_results AS n_candidate
FROM c LEFT JOIN b ON b.raw_term = c.raw_term AND b.search_date = c.search_date
"""

DUPLICATE_COUNT_ROWS_SQL = """
SELECT dict_term, raw_term, search_date, n_results, CAST(count(*) AS BIGINT) AS copies
FROM candidate_counts GROUP BY ALL HAVING count(*) > 1
"""

HITS_WITHOUT_COUNTS_SQL = """
SELECT search_date, raw_term, dict_term, CAST(count(*) AS BIGINT) AS n_hits
FROM candidate_hits h
WHERE NOT EXISTS (SELECT 1 FROM candidate_counts c
                  WHERE c.search_date = h.search_date AND c.raw_term = h.raw_term AND c.dict_term = h.dict_term)
GROUP BY ALL
"""

HIT_COUNT_CONSISTENCY_SQL = """
WITH c AS (SELECT DISTINCT dict_term, raw_term, search_date, n_results FROM candidate_counts WHERE n_results IS NOT NULL),
h AS (SELECT dict_term, raw_term, search_date, count(*) AS n FROM candidate_hits GROUP BY ALL)
SELECT c.dict_term, c.raw_term, c.search_date, c.n_results, CAST(coalesce(h.n, 0) AS BIGINT) AS n_stored,
       least(c.n_results, 30) AS expected
FROM c LEFT JOIN h ON h.dict_term = c.dict_term AND h.raw_term = c.raw_term AND h.search_date = c.search_date
WHERE coalesce(h.n, 0) <> least(c.n_results, 30)
"""

_ENGINE_COUNTS = """
(SELECT 'baseline' AS engine, raw_term, search_date, n_results FROM baseline_counts
 UNION ALL SELECT 'candidate', raw_term, search_date, n_results FROM candidate_counts)
"""

RESULT_COUNT_HISTOGRAM_SQL = f"""
SELECT engine, n_results, CAST(count(*) AS BIGINT) AS n_rows FROM {_ENGINE_COUNTS} e GROUP BY ALL
"""

DAILY_ZERO_RESULT_RATE_SQL = f"""
SELECT engine, search_date, CAST(count(n_results) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE n_results = 0) AS BIGINT) AS n_zero,
       CASE WHEN count(n_results) > 0
            THEN floor(1000 * count(*) FILTER (WHERE n_results = 0) / count(n_results)) / 10 END AS zero_pct
FROM {_ENGINE_COUNTS} e GROUP BY ALL
"""

LOAD_ERROR_LOG_SQL = """
WITH p AS (SELECT value, string_split(value, ';_;') AS f FROM error_log)
SELECT CASE WHEN f[1] <> 'None' THEN f[1] END AS dict_term, f[2] AS raw_term,
       try_strptime(f[3], '%Y-%m-%d')::DATE AS search_date,
       CASE WHEN len(f) >= 4 THEN array_to_string(f[4:], ';_;') END AS error
FROM p
"""
