"""Funnel jobs over the comparison table of a data folder.

Each job takes a Spark session and the folder holding the tables, and returns
its result as a DataFrame. The SQL constants state the same results in plain
SQL over tables registered under their own names; tests run them on DuckDB
as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import funnel as op
from searchlens.operators import spelling
from searchlens.operators.log import term_day_traffic
from searchlens.jobs.sql_terms import SAME_SQL, norm_sql
from searchlens.sources.tables import read_table


def _comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "comparison")


def normalize_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.normalize_terms(_comparison(spark, base_dir))


def search_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.search_outcomes(_comparison(spark, base_dir))


def funnel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.funnel_counts(_comparison(spark, base_dir))


def daily_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.daily_funnel(_comparison(spark, base_dir))


def engine_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.engine_coverage(_comparison(spark, base_dir))


def zero_result_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.zero_result_delta(_comparison(spark, base_dir))


def exact_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.exact_hits(_comparison(spark, base_dir))


def exact_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.exact_misses(_comparison(spark, base_dir))


def dict_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.dict_hits(_comparison(spark, base_dir))


def dict_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.dict_misses(_comparison(spark, base_dir))


def candidate_only_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.candidate_only_hits(_comparison(spark, base_dir))


def unresolved_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.unresolved_searches(_comparison(spark, base_dir))


def zero_result_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.zero_result_searches(_comparison(spark, base_dir))


def funnel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.funnel_report(_comparison(spark, base_dir))


def rewrite_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.rewrite_effect(_comparison(spark, base_dir))


def traffic_weighted_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    log = read_table(spark, base_dir, "search_log")
    return op.traffic_weighted_outcomes(_comparison(spark, base_dir), term_day_traffic(log))


NORMALIZE_TERMS_SQL = f"""
SELECT dict_term, raw_term, search_date,
       {norm_sql('dict_term', False)} AS norm_dict,
       {norm_sql('raw_term', True)} AS norm_raw,
       coalesce({norm_sql('dict_term', False)} = {norm_sql('raw_term', True)}, false) AS same
FROM comparison
"""

_SAME = SAME_SQL

SEARCH_OUTCOMES_SQL = f"""
SELECT dict_term, raw_term, search_date, n_baseline, n_candidate,
       CASE WHEN {_SAME} AND n_baseline > 0 THEN 'exact'
            WHEN NOT {_SAME} AND n_baseline > 0 THEN 'dictionary'
            WHEN n_baseline = 0 AND n_candidate > 0 THEN 'candidate'
            WHEN n_baseline = 0 AND n_candidate = 0 THEN 'unresolved'
            ELSE 'unclassified' END AS outcome
FROM comparison
"""

# The tree written as nested subsets, as a reader would draw it: each level
# is filtered from its parent, an independent statement of the flattened
# predicates the operators use.
_TREE = f"""
WITH c AS (SELECT *, {_SAME} AS same FROM comparison),
exact_miss AS (SELECT * FROM c WHERE NOT same OR n_baseline = 0),
dict_miss AS (SELECT * FROM exact_miss WHERE same OR n_baseline = 0),
nodes AS (
  SELECT 'total' AS node, NULL AS parent, 0 AS depth, (SELECT count(*) FROM c) AS n
  UNION ALL SELECT 'exact_hit', 'total', 1, (SELECT count(*) FROM c WHERE same AND n_baseline > 0)
  UNION ALL SELECT 'exact_miss', 'total', 1, (SELECT count(*) FROM exact_miss)
  UNION ALL SELECT 'dict_hit', 'exact_miss', 2, (SELECT count(*) FROM exact_miss WHERE NOT same AND n_baseline > 0)
  UNION ALL SELECT 'dict_miss', 'exact_miss', 2, (SELECT count(*) FROM dict_miss WHERE n_baseline = 0)
  UNION ALL SELECT 'candidate_hit', 'dict_miss', 3, (SELECT count(*) FROM dict_miss WHERE n_baseline = 0 AND n_candidate > 0)
  UNION ALL SELECT 'candidate_miss', 'dict_miss', 3, (SELECT count(*) FROM dict_miss WHERE n_baseline = 0 AND n_candidate = 0)
)
"""

FUNNEL_COUNTS_SQL = (
    _TREE
    + """
SELECT node, CAST(parent AS VARCHAR) AS parent, CAST(depth AS INTEGER) AS depth, CAST(n AS BIGINT) AS n,
       CASE WHEN (SELECT count(*) FROM c) > 0
            THEN floor(1000 * n / (SELECT count(*) FROM c)) / 10 END AS pct
FROM nodes
"""
)

DAILY_FUNNEL_SQL = f"""
WITH c AS (SELECT *, {_SAME} AS same FROM comparison),
d AS (
  SELECT search_date, count(*) AS total,
    count(*) FILTER (WHERE same AND n_baseline > 0) AS exact_hit,
    count(*) FILTER (WHERE NOT same OR n_baseline = 0) AS exact_miss,
    count(*) FILTER (WHERE NOT same AND n_baseline > 0) AS dict_hit,
    count(*) FILTER (WHERE n_baseline = 0) AS dict_miss,
    count(*) FILTER (WHERE n_baseline = 0 AND n_candidate > 0) AS candidate_hit,
    count(*) FILTER (WHERE n_baseline = 0 AND n_candidate = 0) AS candidate_miss
  FROM c GROUP BY search_date),
long AS (SELECT search_date, node, n
         FROM d UNPIVOT (n FOR node IN (total, exact_hit, exact_miss, dict_hit, dict_miss, candidate_hit, candidate_miss)))
SELECT l.search_date, l.node, CAST(l.n AS BIGINT) AS n, floor(1000 * l.n / d.total) / 10 AS pct
FROM long l JOIN d ON l.search_date IS NOT DISTINCT FROM d.search_date
"""

ENGINE_COVERAGE_SQL = """
WITH t AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE n_baseline > 0) AS bf, count(*) FILTER (WHERE n_baseline = 0) AS bz,
  count(*) FILTER (WHERE n_candidate > 0) AS cf, count(*) FILTER (WHERE n_candidate = 0) AS cz
  FROM comparison)
SELECT 'baseline' AS engine, CAST(bf AS BIGINT) AS n_found, CAST(bz AS BIGINT) AS n_zero,
       CASE WHEN total > 0 THEN floor(1000 * bz / total) / 10 END AS zero_pct FROM t
UNION ALL
SELECT 'candidate', CAST(cf AS BIGINT), CAST(cz AS BIGINT),
       CASE WHEN total > 0 THEN floor(1000 * cz / total) / 10 END FROM t
"""

ZERO_RESULT_DELTA_SQL = """
SELECT CAST(count(*) FILTER (WHERE n_baseline = 0) AS BIGINT) AS n_baseline_zero,
       CAST(count(*) FILTER (WHERE n_candidate = 0) AS BIGINT) AS n_candidate_zero,
       CAST(count(*) FILTER (WHERE n_baseline = 0) - count(*) FILTER (WHERE n_candidate = 0) AS BIGINT) AS delta
FROM comparison
"""


def _subset_sql(condition: str) -> str:
    return f"""
SELECT dict_term, raw_term, search_date, n_baseline, n_candidate
FROM (SELECT *, {_SAME} AS same FROM comparison) c
WHERE {condition}
"""


EXACT_HITS_SQL = _subset_sql("same AND n_baseline > 0")
EXACT_MISSES_SQL = _subset_sql("NOT same OR n_baseline = 0")
DICT_HITS_SQL = _subset_sql("NOT same AND n_baseline > 0")
DICT_MISSES_SQL = _subset_sql("n_baseline = 0")
CANDIDATE_ONLY_HITS_SQL = _subset_sql("n_baseline = 0 AND n_candidate > 0")
UNRESOLVED_SEARCHES_SQL = _subset_sql("n_baseline = 0 AND n_candidate = 0")

REWRITE_EFFECT_SQL = f"""
SELECT dict_term, raw_term, CAST(count(*) AS BIGINT) AS n_searches,
       CAST(count(*) FILTER (WHERE n_baseline > 0) AS BIGINT) AS n_baseline_found,
       CAST(count(*) FILTER (WHERE n_candidate > 0) AS BIGINT) AS n_candidate_found,
       CAST(count(*) FILTER (WHERE n_baseline = 0 AND n_candidate > 0) AS BIGINT) AS n_candidate_only
FROM comparison WHERE dict_term IS NOT NULL AND raw_term IS NOT NULL AND NOT {_SAME}
GROUP BY dict_term, raw_term
"""

ZERO_RESULT_SEARCHES_SQL = """
SELECT dict_term, raw_term, search_date, n_baseline, n_candidate, 'baseline' AS engine
FROM comparison WHERE n_baseline = 0
UNION ALL
SELECT dict_term, raw_term, search_date, n_baseline, n_candidate, 'candidate'
FROM comparison WHERE n_candidate = 0
"""

FUNNEL_REPORT_SQL = (
    _TREE
    + """,
t AS (SELECT count(*) AS total FROM c),
cov AS (
  SELECT 'coverage' AS section, 'baseline_found' AS metric, (SELECT count(*) FROM c WHERE n_baseline > 0) AS n, false AS with_pct
  UNION ALL SELECT 'coverage', 'baseline_zero', (SELECT count(*) FROM c WHERE n_baseline = 0), true
  UNION ALL SELECT 'coverage', 'candidate_found', (SELECT count(*) FROM c WHERE n_candidate > 0), false
  UNION ALL SELECT 'coverage', 'candidate_zero', (SELECT count(*) FROM c WHERE n_candidate = 0), true
  UNION ALL SELECT 'delta', 'zero_result_delta',
    (SELECT count(*) FROM c WHERE n_baseline = 0) - (SELECT count(*) FROM c WHERE n_candidate = 0), false
),
all_rows AS (SELECT 'funnel' AS section, node AS metric, n, true AS with_pct FROM nodes UNION ALL SELECT * FROM cov)
SELECT section, metric, CAST(n AS BIGINT) AS n,
       CASE WHEN with_pct AND (SELECT total FROM t) > 0 THEN floor(1000 * n / (SELECT total FROM t)) / 10 END AS pct
FROM all_rows
"""
)

TRAFFIC_WEIGHTED_OUTCOMES_SQL = f"""
WITH u AS (SELECT DISTINCT ON (search_id) * FROM search_log),
w AS (SELECT raw_term, CAST(ts AS DATE) AS search_date, count(*) AS w FROM u
      WHERE raw_term IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
o AS ({SEARCH_OUTCOMES_SQL}),
j AS (SELECT o.outcome, coalesce(w.w, 0) AS w FROM o LEFT JOIN w USING (raw_term, search_date)),
labels AS (SELECT unnest(['exact', 'dictionary', 'candidate', 'unresolved', 'unclassified']) AS outcome),
agg AS (SELECT l.outcome, count(j.outcome) AS n_rows, coalesce(sum(j.w), 0) AS n_searches
        FROM labels l LEFT JOIN j USING (outcome) GROUP BY l.outcome),
tot AS (SELECT sum(n_searches) AS total FROM agg)
SELECT outcome, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_searches AS BIGINT) AS n_searches,
       CASE WHEN total > 0 THEN floor(1000 * n_searches / total) / 10 END AS pct_searches
FROM agg, tot
"""


def misspelled_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Misspellings worth a dictionary entry, with the word that they stand for."""
    return spelling.misspelled_words(_comparison(spark, base_dir))
