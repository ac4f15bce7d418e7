"""Catalog and term-report jobs over a data folder.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame; the SQL constants state the same results for an independent
check on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import catalog as cat
from searchlens.operators import report as rep
from searchlens.operators.log import term_traffic
from searchlens.operators.relevance import hit_relevance as relevance
from searchlens.plans.reports import write_term_report
from searchlens.session import new_output_dir
from searchlens.sources.tables import read_table


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.build_catalog(
        read_table(spark, base_dir, "product"),
        read_table(spark, base_dir, "fitment"),
        read_table(spark, base_dir, "vehicle_model"),
        read_table(spark, base_dir, "product_name"),
    )


def _hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.engine_hits(read_table(spark, base_dir, "baseline_hits"), read_table(spark, base_dir, "candidate_hits"))


def _enriched_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.enrich_folded(cat.fold_hits(_hits(spark, base_dir)), _catalog(spark, base_dir), keep_unknown=True)


def _counts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "baseline_counts"), read_table(spark, base_dir, "candidate_counts")


def build_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return _catalog(spark, base_dir)


def product_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.product_labels(_catalog(spark, base_dir))


def enrich_hits_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.enrich_hits_outer(_hits(spark, base_dir), _catalog(spark, base_dir))


def enrich_hits_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.enrich_hits_inner(_hits(spark, base_dir), _catalog(spark, base_dir))


def hit_relevance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per engine and term, how well the returned products match the words typed."""
    return relevance(_hits(spark, base_dir), _catalog(spark, base_dir))


def catalog_gap_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.catalog_gap_hits(_hits(spark, base_dir), _catalog(spark, base_dir))


def model_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.model_coverage(
        _hits(spark, base_dir), read_table(spark, base_dir, "fitment"), read_table(spark, base_dir, "vehicle_model")
    )


def sku_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.sku_exposure(_hits(spark, base_dir))


def hit_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.hit_overlap(read_table(spark, base_dir, "baseline_hits"), read_table(spark, base_dir, "candidate_hits"))


def collect_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.collect_hits(_enriched_folded(spark, base_dir))


def hit_entry_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.hit_entry_counts(_enriched_folded(spark, base_dir))


def align_engines(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.align_engines(_enriched_folded(spark, base_dir))


def stack_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.stack_counts(*_counts(spark, base_dir))


def term_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.term_totals(*_counts(spark, base_dir))


def improved_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.improved_terms(rep.term_totals(*_counts(spark, base_dir)))


def regressed_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.regressed_terms(rep.term_totals(*_counts(spark, base_dir)))


def collated_term_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.collated_term_totals(*_counts(spark, base_dir))


def never_replayed_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.never_replayed_terms(*_counts(spark, base_dir))


def term_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the report, write it with its improved and regressed subsets
    under the session's shared folder, and return the written full report."""
    report = rep.term_report(_enriched_folded(spark, base_dir), *_counts(spark, base_dir))
    paths = write_term_report(spark, report, new_output_dir(spark, "term_report"))
    return spark.read.parquet(paths["full"])


def windowed_term_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The term report of every calendar week, written with its subsets.

    A week's lists hold that week's hits only, so they stay bounded as history grows.
    """
    hits = cat.engine_hits(
        rep.with_week(read_table(spark, base_dir, "baseline_ranked_hits")),
        rep.with_week(read_table(spark, base_dir, "candidate_hits")),
        "week_start",
    )
    folded = cat.fold_hits(hits, ["engine", "week_start", "raw_term", "sku", "fitment_id"])
    counts = [rep.with_week(table) for table in _counts(spark, base_dir)]
    report = rep.term_report(cat.enrich_folded(folded, _catalog(spark, base_dir)), *counts, "week_start")
    paths = write_term_report(spark, report, new_output_dir(spark, "windowed_term_report"))
    return spark.read.parquet(paths["full"])


def collated_term_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The term report with hits and totals grouped under the database's collation,
    written with its subsets."""
    report = rep.collated_term_report(_hits(spark, base_dir), _catalog(spark, base_dir), *_counts(spark, base_dir))
    paths = write_term_report(spark, report, new_output_dir(spark, "collated_term_report"))
    return spark.read.parquet(paths["full"])


def term_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.term_outcome_summary(rep.term_totals(*_counts(spark, base_dir)))


def zero_result_top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = rep.term_totals(*_counts(spark, base_dir))
    traffic = term_traffic(read_table(spark, base_dir, "search_log"))
    return rep.zero_result_top_terms(totals, traffic)


CATALOG_SQL = """
SELECT p.sku, f.fitment_id, n.product_name, m.model_name
FROM product p
JOIN fitment f ON f.sku = p.sku
JOIN vehicle_model m ON m.model_id = f.model_id
JOIN product_name n ON n.name_id = p.name_id
"""

BUILD_CATALOG_SQL = CATALOG_SQL

_LABEL = """CASE WHEN product_name IS NULL AND model_name IS NULL THEN NULL
     WHEN product_name IS NULL THEN model_name WHEN model_name IS NULL THEN product_name
     ELSE product_name || ' ' || model_name END"""

PRODUCT_LABELS_SQL = f"SELECT sku, fitment_id, {_LABEL} AS label FROM ({CATALOG_SQL}) c"

_HITS = """
SELECT 'baseline' AS engine, raw_term, sku, fitment_id FROM baseline_hits
UNION ALL SELECT 'candidate', raw_term, sku, fitment_id FROM candidate_hits
"""

ENRICH_HITS_OUTER_SQL = f"""
SELECT h.engine, h.raw_term, h.sku, h.fitment_id, c.product_name, c.model_name, {_LABEL} AS label
FROM ({_HITS}) h LEFT JOIN ({CATALOG_SQL}) c
  ON h.sku IS NOT DISTINCT FROM c.sku AND h.fitment_id IS NOT DISTINCT FROM c.fitment_id
"""

ENRICH_HITS_INNER_SQL = f"""
SELECT h.engine, h.raw_term, h.sku, h.fitment_id, c.product_name, c.model_name, {_LABEL} AS label
FROM ({_HITS}) h JOIN ({CATALOG_SQL}) c
  ON h.sku IS NOT DISTINCT FROM c.sku AND h.fitment_id IS NOT DISTINCT FROM c.fitment_id
"""

_ORDER = "ORDER BY sku NULLS FIRST, fitment_id NULLS FIRST, label NULLS FIRST"

COLLECT_HITS_SQL = f"""
SELECT engine, raw_term, list(sku {_ORDER}) AS skus, list(fitment_id {_ORDER}) AS fitment_ids,
       list(label {_ORDER}) AS labels
FROM ({ENRICH_HITS_OUTER_SQL}) e WHERE raw_term IS NOT NULL GROUP BY engine, raw_term
"""

HIT_ENTRY_COUNTS_SQL = f"""
SELECT engine, raw_term, sku, fitment_id, label, CAST(count(*) AS BIGINT) AS n_hits
FROM ({ENRICH_HITS_OUTER_SQL}) e WHERE raw_term IS NOT NULL GROUP BY ALL
"""

ALIGN_ENGINES_SQL = f"""
WITH l AS ({COLLECT_HITS_SQL}),
b AS (SELECT * FROM l WHERE engine = 'baseline'), c AS (SELECT * FROM l WHERE engine = 'candidate')
SELECT coalesce(b.raw_term, c.raw_term) AS raw_term,
       b.skus AS skus_baseline, b.fitment_ids AS fitment_ids_baseline, b.labels AS labels_baseline,
       c.skus AS skus_candidate, c.fitment_ids AS fitment_ids_candidate, c.labels AS labels_candidate
FROM b FULL OUTER JOIN c ON b.raw_term = c.raw_term
"""

CATALOG_GAP_HITS_SQL = f"""
SELECT engine, sku, fitment_id, CAST(count(*) AS BIGINT) AS n_hits, CAST(count(DISTINCT raw_term) AS BIGINT) AS n_terms
FROM ({_HITS}) h
WHERE NOT EXISTS (SELECT 1 FROM ({CATALOG_SQL}) c
                  WHERE h.sku IS NOT DISTINCT FROM c.sku AND h.fitment_id IS NOT DISTINCT FROM c.fitment_id)
GROUP BY engine, sku, fitment_id
"""

MODEL_COVERAGE_SQL = f"""
SELECT h.engine, m.model_id, m.model_name, CAST(count(*) AS BIGINT) AS n_hits,
       CAST(count(DISTINCT h.raw_term) AS BIGINT) AS n_terms
FROM ({_HITS}) h JOIN fitment f ON f.fitment_id = h.fitment_id AND f.sku = h.sku
JOIN vehicle_model m ON m.model_id = f.model_id
GROUP BY h.engine, m.model_id, m.model_name
"""

SKU_EXPOSURE_SQL = f"""
SELECT engine, sku, CAST(count(*) AS BIGINT) AS n_hits, CAST(count(DISTINCT raw_term) AS BIGINT) AS n_terms
FROM ({_HITS}) h WHERE sku IS NOT NULL GROUP BY engine, sku
"""

HIT_OVERLAP_SQL = """
WITH b AS (SELECT DISTINCT raw_term, sku FROM baseline_hits WHERE sku IS NOT NULL),
c AS (SELECT DISTINCT raw_term, sku FROM candidate_hits WHERE sku IS NOT NULL),
nb AS (SELECT raw_term, count(*) AS n FROM b GROUP BY raw_term),
nc AS (SELECT raw_term, count(*) AS n FROM c GROUP BY raw_term),
common AS (SELECT raw_term, count(*) AS n FROM b JOIN c USING (raw_term, sku) GROUP BY raw_term)
SELECT raw_term, CAST(nb.n AS BIGINT) AS n_baseline_skus, CAST(nc.n AS BIGINT) AS n_candidate_skus,
       CAST(coalesce(common.n, 0) AS BIGINT) AS n_common,
       coalesce(common.n, 0) / (nb.n + nc.n - coalesce(common.n, 0)) AS jaccard
FROM nb JOIN nc USING (raw_term) LEFT JOIN common USING (raw_term)
"""

STACK_COUNTS_SQL = """
SELECT raw_term, search_date, n_results AS n_baseline, CAST(0 AS BIGINT) AS n_candidate FROM baseline_counts
UNION ALL
SELECT raw_term, search_date, CAST(0 AS BIGINT), n_results FROM candidate_counts
"""

TERM_TOTALS_SQL = """
WITH s AS (
  SELECT raw_term, n_results AS nb, 0 AS nc, CAST(n_results IS NOT NULL AS INT) AS br, 0 AS cr FROM baseline_counts
  UNION ALL
  SELECT raw_term, 0, n_results, 0, CAST(n_results IS NOT NULL AS INT) FROM candidate_counts)
SELECT raw_term, CAST(sum(nb) AS BIGINT) AS total_baseline, CAST(sum(nc) AS BIGINT) AS total_candidate,
       CAST(sum(br) AS BIGINT) AS baseline_rows, CAST(sum(cr) AS BIGINT) AS candidate_rows
FROM s GROUP BY raw_term
"""

TERM_OUTCOME_SUMMARY_SQL = f"""
WITH t AS ({TERM_TOTALS_SQL}),
c AS (SELECT CASE WHEN total_baseline IS NULL OR total_candidate IS NULL THEN 'incomplete'
                  WHEN total_baseline = 0 AND total_candidate > 0 THEN 'improved'
                  WHEN total_baseline > 0 AND total_candidate = 0 THEN 'regressed'
                  WHEN total_baseline > 0 AND total_candidate > 0 THEN 'both_answered'
                  WHEN total_baseline = 0 AND total_candidate = 0 THEN 'neither_answered'
                  ELSE 'incomplete' END AS term_class, candidate_rows = 0 AS never FROM t),
k AS (SELECT unnest(['improved', 'regressed', 'both_answered', 'neither_answered', 'incomplete']) AS term_class)
SELECT k.term_class, CAST(count(c.term_class) AS BIGINT) AS n_terms,
       CAST(count(*) FILTER (WHERE c.never) AS BIGINT) AS n_never_replayed,
       CASE WHEN (SELECT count(*) FROM t) > 0
            THEN floor(1000 * count(c.term_class) / (SELECT count(*) FROM t)) / 10 END AS pct_terms
FROM k LEFT JOIN c USING (term_class) GROUP BY k.term_class
"""

TERM_REPORT_SQL = f"""
WITH a AS ({ALIGN_ENGINES_SQL}), t AS ({TERM_TOTALS_SQL}),
terms AS (SELECT raw_term FROM a UNION SELECT raw_term FROM t)
SELECT terms.raw_term, a.skus_baseline, a.fitment_ids_baseline, a.labels_baseline,
       a.skus_candidate, a.fitment_ids_candidate, a.labels_candidate,
       t.total_baseline, t.total_candidate,
       CAST(coalesce(t.baseline_rows, 0) AS BIGINT) AS baseline_rows,
       CAST(coalesce(t.candidate_rows, 0) AS BIGINT) AS candidate_rows
FROM terms LEFT JOIN a ON a.raw_term = terms.raw_term
LEFT JOIN t ON t.raw_term IS NOT DISTINCT FROM terms.raw_term
"""

_WEEK_AND_TERM = "strftime(date_trunc('week', search_date), '%Y-%m-%d') || '|' || raw_term AS raw_term"

WINDOWED_TERM_REPORT_SQL = f"""
WITH baseline_hits AS (SELECT {_WEEK_AND_TERM}, sku, fitment_id FROM main.baseline_ranked_hits),
candidate_hits AS (SELECT {_WEEK_AND_TERM}, sku, fitment_id FROM main.candidate_hits),
baseline_counts AS (SELECT {_WEEK_AND_TERM}, n_results FROM main.baseline_counts),
candidate_counts AS (SELECT {_WEEK_AND_TERM}, n_results FROM main.candidate_counts)
SELECT CAST(left(raw_term, 10) AS DATE) AS week_start, substr(raw_term, 12) AS raw_term, r.* EXCLUDE (raw_term)
FROM ({TERM_REPORT_SQL}) r
"""

_SPELLINGS = " UNION ALL ".join(
    f"SELECT raw_term FROM main.{table}" for table in ("baseline_hits", "candidate_hits", "baseline_counts", "candidate_counts")
)
_COLLATED = "lower(rtrim(raw_term, ' ')) AS raw_term"

COLLATED_TERM_REPORT_SQL = f"""
WITH baseline_hits AS (SELECT {_COLLATED}, sku, fitment_id FROM main.baseline_hits),
candidate_hits AS (SELECT {_COLLATED}, sku, fitment_id FROM main.candidate_hits),
baseline_counts AS (SELECT {_COLLATED}, n_results FROM main.baseline_counts),
candidate_counts AS (SELECT {_COLLATED}, n_results FROM main.candidate_counts),
shown AS (SELECT lower(rtrim(raw_term, ' ')) AS key, min(raw_term) AS spelling,
                 CAST(count(DISTINCT raw_term) AS BIGINT) AS n_variants FROM ({_SPELLINGS}) s GROUP BY key)
SELECT spelling AS raw_term, r.* EXCLUDE (raw_term), n_variants
FROM ({TERM_REPORT_SQL}) r JOIN shown ON key IS NOT DISTINCT FROM r.raw_term
"""

IMPROVED_TERMS_SQL = f"SELECT * FROM ({TERM_TOTALS_SQL}) t WHERE total_baseline = 0 AND total_candidate > 0"
REGRESSED_TERMS_SQL = f"SELECT * FROM ({TERM_TOTALS_SQL}) t WHERE total_baseline > 0 AND total_candidate = 0"

COLLATED_TERM_TOTALS_SQL = """
WITH s AS (
  SELECT raw_term, n_results AS nb, 0 AS nc, CAST(n_results IS NOT NULL AS INT) AS br, 0 AS cr FROM baseline_counts
  UNION ALL
  SELECT raw_term, 0, n_results, 0, CAST(n_results IS NOT NULL AS INT) FROM candidate_counts)
SELECT min(raw_term) AS raw_term, CAST(sum(nb) AS BIGINT) AS total_baseline, CAST(sum(nc) AS BIGINT) AS total_candidate,
       CAST(sum(br) AS BIGINT) AS baseline_rows, CAST(sum(cr) AS BIGINT) AS candidate_rows,
       CAST(count(DISTINCT raw_term) AS BIGINT) AS n_variants
FROM s GROUP BY lower(rtrim(raw_term, ' '))
"""

NEVER_REPLAYED_TERMS_SQL = """
SELECT raw_term, CAST(count(*) AS BIGINT) AS baseline_rows, CAST(sum(n_results) AS BIGINT) AS total_baseline
FROM baseline_counts b
WHERE raw_term IS NOT NULL AND NOT EXISTS (SELECT 1 FROM candidate_counts c WHERE c.raw_term = b.raw_term)
GROUP BY raw_term
"""

ZERO_RESULT_TOP_TERMS_SQL = f"""
WITH t AS ({TERM_TOTALS_SQL}),
u AS (SELECT DISTINCT ON (search_id) * FROM search_log),
s AS (SELECT raw_term, count(*) AS n FROM u WHERE raw_term IS NOT NULL GROUP BY raw_term),
c AS (SELECT t.raw_term, coalesce(s.n, 0) AS n_searches, t.total_baseline FROM t LEFT JOIN s USING (raw_term)
      WHERE t.raw_term IS NOT NULL AND t.total_candidate = 0 AND t.candidate_rows > 0)
SELECT CAST(row_number() OVER (ORDER BY n_searches DESC, raw_term) AS INTEGER) AS rank, raw_term,
       CAST(n_searches AS BIGINT) AS n_searches, total_baseline
FROM c ORDER BY n_searches DESC, raw_term LIMIT 100
"""
