"""Checks and distributions over the stored result-count and hit tables.

``baseline_counts`` holds the database search's result count per term and
day; ``candidate_counts`` one count row per replayed search; the hit tables
the products each engine returned. Reruns and crashes leave copies, missing
rows and hits without counts; the operators here find them, and build the
funnel's comparison input from the two count tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.replies import HIT_CAP
from searchlens.functions.terms import truncated_pct


def engine_counts(baseline_counts: DataFrame, candidate_counts: DataFrame) -> DataFrame:
    """Both count tables as ``engine, raw_term, search_date, n_results``."""
    cols = ["raw_term", "search_date", "n_results"]
    return baseline_counts.select(F.lit("baseline").alias("engine"), *cols).unionByName(
        candidate_counts.select(F.lit("candidate").alias("engine"), *cols)
    )


def build_comparison(baseline_counts: DataFrame, candidate_counts: DataFrame) -> DataFrame:
    """Each replayed search with its candidate count and the baseline count
    of the same term and day.

    Exact repeats of candidate rows are dropped. The baseline side is reduced
    to one row per term and day (its greatest non-null count) before the
    join, so both sides have unique keys and a hot term cannot skew it. A
    search with no baseline row gets a null baseline count.
    """
    baseline = baseline_counts.groupBy("raw_term", "search_date").agg(
        F.max("n_results").alias("n_baseline")
    )
    candidate = candidate_counts.select("dict_term", "raw_term", "search_date", "n_results").distinct()
    return candidate.join(baseline, ["raw_term", "search_date"], "left").select(
        "dict_term",
        "raw_term",
        "search_date",
        F.col("n_baseline").cast("bigint"),
        F.col("n_results").alias("n_candidate"),
    )


def duplicate_count_rows(candidate_counts: DataFrame) -> DataFrame:
    """Candidate count rows stored more than once, with their copies."""
    keys = ["dict_term", "raw_term", "search_date", "n_results"]
    return (
        candidate_counts.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )


def hits_without_counts(candidate_hits: DataFrame, candidate_counts: DataFrame) -> DataFrame:
    """Stored searches with hits but no count row (a replay stopped between
    its two writes), with their number of hit rows."""
    keys = ["search_date", "raw_term", "dict_term"]
    per_search = candidate_hits.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n_hits"))
    counted = candidate_counts.select(*keys).distinct()
    return per_search.join(counted, keys, "left_anti")


def hit_count_consistency(
    candidate_hits: DataFrame, candidate_counts: DataFrame, cap: int = HIT_CAP
) -> DataFrame:
    """Stored searches whose stored hits differ from the capped result count,
    for example because a rerun stored the hits twice."""
    keys = ["dict_term", "raw_term", "search_date"]
    counts = (
        candidate_counts.where(F.col("n_results").isNotNull())
        .select(*keys, "n_results")
        .distinct()
    )
    stored = candidate_hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_stored"))
    joined = counts.join(stored, keys, "left").select(
        *keys,
        "n_results",
        F.coalesce(F.col("n_stored"), F.lit(0)).cast("bigint").alias("n_stored"),
        F.least(F.col("n_results"), F.lit(cap).cast("bigint")).alias("expected"),
    )
    return joined.where(F.col("n_stored") != F.col("expected"))


def result_count_histogram(counts: DataFrame) -> DataFrame:
    """Per engine and result count (null included), the number of count rows.

    Input: ``engine_counts``.
    """
    return counts.groupBy("engine", "n_results").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def daily_zero_result_rate(counts: DataFrame) -> DataFrame:
    """Per engine and day, the share of stored searches with no result.

    Input: ``engine_counts``; rows with a null count are not stored searches.
    """
    per_day = counts.groupBy("engine", "search_date").agg(
        F.count("n_results").cast("bigint").alias("n_rows"),
        F.count_if(F.col("n_results") == 0).cast("bigint").alias("n_zero"),
    )
    return per_day.withColumn("zero_pct", truncated_pct(F.col("n_zero"), F.col("n_rows")))


def load_error_log(lines: DataFrame) -> DataFrame:
    """Typed rows from the replay's text failure log.

    Each line holds dictionary term (``None`` when it was missing), raw term
    and day joined by ``;_;``, and in the newer layout a fourth field with the
    error, which keeps any later separators. Spaces are kept exactly; a day
    that does not read as ``yyyy-MM-dd`` becomes null.
    """
    parts = F.split(F.col("value"), ";_;", 4)
    first = F.get(parts, 0)
    return lines.select(
        F.when(first != "None", first).alias("dict_term"),
        F.get(parts, 1).alias("raw_term"),
        F.try_to_timestamp(F.get(parts, 2), F.lit("yyyy-MM-dd")).cast("date").alias("search_date"),
        F.get(parts, 3).alias("error"),
    )
