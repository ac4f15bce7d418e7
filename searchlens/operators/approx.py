"""Approximate traffic and result-count figures with bounded memory.

Each figure is built from Spark's mergeable sketches (HyperLogLog++ for
distinct counts, the Greenwald-Khanna quantile summary for percentiles), so
every task keeps a fixed-size summary and the shuffle carries summaries, not
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.terms import search_date
from searchlens.operators.log import unique_searches


def approx_distinct_terms_daily(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct typed terms per day (relative standard error
    ``rsd``)."""
    rows = log.where(F.col("ts").isNotNull() & F.col("raw_term").isNotNull())
    return rows.groupBy(search_date(F.col("ts")).alias("search_date")).agg(
        F.approx_count_distinct("raw_term", rsd).cast("bigint").alias("n_terms")
    )


def approx_result_quantiles(
    baseline_counts: DataFrame, candidate_counts: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of result counts per
    engine; each is a value that occurs, with rank error at most
    ``1 / accuracy`` of the rows. An engine without counts gives nulls."""

    def one(counts: DataFrame, engine: str) -> DataFrame:
        q = F.percentile_approx("n_results", [0.5, 0.9, 0.99], accuracy)
        return counts.where(F.col("n_results").isNotNull()).agg(q.alias("q")).select(
            F.lit(engine).alias("engine"),
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )

    return one(baseline_counts, "baseline").unionByName(one(candidate_counts, "candidate"))


def approx_top_terms(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Typed terms making up at least ``share`` of all logged searches.

    Searches are counted once per ``search_id``; searches without a typed
    term count in the total but are no candidates. Counting is exact and
    pre-aggregated per partition; only terms above the threshold are kept.
    """
    unique = unique_searches(log, ["raw_term"])
    # Written once to the checkpoint folder: the total and the filter both
    # read the per-term counts without recomputing the deduplication.
    per_term = unique.groupBy("raw_term").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # One scalar: the number of searches, summed from the per-term counts.
    total = per_term.agg(F.sum("n")).first()[0] or 0
    # Integer comparison n / total >= share, exact to a millionth of a share.
    millionths = round(share * 1_000_000)
    keep = F.col("n") * F.lit(1_000_000) >= F.lit(millionths * total)
    return per_term.where(F.col("raw_term").isNotNull() & keep).select(
        "raw_term", F.col("n").cast("bigint").alias("n_searches_est")
    )
