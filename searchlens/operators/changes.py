"""What changes for a search: between two engines, and between two releases of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEARCH = ["raw_term", "search_date"]


def rank_shift(baseline_hits: DataFrame, candidate_hits: DataFrame) -> DataFrame:
    """Per term and product that both engines return, how far its position moves.

    A product's position in a search is its smallest ``hit_rank``; hits without a
    product code are left out. Only searches where both engines return the product
    count. A positive ``mean_shift`` means that the candidate places it higher.
    """

    def positions(hits: DataFrame, name: str) -> DataFrame:
        return hits.where("sku IS NOT NULL").groupBy(*SEARCH, "sku").agg(F.min("hit_rank").alias(name))

    both = positions(baseline_hits, "b").join(positions(candidate_hits, "c"), [*SEARCH, "sku"])
    return both.groupBy("raw_term", "sku").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("b").alias("mean_baseline_rank"),
        F.avg("c").alias("mean_candidate_rank"),
        F.avg(F.col("b") - F.col("c")).alias("mean_shift"),
    )


def result_changes(
    counts_before: DataFrame, hits_before: DataFrame, counts_after: DataFrame, hits_after: DataFrame
) -> DataFrame:
    """Per search with a known count before and after: both counts, and how many
    distinct products were kept, lost and gained.

    A search whose replies all failed has no count and is absent, not lost.
    """

    def known(counts: DataFrame, name: str) -> DataFrame:
        return counts.where("n_results IS NOT NULL").groupBy(*SEARCH).agg(F.max("n_results").alias(name))

    def products(hits: DataFrame, after: bool) -> DataFrame:
        return hits.where("sku IS NOT NULL").select(*SEARCH, "sku", F.lit(after).alias("after"))

    sides = products(hits_before, False).union(products(hits_after, True)).groupBy(*SEARCH, "sku")
    sides = sides.agg(F.bool_or("after").alias("now"), F.bool_or(~F.col("after")).alias("then"))
    moved = sides.groupBy(*SEARCH).agg(
        F.count_if(F.col("now") & F.col("then")).alias("n_kept"),
        F.count_if(~F.col("now")).alias("n_lost"),
        F.count_if(~F.col("then")).alias("n_gained"),
    )
    searches = known(counts_before, "n_before").join(known(counts_after, "n_after"), SEARCH)
    return searches.join(moved, SEARCH, "left").fillna(0, ["n_kept", "n_lost", "n_gained"])
