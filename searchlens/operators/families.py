"""Query texts that dictionary rewrites tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.terms import normalize_raw_term
from searchlens.operators.components import connected_components
from searchlens.operators.log import rewrite_pairs, unique_searches
from searchlens.sources.staging import Staging


def rewrite_families(log: DataFrame, staging: Staging) -> DataFrame:
    """Every text that a rewrite starts from or leads to, with its family.

    Texts are compared in their normal form. Two belong to one family when a chain of
    rewrites joins them, whatever its direction and length; ``family`` is the smallest
    text of it. A large family shows synonyms, or rewrites that merge unrelated needs.
    ``n_searches`` counts how often shoppers typed the text, rewritten or not.
    """
    pairs = rewrite_pairs(log).select(
        normalize_raw_term(F.col("dict_term")).alias("a"), normalize_raw_term(F.col("raw_term")).alias("b")
    )
    links = staging.save(pairs.where("a <> '' AND b <> ''").distinct())
    terms = links.select(F.col("a").alias("term")).union(links.select("b")).distinct()
    joined = connected_components(links, staging).withColumnRenamed("node", "term")
    members = terms.join(joined, "term", "left").select("term", F.coalesce("component", "term").alias("family"))
    members = staging.save(members)

    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("n_terms"))
    typed = unique_searches(log, ["raw_term"]).groupBy("raw_term").agg(F.count(F.lit(1)).alias("n"))
    searches = typed.groupBy(normalize_raw_term(F.col("raw_term")).alias("term")).agg(F.sum("n").alias("n_searches"))
    return members.join(sizes, "family").join(searches, "term", "left").select(
        "term", "family", "n_terms", F.coalesce("n_searches", F.lit(0)).alias("n_searches")
    )
