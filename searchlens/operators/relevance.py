"""How well returned products match the words a shopper typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.terms import WHITESPACE_RUN
from searchlens.operators.catalog import enrich_folded, fold_hits


def words(text: Column) -> Column:
    """The distinct words of a text in upper case: what stands between whitespace."""
    return F.array_distinct(F.filter(F.split(F.upper(text), WHITESPACE_RUN), lambda word: word != ""))


def hit_relevance(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per engine and term: products the catalog can label, those that match every word
    typed, and the mean share of words matched.

    A word is matched if the product's label or code has it. Of several labels the best
    match counts. Repeated hits are one product; terms without a word have no row.
    """
    labelled = enrich_folded(fold_hits(hits), catalog, keep_unknown=False).where(F.col("label").isNotNull())
    typed = words(F.col("raw_term"))
    offered = F.array_union(words(F.col("label")), words(F.coalesce("sku", F.lit(""))))
    matches = labelled.select(
        "engine", "raw_term", "sku", "fitment_id", F.size(typed).alias("n_words"),
        F.size(F.array_intersect(typed, offered)).alias("n_found"),
    )
    products = matches.where("n_words > 0").groupBy("engine", "raw_term", "sku", "fitment_id", "n_words").agg(
        F.max("n_found").alias("n_found")
    )
    return products.groupBy("engine", "raw_term").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(F.col("n_found") == F.col("n_words")).alias("n_full"),
        F.avg(F.col("n_found") / F.col("n_words")).alias("mean_match"),
    )
