"""What shoppers ask for and do not get, and rewrites that would help them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.terms import WHITESPACE_RUN
from searchlens.operators.log import term_day_traffic
from searchlens.operators.relevance import words
from searchlens.operators.report import improved_terms

LEAST_SIMILAR = 5  # a suggestion shares at least one in five products


def _term_outcomes(log: DataFrame, comparison: DataFrame) -> DataFrame:
    """Per exact term, its searches and those on days when neither engine found anything."""
    days = comparison.groupBy("raw_term", "search_date").agg(
        F.bool_or((F.col("n_baseline") == 0) & (F.col("n_candidate") == 0)).alias("none"),
        F.bool_or(F.greatest("n_baseline", "n_candidate") > 0).alias("some"),
    )
    unanswered = days.where("none AND NOT coalesce(some, false)").select("raw_term", "search_date", F.lit(True).alias("missed"))
    searches = term_day_traffic(log).join(unanswered, ["raw_term", "search_date"], "left")
    return searches.groupBy("raw_term").agg(
        F.sum("n_searches").alias("n_searches"),
        F.sum(F.when(F.col("missed"), F.col("n_searches")).otherwise(0)).alias("n_unanswered"),
    )


def unmet_demand(log: DataFrame, comparison: DataFrame, product_name: DataFrame, vehicle_model: DataFrame) -> DataFrame:
    """Per product name and vehicle brand: searches that ask for both, and unanswered ones.

    A search asks for a name if it holds all of its words, and for a brand if it holds
    that word, the first of a model's name. Searches without a brand have a null one.

    Terms and names meet on each name's rarest word, so that frequent words lead to no
    more pairs than there are matches to check.
    """
    terms = _term_outcomes(log, comparison).withColumn("typed", words(F.col("raw_term")))
    typed = terms.select("raw_term", F.explode("typed").alias("word"))
    common = typed.groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    names = product_name.select("product_name").distinct().withColumn("words", words(F.col("product_name")))
    keys = names.select("product_name", "words", F.explode("words").alias("word")).join(common, "word")
    keys = keys.groupBy("product_name", "words").agg(F.min(F.struct("n", "word")).alias("rarest"), F.count(F.lit(1)).alias("known"))
    keys = keys.where("known = size(words)").select("product_name", "words", F.col("rarest.word").alias("word"))
    asked = (
        terms.withColumn("word", F.explode("typed")).join(keys, "word")
        .where(F.size(F.array_except("words", "typed")) == 0)
        .select("raw_term", "product_name", "n_searches", "n_unanswered")
    )
    first = F.get(F.filter(F.split(F.upper("model_name"), WHITESPACE_RUN), lambda word: word != ""), F.lit(0))
    brands = vehicle_model.select(first.alias("word")).where("word IS NOT NULL").distinct()
    branded = typed.join(brands, "word").select("raw_term", F.col("word").alias("brand"))
    return asked.join(branded, "raw_term", "left").groupBy("product_name", "brand").agg(
        F.sum("n_searches").alias("n_searches"), F.sum("n_unanswered").alias("n_unanswered")
    )


def _product_sets(hits: DataFrame, terms: DataFrame) -> DataFrame:
    """The distinct products of each term, and a key that equal sets share."""
    wanted = hits.where("sku IS NOT NULL").join(terms.select("raw_term"), "raw_term", "left_semi")
    sets = wanted.groupBy("raw_term").agg(F.array_sort(F.collect_set("sku")).alias("skus"))
    return sets.withColumn("key", F.unhex(F.md5(F.to_json("skus"))))


def _index(sets: DataFrame, frequency: DataFrame, key: str) -> DataFrame:
    """Each set's rarest products: similar sets that share two or more share one of them.

    Two sets have to share a fifth of the larger one, and two products at least, so as
    many of a set's most frequent products, less one, need no entry.
    """
    entries = sets.select("key", F.size("skus").alias("size"), F.explode("skus").alias("sku")).join(frequency, "sku")
    ordered = entries.groupBy("key", "size").agg(F.array_sort(F.collect_list(F.struct("n", "sku"))).alias("products"))
    shared = F.greatest(F.lit(2), F.ceil(F.col("size") / LEAST_SIMILAR).cast("int"))
    rarest = F.slice("products", F.lit(1), F.greatest(F.col("size") - shared + 1, F.lit(0)))["sku"]
    return ordered.select(F.col("key").alias(key), F.col("size").alias(f"{key}_size"), F.explode(rarest).alias("sku"))


def _sharing_one(left: DataFrame, right: DataFrame) -> DataFrame:
    """For each source and product, the one target that can be best if they share no other.

    That is the smallest set with the product, of equals the one with the smallest term.
    So a product that nearly all terms return does not pair all of them.
    """
    smallest = right.select(F.explode("skus").alias("sku"), F.struct(F.size("skus").alias("size"), "suggested_term", "key").alias("set"))
    smallest = smallest.groupBy("sku").agg(F.min("set").alias("set"))
    small = left.where(F.size("skus") <= LEAST_SIMILAR).select("key", F.size("skus").alias("size"), F.explode("skus").alias("sku"))
    near = small.join(smallest, "sku").where(F.col("size") + F.col("set.size") - 1 <= LEAST_SIMILAR)
    return near.select(F.col("key").alias("source"), F.col("set.key").alias("target"))


def rewrite_suggestions(totals: DataFrame, baseline_hits: DataFrame, candidate_hits: DataFrame) -> DataFrame:
    """For each term only the candidate answers, the baseline's term with most similar products.

    ``similarity`` is the share of common products among all products of both terms; a
    suggestion has at least 0.2. Of equals, the smallest term is suggested. Terms with
    the same products are compared once.
    """
    sources = _product_sets(candidate_hits, improved_terms(totals))
    targets = _product_sets(baseline_hits, totals.where("total_baseline > 0"))
    left = sources.groupBy("key").agg(F.first("skus").alias("skus"))
    right = targets.groupBy("key").agg(F.first("skus").alias("skus"), F.min("raw_term").alias("suggested_term"))
    products = left.select(F.explode("skus").alias("sku")).union(right.select(F.explode("skus")))
    frequency = products.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))

    pairs = _index(left, frequency, "source").join(_index(right, frequency, "target"), "sku")
    sizes = F.least("source_size", "target_size") * LEAST_SIMILAR >= F.greatest("source_size", "target_size")
    pairs = pairs.where(sizes).select("source", "target").union(_sharing_one(left, right)).distinct()
    pairs = pairs.join(left.select(F.col("key").alias("source"), F.col("skus").alias("own")), "source")
    pairs = pairs.join(right.withColumnRenamed("key", "target"), "target")
    common = F.size(F.array_intersect("own", "skus"))
    both = pairs.select("source", "suggested_term", common.alias("n_common"), F.size(F.array_union("own", "skus")).alias("n_all"))
    best = both.where(F.col("n_common") * LEAST_SIMILAR >= F.col("n_all")).groupBy("source").agg(
        F.min(F.struct((-F.col("n_common") / F.col("n_all")).alias("order"), "suggested_term", "n_common")).alias("best")
    )
    return sources.join(best, F.col("key") == F.col("source")).select(
        "raw_term", "best.suggested_term", F.col("best.n_common").cast("long").alias("n_common"), (-F.col("best.order")).alias("similarity")
    )
