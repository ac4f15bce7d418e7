"""Answers for single searches: part numbers that were typed, and what to show when
the shop's own search finds nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.replies import HIT_CAP, decode_replies
from searchlens.functions.terms import normalize_raw_term

SEARCH = ["raw_term", "search_date"]


def code_searches(
    baseline_counts: DataFrame, baseline_hits: DataFrame, parsed: DataFrame, candidate_hits: DataFrame, product: DataFrame
) -> DataFrame:
    """Searches for a product's own code, and the position where each engine shows it.

    Only searches that both engines answered or found empty count. A typed code and a
    product code are the same in their normal form; the position is that of the exact
    product, null where the engine did not return it.
    """
    codes = product.select("sku", normalize_raw_term(F.col("sku")).alias("norm")).where("norm <> ''").distinct()
    typed = baseline_counts.where("n_results IS NOT NULL").select(*SEARCH).distinct()
    typed = typed.withColumn("norm", normalize_raw_term(F.col("raw_term"))).join(codes, "norm")
    replied = parsed.where(F.col("status").isin("ok", "empty")).select(*SEARCH).distinct()
    searches = typed.join(replied, SEARCH, "left_semi").select(*SEARCH, "sku")

    def ranks(hits: DataFrame, name: str) -> DataFrame:
        wanted = hits.select(*SEARCH, "sku", "hit_rank").join(searches, [*SEARCH, "sku"], "left_semi")
        return wanted.groupBy(*SEARCH, "sku").agg(F.min("hit_rank").alias(name))

    found = searches.join(ranks(baseline_hits, "baseline_rank"), [*SEARCH, "sku"], "left")
    return found.join(ranks(candidate_hits, "candidate_rank"), [*SEARCH, "sku"], "left")


def fallback_answers(baseline_counts: DataFrame, responses: DataFrame, labels: DataFrame, cap: int = HIT_CAP) -> DataFrame:
    """The candidate's products for terms that the baseline never answered.

    The latest usable reply of each term is shown in its order, each product once and
    with its smallest label. ``responses`` are raw replies; only those for such terms
    are decoded.

    Replies and labels are dealt by key before the greatest is picked, so that a task
    sorts one share of them, not all that a large file holds.
    """
    counts = baseline_counts.groupBy("raw_term").agg(F.min("n_results").alias("low"), F.max("n_results").alias("high"))
    wanted = responses.join(counts.where("low = 0 AND high = 0"), "raw_term", "left_semi")
    wanted = wanted.select("raw_term", "replied_at", "body").repartition("raw_term")
    usable = decode_replies(wanted, "body", cap).withColumn("hits", F.slice("hits", 1, cap)).where("status IN ('ok', 'empty')")
    latest = usable.groupBy("raw_term").agg(F.max(F.struct("replied_at", "body", "hits")).alias("reply"))
    kept = F.col("reply.hits")
    # The first hit of each product; a list has no more than cap.
    first = F.filter(
        kept, lambda hit, at: hit["sku"].isNotNull() & ~F.exists(F.slice(kept, 1, at), lambda other: other["sku"].eqNullSafe(hit["sku"]))
    )
    shown = latest.select("raw_term", F.posexplode(first).alias("at", "hit"))
    shown = shown.select("raw_term", (F.col("at") + 1).cast("int").alias("position"), "hit.sku", "hit.fitment_id")
    names = labels.select("sku", "fitment_id", "label").repartition("sku", "fitment_id").groupBy("sku", "fitment_id").agg(F.min("label").alias("label"))
    return shown.join(names, ["sku", "fitment_id"], "left").select("raw_term", "position", "sku", "fitment_id", "label")
