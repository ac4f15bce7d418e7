"""Operators over stored candidate replies.

The replay stores every raw reply (``responses``): the replayed search
(``dict_term, raw_term, search_date``), the run it belongs to, the body, how
many tries it took, the last transport error and when it arrived. A search can
be sent more than once, within a run or by a later resend; for per-search
outputs the reply with the greatest ``replied_at`` wins.

Decoding parses XML and is the costliest step. Each output therefore has two
forms: one over raw replies, and one (``*_from_parsed``) over replies already
decoded by ``parse_replies``, so a pipeline that derives several outputs
parses every body once. Per-search outputs decode first and pick each
search's latest reply afterwards: a latest-row aggregate over a struct runs
sort-based, and sorting small decoded rows is far cheaper than sorting raw
bodies, while resent searches are few enough that decoding their older
replies too costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.replies import HIT_CAP, decode_replies
from searchlens.functions.terms import dict_term_fallback

SEARCH_KEYS = ["dict_term", "raw_term", "search_date"]
UNUSABLE = ("failed", "bad_shape")


DECODE_PARTITIONS = "searchlens.decodePartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over as many partitions as the session setting
    ``searchlens.decodePartitions`` says; unchanged without it.

    Decoding is CPU-bound. Set it when replies lie in few large files that a
    scan can't split; it costs a shuffle of the raw replies.
    """
    partitions = df.sparkSession.conf.get(DECODE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def parse_replies(responses: DataFrame, cap: int = HIT_CAP) -> DataFrame:
    """Replies with ``status``, ``n_results`` and ``hits`` in place of the
    body (see ``searchlens.functions.replies.decode_replies``)."""
    return decode_replies(responses, "body", cap).drop("body")


def parse_responses(responses: DataFrame, cap: int = HIT_CAP) -> DataFrame:
    """Every stored reply with its status, uncapped count and ordered hits."""
    return parse_replies(responses, cap).select("run_id", *SEARCH_KEYS, "status", "n_results", "hits")


def _stored_dict_term():
    return dict_term_fallback(F.col("dict_term"), F.col("raw_term")).alias("dict_term")


def counts_from_parsed(parsed: DataFrame, failures_as_zero: bool = False) -> DataFrame:
    """One count row per parsed reply, the dictionary term as stored.

    ``failures_as_zero`` records a failed reply as zero results instead of
    a null count, the way an outage looked in older stored counts.
    """
    n = F.col("n_results")
    if failures_as_zero:
        n = F.when(F.col("status") == "failed", F.lit(0).cast("bigint")).otherwise(n)
    return parsed.select("run_id", _stored_dict_term(), "raw_term", "search_date", "status", n.alias("n_results"))


def search_counts(responses: DataFrame, cap: int = HIT_CAP, failures_as_zero: bool = False) -> DataFrame:
    """One count row per stored reply; the count is null unless the reply was
    usable. The stored dictionary term falls back to the typed term."""
    return counts_from_parsed(parse_replies(responses, cap), failures_as_zero)


def hits_from_parsed(parsed: DataFrame, market: str = "Peru", cap: int = HIT_CAP) -> DataFrame:
    """One row per kept hit of the usable parsed replies.

    The list is cut before it is exploded, so a reply with hundreds of hits
    costs no more than one with ``cap``.
    """
    exploded = parsed.where(F.col("status") == "ok").select(
        "run_id",
        "search_date",
        "raw_term",
        _stored_dict_term(),
        F.posexplode(F.slice(F.col("hits"), 1, cap)).alias("pos", "hit"),
    )
    return exploded.select(
        "run_id",
        "search_date",
        "raw_term",
        "dict_term",
        F.col("hit.sku").alias("sku"),
        F.col("hit.fitment_id").alias("fitment_id"),
        F.lit(market).alias("market"),
        (F.col("pos") + 1).cast("int").alias("hit_rank"),
    )


def search_hits(responses: DataFrame, market: str = "Peru", cap: int = HIT_CAP) -> DataFrame:
    """One row per kept hit: the first ``cap`` hits of each usable reply, in
    response order, ranked from 1, with a constant market."""
    return hits_from_parsed(parse_replies(responses, cap), market, cap)


def latest_replies(responses: DataFrame) -> DataFrame:
    """Each search's reply with the greatest ``replied_at``.

    A null dictionary term is a value of its own. ``max_by`` keeps one
    partial row per search and partition before the shuffle, with no sort.
    """
    other = [c for c in responses.columns if c not in SEARCH_KEYS]
    latest = responses.groupBy(*SEARCH_KEYS).agg(
        F.max_by(F.struct(*[F.col(c) for c in other]), F.col("replied_at")).alias("r")
    )
    return latest.select(*SEARCH_KEYS, *[F.col(f"r.{c}").alias(c) for c in other])


def published_replies(parsed: DataFrame, cap: int = HIT_CAP) -> DataFrame:
    """Each search's latest usable reply over all runs, with its first ``cap`` hits.

    A search is one after the dictionary fallback. Of equally late replies the one
    with most results counts.
    """
    usable = parsed.where(F.col("status").isin("ok", "empty")).select(
        _stored_dict_term(), "raw_term", "search_date", "replied_at", "n_results", F.slice("hits", 1, cap).alias("hits")
    )
    latest = usable.groupBy(*SEARCH_KEYS).agg(F.max(F.struct("replied_at", "n_results", "hits")).alias("r"))
    return latest.select(*SEARCH_KEYS, "r.n_results", "r.hits")


def outputs_from_parsed(parsed: DataFrame) -> DataFrame:
    """One row per search from its latest parsed reply."""
    latest = latest_replies(parsed.drop("hits"))
    return latest.select(_stored_dict_term(), "raw_term", "search_date", "status", "n_results")


def replay_outputs(responses: DataFrame, cap: int = HIT_CAP) -> DataFrame:
    """One row per replayed search from its latest reply: status and uncapped
    result count; the dictionary term falls back to the typed term."""
    return outputs_from_parsed(parse_replies(responses, cap))


def failures_from_parsed(parsed: DataFrame) -> DataFrame:
    """Searches whose latest parsed reply failed or was unusable."""
    latest = latest_replies(parsed.drop("hits"))
    return latest.where(F.col("status").isin(*UNUSABLE)).select(*SEARCH_KEYS, "status", "attempts", "error")


def unusable_replies(parsed: DataFrame) -> DataFrame:
    """Every parsed reply that failed or was unusable, with its run."""
    return parsed.where(F.col("status").isin(*UNUSABLE)).select("run_id", *SEARCH_KEYS, "status", "attempts", "error")


def replay_failures(responses: DataFrame, cap: int = HIT_CAP) -> DataFrame:
    """Dead letters: searches whose latest reply failed or was unusable, with
    the dictionary term as logged, the tries made and the transport error."""
    return failures_from_parsed(parse_replies(responses, cap))


def capped_searches(responses: DataFrame, cap: int = HIT_CAP) -> DataFrame:
    """Searches whose latest usable reply held more than ``cap`` hits, so
    stored hits understate the result count."""
    latest = latest_replies(parse_replies(responses, cap).drop("hits"))
    return latest.where((F.col("status") == "ok") & (F.col("n_results") > cap)).select(
        *SEARCH_KEYS, "n_results"
    )


def retry_summary(responses: DataFrame, cap: int = HIT_CAP) -> DataFrame:
    """Per run and number of tries: replies, failed ones, unusable ones."""
    decoded = parse_replies(responses, cap)
    return decoded.groupBy("run_id", "attempts").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_replies"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("n_failed"),
        F.count_if(F.col("status").isin(*UNUSABLE)).cast("bigint").alias("n_unusable"),
    )


def reply_status_by_day(responses: DataFrame, cap: int = HIT_CAP) -> DataFrame:
    """Replies and summed result counts per run, search day and status."""
    decoded = parse_replies(responses, cap)
    return decoded.groupBy("run_id", "search_date", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_replies"),
        F.sum("n_results").cast("bigint").alias("n_results_sum"),
    )


def without(searches: DataFrame, others: DataFrame) -> DataFrame:
    """Rows of ``searches`` whose search ``others`` does not hold; null equals null."""
    known = others.select(*[F.col(k).alias(f"_o_{k}") for k in SEARCH_KEYS])
    return searches.join(known, [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in SEARCH_KEYS], "left_anti")


def pending_searches(workload: DataFrame, responses: DataFrame, cap: int = HIT_CAP) -> DataFrame:
    """Workload searches that still have to be sent.

    A search is done once any reply to it is not ``failed``; empty and
    badly shaped replies count as done. Keys match null-safely. Only the
    replies to workload searches are decoded.
    """
    keys = workload.select(*[F.col(k).alias(f"_w_{k}") for k in SEARCH_KEYS]).distinct()
    relevant = responses.select(*SEARCH_KEYS, "body").join(
        keys, [F.col(k).eqNullSafe(F.col(f"_w_{k}")) for k in SEARCH_KEYS], "left_semi"
    )
    done = (
        parse_replies(relevant, cap)
        .where(F.col("status") != "failed")
        .select(*SEARCH_KEYS)
        .distinct()
    )
    return without(workload, done).select(*SEARCH_KEYS)


def reply_error_kinds(responses: DataFrame) -> DataFrame:
    """Per run and kind of transport error (the text before the first colon,
    ``none`` when the last try succeeded): replies, replies that got no body,
    and the mean and largest number of tries. No body is decoded."""
    kind = F.coalesce(F.split(F.col("error"), ":", 2).getItem(0), F.lit("none"))
    return responses.groupBy("run_id", kind.alias("error_kind")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_replies"),
        F.count_if(F.col("body").isNull()).cast("bigint").alias("n_without_body"),
        F.avg("attempts").alias("mean_attempts"),
        F.max("attempts").cast("int").alias("max_attempts"),
    )
