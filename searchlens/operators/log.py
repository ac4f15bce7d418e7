"""Search-log operators: cleaning, traffic figures and the replay workload.

The log holds one row per search, keyed by ``search_id``; a small share of
rows is delivered twice as exact copies, so traffic figures count each
``search_id`` once. Deduplication shuffles on ``search_id``, which spreads
evenly even when one term holds a large share of all searches; aggregates
by term then pre-aggregate per partition, so a hot term never lands whole in
one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.terms import normalize_raw_term, same_term, search_date

LOG_COLUMNS = ["search_id", "dict_term", "raw_term", "ts", "logged_at"]
WORKLOAD_KEYS = ["dict_term", "raw_term", "search_date"]


def unique_searches(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The log with each ``search_id`` once, keeping ``columns`` (default
    all).

    Rows sharing a ``search_id`` are identical copies, so a distinct over the
    id and the kept columns removes them. Unlike keeping the first row per
    id, it runs as a hash aggregate that combines copies per partition, and
    only the kept columns are read.
    """
    keep = ["search_id", *[c for c in (columns or log.columns) if c != "search_id"]]
    return log.select(*keep).distinct()


def clean_search_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into accepted searches and rejected rows.

    Copies are dropped first. A row is rejected with reason
    ``null_raw_term`` when it has no typed query, else ``null_ts`` when it
    has no time. Accepted rows gain ``search_date``; strings are untouched.
    """
    unique = unique_searches(log)
    reason = F.when(F.col("raw_term").isNull(), "null_raw_term").when(F.col("ts").isNull(), "null_ts")
    tagged = unique.withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).select(
        *LOG_COLUMNS, search_date(F.col("ts")).alias("search_date")
    )
    rejected = tagged.where(F.col("reason").isNotNull()).select(*LOG_COLUMNS, "reason")
    return accepted, rejected


def search_log_duplicates(log: DataFrame) -> DataFrame:
    """Log ids delivered more than once, with their number of rows."""
    return (
        log.groupBy("search_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )


def _micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end``; zone-less times need no
    session time zone, so daylight-saving changes cannot shift the result."""
    return F.timestamp_diff("MICROSECOND", start, end)


def late_log_rows(log: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per search day: searches, those logged more than ``late_after_hours``
    after they happened, and the largest delay in whole seconds."""
    delay_us = _micros_between(F.col("ts"), F.col("logged_at"))
    rows = unique_searches(log, ["ts", "logged_at"]).where(F.col("ts").isNotNull())
    return rows.groupBy(search_date(F.col("ts")).alias("search_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(delay_us > late_after_hours * 3600 * 1_000_000).cast("bigint").alias("n_late"),
        F.floor(F.max(delay_us) / 1_000_000).cast("bigint").alias("max_delay_s"),
    )


def term_day_traffic(log: DataFrame) -> DataFrame:
    """Searches per exact term and day (``raw_term, search_date, n_searches``)."""
    return (
        unique_searches(log, ["raw_term", "ts"])
        .where(F.col("raw_term").isNotNull() & F.col("ts").isNotNull())
        .groupBy("raw_term", search_date(F.col("ts")).alias("search_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_searches"))
    )


def term_traffic(log: DataFrame) -> DataFrame:
    """Searches per exact term over the whole log, and on how many days.

    Counted per term and day first, so the second aggregate sees at most one
    row per day for even the hottest term.
    """
    per_day = (
        unique_searches(log, ["raw_term", "ts"])
        .where(F.col("raw_term").isNotNull())
        .groupBy("raw_term", search_date(F.col("ts")).alias("search_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy("raw_term").agg(
        F.sum("n").cast("bigint").alias("n_searches"),
        F.count("search_date").cast("bigint").alias("n_days"),
    )


def top_searched_terms(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most searched exact terms; ties go to the smaller term in
    binary order. Rank 1 is the most searched."""
    order = [F.col("n_searches").desc(), F.col("raw_term").asc()]
    top = term_traffic(log).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "raw_term", "n_searches", "n_days"
    )


def rewrite_pairs(log: DataFrame) -> DataFrame:
    """Rewrites the dictionary applied in live traffic, with how often and on
    how many days each was seen."""
    rewritten = unique_searches(log, ["dict_term", "raw_term", "ts"]).where(
        F.col("raw_term").isNotNull()
        & F.col("dict_term").isNotNull()
        & (F.col("dict_term") != "")
        & ~same_term(F.col("dict_term"), F.col("raw_term"))
    )
    per_day = rewritten.groupBy("dict_term", "raw_term", search_date(F.col("ts")).alias("search_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_day.groupBy("dict_term", "raw_term").agg(
        F.sum("n").cast("bigint").alias("n_searches"),
        F.count("search_date").cast("bigint").alias("n_days"),
    )


def term_variant_groups(log: DataFrame) -> DataFrame:
    """Spellings of one query that differ only in case, spacing, hyphens or
    zero-versus-O, for groups with at least two exact spellings."""
    spellings = (
        unique_searches(log, ["raw_term"])
        .where(F.col("raw_term").isNotNull())
        .groupBy("raw_term")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm_raw", normalize_raw_term(F.col("raw_term")))
    )
    groups = spellings.groupBy("norm_raw").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_variants"),
        F.sort_array(F.collect_list("raw_term")).alias("variants"),
        F.sum("n").cast("bigint").alias("n_searches"),
    )
    return groups.where(F.col("n_variants") >= 2)


def _ntz(value: str | datetime) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def time_window(
    log: DataFrame, start: str | datetime | None, end: str | datetime | None, end_inclusive: bool = True
) -> DataFrame:
    """Log rows with ``start <= ts <= end`` (``< end`` unless
    ``end_inclusive``), comparing full timestamps; ``None`` leaves a bound
    open and rows without a time are dropped. The filter reaches the scan."""
    ts = F.col("ts")
    keep = ts.isNotNull()
    if start is not None:
        keep = keep & (ts >= _ntz(start))
    if end is not None:
        keep = keep & (ts <= _ntz(end) if end_inclusive else ts < _ntz(end))
    return log.where(keep)


def replay_workload(
    log: DataFrame,
    start: str | datetime | None,
    end: str | datetime | None,
    end_inclusive: bool = True,
    collation: str | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Searches to replay: distinct dictionary term, raw term and day of the
    searches logged between ``start`` and ``end``.

    The bounds compare full timestamps, so with ``end_inclusive`` a midnight
    end keeps only that midnight of the last day; pass ``end_inclusive=False``
    for half-open daily windows, and ``None`` for an open bound. Searches
    without a time are never replayed. Terms compare exactly and a null term
    is a value of its own. Rows come ordered by day, unless ``ordered`` is off;
    the terms break ties so that the range partitioner can split a busy day over
    several tasks. The time filter reaches the Parquet scan.

    With a ``collation`` such as ``UTF8_LCASE_RTRIM``, terms equal under it
    are one search, shown by their smallest spelling in binary order.
    """
    rows = time_window(log, start, end, end_inclusive).select(
        "dict_term", "raw_term", search_date(F.col("ts")).alias("search_date")
    )
    distinct = rows.distinct()
    if collation is not None:
        # Exact searches first (a hash aggregate), then folded by collation.
        distinct = distinct.groupBy(
            F.collate("dict_term", collation).alias("_d"), F.collate("raw_term", collation).alias("_r"), "search_date"
        ).agg(F.min("dict_term").alias("dict_term"), F.min("raw_term").alias("raw_term"))
        distinct = distinct.select("dict_term", "raw_term", "search_date")
    return distinct.orderBy("search_date", "raw_term", "dict_term") if ordered else distinct


def request_bodies(workload: DataFrame, user_id: str = "Test", client_id: str = "Test") -> DataFrame:
    """JSON body the candidate service receives for each workload search.

    ``query`` is the typed term unchanged (JSON null when missing, never
    omitted); the dictionary term is not sent.
    """
    body = F.to_json(
        F.struct(
            F.col("raw_term").alias("query"),
            F.lit(False).alias("documents"),
            F.lit(user_id).alias("id_usuario"),
            F.lit(client_id).alias("id_cliente"),
        ),
        {"ignoreNullFields": "false"},
    )
    return workload.select(*WORKLOAD_KEYS, body.alias("body"))
