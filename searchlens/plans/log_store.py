"""The clean search log, stored by day, and deliveries merged into it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.operators.log import clean_search_log
from searchlens.sources.sinks import write_partitions
from searchlens.sources.tables import SCHEMAS, read_stored


def store_log(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write accepted searches by day and rejected rows with their reason.

    Every day present in ``raw`` is replaced, and so is the quarantine; use
    ``merge_delivery`` for rows that belong to days stored before.
    """
    accepted, rejected = clean_search_log(raw)
    write_partitions(_by_day(accepted), clean_path, ["search_date"])
    rejected.write.mode("overwrite").parquet(quarantine_path)


def _by_day(rows: DataFrame) -> DataFrame:
    """Rows of a day brought together, large days in several parts, so that a day gets
    few files however many tasks there are."""
    return rows.hint("rebalance", F.col("search_date"))


def ingest_search_log(spark: SparkSession, source: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Load the whole raw search log with its declared schema, drop duplicate
    deliveries, quarantine unusable rows and write the clean log by day.

    A rerun over the same input leaves the same rows. Returns the clean log read back
    from storage.
    """
    store_log(spark.read.schema(SCHEMAS["search_log"]).parquet(source), clean_path, quarantine_path)
    return read_stored(spark, clean_path, "clean_search_log")


def merge_delivery(
    spark: SparkSession, delivery: DataFrame, clean_path: str, quarantine_path: str, work_dir: str
) -> DataFrame:
    """Add the searches of ``delivery`` that the stored log lacks.

    Only days that gain searches get new files; no stored row is rewritten, so a few
    late rows cannot erase a day. Rejected rows are added to the quarantine once. A
    merge that stopped halfway, or is repeated, adds what is missing and nothing else.

    ``work_dir`` is a new folder on shared storage. Returns the searches per day before
    the merge, added by it, and after it.
    """
    accepted, rejected = clean_search_log(delivery)
    added_path = os.path.join(work_dir, "added")
    # Copies of a search have the same day, so only the delivery's days are read.
    days = accepted.select("search_date").distinct()
    known = read_stored(spark, clean_path, "clean_search_log").join(F.broadcast(days), "search_date", "left_semi")
    accepted.join(known.select("search_date", "search_id"), ["search_date", "search_id"], "left_anti").write.parquet(added_path)
    added = spark.read.schema(accepted.schema).parquet(added_path)
    _by_day(added).write.mode("append").partitionBy("search_date").parquet(clean_path)

    rejected_path = os.path.join(work_dir, "rejected")
    quarantined = spark.read.schema(rejected.schema).parquet(quarantine_path).select("search_id")
    rejected.join(quarantined, "search_id", "left_anti").write.parquet(rejected_path)
    spark.read.schema(rejected.schema).parquet(rejected_path).write.mode("append").parquet(quarantine_path)

    total = read_stored(spark, clean_path, "clean_search_log").groupBy("search_date").agg(F.count(F.lit(1)).alias("n_total"))
    new = added.groupBy("search_date").agg(F.count(F.lit(1)).alias("n_added"))
    n_added = F.coalesce("n_added", F.lit(0))
    return total.join(new, "search_date", "left").select(
        "search_date", (F.col("n_total") - n_added).alias("n_stored"), n_added.alias("n_added"), "n_total"
    )
