"""From raw documents to a training corpus, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm.decontamination import drop_leaked, question_and_answer
from searchlens.llm.mixing import mix_sources
from searchlens.llm.near_duplicates import near_duplicates
from searchlens.llm.quality_rules import quality_rules
from searchlens.llm.site_lines import drop_site_lines
from searchlens.sources.staging import Staging


def reject_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules; rows without an id are judged, too."""
    return quality_rules(docs, keep=docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the lines that their sites repeat."""
    return drop_site_lines(docs, counted=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate class.

    Rows are told apart by their place in ``docs``, since an id can be missing or stand
    for several texts. ``docs`` is a stored table, so each read gives the same places.
    """
    rows = docs.withColumn("__row", F.monotonically_increasing_id())
    found = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    dropped = found.where("NOT kept").select(F.col("doc_id").alias("__row"))
    return rows.join(dropped, "__row", "left_anti").drop("__row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return drop_leaked(docs, question_and_answer(spark.read.parquet(f"{base_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents in training order, with their slots."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", reject_poor),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each is written before the next reads it, and
    removed once that one is done."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        staging = Staging(spark, name)
        docs = staging.save(stage(spark, docs, sf_dir))
        if before is not None:
            before.clear()
        before = staging
    return docs
