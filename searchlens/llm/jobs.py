"""One function per job over the tables of a folder, with production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm import (
    backoff,
    centroids,
    decontamination,
    fingerprints,
    kneser_ney,
    mixing,
    near_duplicates,
    part_codes,
    quality_rules,
    repeated_passages,
    site_lines,
)
from searchlens.sources.staging import Staging, finish


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def find_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that documents share, with what can be removed."""
    return repeated_passages.repeated_passages(documents(spark, base_dir))


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return decontamination.find_leaks(documents(spark, base_dir), items)


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    return quality_rules.quality_rules(documents(spark, base_dir))


def drop_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that its site repeats on many pages."""
    return site_lines.drop_site_lines(documents(spark, base_dir))


def find_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(documents(spark, base_dir))


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in training order, sources interleaved by weight."""
    return mixing.mix_sources(documents(spark, base_dir))


def classify_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and the verdict."""
    return kneser_ney.classify_quality(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How usual each document's wording is in the corpus."""
    return backoff.backoff_scores(documents(spark, base_dir))


def embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/embeddings.parquet")


def _digest(numbers: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's code and coding error, with a digest of the codebooks.

    ``code`` has two hex digits per part. ``label_error`` adds up the errors of all
    vectors with the same label; those without a label count together. It is null
    where the total does not fit a long.
    """
    staging = Staging(spark, "codes")
    coded, codebooks = part_codes.compress_vectors(embeddings(spark, base_dir), staging, "label")
    coded = staging.save(coded)
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    result = coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(_digest(codebooks.reshape(-1).tolist())).alias("codebooks_sha256"),
    )
    return finish(result, staging)


def find_fingerprint_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and its class of near duplicates."""
    found = fingerprints.fingerprint_classes(documents(spark, base_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def cluster_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with totals and a digest of its centroid."""
    staging = Staging(spark, "clusters")
    members, centres = centroids.cluster_vectors(embeddings(spark, base_dir), staging)
    members = staging.save(members)
    totals = members.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    overall = members.agg(F.try_sum("distance").alias("inertia"))
    digests = spark.createDataFrame(
        [(number, _digest(centre)) for number, centre in enumerate(centres.tolist())], "cluster int, centroid_sha256 string"
    )
    # All three have one row per cluster or one in all.
    result = members.join(F.broadcast(totals.join(digests, "cluster").join(F.broadcast(overall))), "cluster")
    return finish(result.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"), staging)
