"""Product catalog and the hits of both engines joined to it.

The catalog lists sellable fitments: a product code, one vehicle fitment of
it, the product's name and the model's name. Hits of either engine carry a
product code and a fitment id, and are joined to the catalog on both, with a
null key matching a null key.

Hit tables repeat rows heavily: a term searched on many days stores the same
hits each day, and one product code can make up a large share of all rows.
Every operator here therefore first folds identical hits into one row with a
multiplicity ``n`` (a partial aggregate that shrinks the data before any
shuffle), joins the folded rows, and only then restores repeats where the
result must list each hit row. The catalog is never forced into a broadcast:
it grows with the data, and adaptive execution broadcasts it only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.terms import product_label


def build_catalog(
    product: DataFrame, fitment: DataFrame, vehicle_model: DataFrame, product_name: DataFrame
) -> DataFrame:
    """Each product code with its fitments, product name and model name.

    Inner joins: products without fitment, fitments of unknown models and
    products of unknown names drop out; a code listed twice gives its
    fitments twice. Null keys match nothing.
    """
    return (
        product.select("sku", "name_id")
        .join(fitment.select("fitment_id", "sku", "model_id"), "sku")
        .join(vehicle_model.select("model_id", "model_name"), "model_id")
        .join(product_name.select("name_id", "product_name"), "name_id")
        .select("sku", "fitment_id", "product_name", "model_name")
    )


def product_labels(catalog: DataFrame) -> DataFrame:
    """Readable label per catalog fitment: product name, then model name."""
    return catalog.select(
        "sku", "fitment_id", product_label(F.col("product_name"), F.col("model_name")).alias("label")
    )


def engine_hits(baseline_hits: DataFrame, candidate_hits: DataFrame, *others: str) -> DataFrame:
    """Both engines' hits as ``engine, *others, raw_term, sku, fitment_id``."""
    cols = [*others, "raw_term", "sku", "fitment_id"]
    return baseline_hits.select(F.lit("baseline").alias("engine"), *cols).unionByName(
        candidate_hits.select(F.lit("candidate").alias("engine"), *cols)
    )


def fold_hits(hits: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Identical hit rows folded into one row with their count ``n``."""
    keys = keys or ["engine", "raw_term", "sku", "fitment_id"]
    return hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _join_catalog(folded: DataFrame, catalog: DataFrame, how: str) -> DataFrame:
    cat = catalog.select(
        F.col("sku").alias("c_sku"),
        F.col("fitment_id").alias("c_fitment_id"),
        "product_name",
        "model_name",
    )
    cond = folded["sku"].eqNullSafe(cat["c_sku"]) & folded["fitment_id"].eqNullSafe(cat["c_fitment_id"])
    return folded.join(cat, cond, how).select(
        *folded.columns,
        "product_name",
        "model_name",
        product_label(F.col("product_name"), F.col("model_name")).alias("label"),
    )


def enrich_folded(folded: DataFrame, catalog: DataFrame, keep_unknown: bool = True) -> DataFrame:
    """Folded hits with catalog names and label, still folded.

    A hit with k catalog matches gives k rows; with ``keep_unknown`` a hit
    with none keeps one row with null names.
    """
    return _join_catalog(folded, catalog, "left" if keep_unknown else "inner")


def unfold(folded: DataFrame, chunk: int = 4096) -> DataFrame:
    """Repeat each folded row ``n`` times and drop ``n``.

    Repeats are generated in chunks of at most ``chunk`` rows, so no single
    row ever materialises an array of its full multiplicity.
    """
    cols = [c for c in folded.columns if c != "n"]
    n = F.col("n")
    last_chunk = F.floor((n - 1) / chunk).cast("bigint")
    chunks = folded.select(*cols, n, F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_k"))
    size = F.least(F.lit(chunk), n - F.col("_k") * chunk).cast("int")
    return chunks.select(*cols, F.explode(F.array_repeat(F.lit(True), size)).alias("_r")).drop("_r")


_ENRICHED = ["engine", "raw_term", "sku", "fitment_id", "product_name", "model_name", "label"]


def enrich_hits_outer(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every hit with catalog names and label, keeping unknown hits."""
    return unfold(enrich_folded(fold_hits(hits), catalog, True)).select(*_ENRICHED)


def enrich_hits_inner(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Only the hits the catalog knows, with their names and label."""
    return unfold(enrich_folded(fold_hits(hits), catalog, False)).select(*_ENRICHED)


def catalog_gap_hits(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product and fitment pairs the engines return that the catalog lacks.

    One row per engine and (sku, fitment_id), nulls forming their own values,
    with hit rows and distinct terms.
    """
    folded = fold_hits(hits)
    cat = catalog.select(F.col("sku").alias("c_sku"), F.col("fitment_id").alias("c_fitment_id")).distinct()
    cond = folded["sku"].eqNullSafe(cat["c_sku"]) & folded["fitment_id"].eqNullSafe(cat["c_fitment_id"])
    unknown = folded.join(cat, cond, "left_anti")
    return unknown.groupBy("engine", "sku", "fitment_id").agg(
        F.sum("n").cast("bigint").alias("n_hits"),
        F.count("raw_term").cast("bigint").alias("n_terms"),
    )


def model_coverage(hits: DataFrame, fitment: DataFrame, vehicle_model: DataFrame) -> DataFrame:
    """Per engine and vehicle model, how many hits fit that model.

    A hit fits the fitment row with its fitment id and product code; the
    model must exist. Null keys match nothing.
    """
    folded = fold_hits(hits)
    fits = fitment.select("fitment_id", "sku", "model_id").join(
        vehicle_model.select("model_id", "model_name"), "model_id"
    )
    joined = folded.join(fits, ["fitment_id", "sku"])
    return joined.groupBy("engine", "model_id", "model_name").agg(
        F.sum("n").cast("bigint").alias("n_hits"),
        F.countDistinct("raw_term").cast("bigint").alias("n_terms"),
    )


def sku_exposure(hits: DataFrame) -> DataFrame:
    """How often each product is returned per engine, and for how many terms."""
    folded = fold_hits(hits.where(F.col("sku").isNotNull()), ["engine", "sku", "raw_term"])
    return folded.groupBy("engine", "sku").agg(
        F.sum("n").cast("bigint").alias("n_hits"),
        F.count("raw_term").cast("bigint").alias("n_terms"),
    )


def hit_overlap(baseline_hits: DataFrame, candidate_hits: DataFrame) -> DataFrame:
    """Per term, agreement of the two engines' distinct product codes.

    Terms where both engines returned at least one non-null code; Jaccard is
    the shared codes over the codes of either.
    """
    pairs = (
        baseline_hits.select("raw_term", "sku", F.lit(1).alias("in_b"), F.lit(0).alias("in_c"))
        .unionByName(candidate_hits.select("raw_term", "sku", F.lit(0).alias("in_b"), F.lit(1).alias("in_c")))
        .where(F.col("sku").isNotNull())
        .groupBy("raw_term", "sku")
        .agg(F.max("in_b").alias("in_b"), F.max("in_c").alias("in_c"))
    )
    per_term = pairs.groupBy("raw_term").agg(
        F.sum("in_b").cast("bigint").alias("n_baseline_skus"),
        F.sum("in_c").cast("bigint").alias("n_candidate_skus"),
        F.sum(F.col("in_b") * F.col("in_c")).cast("bigint").alias("n_common"),
    )
    return per_term.where((F.col("n_baseline_skus") > 0) & (F.col("n_candidate_skus") > 0)).select(
        "raw_term",
        "n_baseline_skus",
        "n_candidate_skus",
        "n_common",
        (
            F.col("n_common")
            / (F.col("n_baseline_skus") + F.col("n_candidate_skus") - F.col("n_common"))
        ).alias("jaccard"),
    )
