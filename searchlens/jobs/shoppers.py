"""Jobs about what shoppers look for: part numbers, missing products, better rewrites."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import answers, catalog, demand
from searchlens.operators.report import term_totals
from searchlens.operators.responses import hits_from_parsed, spread
from searchlens.plans.replay import read_parsed, store_parsed
from searchlens.session import new_output_dir
from searchlens.sources.tables import read_table


def code_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each engine shows the product whose code was typed."""
    path = os.path.join(new_output_dir(spark, "code_searches"), "parsed")
    store_parsed(read_table(spark, base_dir, "responses"), path)
    parsed = read_parsed(spark, path)
    return answers.code_searches(
        read_table(spark, base_dir, "baseline_counts"),
        read_table(spark, base_dir, "baseline_ranked_hits"),
        parsed,
        hits_from_parsed(parsed),
        read_table(spark, base_dir, "product"),
    )


def fallback_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The candidate's products for every term that the baseline never answered."""
    tables = [read_table(spark, base_dir, name) for name in ("product", "fitment", "vehicle_model", "product_name")]
    return answers.fallback_answers(
        read_table(spark, base_dir, "baseline_counts"),
        spread(read_table(spark, base_dir, "responses")),
        catalog.product_labels(catalog.build_catalog(*tables)),
    )


def unmet_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many searches ask for each product name and brand, and how many in vain."""
    names = ("search_log", "comparison", "product_name", "vehicle_model")
    return demand.unmet_demand(*[read_table(spark, base_dir, name) for name in names])


def rewrite_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrites that would lead the baseline to the products only the candidate finds."""
    counts = [read_table(spark, base_dir, name) for name in ("baseline_counts", "candidate_counts")]
    hits = [read_table(spark, base_dir, name) for name in ("baseline_hits", "candidate_hits")]
    return demand.rewrite_suggestions(term_totals(*counts), *hits)
