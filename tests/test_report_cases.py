"""Hand-written term-report cases: catalog matches, null keys, repeats,
totals and the improved and regressed subsets."""

from __future__ import annotations

import datetime as dt

from compare import rows
from searchlens.operators import catalog as cat
from searchlens.sources.tables import SCHEMAS

D1, D2 = dt.date(2024, 4, 1), dt.date(2024, 4, 2)


def _catalog(spark):
    product = spark.createDataFrame(
        [("001", 1), ("002", 2), ("002", 3), ("003", 1), ("004", None)], SCHEMAS["product"]
    )
    names = spark.createDataFrame([(1, "BOMBA"), (2, "FILTRO"), (3, None)], SCHEMAS["product_name"])
    models = spark.createDataFrame([(10, "AURA 2010"), (11, None)], SCHEMAS["vehicle_model"])
    fitment = spark.createDataFrame(
        [(100, "001", 10), (101, "002", 11), (102, "003", 99), (103, "004", 10)], SCHEMAS["fitment"]
    )
    return cat.build_catalog(product, fitment, models, names)


def test_catalog_inner_joins(spark):
    got = rows(_catalog(spark).collect())
    # 003 fits an unknown model, 004 has no name: both drop out; 002 twice.
    assert got == rows([("001", 100, "BOMBA", "AURA 2010"), ("002", 101, "FILTRO", None), ("002", 101, None, None)])
    labels = rows(cat.product_labels(_catalog(spark)).select("sku", "label").collect())
    assert labels == rows([("001", "BOMBA AURA 2010"), ("002", "FILTRO"), ("002", None)])


def _hits(spark, data):
    return spark.createDataFrame(data, SCHEMAS["baseline_hits"])


def test_outer_enrichment_keeps_unknown_and_repeats(spark):
    hits = _hits(spark, [("t", "001", 100), ("t", "001", 100), ("t", "002", 101), ("t", "009", 0), ("t", None, None)])
    empty = _hits(spark, [])
    enriched = cat.enrich_hits_outer(cat.engine_hits(hits, empty), _catalog(spark))
    got = sorted((r.sku or "", r.fitment_id or 0, r.label or "") for r in enriched.collect())
    assert got == sorted(
        [("001", 100, "BOMBA AURA 2010")] * 2 + [("002", 101, "FILTRO"), ("002", 101, ""), ("009", 0, ""), ("", 0, "")]
    )
    inner = cat.enrich_hits_inner(cat.engine_hits(hits, empty), _catalog(spark))
    assert inner.count() == 4


def test_null_fitment_matches_null_fitment(spark):
    catalog = spark.createDataFrame([("005", None, "EJE", "X")], "sku string, fitment_id bigint, product_name string, model_name string")
    hits = cat.engine_hits(_hits(spark, [("t", "005", None)]), _hits(spark, []))
    assert [r.label for r in cat.enrich_hits_outer(hits, catalog).collect()] == ["EJE X"]


def _counts(spark, b, c):
    return (
        spark.createDataFrame(b, SCHEMAS["baseline_counts"]),
        spark.createDataFrame(c, SCHEMAS["candidate_counts"]),
    )


def test_unfold_restores_large_multiplicities(spark):
    folded = spark.createDataFrame([("a", 5000), ("b", 1), ("c", 4096)], "k string, n bigint")
    got = {r.k: r.c for r in cat.unfold(folded, chunk=4096).groupBy("k").count().withColumnRenamed("count", "c").collect()}
    assert got == {"a": 5000, "b": 1, "c": 4096}
