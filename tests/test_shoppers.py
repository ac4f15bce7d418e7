"""Jobs about what shoppers look for, against brute force on whole tables."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import diff, rows, spark_rows
from reply_decoder import decode
from searchlens.jobs import report, shoppers
from searchlens.operators import demand
from searchlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def base(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def table(spark, base):
    found: dict = {}

    def read(name: str) -> list:
        if name not in found:
            found[name] = read_table(spark, base, name).collect()
        return found[name]

    return read


def _plain(term: str) -> str:
    return re.sub(r"\s+", " ", term.replace("0", "O").upper()).replace("-", "").strip(" ")


def _words(text: str | None) -> list[str]:
    return [word for word in re.split(r"\s+", (text or "").upper()) if word]


def _same(df, expected) -> None:
    got, want = spark_rows(df), rows(expected)
    assert want and got == want, diff(got, want)


def test_code_searches(spark, base, table):
    codes = defaultdict(set)
    for r in table("product"):
        codes[_plain(r.sku)].add(r.sku)
    replied, ranks = set(), {"b": {}, "c": {}}
    for r in table("baseline_ranked_hits"):
        key = (r.raw_term, r.search_date, r.sku)
        ranks["b"][key] = min(ranks["b"].get(key, 99), r.hit_rank)
    for r in table("responses"):
        status, _, hits = decode(r.body)
        if status in ("ok", "empty"):
            replied.add((r.raw_term, r.search_date))
            for rank, (sku, _) in enumerate(hits[:30], start=1):
                key = (r.raw_term, r.search_date, sku)
                ranks["c"][key] = min(ranks["c"].get(key, 99), rank)
    typed = {(r.raw_term, r.search_date) for r in table("baseline_counts") if r.n_results is not None} & replied
    keys = [(*search, sku) for search in typed if _plain(search[0]) for sku in codes.get(_plain(search[0]), ())]
    _same(shoppers.code_searches(spark, base), [(*key, ranks["b"].get(key), ranks["c"].get(key)) for key in keys])


def test_fallback_answers(spark, base, table):
    counts, labels, latest = defaultdict(set), {}, {}
    for r in table("baseline_counts"):
        counts[r.raw_term].add(r.n_results)
    for r in report.product_labels(spark, base).where("label IS NOT NULL").collect():
        labels[r.sku, r.fitment_id] = min(labels.get((r.sku, r.fitment_id), r.label), r.label, key=str.encode)
    for r in table("responses"):
        if counts[r.raw_term] - {None} == {0} and decode(r.body)[0] in ("ok", "empty"):
            reply = (r.replied_at, r.body.encode())
            latest[r.raw_term] = max(latest.get(r.raw_term, reply), reply)
    expected = []
    for term, (_, body) in latest.items():
        shown = {}
        for sku, fitment in decode(body.decode())[2][:30]:
            if sku is not None:
                shown.setdefault(sku, fitment)
        expected += [(term, n, *hit, labels.get(hit)) for n, hit in enumerate(shown.items(), start=1)]
    _same(shoppers.fallback_answers(spark, base), expected)


def test_unmet_demand(spark, base, table):
    days = defaultdict(list)
    for r in table("comparison"):
        days[r.raw_term, r.search_date].append((r.n_baseline, r.n_candidate))
    names = {r.product_name for r in table("product_name") if _words(r.product_name)}
    brands = {_words(r.model_name)[0] for r in table("vehicle_model") if _words(r.model_name)}
    found = defaultdict(lambda: [0, 0])
    for _, term, ts in {(r.search_id, r.raw_term, r.ts) for r in table("search_log")}:
        if term is None or ts is None:
            continue
        typed, counts = set(_words(term)), days.get((term, ts.date()), [])
        missed = (0, 0) in counts and not any((n or 0) > 0 for pair in counts for n in pair)
        for name in names:
            if typed >= set(_words(name)):
                for brand in typed & brands or [None]:
                    found[name, brand][0] += 1
                    found[name, brand][1] += missed
    _same(shoppers.unmet_demand(spark, base), [(*key, *n) for key, n in found.items()])


def test_rewrite_suggestions(spark, base, table):
    products = {}
    for engine in ("baseline", "candidate"):
        products[engine] = defaultdict(set)
        for r in table(f"{engine}_hits"):
            if r.sku is not None:
                products[engine][r.raw_term].add(r.sku)
    totals = report.term_totals(spark, base).collect()
    targets = [r.raw_term for r in totals if (r.total_baseline or 0) > 0 and products["baseline"].get(r.raw_term)]
    expected = []
    for r in totals:
        own = products["candidate"].get(r.raw_term)
        if r.total_baseline == 0 and (r.total_candidate or 0) > 0 and own:
            rated = []
            for target in targets:
                common = len(own & products["baseline"][target])
                similarity = common / len(own | products["baseline"][target])
                if similarity >= 0.2:
                    rated.append((-similarity, target.encode(), common))
            if rated:
                best = min(rated)
                expected.append((r.raw_term, best[1].decode(), best[2], -best[0]))
    _same(shoppers.rewrite_suggestions(spark, base), expected)


def test_a_product_of_all_terms_pairs_few_sets(spark):
    """Every term returns product R; only the best target of each source is wanted."""
    wanted = [(f"s{k}", sku) for k in range(40) for sku in ("R", f"a{k}")] + [("s0", "b0")]
    held = [(f"t{k:02}", sku) for k in range(40) for sku in ("R", f"b{k}", f"c{k}")] + [("u", "R"), ("u", "d"), ("v", "R"), ("v", "e")]
    sources, targets = [spark.createDataFrame(rows, "raw_term string, sku string") for rows in (wanted, held)]
    terms = [(f"s{k}", 0, 1) for k in range(40)] + [(term, 1, 0) for term in {term for term, _ in held}]
    totals = spark.createDataFrame(terms, "raw_term string, total_baseline long, total_candidate long")
    expected = [("s0", "t00", 2, 0.5)] + [(f"s{k}", "u", 1, 1 / 3) for k in range(1, 40)]
    _same(demand.rewrite_suggestions(totals, targets, sources), expected)

    def sets(rows):
        return demand._product_sets(rows, rows.select("raw_term").distinct())

    frequency = sources.union(targets).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    indexes = [demand._index(sets(rows), frequency, name) for rows, name in ((sources, "source"), (targets, "target"))]
    assert indexes[0].join(indexes[1], "sku").count() <= 1


def test_replies_and_labels_are_dealt_before_sorting(spark, base):
    plan = shoppers.fallback_answers(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2
