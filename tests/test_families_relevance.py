"""Rewrite families and hit relevance against brute force."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from compare import rows, spark_rows
from searchlens.jobs.log import rewrite_families
from searchlens.jobs.report import hit_relevance
from searchlens.operators import families
from searchlens.operators.relevance import hit_relevance as relevance
from searchlens.sources.staging import Staging
from searchlens.sources.tables import SCHEMAS, read_table

FOLDERS = pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
NOW = dt.datetime(2024, 5, 2)


def _plain(term: str) -> str:
    return re.sub(r"\s+", " ", term.replace("0", "O").upper()).replace("-", "").strip(" ")


def _families(log: list[tuple[int, str | None, str | None]]) -> list[tuple]:
    searches, links = Counter(), []
    for _, rewritten, typed in set(log):
        if typed is None:
            continue
        searches[_plain(typed)] += 1
        kept = re.sub(r"\s+", " ", (rewritten or "").replace("0", "O").upper()).strip(" ")
        if rewritten and kept != _plain(typed) and _plain(rewritten) and _plain(typed):
            links.append((_plain(rewritten), _plain(typed)))
    family = {term: term for link in links for term in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(family[a], family[b], key=str.encode)
            changed |= family[a] != least or family[b] != least
            family[a] = family[b] = least
    sizes = Counter(family.values())
    return [(term, top, sizes[top], searches[term]) for term, top in family.items()]


def test_chains_loops_and_self_links(spark):
    # Made-up rewrites: a chain, a ring, a hyphen that only the typed form loses, blanks, a copy.
    pairs = [("b", "a"), ("c", "b"), ("d", "e"), ("e", "f"), ("f", "d"), ("x-1", "x-1"), (" ", "y"), ("z", "-"), ("B", "a"), (None, "a")]
    log = [(n, rewritten, typed) for n, (rewritten, typed) in enumerate(pairs)]
    df = spark.createDataFrame([(*r, NOW, NOW) for r in [*log, log[0]]], SCHEMAS["search_log"])
    got = families.rewrite_families(df, Staging(spark, "test"))
    assert spark_rows(got) == rows(_families(log))
    assert {r.term: (r.family, r.n_terms, r.n_searches) for r in got.collect()} == {
        "A": ("A", 3, 3), "B": ("A", 3, 1), "C": ("A", 3, 0), "D": ("D", 3, 1), "E": ("D", 3, 1), "F": ("D", 3, 1), "X1": ("X1", 1, 1)
    }


@FOLDERS
def test_families_of_the_log(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = [(r.search_id, r.dict_term, r.raw_term) for r in read_table(spark, base, "search_log").collect()]
    assert spark_rows(rewrite_families(spark, base)) == rows(_families(log))


def _words(text: str | None) -> set[str]:
    return {word for word in re.split(r"\s+", (text or "").upper()) if word}


@FOLDERS
def test_relevance_of_all_hits(spark, request, folder):
    base = request.getfixturevalue(folder)
    names = {r.name_id: r.product_name for r in read_table(spark, base, "product_name").collect()}
    models = {r.model_id: r.model_name for r in read_table(spark, base, "vehicle_model").collect()}
    fitments, labels = defaultdict(list), defaultdict(set)
    for r in read_table(spark, base, "fitment").collect():
        fitments[r.sku].append((r.fitment_id, r.model_id))
    for r in read_table(spark, base, "product").collect():
        for fitment_id, model_id in fitments[r.sku]:
            if r.name_id in names and model_id in models:
                parts = [p for p in (names[r.name_id], models[model_id]) if p is not None]
                if parts:
                    labels[r.sku, fitment_id].add(" ".join(parts))
    best: dict = {}
    for engine in ("baseline", "candidate"):
        for r in set(read_table(spark, base, f"{engine}_hits").select("raw_term", "sku", "fitment_id").collect()):
            typed = _words(r.raw_term)
            for label in labels[r.sku, r.fitment_id] if typed else ():
                share = len(typed & (_words(label) | _words(r.sku))) / len(typed)
                key = (engine, r.raw_term, r.sku, r.fitment_id)
                best[key] = max(best.get(key, 0), share)
    groups = defaultdict(list)
    for (engine, term, _, _), share in best.items():
        groups[engine, term].append(share)
    expected = [(*key, len(found), found.count(1), sum(found) / len(found)) for key, found in groups.items()]
    assert spark_rows(hit_relevance(spark, base)) == rows(expected)


def test_words_of_the_code_and_the_best_label_count(spark):
    hits = spark.createDataFrame(
        [("baseline", "filtro  k-7\tFILTRO toyota", "K-7", 1)] * 2 + [("baseline", " ", "K-7", 1), ("candidate", "straße", "K-7", 1)],
        "engine string, raw_term string, sku string, fitment_id long",
    )
    catalog = spark.createDataFrame(
        [("K-7", 1, "Filtro", None), ("K-7", 1, "FILTRO", "Toyota Strasse")], "sku string, fitment_id long, product_name string, model_name string"
    )
    got = {tuple(r) for r in relevance(hits, catalog).collect()}
    assert got == {("baseline", "filtro  k-7\tFILTRO toyota", 1, 1, 1.0), ("candidate", "straße", 1, 1, 1.0)}
