"""Hand-written funnel cases: normalisation, nulls, negative counts, shares."""

from __future__ import annotations

import datetime as dt

from searchlens.operators import funnel as op
from searchlens.sources.tables import SCHEMAS

DAY = dt.date(2024, 4, 1)

# (dict_term, raw_term, norm_dict, norm_raw, same); made up, one rule or two each.
NORMALISATION = [
    ("0", "o", "O", "O", True),
    ("LLANTA", "rueda", "LLANTA", "RUEDA", False),
    ("UNO  DOS\tTRES", "uno dos tres", "UNO DOS TRES", "UNO DOS TRES", True),
    ("AB1O", "ab-10", "AB1O", "AB1O", True),
    ("ab-10", "ab-10", "AB-1O", "AB1O", False),
    ("A B", "a - b", "A B", "A  B", False),
    ("PIÑÓN X", "\tpiñón x", "PIÑÓN X", "PIÑÓN X", True),
    ("", " - ", "", "", True),
    (None, None, None, None, False),
    ("STRASSE", "straße", "STRASSE", "STRASSE", True),
    ("A B", "a　 b ", "A B", "A B", True),
]


def _comparison(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["comparison"])


def test_normalisation_table(spark):
    df = _comparison(spark, [(d, r, DAY, 1, 1) for d, r, *_ in NORMALISATION])
    got = [(r.norm_dict, r.norm_raw, r.same) for r in op.normalize_terms(df).collect()]
    assert got == [(nd, nr, s) for _, _, nd, nr, s in NORMALISATION]


# (same?, n_baseline, n_candidate, outcome)
TREE_CASES = [
    (True, 3, 0, "exact"),
    (False, 2, 5, "dictionary"),
    (None, 1, 1, "dictionary"),
    (True, 0, 4, "candidate"),
    (False, 0, 0, "unresolved"),
    (True, 0, 0, "unresolved"),
    (True, None, 1, "unclassified"),
    (False, None, 1, "unclassified"),
    (True, 0, None, "unclassified"),
]


def _tree_rows(spark):
    data = []
    for same, nb, nc, _ in TREE_CASES:
        if same is None:
            d, r = None, "x"
        elif same:
            d, r = "X", "x"
        else:
            d, r = "Y", "x"
        data.append((d, r, DAY, nb, nc))
    return _comparison(spark, data)


def test_outcomes(spark):
    got = [r.outcome for r in op.search_outcomes(_tree_rows(spark)).collect()]
    assert got == [c[3] for c in TREE_CASES]


def test_tree_counts_and_truncated_shares(spark):
    got = {r.node: (r.n, r.pct, r.parent, r.depth) for r in op.funnel_counts(_tree_rows(spark)).collect()}
    assert got == {
        "total": (9, 100.0, None, 0),
        "exact_hit": (1, 11.1, "total", 1),
        "exact_miss": (7, 77.7, "total", 1),
        "dict_hit": (2, 22.2, "exact_miss", 2),
        "dict_miss": (4, 44.4, "exact_miss", 2),
        "candidate_hit": (1, 11.1, "dict_miss", 3),
        "candidate_miss": (2, 22.2, "dict_miss", 3),
    }


def test_coverage_and_delta(spark):
    df = _tree_rows(spark)
    cov = {r.engine: (r.n_found, r.n_zero, r.zero_pct) for r in op.engine_coverage(df).collect()}
    assert cov == {"baseline": (3, 4, 44.4), "candidate": (5, 3, 33.3)}
    delta = op.zero_result_delta(df).first()
    assert tuple(delta) == (4, 3, 1)
    report = {(r.section, r.metric): (r.n, r.pct) for r in op.funnel_report(df).collect()}
    assert report[("delta", "zero_result_delta")] == (1, None)
    assert report[("coverage", "baseline_found")] == (3, None)
    assert report[("coverage", "candidate_zero")] == (3, 33.3)
    assert report[("funnel", "exact_miss")] == (7, 77.7)


def test_two_of_three_is_66_6(spark):
    df = _comparison(spark, [("X", "x", DAY, 1, 1), ("X", "x", DAY, 1, 1), ("Y", "x", DAY, 1, 1)])
    got = {r.node: r.pct for r in op.funnel_counts(df).collect()}
    assert got["exact_hit"] == 66.6


def test_empty_input(spark):
    df = _comparison(spark, [])
    tree = op.funnel_counts(df).collect()
    assert len(tree) == 7 and all(r.n == 0 and r.pct is None for r in tree)
    assert tuple(op.zero_result_delta(df).first()) == (0, 0, 0)
    assert all(r.zero_pct is None for r in op.engine_coverage(df).collect())
    assert len(op.traffic_weighted_outcomes(df, spark.createDataFrame([], "raw_term string, search_date date, n_searches bigint")).collect()) == 5


def test_negative_counts_fall_out(spark):
    df = _comparison(spark, [("X", "x", DAY, -1, 2), ("X", "x", DAY, 0, -1)])
    got = {r.node: r.n for r in op.funnel_counts(df).collect()}
    assert got["exact_hit"] == 0 and got["dict_hit"] == 0
    assert got["dict_miss"] == 1 and got["candidate_hit"] == 0 and got["candidate_miss"] == 0
    assert [r.outcome for r in op.search_outcomes(df).collect()] == ["unclassified", "unclassified"]


def test_zero_result_searches_both_engines(spark):
    df = _comparison(spark, [("X", "x", DAY, 0, 0), ("X", "y", DAY, 0, 1), ("X", "z", DAY, None, 0)])
    got = sorted((r.raw_term, r.engine) for r in op.zero_result_searches(df).collect())
    assert got == [("x", "baseline"), ("x", "candidate"), ("y", "baseline"), ("z", "candidate")]
