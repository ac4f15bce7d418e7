"""Changes between engines and releases, and misspellings, with rows written by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from searchlens.operators.changes import rank_shift, result_changes
from searchlens.operators.spelling import misspelled_words
from searchlens.sources.tables import SCHEMAS

D1, D2 = dt.date(2024, 4, 1), dt.date(2024, 4, 2)
HITS = "raw_term string, search_date date, sku string, hit_rank int"
COUNTS = "raw_term string, search_date date, n_results long"


def test_rank_shift_uses_common_searches_and_first_positions(spark):
    baseline = [("bolt", D1, "01", 5), ("bolt", D1, "01", 9), ("bolt", D2, "01", 2), ("bolt", D1, None, 1), ("nut", D1, "7", 1)]
    candidate = [("bolt", D1, "01", 1), ("bolt", D2, "01", 4), ("bolt", D1, "1", 2), ("nut", D2, "7", 1), ("bolt", D1, None, 3)]
    got = rank_shift(spark.createDataFrame(baseline, HITS), spark.createDataFrame(candidate, HITS)).collect()
    assert [tuple(r) for r in got] == [("bolt", "01", 2, 3.5, 2.5, 1.0)]


def test_changes_leave_out_failed_searches_and_keep_unchanged_ones(spark):
    before = [("bolt", D1, 2), ("bolt", D1, 3), ("nut", D1, 0), ("gone", D1, 4), ("new", D1, None)]
    after = [("bolt", D1, 2), ("bolt", D1, None), ("nut", D1, 0), ("gone", D1, None), ("new", D1, 1)]
    old = [("bolt", D1, "a", 1), ("bolt", D1, "a", 2), ("bolt", D1, "b", 3), ("bolt", D1, None, 4), ("gone", D1, "a", 1)]
    new = [("bolt", D1, "b", 1), ("bolt", D1, "c", 2), ("bolt", D1, "d", 3)]
    got = result_changes(
        spark.createDataFrame(before, COUNTS), spark.createDataFrame(old, HITS),
        spark.createDataFrame(after, COUNTS), spark.createDataFrame(new, HITS),
    )
    assert sorted(tuple(r) for r in got.collect()) == [("bolt", D1, 3, 2, 1, 1, 2), ("nut", D1, 0, 0, 0, 0, 0)]


def _one_edit(a: str, b: str) -> bool:
    letters = set(a + b)
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    near = {x + y[1:] for x, y in cuts} | {x + c + y[k:] for x, y in cuts for c in letters for k in (0, 1)}
    return b in near | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}


def test_misspelled_words_equal_brute_force(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abñ", k=pick.randint(1, 4))) for _ in range(300)]
    rows = [(None, f" {w.upper()} {w}- x1 ", D1, pick.choice([0, 0, 1, None]), 0) for w in words] + [(None, "", D1, 0, 0)]
    count = {w: [words.count(w), sum(r[3] == 0 for r, v in zip(rows, words) if v == w)] for w in words}
    expected = {
        (a, b, *count[a], *count[b])
        for a, b in itertools.permutations(count, 2)
        if count[b][0] > count[a][0] and count[a][1] / count[a][0] > count[b][1] / count[b][0] and _one_edit(a, b)
    }
    got = misspelled_words(spark.createDataFrame(rows, SCHEMAS["comparison"])).collect()
    assert expected and len(got) == len(expected) and {tuple(r) for r in got} == expected
