"""Count tables with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

from compare import rows
from searchlens.jobs import log
from searchlens.operators.counts import build_comparison
from searchlens.sources.tables import SCHEMAS


def test_comparison_takes_the_same_day_and_the_greatest_count(spark):
    d1, d2 = dt.date(2024, 4, 1), dt.date(2024, 4, 2)
    baseline = [("bolt", d1, 3), ("bolt", d1, 5), ("bolt", d1, None), ("bolt", d2, 9), ("nut", d1, None), ("only here", d1, 1)]
    candidate = [("BOLT", "bolt", d1, 4), ("BOLT", "bolt", d1, 4), ("BOLTS", "bolt", d1, 4), ("NUT", "nut", d1, 0), ("NUT", "nut", d2, None)]
    got = build_comparison(
        spark.createDataFrame(baseline, SCHEMAS["baseline_counts"]), spark.createDataFrame(candidate, SCHEMAS["candidate_counts"])
    )
    assert rows(got.collect()) == rows(
        [("BOLT", "bolt", d1, 5, 4), ("BOLTS", "bolt", d1, 5, 4), ("NUT", "nut", d1, None, 0), ("NUT", "nut", d2, None, None)]
    )


def test_request_bodies_are_not_sorted(spark, small_dir):
    plan = log.request_bodies(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort" not in plan
