"""The corpus pipeline from end to end on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_dropped_lines string, mix_slot int"
STOPS = ["the", "and", "of", "to", "in"]


def _text(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(STOPS) if k % 3 == 0 else "".join(pick.choices("abcdefghij", k=6)) for k in range(words)) + "."


@pytest.fixture()
def folder(spark, tmp_path):
    def write(rows, items):
        docs = [(i, t, "en", "site", len(t or ""), "a", "b", 1) for i, t in rows]
        spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_each_stage_takes_effect(spark, folder):
    leaked = "Which of the wheels turns first when a driver leaves the yard? The left one in front."
    rows = [(1, _text(1)), (2, _text(2)), (3, _text(2)), (4, "short"), (5, None), (6, f"{_text(6)} {leaked}")]
    # Two texts under one id, one of them a copy; a row delivered twice; a row without an id.
    rows += [(7, _text(7)), (7, _text(1)), (8, _text(8)), (8, _text(8)), (None, _text(9))]
    rows += [(100 + k, f"{_text(100 + k)}\nhome | offers | contact") for k in range(10)]
    result = corpus_pipeline.run(spark, folder(rows, [(1, leaked)])).collect()
    got = sorted((r.doc_id or 0, r.text) for r in result if (r.doc_id or 0) < 100)
    assert {t for _, t in got} == {_text(k) for k in (1, 2, 7, 8, 9)} and len(got) == 5
    assert sorted(r.text for r in result if (r.doc_id or 0) >= 100) == sorted(_text(100 + k) for k in range(10))
    assert {(r.kept, r.n_dropped_lines) for r in result} == {("a", "b")}


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).count() == 0
