"""Folding the stored batches of a stream: readers find the same rows all the time."""

from __future__ import annotations

import os

import pytest

from compare import rows
from searchlens.streaming.batches import fold_batches, read_batches

SCHEMA = "k string, n bigint"


def _add(df):
    return df.groupBy("k").agg({"n": "sum"}).toDF("k", "n")


def _write(spark, sink, number, data):
    spark.createDataFrame(data, SCHEMA).write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={number}"))


def _found(spark, sink):
    return {r.k: r.n for r in _add(read_batches(spark, sink, SCHEMA)).collect()}


def test_folding_between_batches_loses_and_repeats_nothing(spark, scratch):
    sink = os.path.join(scratch, "sink")
    assert _found(spark, sink) == {}
    fold_batches(spark, sink, SCHEMA, _add)
    for n in range(3):
        _write(spark, sink, n, [("a", 1), (None, n)])
    for _ in range(2):
        fold_batches(spark, sink, SCHEMA, _add)
        assert rows(read_batches(spark, sink, SCHEMA).collect()) == rows([("a", 3), (None, 3)])
    _write(spark, sink, 2, [("a", 1), (None, 2)])  # a batch repeated after a restart
    _write(spark, sink, 3, [("b", 5)])
    assert _found(spark, sink) == {"a": 3, None: 3, "b": 5}
    fold_batches(spark, sink, SCHEMA, _add)
    assert read_batches(spark, sink, SCHEMA).count() == 3
    assert len(read_batches(spark, sink, SCHEMA).inputFiles()) <= 3


def test_batches_that_arrive_during_a_folding_stay(spark, scratch):
    for n in range(2):
        _write(spark, scratch, n, [("a", 1)])

    def slowly(df):
        _write(spark, scratch, 2, [("a", 10)])
        assert _found(spark, scratch) == {"a": 12}
        return _add(df)

    fold_batches(spark, scratch, SCHEMA, slowly)
    assert _found(spark, scratch) == {"a": 12}


def test_unfinished_batches_and_stopped_foldings_are_not_seen(spark, scratch):
    for n in range(3):
        _write(spark, scratch, n, [("a", 1)])
    os.rename(os.path.join(scratch, "batch_id=1", "_SUCCESS"), os.path.join(scratch, "success"))
    assert _found(spark, scratch) == {"a": 1}
    fold_batches(spark, scratch, SCHEMA, _add)
    os.rename(os.path.join(scratch, "success"), os.path.join(scratch, "batch_id=1", "_SUCCESS"))
    with pytest.raises(Exception, match="stopped"):
        fold_batches(spark, scratch, SCHEMA, lambda df: df.selectExpr("raise_error('stopped')"))
    assert _found(spark, scratch) == {"a": 3}
    fold_batches(spark, scratch, SCHEMA, _add)
    assert _found(spark, scratch) == {"a": 3}
