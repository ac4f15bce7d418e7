"""The stored batches of a stream, and folding many of them into one.

A stream writes each batch to a folder ``batch_id=<n>`` of its sink, numbered upwards.
Folding combines all finished batches into one folder and then names it, with the last
batch it covers, in a single step. Readers take the folded rows and the batches after
them, so they see a folding wholly or not at all, and never read a batch twice.
Batches may arrive meanwhile. Folded batches stay in place, unread; remove them when no
reader can still need them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from searchlens.sources.current import CurrentParts


def _finished(spark: SparkSession, sink: str, after: int) -> list[int]:
    """Batches above ``after`` that are complete, up to the first one that is not."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(sink)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    numbers = sorted(int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id="))
    finished = []
    for number in numbers:
        if number > after:
            if not files.exists(spark._jvm.org.apache.hadoop.fs.Path(sink, f"batch_id={number}/_SUCCESS")):
                break
            finished.append(number)
    return finished


def _parts(spark: SparkSession, sink: str, before: int | None = None) -> tuple[list[str], int]:
    """Folders that together hold the current rows, and the last batch they cover."""
    state = CurrentParts(spark, os.path.join(sink, "_current")).read()
    folded = [os.path.join(sink, "_folded", state["folder"])] if state else []
    last = state.get("last", -1)
    batches = [n for n in _finished(spark, sink, last) if before is None or n < before]
    return [*folded, *[os.path.join(sink, f"batch_id={n}") for n in batches]], max([last, *batches])


def read_batches(spark: SparkSession, sink: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all finished batches, folded or not; of those ``before`` one, if given."""
    folders, _ = _parts(spark, sink, before)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def fold_batches(spark: SparkSession, sink: str, schema: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Fold all finished batches of ``sink`` into one.

    ``combine`` reduces rows of several batches to rows of the same columns with the
    same meaning. A folding that stops halfway changes nothing; the next one starts
    afresh. The sink must belong to one stream with one checkpoint, which numbers its
    batches.
    """
    folders, last = _parts(spark, sink)
    if len(folders) < 2:
        return
    name = uuid.uuid4().hex
    combine(spark.read.schema(schema).parquet(*folders)).write.parquet(os.path.join(sink, "_folded", name))
    CurrentParts(spark, os.path.join(sink, "_current")).change({"folder": name, "last": last})
