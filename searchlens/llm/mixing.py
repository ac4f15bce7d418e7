"""Mixing sources to target weights by proportionate-fair scheduling."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from searchlens.sources.staging import Staging

BLOCK_ROWS = 128
RESOLUTION = 1000
SIZE_POWER = 0.5


def period_shares(weights: Mapping[str | None, float], resolution: int = RESOLUTION) -> dict[str | None, int]:
    """Blocks of each source in one period, in proportion to its weight.

    Shares are whole blocks, at least one; the period has about ``resolution``
    blocks, or ten times the number of sources if that is more.
    """
    total = sum(weights.values())
    blocks = max(resolution, 10 * len(weights))
    return {source: max(1, round(blocks * w / total)) for source, w in weights.items() if w > 0}


def period_schedule(shares: Mapping[str | None, int]) -> list[tuple[str | None, int, int]]:
    """``(source, turn, slot)`` of one period by earliest deadline first.

    With weight w, block i of a source is released at floor(i / w) and due at
    ceil((i + 1) / w). Of the released blocks, the one due first gets the slot. All
    deadlines are met, so after any slot a source is less than one block away from
    its share. The next period repeats the same slots.
    """
    period = sum(shares.values())
    weight = {source: Fraction(share, period) for source, share in shares.items()}
    names = sorted(shares, key=lambda s: (s is None, s or ""))
    waiting = [(0, k, 0) for k in range(len(names))]
    ready: list[tuple[int, int, int]] = []
    schedule = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, k, turn = heapq.heappop(waiting)
            heapq.heappush(ready, (-((-(turn + 1)) // weight[names[k]]), k, turn))
        _, k, turn = heapq.heappop(ready)
        schedule.append((names[k], turn, slot))
        if turn + 1 < shares[names[k]]:
            heapq.heappush(waiting, ((turn + 1) // weight[names[k]], k, turn + 1))
    return schedule


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task and, within it, the running number of each source's rows."""
    task, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        numbers = []
        for source in batch.column("__source").to_pylist():
            numbers.append(seen[source])
            seen[source] += 1
        tasks = pa.array([task] * len(batch), pa.int64())
        yield batch.append_column("__task", tasks).append_column("__number", pa.array(numbers, pa.int64()))


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``docs`` in training order, with the ``mix_slot`` of each row's block.

    The rows of a source are numbered task by task, in the order in which ``docs`` has
    them, and every ``block_rows`` of them are a block; only a source's last block can
    be smaller. After any number of rows, a source is thus less than one block away from
    its share. A period of the schedule is computed once and repeated by arithmetic.
    ``weights`` maps each source to its target weight; by default it is the square root
    of its row count. Only the list of sources, not of rows, passes through the driver.

    All rows are kept. When a source runs out, its slots stay empty and the others
    go on in their own proportions: rows with ``mix_complete`` lie before the first
    slot that is empty or not full. A source without a positive weight follows after
    all others, with ``mix_complete`` false.

    ``docs`` needs ``source`` and keeps all its columns, but for earlier ones of the two
    new names. Null is a source of its own; repeated rows are rows like others; an
    empty table stays empty.
    """
    spark, staging = docs.sparkSession, Staging(docs.sparkSession, "mixing")
    docs = docs.drop("mix_slot", "mix_complete")
    tagged = docs.withColumn("__source", F.col("source").cast("string"))
    schema = StructType([*tagged.schema, StructField("__task", LongType()), StructField("__number", LongType())])
    # Written once: what a task numbers must not change when rows are read again.
    numbered = staging.save(tagged.mapInArrow(_number, schema))
    parts = staging.save(numbered.groupBy("__source", "__task").agg(F.count(F.lit(1)).alias("n")))
    earlier = Window.partitionBy("__source").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("__source").alias("__of"), F.col("__task").alias("__by"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__offset")
    )

    counts = {r["__source"]: r["n"] for r in parts.groupBy("__source").agg(F.sum("n").alias("n")).collect()}
    weights = {s: n**SIZE_POWER for s, n in counts.items()} if weights is None else dict(weights)
    shares = period_shares({s: weights.get(s) or 0 for s in counts}) if any(weights.get(s) for s in counts) else {}
    period = sum(shares.values())
    slots: dict[str | None, list[int]] = {s: [] for s in counts}
    for name, _, at in period_schedule(shares) if shares else []:
        slots[name].append(at)
    whole = {s: n // block_rows for s, n in counts.items()}
    last = max((period * (whole[s] // share + 2) for s, share in shares.items()), default=0)
    full = min((period * (whole[s] // n) + slots[s][whole[s] % n] for s, n in shares.items()), default=0)

    table = spark.createDataFrame([(s, slots[s]) for s in counts], "__of string, __slots array<long>")
    table = staging.save(offsets.join(table.withColumnRenamed("__of", "__name"), F.col("__of").eqNullSafe(F.col("__name"))))
    placed = numbered.join(table, F.col("__source").eqNullSafe(F.col("__of")) & (F.col("__task") == F.col("__by")))
    placed = placed.withColumn("__number", F.col("__number") + F.col("__offset"))
    block, share = F.floor(F.col("__number") / block_rows), F.size("__slots")
    slot = F.when(
        share > 0, F.floor(block / share) * period + F.get("__slots", F.pmod(block, share).cast("int"))
    ).otherwise(last + block)
    placed = placed.withColumn("mix_slot", slot.cast("long")).withColumn("mix_complete", F.col("mix_slot") < full)
    order = ["mix_slot", "__source", "__number"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select(
        *[F.col(f"`{c}`") for c in docs.columns], "mix_slot", "mix_complete"
    )
