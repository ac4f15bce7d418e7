"""Vector compression: each vector becomes one small code per part.

Every part position has a codebook. A part is coded by its nearest entry, entries
move to the mean of their parts, and so on for some rounds. The search for the
nearest entry uses pivots that never change: the distances from all parts to the
pivots are computed once and stored. By the triangle inequality, an entry is at
least as far from a part as their distances to any pivot differ. Entries are
tried in the order of that bound, until it exceeds the best distance found.
All distances that decide are exact integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from searchlens.llm.vectors import add_up, integer_vectors, list_column, matrix
from searchlens.sources.staging import Staging

DIMENSION = 64
PARTS = 4
ENTRIES = 256
ROUNDS = 4
PIVOTS = 8
_BLOCK = 1024  # parts searched together
_STEP = 32  # entries tried together


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row on the left to every row on the right."""
    columns = [np.sqrt(((left - row).astype(np.float64) ** 2).sum(axis=1)) for row in right]
    return np.stack(columns, axis=1).astype(np.float32)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Entries far from each other: each next one has the greatest total distance to those before."""
    chosen, total = [0], np.zeros(len(entries))
    while len(chosen) < min(count, len(entries)):
        total += _distances(entries, entries[chosen[-1:]])[:, 0]
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return entries[chosen]


def nearest_entries(
    parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lowest of equals, and the squared distance."""
    between = _distances(entries, pivots)
    lower = np.zeros((len(parts), len(entries)), dtype=np.float32)
    for own, other in zip(to_pivots.T, between.T):
        np.maximum(lower, np.abs(own[:, None] - other), out=lower)
    # Rounding may lift a bound by a few units in the last place of a distance.
    slack = 4 * np.finfo(np.float32).eps * float(to_pivots.max() + between.max())
    order = np.argsort(lower, axis=1)
    lower = np.take_along_axis(lower, order, axis=1)

    best = np.full(len(parts), np.iinfo(np.int64).max)
    code = np.full(len(parts), len(entries))
    rows = np.arange(len(parts))
    for start in range(0, len(entries), _STEP):
        rows = rows[lower[rows, start] <= np.sqrt(best[rows]) + slack]
        if not len(rows):
            break
        tried = order[rows, start : start + _STEP]
        found = np.zeros(tried.shape, dtype=np.int64)
        for goal, own in zip(entries.T, parts[rows].T):  # one component at a time is fastest
            gap = goal[tried] - own[:, None]
            gap *= gap
            found += gap
        least = found.min(axis=1)
        first = np.where(found == least[:, None], tried, len(entries)).min(axis=1)
        better = (least < best[rows]) | ((least == best[rows]) & (first < code[rows]))
        best[rows[better]], code[rows[better]] = least[better], first[better]
    return code, best


def _measure(pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each part's distances to the pivots of its position."""
    positions, count, width = pivots.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), positions * width).astype(np.int64)
            parts = vectors.reshape(-1, positions, width)
            found = np.stack([_distances(parts[:, p], pivots[p]) for p in range(positions)], axis=1)
            yield batch.append_column("to_pivots", list_column(found.reshape(-1, positions * count)))

    return run


def _coded(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Parts, codes and squared distances of a batch, block by block."""
    positions, count, width = pivots.shape
    parts = matrix(batch.column("vector"), positions * width).astype(np.int64).reshape(-1, positions, width)
    known = matrix(batch.column("to_pivots"), positions * count).reshape(-1, positions, count)
    for start in range(0, len(parts), _BLOCK):
        block, near = parts[start : start + _BLOCK], known[start : start + _BLOCK]
        found = [nearest_entries(block[:, p], near[:, p], codebooks[p], pivots[p]) for p in range(positions)]
        yield block, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _entry_sums(codebooks: np.ndarray, pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number and sum of the parts that each entry codes, one row per used entry of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(codebooks.shape[:2], dtype=np.int64)
        sums = np.zeros(codebooks.shape, dtype=np.int64)
        for batch in batches:
            for parts, codes, _ in _coded(batch, codebooks, pivots):
                for p in range(len(codebooks)):
                    np.add.at(n[p], codes[:, p], 1)
                    np.add.at(sums[p], codes[:, p], parts[:, p])
        position, entry = np.nonzero(n)
        columns = [pa.array(position), pa.array(entry), pa.array(n[position, entry]), list_column(sums[position, entry])]
        yield pa.RecordBatch.from_arrays(columns, names=["position", "entry", "n", "sums"])

    return run


def _final_codes(codebooks: np.ndarray, pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(codes, errors.sum(axis=1)) for _, codes, errors in _coded(batch, codebooks, pivots)]
            if found:
                codes, errors = (np.concatenate(x) for x in zip(*found))
                kept = batch.drop_columns(["vector", "to_pivots"])
                yield kept.append_column("codes", list_column(codes)).append_column("error", pa.array(errors))

    return run


def compress_vectors(
    table: DataFrame, staging: Staging, *others: str, dimension: int = DIMENSION, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, *others, codes, error)`` for every whole vector, and the codebooks.

    ``codes`` holds one entry index per part, ``error`` is the squared distance
    between the vector and its coded form. The codebooks have the shape (parts,
    entries, components). They start as the parts of the vectors with the smallest
    ``vec_id`` and pass through the driver, as their size does not depend on the data.

    Vectors are compared as integers (see ``integer_vectors``, which also says what
    is left out). Rows that repeat a ``vec_id`` are vectors of their own; those
    without one are coded, but start an entry only if there are too few others. With
    fewer vectors than entries, the codebooks are smaller. An empty table gives an
    empty result and empty codebooks.
    """
    width = dimension // PARTS
    names = ["vec_id", *others]
    vectors = integer_vectors(table, dimension, *names)
    start = vectors.orderBy(vectors["vec_id"].asc_nulls_last(), "vector").select("vector").limit(ENTRIES).collect()
    codebooks = np.array([row.vector for row in start], dtype=np.int64).reshape(-1, PARTS, width).transpose(1, 0, 2)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*names).schema)
    if not start:
        return vectors.selectExpr(*names, "array(0L) AS codes", "0L AS error").limit(0), codebooks

    pivots = np.stack([choose_pivots(entries, PIVOTS) for entries in codebooks])
    measured = staging.save(vectors.mapInArrow(_measure(pivots), f"{fields}, vector array<int>, to_pivots array<float>"))
    for _ in range(rounds):
        partial = measured.mapInArrow(_entry_sums(codebooks, pivots), "position long, entry long, n long, sums array<long>")
        for row in add_up(partial, width, "position", "entry").collect():
            codebooks[row.position, row.entry] = np.array(row.sums) // row.n
    return measured.mapInArrow(_final_codes(codebooks, pivots), f"{fields}, codes array<long>, error long"), codebooks
