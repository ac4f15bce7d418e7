"""Clustering around centroids, with vectors kept as codes of distinct subvectors.

Vectors are cut into blocks of neighbouring components. A chunk of vectors stores
each distinct subvector of a block once, and per vector only its number. A round
computes the distance from each distinct subvector to each centroid once; a
vector's distance is the sum of those that its numbers point to. New centroids
come from how often each subvector occurs in a cluster. All of it is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.vectors import add_up, integer_vectors, list_column, matrix
from searchlens.sources.staging import Staging

DIMENSION = 64
CLUSTERS = 8
ROUNDS = 10
BLOCK = 2  # components of a subvector; as two 32-bit numbers it sorts as one of 64 bits
CHUNK = 65_536  # vectors that share dictionaries, which bounds their size

_CHUNK_SCHEMA = "ids array<{}>, sizes array<int>, subvectors binary, codes binary"


def encode(vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct subvectors of each block, and each vector's number in each block."""
    dictionaries, codes = [], []
    for start in range(0, vectors.shape[1], BLOCK):
        block = np.ascontiguousarray(vectors[:, start : start + BLOCK], dtype=np.int32)
        _, first, code = np.unique(block.view(np.int64)[:, 0], return_index=True, return_inverse=True)
        dictionaries.append(block[first])
        codes.append(code.astype(np.int32))
    return dictionaries, np.stack(codes)


def _encode_chunks(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[pa.RecordBatch]:
    def chunk(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        ids = table.column("vec_id").combine_chunks()
        dictionaries, codes = encode(matrix(table.column("vector").combine_chunks(), dimension))
        columns = [
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.array([[len(d) for d in dictionaries]], pa.list_(pa.int32())),
            pa.array([np.concatenate(dictionaries).tobytes()], pa.binary()),
            pa.array([codes.tobytes()], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["ids", "sizes", "subvectors", "codes"])

    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= CHUNK:
            yield chunk(held)
            held, count = [], 0
    if count:
        yield chunk(held)


def _blocks(row: dict) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct subvectors and codes of each block of a stored chunk."""
    subvectors = np.frombuffer(row["subvectors"], dtype=np.int32).reshape(sum(row["sizes"]), -1).astype(np.int64)
    codes = np.frombuffer(row["codes"], dtype=np.int32).reshape(len(row["sizes"]), -1)
    return list(zip(np.split(subvectors, np.cumsum(row["sizes"])[:-1]), codes))


def assign(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the lowest of equals, and the squared distance."""
    total = np.zeros((len(blocks[0][1]), len(centroids)), dtype=np.int64)
    for place, (subvectors, codes) in enumerate(blocks):
        goals = centroids[:, place * BLOCK : (place + 1) * BLOCK]
        total += sum((own[:, None] - goal) ** 2 for own, goal in zip(subvectors.T, goals.T))[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _cluster_sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number and sum of each cluster's vectors, one row per cluster of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                blocks = _blocks(row)
                cluster, _ = assign(blocks, centroids)
                n += np.bincount(cluster, minlength=len(centroids))
                for place, (subvectors, codes) in enumerate(blocks):
                    uses = np.bincount(cluster * len(subvectors) + codes, minlength=len(centroids) * len(subvectors))
                    sums[:, place * BLOCK : (place + 1) * BLOCK] += uses.reshape(len(centroids), -1) @ subvectors
        used = np.flatnonzero(n)
        columns = [pa.array(used), pa.array(n[used]), list_column(sums[used])]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "sums"])

    return run


def _members(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, row in enumerate(batch.select(["sizes", "subvectors", "codes"]).to_pylist()):
                cluster, distance = assign(_blocks(row), centroids)
                columns = [batch.column("ids")[place].values, pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(
    table: DataFrame, staging: Staging, clusters: int = CLUSTERS, dimension: int = DIMENSION, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for every whole vector, and the centroids.

    ``distance`` is squared; ``dimension`` is even. Vectors are compared as integers (see
    ``integer_vectors``, which also says what is left out). The start is a choice by
    hash of ``vec_id``, so it does not depend on the order of rows. The centroids pass
    through the driver, as their size does not depend on the data.

    Rows that repeat a ``vec_id`` are vectors of their own; those without one are
    assigned, but start a centroid only if there are too few others. With fewer
    vectors than clusters, each starts a centroid. An empty table gives an empty
    result and no centroids.
    """
    vectors = integer_vectors(table, dimension, "vec_id")
    place = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(place.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in start], dtype=np.int64).reshape(-1, dimension)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not start:
        return vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance").limit(0), centroids

    chunks = staging.save(
        vectors.mapInArrow(lambda batches: _encode_chunks(batches, dimension), _CHUNK_SCHEMA.format(kind))
    )
    for _ in range(rounds):
        partial = chunks.mapInArrow(_cluster_sums(centroids), "cluster long, n long, sums array<long>")
        for row in add_up(partial, dimension, "cluster").collect():
            centroids[row.cluster] = np.array(row.sums) // row.n
    return chunks.mapInArrow(_members(centroids), f"vec_id {kind}, cluster int, distance long"), centroids
