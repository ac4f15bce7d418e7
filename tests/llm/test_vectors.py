"""Vector compression and clustering against brute force with plain integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from searchlens.llm import centroids, part_codes
from searchlens.llm.jobs import cluster_embeddings, compress_embeddings
from searchlens.sources.staging import Staging

SCHEMA = "vec_id long, embedding array<float>, label int, code string, cluster string, vector string, n int"


def _rows(count: int, seed: int = 5) -> list[tuple]:
    """Made-up vectors around a few centres, with repeats, ties and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 64))
    found = []
    for k in range(count):
        vector = (centres[k % 6] + rng.normal(size=64) / 2).astype(np.float32).tolist()
        found.append([1000 - 3 * k, vector, k % 4 or None])
    for k in range(10, count, 7):
        found[k][1] = found[k - 10][1]
    odd = [None, [], [0.5] * 63, [0.5] * 63 + [None], [math.nan] + [0.5] * 63, [math.inf] + [0.5] * 63]
    found += [[5000 + k, vector, 1] for k, vector in enumerate(odd)]
    found += [[6000, [0.0] * 64, 2], [6001, [-0.0001] * 64, 2]]
    return [(*row, "x", "y", "z", 1) for row in found]


def _integers(rows: list[tuple]) -> dict[int, list[int]]:
    whole = {}
    for vec_id, vector, *_ in rows:
        if vector and len(vector) == 64 and all(x is not None and math.isfinite(x) for x in vector):
            whole[vec_id] = [math.floor(1024 * x) for x in vector]
    return whole


def _nearest(vector: list[int], entries: list[list[int]]) -> tuple[int, int]:
    return min((sum((a - b) ** 2 for a, b in zip(vector, entry)), k) for k, entry in enumerate(entries))


def _refine(vectors: list[list[int]], entries: list[list[int]], rounds: int) -> list[list[int]]:
    for _ in range(rounds):
        groups: dict[int, list[list[int]]] = {}
        for vector in vectors:
            groups.setdefault(_nearest(vector, entries)[1], []).append(vector)
        entries = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(entries)]
    return entries


def _digest(numbers) -> str:
    return hashlib.sha256(",".join(str(n) for n in numbers).encode()).hexdigest()


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """A folder with one table of 600 made-up vectors, and its rows."""
    rows, folder = _rows(600), str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return folder, rows


def test_codes_equal_brute_force(spark, table):
    folder, rows = table
    vectors, labels = _integers(rows), {r[0]: r[2] for r in rows}
    codes, errors, entries = {v: "" for v in vectors}, dict.fromkeys(vectors, 0), []
    for start in range(0, 64, 16):
        parts = {v: vector[start : start + 16] for v, vector in vectors.items()}
        codebook = _refine(list(parts.values()), [parts[v] for v in sorted(parts)[:256]], 4)
        entries += [x for entry in codebook for x in entry]
        for v, part in parts.items():
            distance, code = _nearest(part, codebook)
            codes[v] += f"{code:02x}"
            errors[v] += distance
    totals: dict = {}
    for v, error in errors.items():
        totals[labels[v]] = totals.get(labels[v], 0) + error
    expected = {v: (codes[v], errors[v], totals[labels[v]], _digest(entries)) for v in vectors}
    got = compress_embeddings(spark, folder).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected


def test_clusters_equal_brute_force(spark, table):
    folder, rows = table
    vectors = _integers(rows)
    first = sorted(vectors, key=lambda v: hashlib.sha256(f"3:{v}".encode()).hexdigest())[:8]
    centres = _refine(list(vectors.values()), [vectors[v] for v in first], 10)
    found = {v: _nearest(vector, centres) for v, vector in vectors.items()}
    inertia = [sum(d for d, k in found.values() if k == c) for c in range(8)]
    expected = {v: (k, d, inertia[k], sum(inertia), _digest(centres[k])) for v, (d, k) in found.items()}
    got = cluster_embeddings(spark, folder).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected


@pytest.mark.parametrize("count", [0, 3])
def test_few_vectors(spark, tmp_path, count):
    rows = [(None, None, None, "x", "y", "z", 1)] + [(k, [float(k)] * 64, None, "x", "y", "z", 1) for k in range(count)]
    rows += rows[-1:] if count else []
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    for job in (compress_embeddings, cluster_embeddings):
        got = job(spark, str(tmp_path)).collect()
        assert len(got) == (count + 1 if count else 0) and all(r[2] == 0 for r in got)


def test_large_components_and_missing_ids(spark):
    limit = float(2**17)
    rows = [(None, [limit] * 64), (1, [-limit] * 64), (2, [2 * limit] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    staging = Staging(spark, "test")
    codes, _ = part_codes.compress_vectors(table, staging)
    members, centres = centroids.cluster_vectors(table, staging, clusters=1, rounds=0)
    assert {(r.vec_id, r.error) for r in codes.collect()} == {(None, 0), (1, 0)}
    assert {(r.vec_id, r.distance) for r in members.collect()} == {(None, 64 * 2**56), (1, 0)}
    assert centres.shape == (1, 64)


def test_search_finds_the_lowest_of_equal_entries():
    entries = np.array([[9, 9], [1, 0], [0, 1], [1, 0]])
    pivots = part_codes.choose_pivots(entries, 8)
    parts = np.array([[0, 0], [1, 0], [1, 1]])
    code, error = part_codes.nearest_entries(parts, part_codes._distances(parts, pivots), entries, pivots)
    assert code.tolist() == [1, 1, 1] and error.tolist() == [1, 0, 1]
