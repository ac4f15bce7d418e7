"""Vectors as exact integers, and sums of them by group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
LARGEST = 2**17  # squared distances between larger components would not fit a long


def integer_vectors(table: DataFrame, dimension: int, *others: str) -> DataFrame:
    """Columns ``others`` and ``vector``: each component x of ``embedding`` as floor(1024 * x).

    Left out are rows whose ``embedding`` is null, has another length than
    ``dimension``, or holds a null, non-finite or oversized component.
    """
    whole = (F.size("embedding") == dimension) & F.forall("embedding", lambda x: F.abs(x) <= LARGEST)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return table.where(whole).select(*others, vector.alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose lists all have ``width`` numbers, one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def list_column(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))


def add_up(partial: DataFrame, width: int, *keys: str) -> DataFrame:
    """Total ``n`` and componentwise total ``sums`` per key, from one row per task and key."""
    sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(width)])
    return partial.groupBy(*keys).agg(F.sum("n").alias("n"), sums.alias("sums"))
