"""Words and word shingles of whole texts as 64-bit hashes.

A word is a run of bytes other than space and the control characters 9 to 13;
only A-Z are lower-cased. ``bytes.split`` and ``bytes.lower`` do exactly that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xBF58476D1CE4E5B9)


def texts(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes, without decoding it."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for w in words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole result."""
    values = values ^ (values >> np.uint64(31))
    values = values * _FINAL
    return values ^ (values >> np.uint64(29))


def pair_hashes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """``ngram_hashes`` of size 2 for words given as two columns."""
    return mix(before * _MULTIPLIER + after)


def range_cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of sorted hashes begins, and their end; shards are ranges of hashes."""
    borders = np.array([k * 2**64 // shards for k in range(shards)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, borders), len(keys))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Order-sensitive hash of each window of ``n`` words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:count].copy()
    for k in range(1, n):
        out = mix(out * _MULTIPLIER + hashes[k : k + count])
    return out


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct shingles of ``size`` words; a shorter text is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    return np.unique(ngram_hashes(word_hashes(words), min(size, len(words))))
