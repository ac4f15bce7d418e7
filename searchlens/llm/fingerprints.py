"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, in 8 bytes. If two differ in at most 2 bits, at least 6
bytes are equal in value and position. An inverted index over byte positions finds
such pairs: it counts the equal bytes of each pair that shares a list, keeps pairs
with enough of them, and compares the bits of those alone.

Lists for single bytes would be only 2,048, each growing with the corpus. The lists
here hold the fingerprints that agree in two of the four byte pairs; every pair with
6 equal bytes shares one. Equal fingerprints are one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.words import texts
from searchlens.operators.components import connected_components
from searchlens.sources.staging import Staging, finish

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
LONG_LIST = 64  # entries; members of longer lists are linked without comparing pairs
_BLOCK = 65_536

_BYTES = [0xFF << (8 * place) for place in range(8)]
_PAIRS = [0xFFFF << (16 * place) for place in range(4)]
_LISTS = [left | right for left, right in combinations(_PAIRS, 2)]


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def fingerprint(text: bytes | None) -> int:
    """Bits set in over half of the hashes of the text's shingles, repeats included."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts.tolist(), ends[size - 1 :].tolist())
    count = len(words) - size + 1
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), dtype="<u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, _BLOCK):
        block = hashes[start : start + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text) for text in texts(batch.column("text"))], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
        )


def _equal_bytes(difference: Column) -> Column:
    """How many bytes of an exclusive-or are zero."""
    return sum((difference.bitwiseAND(F.lit(_signed(byte))) == 0).cast("int") for byte in _BYTES)


def _links(entries: DataFrame, staging: Staging) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that differ in few bits.

    Short lists give every linked pair. In a long list, each member visits the
    fingerprints one bit away from its own: two members meet at one of them exactly
    when they differ in at most 2 bits, so all who meet there are linked to the first.
    """
    masks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))) for mask in _LISTS])
    placed = entries.select("fingerprint", F.posexplode(masks).alias("place", "value"))
    lengths = staging.save(placed.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    short = placed.join(lengths.where(F.col("n") <= LONG_LIST).drop("n"), ["place", "value"])
    left, right = (short.withColumnRenamed("fingerprint", side) for side in "ab")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = left.join(right, ["place", "value"]).where(
        (F.col("a") < F.col("b")) & (_equal_bytes(difference) >= 8 - MAX_BITS) & (F.bit_count(difference) <= MAX_BITS)
    )

    long = placed.join(lengths.where(F.col("n") > LONG_LIST).drop("n"), ["place", "value"])
    near = F.array("fingerprint", *[F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(64)])
    visits = long.select("fingerprint").distinct().select(F.col("fingerprint").alias("b"), F.explode(near).alias("meeting"))
    hosts = visits.groupBy("meeting").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last")
    met = visits.join(hosts.drop("last"), "meeting").where("a < b")
    return pairs.select("a", "b").union(met.select("a", "b"))


def fingerprint_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents whose
    fingerprints differ in at most 2 bits are linked; ``component_id`` is the smallest
    ``doc_id`` a document reaches over links. ``fingerprint`` is a signed long.

    A null, empty or blank text has the fingerprint zero and is linked like any other.
    Rows that repeat a ``doc_id`` are classed by their own texts. A row without
    ``doc_id`` links nothing and has no ``component_id``. An empty table gives an
    empty result.
    """
    staging = Staging(docs.sparkSession, "fingerprints")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = staging.save(source.mapInArrow(_fingerprints, "doc_id long, fingerprint long"))
    entries = staging.save(
        marked.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    classes = connected_components(staging.save(_links(entries, staging)), staging)
    placed = entries.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(least, "component").select("fingerprint", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return finish(marked.join(placed, "fingerprint", "left").select("doc_id", "fingerprint", component), staging)
