"""Near-duplicate documents by MinHash, banding and verified links.

Each text becomes the set of its word shingles. Many universal hash minima of
the set are cut into bands; documents that share a band are candidates. Their
signatures are compared first, then the full sets, and connected components of
the confirmed links are the classes.

Sets that occur many times are folded to one representative before banding. In
a band, members are first compared with one hub rather than with each other. Bands
that still hold members of several classes then give way to rare shingles: edited
copies just below the similarity share bands by the thousand, but two of them can only
be similar if they also share some of their rarest shingles. Rounds with more hubs
follow for as long as a rare shingle joins several classes, so no link between
candidates is left out and no group is expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.words import mix, shingles, texts
from searchlens.operators.components import connected_components
from searchlens.sources.staging import Staging, finish

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, ROWS = 40, 5  # a pair at similarity 0.75 shares no band in 2 of 100,000 cases
SIGNATURE_MARGIN = 0.125  # four standard deviations of the signature's estimate
MORE_HUBS = 64  # times as many hubs in each further round

_random = np.random.default_rng(20240501)
_FACTORS = _random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]
_BLOCK = 2048


def minima(hashes: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash function over a set."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(values), _BLOCK):
        block = values[None, start : start + _BLOCK] * _FACTORS + _OFFSETS
        np.minimum(least, block.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


_SKETCH = "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, bands, signatures = [], [], [], []
        for text in texts(batch.column("text")):
            found = shingles(text, SHINGLE_WORDS)
            least = minima(found)
            counts.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            bands.append(band_keys(least))
            signatures.append(least.astype(np.uint8).tobytes())
        offsets = np.arange(len(bands) + 1, dtype=np.int32) * BANDS
        keys = np.concatenate(bands) if bands else np.empty(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys)),
                pa.array(signatures, pa.binary()),
            ],
            names=["doc_id", "n_shingles", "digest", "bands", "signature"],
        )


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree nearly as often as similar sets' would."""
    least = (MIN_PERCENT / 100 - SIGNATURE_MARGIN) * BANDS * ROWS
    for batch in batches:
        left, right = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, BANDS * ROWS)
            for c in ("hub_signature", "signature")
        )
        agree = (left == right).sum(axis=1) >= least
        yield batch.select(["hub", "doc_id"]).filter(pa.array(agree))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    last, hub = None, np.empty(0, dtype=np.uint64)
    for batch in batches:
        keep = []
        for left, right in zip(texts(batch.column("hub_text")), texts(batch.column("text"))):
            if left != last:
                last, hub = left, shingles(left, SHINGLE_WORDS)
            other = shingles(right, SHINGLE_WORDS)
            common = len(np.intersect1d(hub, other, assume_unique=True))
            keep.append(100 * common >= MIN_PERCENT * (len(hub) + len(other) - common))
        yield batch.select(["hub", "doc_id"]).filter(pa.array(keep, pa.bool_()))


def _own_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), texts(batch.column("text"))):
            found = shingles(text, SHINGLE_WORDS).view(np.int64)
            ids = pa.array(np.full(len(found), doc_id.as_py(), dtype=np.int64))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found)], names=["doc_id", "band"])


def _rare_shingles(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """The documents of ``entries``, banded by their rarest common shingles instead.

    ``common`` is how many of a document's shingles are as frequent as the band's
    or more so and occur in another document. If the band is the rarest shingle of
    two documents, their intersection can't be larger; so every similar pair meets
    in a band where ``common`` allows the link, and all other entries can go.
    """
    members = entries.select("doc_id", "rank", "size").distinct()
    found = candidates.join(members, "doc_id", "left_semi").mapInArrow(_own_shingles, "doc_id long, band long")
    counts = found.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    frequent_first = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("band"))
    placed = found.join(counts, "band").select(
        "band", "doc_id", F.row_number().over(frequent_first).cast("long").alias("common")
    )
    return placed.join(members, "doc_id").where(_linkable(F.col("common"), F.col("size") * (100 + MIN_PERCENT) / 100))


def _without_partners(entries: DataFrame) -> DataFrame:
    """Entries that could be similar to the smallest member of their band."""
    smallest = entries.groupBy("band").agg(F.min("size").alias("smallest"))
    near = _linkable(F.col("common"), F.col("size") + F.col("smallest"))
    return entries.join(smallest, "band").where(near).drop("smallest")


def _linkable(common: Column, sizes: Column) -> Column:
    """Whether sets of these sizes in sum, with so much in common, are similar enough."""
    return (100 + MIN_PERCENT) * common >= MIN_PERCENT * sizes


def _hubs(entries: DataFrame, classes: DataFrame | None, hubs_per_band: int, turn: int) -> tuple[DataFrame, DataFrame]:
    """Hubs of the bands that span several classes, and the members they are compared with.

    A hub comes from the band's smallest class, so that one stray document is
    compared with a large class once instead of the other way round. Within a
    class it is the document of lowest ``rank``, the one that shares most bands:
    edited copies resemble their original more than each other. Members of the
    hub's own class, and those that can't be similar to it, are left out.
    """
    if classes is None:
        placed = entries.withColumn("class", F.col("doc_id"))
    else:
        placed = entries.join(classes.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
        placed = placed.withColumn("class", F.coalesce("component", "doc_id")).drop("component")
    slot = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(hubs_per_band))
    sizes = placed.groupBy("band", slot.alias("slot"), "class").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("rank", "doc_id", "size", "common")).alias("hub")
    )
    slots = sizes.groupBy("band", "slot").agg(
        F.min(F.struct("n", "hub", "class")).alias("least"), F.min("class").alias("low"), F.max("class").alias("high")
    )
    spanning = slots.groupBy("band").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    hubs = slots.join(spanning.select("band"), "band").select(
        "band", F.col("least.hub.doc_id").alias("hub"), F.col("least.class").alias("hub_class"),
        F.col("least.hub.size").alias("hub_size"), F.col("least.hub.common").alias("hub_common"),
    )
    similar = _linkable(F.least("common", "hub_common"), F.col("size") + F.col("hub_size"))
    pairs = placed.join(hubs, "band").where((F.col("class") != F.col("hub_class")) & similar)
    return hubs.select("band", F.col("hub").alias("doc_id")), pairs.select("hub", "doc_id").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked when their sets of five-word shingles (the whole word
    sequence for shorter texts) have a similarity of at least 0.75.
    ``component_id`` is the smallest ``doc_id`` a document reaches over links, and
    that document alone is ``kept``.

    A null, empty or blank text has no shingles and is linked with nothing. Rows
    that repeat a ``doc_id`` share its class. A row without ``doc_id`` can't be
    linked: its ``component_id`` is null and it is kept. An empty table gives an
    empty result.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = staging.save(source.mapInArrow(_sketch, _SKETCH))
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = staging.save(usable.groupBy("digest").agg(F.min("doc_id").alias("first_id")))

    owners = usable.join(firsts.select("digest", F.col("first_id").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    entries = owners.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n")
    )
    entries = staging.save(entries.join(shared.where("low < high"), "band").select("band", "doc_id", "n_shingles", "n").distinct())
    ranks = staging.save(
        entries.groupBy("doc_id").agg((-F.sum("n")).alias("rank"), F.max("n_shingles").alias("size"))
    ).withColumn("common", F.col("size"))
    members = ranks.select("doc_id")
    entries = entries.select("band", "doc_id").join(ranks, "doc_id")
    signatures = staging.save(owners.select("doc_id", "signature").join(members, "doc_id", "left_semi"))
    candidates = staging.save(source.join(members, "doc_id", "left_semi"))

    links, classes, tested, turn = None, None, None, 0
    while True:
        hubs, pairs = _hubs(entries, classes, MORE_HUBS ** min(turn, 5), turn)
        hubs = staging.save(hubs)
        if hubs.isEmpty():
            break
        if tested is not None:
            pairs = pairs.join(tested, ["hub", "doc_id"], "left_anti")
        hub_side = signatures.select(F.col("doc_id").alias("hub"), F.col("signature").alias("hub_signature"))
        likely = staging.save(
            pairs.join(signatures, "doc_id").join(hub_side, "hub").mapInArrow(_agreeing, "hub long, doc_id long")
        )
        turned = likely.select(F.col("doc_id").alias("hub"), F.col("hub").alias("doc_id"))
        tested = likely.union(turned) if tested is None else tested.union(likely).union(turned)
        hub_texts = candidates.join(likely.select(F.col("hub").alias("doc_id")).distinct(), "doc_id", "left_semi")
        hub_texts = hub_texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text"))
        found = staging.save(
            likely.join(candidates, "doc_id").join(hub_texts, "hub").mapInArrow(_confirmed, "hub long, doc_id long")
        )
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            classes = staging.save(connected_components(links, staging))
        # Classes only grow: a band inside one class is settled, and so is a hub.
        entries = staging.save(
            entries.join(hubs.select("band").distinct(), "band", "left_semi").join(hubs, ["band", "doc_id"], "left_anti")
        )
        if turn == 0:
            entries = staging.save(_without_partners(staging.save(_rare_shingles(entries, candidates))))
        turn += 1

    placed = sketches.select("doc_id", "n_shingles", "digest").join(firsts, "digest", "left")
    if classes is not None:
        placed = placed.join(classes.withColumnRenamed("node", "first_id"), "first_id", "left")
    else:
        placed = placed.withColumn("component", F.lit(None).cast("long"))
    component = F.when(
        F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id")
    ).otherwise(F.coalesce("component", "first_id"))
    result = placed.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
    return finish(result, staging)
