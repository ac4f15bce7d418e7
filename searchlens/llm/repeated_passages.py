"""Passages that repeat across documents, by content-defined chunks.

A gear hash rolls over each text. Where it is least among its neighbours, a chunk
starts, and it ends with a word some way on. Since only nearby text decides, equal
passages have equal chunks wherever they stand. Chunks overlap, and every passage over
the least length holds a whole one. Chunks are compared by digest; where repeated ones
end, the text beside them is compared with that of other documents, word by word.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.words import texts
from searchlens.sources.staging import Staging, finish

MIN_PASSAGE_BYTES = 160

_GEAR = np.random.default_rng(20240502).integers(0, 2**32, 256, dtype=np.uint32)
_GEAR_BYTES = 16


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash of the bytes from each position that has enough of them."""
    rolled, size = _GEAR[data], 1
    while size < _GEAR_BYTES:
        rolled = rolled[size:] + (rolled[:-size] << np.uint32(size))
        size *= 2
    return rolled


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (a minimum or maximum) over each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[: len(values) - width + size], values[width - size :])


def _borders(data: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the least of some ``width`` neighbouring ones."""
    if len(data) < _GEAR_BYTES + width:
        return np.empty(0, np.int64)
    hashes = _gear_hashes(data)
    least = np.pad(_sliding(np.minimum, hashes, width), width - 1)
    return np.flatnonzero(hashes == _sliding(np.maximum, least, width))


def chunks(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and digest of each chunk of a text with one space between words.

    The first chunk starts with the text, the last one ends with it.
    """
    if len(text) < min_bytes:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    size = 2 * min_bytes // 5
    data = np.frombuffer(text, dtype=np.uint8)
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
    first = np.unique(np.append(0, np.searchsorted(starts, _borders(data, 7 * min_bytes // 20))))
    final = np.searchsorted(starts, len(data) - size, "right") - 1
    start = starts[first[first < final]]
    end = ends[np.searchsorted(ends, start + size)]
    start, end = np.append(start, starts[final]), np.append(end, len(data))
    digest = xxhash.xxh3_64_intdigest
    return start, end, np.fromiter((digest(text[a:b]) for a, b in zip(start.tolist(), end.tolist())), np.uint64, len(start))


def _plain(text: bytes | None) -> bytes:
    return b" ".join((text or b"").lower().split())


def _before(text: bytes, at: int, length: int) -> bytes:
    """The text before a word, backwards; a space marks the beginning of the text."""
    return text[max(at - length, 0) : at][::-1] + b" " * (at <= length)


def _after(text: bytes, at: int, length: int) -> bytes:
    return text[at : at + length] + b" " * (at + length >= len(text))


def _union(spans: list[tuple[int, int, int]]) -> list[list[int]]:
    """Sorted spans, joined where they overlap or only a space parts them."""
    out: list[list[int]] = []
    for start, end, first_doc in spans:
        if out and start <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end, first_doc])
    return out


def split_passages(doc_id: int, found: list[tuple[int, int, int]], min_bytes: int) -> list[tuple[int, int, int]]:
    """Removable and other passages of a document from its repeated pieces."""
    found = sorted(found)
    long = [(start, end) for start, end, _ in _union(found) if end - start >= min_bytes]
    begins, ends = [start for start, _ in long], [-1, *(end for _, end in long)]
    found = [piece for piece in found if piece[1] <= ends[bisect_right(begins, piece[0])]]
    removable = _union([piece for piece in found if piece[2] < doc_id])
    passages = [tuple(span) for span in removable]
    at = 0
    for start, end, _ in _union([piece for piece in found if piece[2] >= doc_id]):
        while at < len(removable) and removable[at][1] <= start:
            at += 1
        k = at
        while k < len(removable) and removable[k][0] < end:
            if start < removable[k][0] - 1:
                passages.append((start, removable[k][0] - 1, doc_id))
            start = removable[k][1] + 1
            k += 1
        if start < end:
            passages.append((start, end, doc_id))
    return sorted(passages)


_Batches = Iterator[pa.RecordBatch]
_PIECE = "doc_id long, text_hash long, start int, end int, first_doc long"
_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("first_doc", pa.int64())]
)
_COMPARED = pa.schema([*_PIECES, ("chunk", pa.int64()), ("before", pa.binary()), ("after", pa.binary())])
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_doc", pa.int64())])
_RESULT = (
    "doc_id long, text_hash long, passages array<struct<start: int, end: int, first_doc: long>>, "
    "repeated_bytes long, removable_bytes long"
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _name_chunks(min_bytes: int) -> Callable[[_Batches], _Batches]:
    """Each document's chunks; ``beside`` tells apart what stands next to them."""

    def run(batches: _Batches) -> _Batches:
        for batch in batches:
            names, beside = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for text in texts(batch.column("text")):
                found = chunks(_plain(text), min_bytes)[2]
                sides = np.pad(found, 1)
                names.append(found)
                beside.append(sides[:-2] >> np.uint64(32) << np.uint64(32) | sides[2:] >> np.uint64(32))
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(n) for n in names[1:]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(np.concatenate(c).view(np.int64)) for c in (names, beside))],
                names=["doc_id", "chunk", "beside"],
            )

    return run


def _compare(min_bytes: int) -> Callable[[_Batches], _Batches]:
    """Repeated pieces (without ``chunk``), their open ends, and what to compare these with.

    An open end has ``start`` and the text on its open sides. Rows to compare with
    have no ``start``.
    """
    reach = 4 * min_bytes // 5

    def rows(doc_id: int, key: int, text: bytes, known: np.ndarray, first_docs: np.ndarray, asked: np.ndarray) -> Iterator[tuple]:
        start, end, name = chunks(text, min_bytes)
        name = name.view(np.int64)
        order = np.argsort(known)
        place = order[np.minimum(np.searchsorted(known, name, sorter=order), len(known) - 1)]
        held = np.flatnonzero(known[place] == name)
        start, end, name, place = (v[held].tolist() for v in (start, end, name, place))
        pieces = [[a, b, int(first_docs[p])] for a, b, p in zip(start, end, place)]
        joined = pieces[:1]
        for piece in pieces[1:]:
            if piece[2] == joined[-1][2] and piece[0] <= joined[-1][1] + 1:
                joined[-1][1] = piece[1]
            else:
                joined.append(piece)
        yield from ((doc_id, key, *piece, None, None, None) for piece in joined)

        gaps = np.diff(held, prepend=-2, append=held[-1:] + 2) > 1
        for a, b, chunk, opens, closes in zip(start, end, name, gaps[:-1].tolist(), gaps[1:].tolist()):
            before = _before(text, a, reach) if opens and a > 0 else None
            after = _after(text, b, reach) if closes and b < len(text) else None
            if before or after:
                yield doc_id, key, a, b, None, chunk, before, after
        # One row per chunk, so that a text that repeats itself is not compared over and over.
        hosts = {c: (a, b) for a, b, c, p in zip(start[::-1], end[::-1], name[::-1], place[::-1]) if asked[p]}
        for chunk, (a, b) in hosts.items():
            yield doc_id, key, None, None, None, chunk, _before(text, a, reach), _after(text, b, reach)

    def run(batches: _Batches) -> _Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids, keys = part.column("doc_id").to_pylist(), part.column("text_hash").to_pylist()
                lists = [[v.values.to_numpy(zero_copy_only=False) for v in part.column(c)] for c in ("chunks", "first_docs", "asked")]
                plain = map(_plain, texts(part.column("text")))
                yield _batch([row for doc in zip(ids, keys, plain, *lists) for row in rows(*doc)], _COMPARED)

    return run


def _extend(batches: _Batches) -> _Batches:
    """The words beside an open end that stand in the other document, too."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            doc_id, key, first_doc = row["doc_id"], row["text_hash"], min(row["doc_id"], row["other"])
            if row["before"]:
                shared = commonprefix([row["before"], row["other_before"]]).rfind(b" ")
                if shared > 0:
                    found.append((doc_id, key, row["start"] - shared, row["start"], first_doc))
            if row["after"]:
                shared = commonprefix([row["after"], row["other_after"]]).rfind(b" ")
                if shared > 0:
                    found.append((doc_id, key, row["end"], row["end"] + shared, first_doc))
        yield _batch(found, _PIECES)


def _passages(min_bytes: int) -> Callable[[_Batches], _Batches]:
    def run(batches: _Batches) -> _Batches:
        for batch in batches:
            ids, spans = batch.column("doc_id").to_pylist(), []
            for doc_id, *found in zip(ids, *(batch.column(c).to_pylist() for c in ("starts", "ends", "first_docs"))):
                spans.append(split_passages(doc_id, list(zip(*found)), min_bytes))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array([[dict(zip(("start", "end", "first_doc"), p)) for p in held] for held in spans], pa.list_(_SPAN)),
                    pa.array([sum(b - a for a, b, _ in held) for held in spans], pa.int64()),
                    pa.array([sum(b - a for a, b, f in held if f < d) for d, held in zip(ids, spans)], pa.int64()),
                ],
                names=["doc_id", "text_hash", "passages", "repeated_bytes", "removable_bytes"],
            )

    return run


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES) -> DataFrame:
    """``(doc_id, text_hash, passages, repeated_bytes, removable_bytes)`` of documents with repeats.

    ``docs`` needs ``doc_id`` and ``text``. A repeat is a stretch of at least
    ``min_bytes`` made of chunks that occur in other documents too, and of the words
    beside them that the first or the last document with the same chunk shares, where
    that document has it first. It is
    removable everywhere but in the first document that holds it, so one copy of all
    text stays. ``passages`` are the repeats, split where that decision changes:
    ``start``, ``end``, and ``first_doc``, the smallest document that holds the
    passage's beginning. A passage is removable if ``first_doc`` is smaller than
    ``doc_id``. Offsets are bytes of the UTF-8 text with A-Z lower-cased and one space
    between words, so that case and line breaks hide no copy.

    Passages just over ``min_bytes`` can be missed if they hold words of more than a
    twelfth of it. Null and empty texts, and rows without ``doc_id``, have no passages.
    Texts that share a ``doc_id`` do not repeat each other; each has its own row, told
    apart by ``text_hash`` (``xxhash64`` of ``text``). Repeats inside a single document
    are not reported. An empty table gives an empty result.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    source = source.where("doc_id IS NOT NULL")
    staging = Staging(docs.sparkSession, "passages")
    named = source.mapInArrow(_name_chunks(min_bytes), "doc_id long, chunk long, beside long")
    # Written first, so that the join can split a chunk that very many documents hold.
    shared = staging.save(
        named.groupBy("chunk")
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            (F.min("beside") < F.max("beside")).alias("varied"),
        )
        .where("first_doc < last_doc")
    )
    asked = F.col("varied") & F.col("doc_id").isin(F.col("first_doc"), F.col("last_doc"))
    held = staging.save(
        named.select("doc_id", "chunk")
        .join(shared, "chunk")
        .select("doc_id", "chunk", "first_doc", asked.alias("asked"))
        .groupBy("doc_id")
        .agg(*[F.collect_list(c).alias(name) for c, name in (("chunk", "chunks"), ("first_doc", "first_docs"), ("asked", "asked"))])
    )
    compared = staging.save(
        source.join(held, "doc_id")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "text", "chunks", "first_docs", "asked")
        .mapInArrow(_compare(min_bytes), f"{_PIECE}, chunk long, before binary, after binary")
    )
    others = compared.where("start IS NULL").select(
        "chunk", F.col("doc_id").alias("other"), F.col("before").alias("other_before"), F.col("after").alias("other_after")
    )
    open_ends = compared.where("start IS NOT NULL AND chunk IS NOT NULL").drop("first_doc")
    extended = open_ends.join(others, "chunk").where("doc_id <> other").mapInArrow(_extend, _PIECE)
    passages = (
        compared.where("chunk IS NULL")
        .select(*_PIECES.names)
        .union(extended)
        .groupBy("doc_id", "text_hash")
        .agg(*[F.collect_list(c).alias(f"{c}s") for c in ("start", "end", "first_doc")])
        .mapInArrow(_passages(min_bytes), _RESULT)
        .where("repeated_bytes > 0")
    )
    return finish(passages, staging)
