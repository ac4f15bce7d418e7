"""Benchmark items that leaked into training documents.

The items form a BM25 inverted index with block maxima. Every passage of every
document is a query; items above a score are retrieved with block-max WAND and
confirmed when the passage holds both the question and the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from searchlens.llm.words import texts

K1, B = 1.2, 0.75
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
NGRAM = 5
ITEMS_PER_INDEX = 20_000
COMMON_SHARE = 0.05  # terms in more items than this count for every passage when it is screened
BLOCK = 64
_WORDS = r"[\x09-\x0D\x20]+"


def _grams(words: list[bytes], n: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of a part's word n-grams that the passage holds; 1 for an empty part."""
    n = min(NGRAM, len(part))
    wanted = _grams(part, n) if n else set()
    return len(wanted & _grams(passage, n)) / len(wanted) if wanted else 1.0


class ItemIndex:
    """Postings of one bounded set of items.

    A posting's weight is the term's share of the item's own BM25 score, so a
    passage that holds the whole item scores 1 whatever the item's length.
    """

    def __init__(self, items: list[Row], frequencies: dict[bytes, int], n_items: int, mean_words: float):
        self.ids = [r["item_id"] for r in items]
        self.parts = [tuple((r[c] or "").encode().lower().split() for c in ("question", "answer")) for r in items]
        self.shares: list[dict[bytes, float]] = []
        postings: dict[bytes, list[tuple[int, float]]] = {}
        for k, (question, answer) in enumerate(self.parts):
            words = question + answer
            length = K1 * (1 - B + B * len(words) / mean_words)
            weights = {}
            for w in set(words):
                tf, df = words.count(w), frequencies[w]
                weights[w] = np.log1p((n_items - df + 0.5) / (df + 0.5)) * tf * (K1 + 1) / (tf + length)
            total = sum(weights.values())
            self.shares.append({w: value / total for w, value in weights.items()})
            for w, value in self.shares[-1].items():
                postings.setdefault(w, []).append((k, value))
        self.terms = {w: t for t, w in enumerate(postings)}
        self.items = [[k for k, _ in p] for p in postings.values()]
        self.weights = [[v for _, v in p] for p in postings.values()]
        self.block_most = [[max(v[s : s + BLOCK]) for s in range(0, len(v), BLOCK)] for v in self.weights]
        self.most = [max(v) for v in self.weights]
        sizes = np.array([len(k) for k in self.items] + [0])
        common = sizes > COMMON_SHARE * len(items)
        self.sure = np.zeros(len(items))
        for t in np.flatnonzero(common):
            self.sure[self.items[t]] += self.weights[t]
        self.sizes = np.where(common, 0, sizes)
        self.offsets = np.cumsum(sizes) - sizes
        self.flat_items = np.array([k for held in self.items for k in held], dtype=np.int64)
        self.flat_weights = np.array([v for held in self.weights for v in held])
        self.longest = max((len(q) + len(a) for q, a in self.parts), default=0)

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """Items that score at least ``least``, by block-max WAND."""
        cursors = [[self.items[t][0], 0, t] for t in terms]
        found = []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for n, (_, _, t) in enumerate(cursors):
                bound += self.most[t]
                if bound >= least:
                    pivot = n
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            for cursor in cursors[: pivot + 1]:
                self._seek(cursor, item)
            near = cursors[: pivot + 1]
            if sum(self.block_most[t][at // BLOCK] for _, at, t in near if at < len(self.items[t])) >= least:
                score = sum(self.weights[t][at] for k, at, t in near if k == item)
                if score >= least:
                    found.append((item, score))
                after = item + 1
            else:
                # No item before the end of the shortest block can reach the score.
                ends = [
                    self.items[t][min((at // BLOCK + 1) * BLOCK, len(self.items[t])) - 1]
                    for _, at, t in near
                    if at < len(self.items[t])
                ]
                after = max(item + 1, min([*ends, *(c[0] - 1 for c in cursors[pivot + 1 : pivot + 2])]) + 1)
            for cursor in near:
                self._seek(cursor, after)
            cursors = [c for c in cursors if c[1] < len(self.items[c[2]])]
        return found

    def _seek(self, cursor: list[int], item: int) -> None:
        held, at = self.items[cursor[2]], cursor[1]
        while at < len(held) and held[at] < item:
            block_end = (at // BLOCK + 1) * BLOCK
            at = block_end if block_end < len(held) and held[block_end - 1] < item else at + 1
        cursor[1] = at
        cursor[0] = held[at] if at < len(held) else 2**62

    def possible(self, ids: np.ndarray, step: int) -> np.ndarray:
        """Windows of three steps in which an item could reach the score, from the rarer
        terms' postings."""
        if (self.sure >= MIN_SCORE).any():
            return np.arange(-(-len(ids) // step))
        counts = self.sizes[ids]
        places = np.repeat(np.arange(len(ids)) // step, counts)
        at = np.arange(counts.sum()) + np.repeat(self.offsets[ids] - (np.cumsum(counts) - counts), counts)
        keys, weights = places * len(self.ids) + self.flat_items[at], self.flat_weights[at]
        # What stands in a step counts for the windows that begin there or up to two steps before.
        near = [places >= back for back in range(3)]
        keys = np.concatenate([keys[held] - back * len(self.ids) for back, held in enumerate(near)])
        keys, which = np.unique(keys, return_inverse=True)
        bound = np.bincount(which, np.concatenate([weights[held] for held in near]), len(keys))
        return np.unique(keys[bound + self.sure[keys % len(self.ids)] >= MIN_SCORE - 1e-9] // len(self.ids))

    def leaks(self, text: bytes) -> dict[int, tuple[float, float, float]]:
        """Confirmed items of a text, each with its best score and overlaps.

        An item's passages are twice as long as the item and start one such length apart,
        so the item fits into one of them, and no other item changes the verdict. The
        index is asked for windows that hold all passages beginning in one step.
        """
        words = text.lower().split()
        look = self.terms.get
        ids = np.fromiter((look(w, -1) for w in words), dtype=np.int64, count=len(words))
        step = max(self.longest, 1)
        found: dict[int, tuple[float, float, float]] = {}
        for start in (self.possible(ids, step) * step).tolist():
            terms = np.unique(ids[start : start + 3 * step])
            terms = terms[terms >= 0]
            for item, _ in self.search(terms.tolist(), MIN_SCORE):
                size, shares = sum(map(len, self.parts[item])), self.shares[item]
                for at in range(-(-start // size) * size, min(start + step, len(words)), size):
                    passage = words[at : at + 2 * size]
                    score = sum(shares.get(w, 0.0) for w in set(passage))
                    if score >= MIN_SCORE:
                        question, answer = (overlap(part, passage) for part in self.parts[item])
                        if min(question, answer) >= MIN_OVERLAP:
                            found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, question, answer))
        return found


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over bounded parts of the items, with term counts over all of them."""
    words = F.array_remove(F.split(F.translate(F.concat_ws(" ", "question", "answer"),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), _WORDS), "")
    items = items.withColumn("words", words).where(F.size("words") > 0)
    totals = items.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("mean")).first()
    if not totals["n"]:
        return
    parts = -(-totals["n"] // ITEMS_PER_INDEX)
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts)))
    held = items.select("part", F.explode(F.array_distinct("words")).alias("word"))
    counts = held.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    for part in range(parts):
        needed = held.where(F.col("part") == part).select("word").distinct().join(counts, "word")
        frequencies = {r["word"].encode(): r["n"] for r in needed.collect()}
        rows = items.where(F.col("part") == part).select("item_id", "question", "answer").collect()
        if rows:
            yield ItemIndex(rows, frequencies, totals["n"], totals["mean"])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` of every leak.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id``,
    ``question`` and ``answer``. An item leaks into a document when one passage of
    twice its length covers at least ``MIN_SCORE`` of the item's BM25 weight and ``MIN_OVERLAP`` of
    the word n-grams of its question and of its answer.

    Each index holds about ``ITEMS_PER_INDEX`` items, which bounds what is sent to
    the executors; more items take further passes over the documents. Null or
    blank texts and items match nothing; an item without an answer is confirmed by
    its question. Repeated documents are each reported, repeated items too. If
    either table is empty, so is the result.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "question", "answer")
    result = spark.createDataFrame([], schema)
    for index in _indexes(items):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                rows = [
                    (doc_id, known.ids[item], *values)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")))
                    for item, values in known.leaks(text or b"").items()
                ]
                columns = list(zip(*rows)) or [()] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

        result = result.union(source.mapInArrow(search, schema))
    return result


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items of a plain-text benchmark: the last sentence is the answer."""
    pattern = r"(?s)^(.*[.?!])\s+(\S.*)$"
    answer = F.regexp_extract("text", pattern, 2)
    return benchmark.select(
        "item_id", F.when(answer == "", F.col("text")).otherwise(F.regexp_extract("text", pattern, 1)).alias("question"),
        answer.alias("answer"),
    )


def drop_leaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    return docs.join(find_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )
