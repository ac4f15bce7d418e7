"""Stupid-backoff scores of documents against the whole corpus.

Documents are dealt into batches. A batch sends each distinct n-gram once, with
its count, to the shard that its hash names; the shard adds the counts of all
batches and answers each in the order asked. The answers are joined back to the
batch and summed per document. A frequent n-gram costs one entry per batch, not
one per occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.words import ngram_hashes, range_cuts, texts, word_hashes
from searchlens.sources.staging import Staging, finish

ORDER = 2
FACTOR = 0.4
BATCH_BYTES = 8_000_000
GRAMS_PER_SHARD = 2_000_000


def _hashes(table: pa.Table) -> list[np.ndarray]:
    return [word_hashes((t or b"").lower().split()) for t in texts(table.column("text"))]


def _distinct(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the documents up to ``ORDER``, sorted, with their counts."""
    grams = [ngram_hashes(h, n) for n in range(1, ORDER + 1) for h in hashes]
    return np.unique(np.concatenate(grams), return_counts=True)


def backoff_scores(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, score)``: the mean log score per word of every document.

    ``docs`` needs ``doc_id`` and ``text``. A word scores the share of its context
    that it follows in the corpus, this occurrence left out; a pair seen nowhere
    else backs off to ``FACTOR`` times the word's share of all words, and a word
    seen nowhere else counts as half an occurrence.

    A text without words has a null score. Repeated rows, and rows without
    ``doc_id``, are scored like others; an empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession, "backoff")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = 1 + size // BATCH_BYTES
    shards = int(1 + size // 4 // GRAMS_PER_SHARD)
    dealt = docs.withColumn("batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        grams, counts = _distinct(_hashes(table))
        cuts = range_cuts(grams, shards)
        parts = [(int(k), grams[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes())
                 for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
        shard, asked, held = zip(*parts)
        return pa.table({
            "batch": pa.array([key[0].as_py()] * len(parts), pa.int64()), "shard": pa.array(shard, pa.int64()),
            "grams": pa.array(asked, pa.binary()), "counts": pa.array(held, pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        grams = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table.column("counts").to_pylist()])
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(which, counts).astype(np.uint64)[which]
        ends = np.cumsum([len(g) for g in grams])[:-1]
        return pa.table({
            "batch": table.column("batch"), "shard": table.column("shard"),
            "totals": pa.array([t.tobytes() for t in np.split(totals, ends)], pa.binary()),
        })

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes = _hashes(table)
        grams, _ = _distinct(hashes)
        parts = answers.sort_by("shard").column("totals").to_pylist()
        totals = np.frombuffer(b"".join(parts), np.uint64).astype(np.float64)
        seen = lambda asked: totals[np.searchsorted(grams, asked)] - 1
        scores = []
        for h in hashes:
            alone = np.maximum(seen(h), 0.5)
            chance = np.log(FACTOR * alone / words)
            pairs = seen(ngram_hashes(h, 2))
            found = np.flatnonzero(pairs > 0)
            chance[found + 1] = np.log(pairs[found] / np.maximum(alone[found], pairs[found]))
            scores.append(chance.mean() if len(h) else None)
        return pa.table({
            "doc_id": table.column("doc_id"), "n_words": pa.array([len(h) for h in hashes], pa.int64()),
            "score": pa.array(scores, pa.float64()),
        })

    asked = dealt.groupBy("batch").applyInArrow(ask, "batch long, shard long, grams binary, counts binary")
    answers = staging.save(asked.groupBy("shard").applyInArrow(answer, "batch long, shard long, totals binary"))
    words = max(docs.agg(F.sum(F.size(F.split(F.trim("text"), r"[\x09-\x0D\x20]+")))).first()[0] or 1, 1)
    scored = dealt.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
        score, "doc_id long, n_words long, score double"
    )
    return finish(scored, staging)
