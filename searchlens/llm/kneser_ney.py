"""Text quality by an interpolated, modified Kneser-Ney bigram model.

All trusted documents train and all set the thresholds. They are split into halves
with a model each, and a document is judged by the model of the other half, so none
meets its own text.

Words and bigrams are 64-bit hashes, dealt to shards by range and exchanged as packed
columns: a piece of some thousand documents names each of its terms once per shard,
with the documents that hold it. A shard adds up what its part of the model says about
each document. Only totals and discounts reach the driver. Documents are judged in
slices, and each step's shuffle files go when it ends, so disk holds one slice at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.words import pair_hashes, range_cuts, texts, word_hashes
from searchlens.sources.staging import Staging, finish, short_shuffles

KEPT_QUANTILE = 0.995
PIECE_WORDS = 2_000_000
PIECE_TEXTS = 2**14  # A text's number and two marks fit 16 bits.
TRUSTED_BYTES_PER_SHARD = 20_000_000
JUDGED_BYTES_PER_GROUP = 50_000_000
SLICES = 3

Batches = Iterator[pa.RecordBatch]


def _text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts: the first one's row, the words of all, and how many each has."""
    start, size, hashes = 0, 0, []
    for row, text in enumerate(texts(batch.column("text")), 1):
        hashes.append(word_hashes((text or b"").lower().split()))
        size += len(hashes[-1])
        if size >= PIECE_WORDS or len(hashes) == PIECE_TEXTS or row == batch.num_rows:
            yield start, np.concatenate(hashes), np.array([len(h) for h in hashes])
            start, size, hashes = row, 0, []


def _last(sizes: np.ndarray) -> np.ndarray:
    """Which of the words end their text."""
    last = np.zeros(sizes.sum(), dtype=bool)
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    return last


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _packed(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([p.tobytes() for p in parts], pa.binary())


def _deal_pairs(shards: int) -> Callable[[Batches], Batches]:
    def deal(batches: Batches) -> Batches:
        for batch in batches:
            for _, words, sizes in _pieces(batch):
                inner = np.flatnonzero(~_last(sizes))
                before, after = words[inner], words[inner + 1]
                keys, at, n = np.unique(pair_hashes(before, after), return_index=True, return_counts=True)
                cuts = range_cuts(keys, shards)[1:-1]
                columns = [_packed(np.split(v, cuts)) for v in (before[at], after[at], n.astype(np.uint32))]
                yield pa.RecordBatch.from_arrays([pa.array(range(shards), pa.int32()), *columns], names=["shard", "before", "after", "n"])

    return deal


def _add_pairs(key: tuple, table: pa.Table) -> pa.Table:
    before, after = (_unpack(table.column(c), np.uint64) for c in ("before", "after"))
    _, at, which = np.unique(pair_hashes(before, after), return_index=True, return_inverse=True)
    n = np.bincount(which, _unpack(table.column("n"), np.uint32), len(at)).astype(np.uint32)
    order = np.argsort(before[at])  # Repeated first words side by side take less room.
    at, n = at[order], n[order]
    return pa.table({
        "shard": pa.array([key[0].as_py()], pa.int32()), "before": _packed([before[at]]), "after": _packed([after[at]]),
        "n": _packed([n]), **{f"n{k}": pa.array([int((n == k).sum())], pa.int64()) for k in (1, 2, 3, 4)},
    })


_WORDS = "word long, home int, shard int, total long, once long, twice long, more long, ended long"


def _count_words(shards: int) -> Callable[[Batches], Batches]:
    """Each shard's words: as first words their pairs by count, as second words their pairs."""

    def count(batches: Batches) -> Batches:
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            before, after = (_unpack(row.column(c), np.uint64) for c in ("before", "after"))
            n = _unpack(row.column("n"), np.uint32)
            words, which = np.unique(np.concatenate([before, after]), return_inverse=True)
            first, second = np.split(which, 2)
            sums = [np.bincount(first, v, len(words)) for v in (n, n == 1, n == 2, n > 2)]
            home = np.repeat(np.arange(shards), np.diff(range_cuts(words, shards)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(words.view(np.int64)), pa.array(home, pa.int32()),
                    pa.array(np.full(len(words), row.column("shard")[0].as_py()), pa.int32()),
                    *[pa.array(v.astype(np.int64)) for v in (*sums, np.bincount(second, minlength=len(words)))],
                ],
                names=["word", "home", "shard", "total", "once", "twice", "more", "ended"],
            )

    return count


def _discounts(counts: list[int]) -> list[float]:
    """The three discounts of modified Kneser-Ney, from how many are counted 1, 2, 3 and 4 times."""
    n1, n2, n3, n4 = (max(v or 0, 1) for v in counts)
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.1), k - 0.1) for k, d in enumerate(found, 1)]


def _discount(n: Column, d: list[float]) -> Column:
    return F.when(n == 0, 0.0).when(n == 1, d[0]).when(n == 2, d[1]).otherwise(d[2])


def train(trusted: DataFrame, staging: Staging) -> tuple[DataFrame, int, float]:
    """The model, its number of shards, and the probability of an unseen word.

    A bigram has its discounted share of its context, and what the context leaves
    times the probability of its second word. Without the share, the logarithm is a sum
    over words: ``gain`` of a word is its own part, over that of an unseen word, and
    ``context`` its part as a first word. ``gain`` of a bigram is what its share adds.
    Each shard is a row ``(shard, keys, gain, context)`` of packed columns, sorted by key.
    """
    steps = Staging(staging.spark, "quality-training")
    shards = 8 + _text_bytes(trusted) // TRUSTED_BYTES_PER_SHARD
    dealt = trusted.select("text").mapInArrow(_deal_pairs(shards), "shard int, before binary, after binary, n binary")
    counts = steps.save(
        dealt.groupBy("shard").applyInArrow(
            _add_pairs, "shard int, before binary, after binary, n binary, n1 long, n2 long, n3 long, n4 long"
        )
    )
    cut = _discounts(list(counts.agg(*[F.sum(f"n{k}") for k in (1, 2, 3, 4)]).first()))
    words = steps.save(
        counts.mapInArrow(_count_words(shards), _WORDS)
        .groupBy("word", "home")
        .agg(*[F.sum(c).alias(c) for c in ("total", "once", "twice", "more", "ended")], F.collect_list("shard").alias("shards"))
    )
    ended = F.col("ended")
    low = _discount(ended, _discounts(list(words.agg(*[F.count_if(ended == k) for k in (1, 2, 3, 4)]).first())))
    sums = words.agg(F.sum("ended").alias("types"), F.sum(low).alias("left"), F.count_if(ended > 0).alias("words")).first()
    types = sums["types"] or 1
    unseen = (sums["left"] or 1.0) / types / (sums["words"] + 1)
    left = cut[0] * F.col("once") + cut[1] * F.col("twice") + cut[2] * F.col("more")
    # A word goes to the shards of its bigrams and to its own.
    priced = words.select(
        F.explode(F.array_union("shards", F.array("home"))).alias("shard"), "word", "home", left.alias("left"),
        ((ended - low) / types + F.when(ended > 0, unseen).otherwise(0.0)).alias("chance"),
        F.when(F.col("total") > 0, F.log(left / F.col("total"))).otherwise(0.0).alias("context"),
    )

    def price(key: tuple, pairs: pa.Table, words: pa.Table) -> pa.Table:
        names = words.column("word").to_numpy().view(np.uint64)
        order = np.argsort(names)
        names = names[order]
        left, chance, context = (words.column(c).to_numpy()[order] for c in ("left", "chance", "context"))
        before, after = (_unpack(pairs.column(c), np.uint64) for c in ("before", "after"))
        n = _unpack(pairs.column("n"), np.uint32)
        share = n - np.array([0.0, *cut])[np.minimum(n, 3)]
        gain = np.log1p(share / (left[np.searchsorted(names, before)] * chance[np.searchsorted(names, after)]))
        own = words.column("home").to_numpy()[order] == key[0].as_py()
        keys = np.concatenate([names[own], pair_hashes(before, after)])
        order = np.argsort(keys)
        gains = np.concatenate([np.log(np.where(chance[own] > 0, chance[own], unseen) / unseen), gain])
        contexts = np.concatenate([context[own], np.zeros(len(gain))])
        return pa.table({
            "shard": pa.array([key[0].as_py()], pa.int32()),
            **{c: _packed([v[order]]) for c, v in (("keys", keys), ("gain", gains), ("context", contexts))},
        })

    model = counts.groupBy("shard").cogroup(priced.groupBy("shard")).applyInArrow(
        price, "shard int, keys binary, gain binary, context binary"
    )
    saved = staging.save(model)
    steps.clear()
    return saved, shards, unseen


_ABOUT = "doc_id array<long>, lang array<string>, n_words array<long>"
_ASKED = f"piece long, shard int, part int, n_texts int, terms binary, places binary, {_ABOUT}"


def _ask(shards: int, parts: int) -> Callable[[Batches], Batches]:
    """For each piece and shard, the distinct terms and the places where they stand.

    A place is the number of the text, a mark for its last word, which is no context,
    and a mark where the next term begins. The first shard also gets what is known of the texts.
    """

    def ask(batches: Batches) -> Batches:
        for batch in batches:
            for start, words, sizes in _pieces(batch):
                last = _last(sizes)
                inner = np.flatnonzero(~last)
                place = np.repeat(np.arange(len(sizes), dtype=np.uint16) << 2, sizes)
                terms = np.concatenate([words, pair_hashes(words[inner], words[inner + 1])])
                places = np.concatenate([place | (last.astype(np.uint16) << 1), place[inner]])
                order = np.argsort(terms, kind="stable")
                terms, places = terms[order], places[order]
                new = np.append(True, terms[1:] != terms[:-1])[: len(terms)]
                cuts = range_cuts(terms, shards)
                spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
                piece = batch.column("row")[start].as_py()
                rows = batch.slice(start, len(sizes))
                about = [rows.column("doc_id"), rows.column("lang"), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([piece] * shards, pa.int64()), pa.array(range(shards), pa.int32()),
                        pa.array([hash(piece) % parts] * shards, pa.int32()), pa.array([len(sizes)] * shards, pa.int32()),
                        _packed([terms[s][new[s]] for s in spans]), _packed([places[s] | new[s] for s in spans]),
                        *[pa.array([v.to_pylist()] + [None] * (shards - 1), pa.list_(v.type)) for v in about],
                    ],
                    names=["piece", "shard", "part", "n_texts", "terms", "places", "doc_id", "lang", "n_words"],
                )

    return ask


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """What the shard's words and bigrams add to each text of a piece."""
    # The end stands for terms that the model does not hold.
    keys = _unpack(model.column("keys"), np.uint64)
    gain, context = (np.append(_unpack(model.column(c), np.float64), 0.0) for c in ("gain", "context"))
    known = []
    for n_texts, terms, places in zip(*(asked.column(c).to_pylist() for c in ("n_texts", "terms", "places"))):
        terms, places = np.frombuffer(terms, np.uint64), np.frombuffer(places, np.uint16)
        at = np.searchsorted(keys, terms)
        at[np.append(keys, np.uint64(0))[at] != terms] = len(keys)
        at = at[np.cumsum(places & 1, dtype=np.int64) - 1]
        known.append(np.bincount(places >> 2, gain[at] + np.where(places & 2, 0.0, context[at]), n_texts))
    return asked.select(["piece", "doc_id", "lang", "n_words"]).append_column("known", _packed(known))


def _add_answers(table: pa.Table) -> pa.Table:
    known = np.sum([np.frombuffer(k) for k in table.column("known").to_pylist()], axis=0)
    about = {c: table.column(c).drop_null().combine_chunks().flatten() for c in ("doc_id", "lang", "n_words")}
    return pa.table(about | {"known": pa.array(known)})


def perplexities(docs: DataFrame, trusted: DataFrame, staging: Staging) -> DataFrame:
    """``docs`` without its text, with ``n_words`` and ``perplexity`` per word."""
    own = Staging(docs.sparkSession, "quality-half")
    model, shards, unseen = train(trusted, own)
    parts = 1 + _text_bytes(docs) // SLICES // shards // JUDGED_BYTES_PER_GROUP
    models = model.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    mean = F.col("known") / F.col("n_words") + F.log(F.lit(unseen))
    judged = []
    for k in range(SLICES):
        chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("slice")), F.lit(SLICES)) == k)
        # The number of a piece's first row names the piece.
        asked = chosen.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_ask(shards, parts), _ASKED)
        answers = asked.groupBy("shard", "part").cogroup(models.groupBy("shard", "part")).applyInArrow(
            _answer, f"piece long, {_ABOUT}, known binary"
        )
        scored = answers.groupBy("piece").applyInArrow(_add_answers, "doc_id long, lang string, n_words long, known double")
        judged.append(staging.save(
            scored.select("doc_id", "lang", "n_words", F.when(F.col("n_words") > 0, F.exp(-mean)).alias("perplexity"))
        ))
    own.clear()
    return reduce(DataFrame.unionByName, judged)


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, lang, n_words, perplexity, threshold, kept)`` for every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``. All documents of good quality are trusted: they train the
    models and set each language's threshold, the ``KEPT_QUANTILE`` of their perplexity.
    A document above the threshold of its language is not kept.

    A document without words has no perplexity and is not kept. Where a language,
    null included, has no trusted documents, all its documents with words are kept.
    Repeated rows are each judged; an empty table gives an empty result.
    """
    staging = Staging(docs.sparkSession, "quality-model")
    with short_shuffles(docs.sparkSession):
        docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "lang")
        good = staging.save(labels.where("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL").select("doc_id").distinct())
        half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
        trusted = docs.join(good, "doc_id", "left_semi")
        first, second = [perplexities(docs.where(half == k), trusted.where(half != k), staging) for k in (0, 1)]
        scored = first.unionByName(second)
        # A half without trusted documents has a model that knows nothing and gives exactly 1.
        limits = (
            scored.where("perplexity > 1").join(good, "doc_id", "left_semi")
            .groupBy(F.col("lang").alias("known"))
            .agg(F.percentile_approx("perplexity", KEPT_QUANTILE, 10_000).alias("threshold"))
        )
        judged = scored.join(limits, F.col("lang").eqNullSafe(F.col("known")), "left").drop("known")
        kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
        return finish(judged.withColumn("kept", kept), staging)
