"""SimHash classes against all pairs on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from searchlens.llm import fingerprints
from searchlens.llm.fingerprints import fingerprint_classes
from searchlens.sources.staging import Staging

SCHEMA = "doc_id long, text string, fingerprint string, component string"


def _fingerprint(text: str | None) -> int:
    blanks = " \t\n\x0b\x0c\r"
    plain = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = "".join(" " if c in blanks else c for c in plain).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _classes(marks: dict) -> dict:
    """Smallest key that each key reaches over links."""
    found = {k: k for k in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 2 and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: several originals with edited and exact copies, and odd ones."""
    pick, found = random.Random(3), {}
    for start in range(0, 90, 30):
        words = ["".join(pick.choices("abcdefgh", k=4)) for _ in range(400)]
        for k in range(30):
            copy = list(words)
            for _ in range(k % 10):
                copy[pick.randrange(400)] = "edited"
            found[start + k] = (" " if k % 2 else "\n").join(copy)
    odd = [None, "", " \t\n ", "one", "ONE", "one two", "one\ntwo", "ÀB àb Àb", "x y z w v", "word " * 50_000]
    return found | {900 + k: text for k, text in enumerate(odd)}


@pytest.mark.parametrize("long_list", [1, 64])
def test_classes_equal_all_pairs(spark, texts, monkeypatch, long_list):
    monkeypatch.setattr(fingerprints, "LONG_LIST", long_list)
    marks = {k: _fingerprint(text) for k, text in texts.items()}
    expected = _classes(marks)
    assert 10 < len(set(expected.values())) < len(texts)
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in fingerprint_classes(docs).collect()}
    assert got == {k: (marks[k], expected[k]) for k in texts}


@pytest.mark.parametrize("long_list", [1, 64, 10_000])
def test_links_join_exactly_what_lies_within_two_bits(spark, monkeypatch, long_list):
    monkeypatch.setattr(fingerprints, "LONG_LIST", long_list)
    pick = random.Random(8)
    marks = {pick.getrandbits(64) for _ in range(5)} | {0, 2**64 - 1}
    for mark in list(marks):
        for _ in range(40):
            mark ^= 1 << pick.randrange(64) | 1 << pick.randrange(64) | 1 << pick.choice([63, 7, 8])
            marks.add(mark)
    values = [m - 2**64 if m >= 2**63 else m for m in marks]
    entries = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r.a, r.b) for r in fingerprints._links(entries, Staging(spark, "test")).collect()]
    assert all((a % 2**64 ^ b % 2**64).bit_count() <= 2 for a, b in links)
    joined = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(joined[a], joined[b])
            changed |= joined[a] != least or joined[b] != least
            joined[a] = joined[b] = least
    marks_of = {v: v % 2**64 for v in values}
    groups = _classes(marks_of)
    assert Counter(Counter(joined.values()).values()) == Counter(Counter(groups.values()).values())
    assert len(set(zip(joined.values(), groups.values()))) == len(set(groups.values()))


def test_repeated_and_missing_ids(spark):
    long_text = " ".join(f"word{k}" for k in range(100))
    rows = [(7, long_text), (7, "other text here"), (3, long_text), (None, long_text), (None, "alone"), (7, long_text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id) for r in fingerprint_classes(docs).collect())
    assert got == {(7, 3): 2, (7, 7): 1, (3, 3): 1, (None, None): 2}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fingerprint_classes(empty).where(F.lit(True)).count() == 0
