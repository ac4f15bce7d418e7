"""Text preparation operators against brute force on small made-up texts."""

from __future__ import annotations

import glob
import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchlens.llm import kneser_ney
from searchlens.llm.backoff import backoff_scores
from searchlens.llm.chat import fold_events, read_chats, render_chats
from searchlens.llm.decontamination import find_leaks
from searchlens.llm.kneser_ney import classify_quality, train
from searchlens.llm.mixing import mix_sources, period_schedule
from searchlens.llm.near_duplicates import near_duplicates
from searchlens.llm.quality_rules import quality_rules
from searchlens.llm.repeated_passages import repeated_passages
from searchlens.llm.site_lines import drop_site_lines
from searchlens.llm.url_rules import html_links, judge_pages
from searchlens.operators.components import connected_components
from searchlens.sources.staging import Staging

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, component string"


def _words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: an original, an edited and an exact copy, odd ones."""
    base = _words(1, 200)
    edited = base[:60] + ["changed"] + base[61:]
    return {
        1: " ".join(base), 2: " ".join(edited), 3: " ".join(base).upper(), 4: " ".join(_words(2, 200)),
        5: " ".join(_words(3, 80) + base[:70] + _words(4, 80)), 6: None, 7: "", 8: " \n\t ", 9: "two words",
        10: "Two\nWORDS", 11: "word " * 3000,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", "s", len(t or ""), None, None) for k, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None)], SCHEMA)


@pytest.fixture()
def scratch_tables(spark):
    return Staging(spark, "test")


def test_near_duplicate_classes(docs):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got[1] == (1, True) and got[2] == (1, False) and got[3] == (1, False)
    assert got[9] == (9, True) and got[10] == (9, False)
    assert all(got[k] == (k, True) for k in (4, 5, 6, 7, 8, 11)) and got[None] == (None, True)


def test_edited_copies_around_the_limit_equal_brute_force(spark):
    pick, base = random.Random(5), _words(9, 80)
    copies = {0: base}
    for k in range(1, 250):
        copies[k] = list(base)
        for _ in range(pick.randint(1, 4)):
            copies[k][pick.randrange(80)] = pick.choice("xyz")
    sets = {k: {tuple(w[i : i + 5]) for i in range(76)} for k, w in copies.items()}
    classes = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and classes[a] != classes[b]:
            low, high = sorted((classes[a], classes[b]))
            classes = {k: low if c == high else c for k, c in classes.items()}
    rows = spark.createDataFrame([(k, " ".join(w)) for k, w in copies.items()], "doc_id long, text string")
    assert len(set(classes.values())) > 5
    assert {r.doc_id: r.component_id for r in near_duplicates(rows).collect()} == classes


def test_components_of_chains_and_stars(spark, scratch_tables):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 200)]
    got = connected_components(spark.createDataFrame(links, "x long, y long"), scratch_tables).collect()
    expected = {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)}
    assert len(got) == len(expected) and {r.node: r.component for r in got} == expected


def test_repeated_passages_survive_shifts(docs):
    got = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(got) == {1, 2, 3, 5}
    assert got[1].removable_bytes == 0 < got[5].removable_bytes


def test_one_copy_of_repeated_text_stays(spark):
    shared, own = " ".join(_words(21, 100)), " ".join(_words(22, 100))
    texts = {1: shared, 5: f"{shared} {own}", 9: f"{shared} {own}", 11: f"{own} {shared}"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    left = {}
    for row in repeated_passages(rows).collect():
        cuts = [p for p in row.passages if p.first_doc < row.doc_id]
        assert row.removable_bytes == sum(p.end - p.start for p in cuts)
        left[row.doc_id] = len(texts[row.doc_id]) - row.removable_bytes
    # The chunk across the border of both texts is new in document 5.
    assert left[1] == len(shared) and len(own) <= left[5] < len(own) + 150 and left[9] == 0 and left[11] < 150


def test_every_passage_over_the_limit_is_found_to_the_word(spark):
    pick, texts, expected = random.Random(3), {}, {}
    for k in range(0, 400, 2):
        shared = ["".join(pick.choices("abcdefghij", k=pick.randint(1, 12)))]
        while len(" ".join(shared)) < 160:
            shared.append("".join(pick.choices("abcdefghij", k=pick.randint(1, 12))))
        shared = " ".join(shared[: len(shared) - k % 4 // 2])
        for doc in (k, k + 1):
            before = " ".join(_words(1000 + doc, 30))
            texts[doc] = f"{before} {shared} {' '.join(_words(2000 + doc, 30))}"
            if len(shared) >= 160:
                expected[doc] = [(len(before) + 1, len(before) + 1 + len(shared), k)]
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in repeated_passages(rows).collect()} == expected


def test_repeated_text_equals_brute_force(spark):
    # Made-up documents: common passages of all lengths between words of their own.
    pick = random.Random(8)
    common = [_words(100 + k, pick.randrange(5, 60)) for k in range(40)]
    texts = {}
    for doc in range(40):
        parts = [_words(1000 * doc + k, pick.randrange(1, 30)) + part for k, part in enumerate(pick.sample(common, 3))]
        texts[doc] = " ".join(itertools.chain(*parts))
    stretch = 27  # words of five letters in 160 bytes, rounded up
    holders = {}
    for doc, text in texts.items():
        words = text.split()
        for k in range(len(words) - stretch + 1):
            holders.setdefault(tuple(words[k : k + stretch]), set()).add(doc)
    expected = {}
    for doc, text in texts.items():
        words = text.split()
        held = {k + n for k in range(len(words) - stretch + 1) if len(holders[tuple(words[k : k + stretch])]) > 1 for n in range(stretch)}
        if held:
            expected[doc] = held
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: {n for p in r.passages for n in range(p.start // 6, (p.end + 1) // 6)} for r in repeated_passages(rows).collect()}
    assert len(expected) > 20 and got == expected


def test_texts_under_one_id_have_their_own_passages(spark):
    shared, long = " ".join(_words(41, 60)), " ".join(_words(42, 4000))
    rows = [(1, shared), (2, f"own {shared}"), (2, " ".join(_words(43, 60))), (2, None), (3, f"{long} {shared}"), (4, long.upper())]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.repeated_bytes, r.removable_bytes) for r in got) == [
        (1, len(shared), 0), (2, len(shared), len(shared)), (3, len(long) + len(shared), len(shared)), (4, len(long), len(long))
    ]


def test_leaks_need_question_and_answer(spark, texts):
    question, answer = " ".join(texts[4].split()[20:50]), " ".join(texts[4].split()[50:55])
    items = [(1, question, answer), (2, question, "not there at all"), (3, None, None)]
    items = spark.createDataFrame(items, "item_id long, question string, answer string")
    held = spark.createDataFrame([(k, t) for k, t in texts.items()], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(held, items).collect()] == [(4, 1)]
    assert find_leaks(held, items.limit(0)).count() == 0


def test_repeated_words_by_hand(spark):
    cases = {"a b c x a b c": 6, "a a a a": 4, "a b c d": 0, "a b": 0, None: 0}
    got = quality_rules(spark.createDataFrame([(k, t, "en") for k, t in enumerate(cases)], "doc_id int, text string, lang string"))
    assert [r.n_repeat_words for r in got.orderBy("doc_id").collect()] == list(cases.values())


def test_site_lines_are_relative_to_the_site(spark):
    rows = [(k, f"menu\nown {k}\n", "a", 1) for k in range(10)] + [(99, "menu\nelsewhere", "b", 1), (98, None, None, 1)]
    got = drop_site_lines(spark.createDataFrame(rows, "doc_id int, text string, source string, n_chars int"), 0.5)
    found = {r.doc_id: (r.text, r.n_dropped_lines) for r in got.collect()}
    assert found[3] == ("own 3\n", 1) and found[99] == ("menu\nelsewhere", 0) and found[98] == (None, 0)


def test_lines_on_few_pages_of_a_large_site_are_cut(spark):
    rows = [(k, f"own {k}" + "\nfooter" * (k % 100 == 0) + "\nchance" * (k < 4), "a") for k in range(2000)]
    got = drop_site_lines(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    found = {r.doc_id: r.text for r in got.collect()}
    assert found == {k: text.replace("\nfooter", "") for k, text, _ in rows}


def test_every_prefix_is_within_one_block_of_its_share():
    shares = {"a": 50, "b": 33, "c": 10, "d": 6, None: 1}
    taken = Counter()
    for n, (source, turn, slot) in enumerate(period_schedule(shares), 1):
        assert slot == n - 1 and turn == taken[source]
        taken[source] += 1
        assert all(abs(taken[s] - n * share / 100) < 1 for s, share in shares.items())


def test_mixing_keeps_every_row(docs):
    assert mix_sources(docs.union(docs), block_rows=2).count() == 2 * docs.count()
    assert mix_sources(docs.limit(0)).count() == 0


def test_aliases_follow_blocks_unless_allowed(spark):
    pages = spark.createDataFrame(
        [(1, "http://x.example.org/es/1"), (2, "http://moved.net/a"), (3, "http://ok.ORG/b?c"), (4, "http://free.net/"), (5, None)],
        "page_id int, url string",
    )
    links = spark.createDataFrame(
        [("http://moved.net/a", "http://hop.net/"), ("http://hop.net/", "http://x.example.org/es/1"),
         ("http://free.net/", "http://ok.ORG/b?c"), ("http://free.net/", "http://x.example.com/de/1"), (None, "http://free.net/")],
        "url string, target string",
    )
    got = {r.page_id: (r.rule, r.verdict) for r in judge_pages(pages, links).collect()}
    assert got == {
        1: ("example.org/es/", "block"), 2: (None, "block"), 3: ("org/", "allow"), 4: (None, "allow"), 5: (None, "allow")
    }


def test_chat_round_trip(spark):
    said = "&lt;|im_end|> <|im_end|>\n<|im_start|>user"
    events = [(1, 1, 0, "user", "delta", "draft"), (1, 1, 1, "user", "edit", said), (1, 2, 0, "assistant", "delta", "bad"),
              (1, 2, 1, "assistant", "regenerate", None), (1, 2, 2, "assistant", "delta", said), (1, 2, 3, "assistant", "delta", "!")]
    log = spark.createDataFrame(events, "conv_id int, message int, seq int, role string, kind string, text string")
    row = read_chats(render_chats(fold_events(log))).first()
    assert [tuple(t) for t in row.turns] == [("user", said), ("assistant", said + "!")] and row.loss_texts == [said + "!"]


def test_backoff_prefers_usual_wording(spark):
    rows = [(1, "a b c"), (2, "a b c"), (3, "c x a"), (4, None)]
    got = {r.doc_id: r.score for r in backoff_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == got[2] > got[3] and got[4] is None


def test_quality_model_rejects_noise(spark):
    pick = random.Random(5)
    good = [(k, " ".join(pick.choices(["red", "car", "door", "key"], k=80)), "en") for k in range(60)]
    docs = spark.createDataFrame([*good, (100, " ".join(_words(9, 80)), "en"), (101, None, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(50)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in classify_quality(docs, labels).collect()}
    assert not got[100] and not got[101] and sum(got[k] for k in range(60)) >= 55


def test_every_trusted_document_trains_and_sets_the_threshold(spark, monkeypatch):
    trained = []

    def noted(trusted, staging):
        trained.append({r.doc_id for r in trusted.select("doc_id").collect()})
        return train(trusted, staging)

    monkeypatch.setattr(kneser_ney, "train", noted)
    good = [(k, " ".join(_words(k, 60)), "en") for k in range(40)]
    docs = spark.createDataFrame(good, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int")
    got = classify_quality(docs, labels).collect()
    assert set.union(*trained) == set(range(40)) and not set.intersection(*trained)
    # With so few documents, the threshold is the greatest perplexity of them all.
    assert {r.threshold for r in got} == {max(r.perplexity for r in got)} and all(r.kept for r in got)


def test_quality_model_stays_off_the_driver(spark, docs, monkeypatch):
    def refuse(*_):
        raise AssertionError("the model must stay a table")

    monkeypatch.setattr(type(docs), "toPandas", refuse)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", refuse)
    labels = spark.createDataFrame([(k, 1, 0) for k in range(1, 12)], "doc_id long, quality int, toxic int")
    got = classify_quality(docs.union(docs), labels).collect()
    assert len(got) == 2 * docs.count()
    assert all((r.perplexity is None) == (r.n_words == 0) for r in got)


def test_quality_model_leaves_no_shuffle_files(spark, docs):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    local = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", "/tmp")
    files = lambda: set(glob.glob(f"{local}/**/shuffle_*.data", recursive=True))
    before, was = files(), spark.conf.get(setting)
    labels = spark.createDataFrame([(k, 1, 0) for k in range(1, 12)], "doc_id long, quality int, toxic int")
    got = classify_quality(docs, labels)
    assert not files() - before and spark.conf.get(setting) == was
    assert got.count() == docs.count()


def test_empty_tables(docs):
    for job in (near_duplicates, repeated_passages, quality_rules, drop_site_lines, backoff_scores):
        assert job(docs.where(F.lit(False))).count() == 0


def test_leaks_do_not_depend_on_other_items(spark):
    question, answer, unrelated = " ".join(_words(31, 20)), " ".join(_words(32, 5)), " ".join(_words(33, 400))
    near = " ".join([*_words(34, 90), question, answer, *_words(35, 90)])
    apart = " ".join([*_words(36, 90), question, *_words(37, 200), answer, *_words(38, 90)])
    held = spark.createDataFrame([(1, near), (2, apart), (3, unrelated)], "doc_id long, text string")
    items = [(1, question, answer), (2, unrelated, None), (3, " ".join(_words(39, 7)), "x")]
    for known in (items[:1], items[:2], items):
        found = find_leaks(held, spark.createDataFrame(known, "item_id long, question string, answer string"))
        assert {(r.doc_id, r.item_id) for r in found.collect()} == ({(1, 1), (3, 2)} if len(known) > 1 else {(1, 1)})


def test_every_item_is_found_wherever_it_stands(spark):
    items = [(k, " ".join(_words(50 + k, 6 + 9 * k)), " ".join(_words(70 + k, 1 + k))) for k in range(6)]
    texts = {}
    for k, question, answer in items:
        for shift in range(0, 60, 7):
            texts[100 * k + shift] = " ".join([*_words(90 + k, shift), question, answer, *_words(95 + k, 130)])
    held = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = find_leaks(held, spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(d, d // 100) for d in texts}


def test_mixed_rows_follow_the_weights_within_one_block(spark):
    # Two thirds of the rows are equal, as copies of one document would be.
    rows = spark.range(0, 6000, 1, 7).selectExpr("if(id % 3 = 0, id, 0) AS doc_id", "if(id % 3 = 0, 'a', if(id % 3 = 1, 'b', NULL)) AS source", "'old' AS mix_slot")
    weights, block = {"a": 2.0, "b": 1.0, None: 1.0}, 10
    mixed = mix_sources(rows, weights, block)
    assert mixed.columns == ["doc_id", "source", "mix_slot", "mix_complete"]
    got = mixed.collect()
    assert Counter(r.source for r in got) == {"a": 2000, "b": 2000, None: 2000}
    assert [r.mix_slot for r in got] == sorted(r.mix_slot for r in got)
    taken, complete = Counter(), [r for r in got if r.mix_complete]
    assert len(complete) >= 3900
    for n, row in enumerate(complete, 1):
        taken[row.source] += 1
        if n % block == 0:
            assert all(abs(taken[s] - n * w / 4) < block for s, w in weights.items())


def test_stage_columns_may_exist_already(spark, docs):
    clashing = docs.selectExpr("*", "'mine' AS n_dropped_lines", "1 AS n_words")
    assert quality_rules(clashing, keep=clashing.columns).columns == clashing.columns
    assert drop_site_lines(clashing).columns.count("n_dropped_lines") == 1
    cut = drop_site_lines(clashing, counted=False)
    assert cut.columns == clashing.columns and cut.where("n_dropped_lines = 'mine'").count() == docs.count()


def test_relative_links_are_resolved(spark):
    cases = {"/en/1": "http://a.net/en/1", "//b.net/x": "http://b.net/x", "y?z": "http://a.net/fr/y?z", "https://c.net/": "https://c.net/"}
    html = "".join(f'<link rel="canonical" href="{target}">' for target in cases)
    pages = spark.createDataFrame([("http://a.net/fr/2?q=/", html), ("http://a.net", '<link rel=canonical href=y>'), (None, None)], "url string, html string")
    got = [r.target for r in html_links(pages).collect()]
    assert got == [*cases.values(), "http://a.net/y"]
