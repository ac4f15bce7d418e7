"""Replay: workload window, request bodies, sending with retries through an
in-process transport, resuming, resending, and the run-partitioned sinks."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from compare import rows
from searchlens.__main__ import replay
from searchlens.operators.log import replay_workload, request_bodies
from searchlens.operators.replay import _send_partition, replay_searches
from searchlens.operators.responses import replay_outputs, search_counts, search_hits
from searchlens.sources.tables import SCHEMAS, read_table


def _log(spark, data):
    return spark.createDataFrame(data, SCHEMAS["search_log"])


T = dt.datetime


def test_workload_window_bounds(spark):
    log = _log(
        spark,
        [
            (1, "A", "a", T(2024, 1, 1, 23, 59, 59), T(2024, 1, 2)),
            (2, "A", "a", T(2024, 1, 4, 0, 0, 1), T(2024, 1, 5)),
            (3, "A", "a", None, T(2024, 1, 5)),
            (4, "B", "b", T(2024, 1, 2, 0, 0, 0), T(2024, 1, 2)),
            (5, "B", "b", T(2024, 1, 4, 0, 0, 0), T(2024, 1, 4)),
            (6, "C", "c", T(2024, 1, 2, 10), T(2024, 1, 2)),
            (7, "C", "c", T(2024, 1, 2, 11), T(2024, 1, 2)),
            (8, "C", "c", T(2024, 1, 3, 11), T(2024, 1, 3)),
            (9, "BOLT", "Bolt", T(2024, 1, 3, 1), T(2024, 1, 3)),
            (10, "BOLT", "bolt ", T(2024, 1, 3, 1), T(2024, 1, 3)),
            (11, "BOLT", " bolt", T(2024, 1, 3, 1), T(2024, 1, 3)),
            (12, None, "d", T(2024, 1, 3, 2), T(2024, 1, 3)),
            (13, None, "d", T(2024, 1, 3, 3), T(2024, 1, 3)),
        ],
    )
    got = replay_workload(log, "2024-01-02 00:00:00", "2024-01-04 00:00:00").collect()
    keys = rows(got)
    d2, d3, d4 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)
    assert keys == rows(
        [("B", "b", d2), ("B", "b", d4), ("C", "c", d2), ("C", "c", d3), ("BOLT", "Bolt", d3),
         ("BOLT", "bolt ", d3), ("BOLT", " bolt", d3), (None, "d", d3)]
    )
    assert [r.search_date for r in got] == sorted(r.search_date for r in got)
    half_open = replay_workload(log, "2024-01-02 00:00:00", "2024-01-04 00:00:00", end_inclusive=False)
    assert d4 not in {r.search_date for r in half_open.collect()}


def test_workload_with_case_and_trailing_space_collation(spark):
    day = T(2024, 1, 3, 1)
    log = _log(spark, [(1, "BOLT", "Bolt", day, day), (2, "BOLT", "bolt ", day, day), (3, "BOLT", " bolt", day, day)])
    exact = replay_workload(log, None, None)
    folded = replay_workload(log, None, None, collation="UTF8_LCASE_RTRIM")
    assert exact.count() == 3
    assert sorted(r.raw_term for r in folded.collect()) == [" bolt", "Bolt"]


def test_failures_as_zero(spark):
    schema = SCHEMAS["responses"]
    data = [("r", "A", "a", dt.date(2024, 1, 1), None, 10, "x", T(2024, 7, 1))]
    df = spark.createDataFrame(data, schema)
    assert search_counts(df).first().n_results is None
    assert search_counts(df, failures_as_zero=True).first().n_results == 0


def test_legacy_labels(spark):
    from searchlens.functions.terms import product_label

    df =spark.createDataFrame([("A", "B"), ("A", None), (None, None)], "n string, m string")
    got = [r.l for r in df.select(product_label(F.col("n"), F.col("m"), legacy=True).alias("l")).collect()]
    assert got == ["A B", "A None", "nan nan"]


def test_request_bodies_keep_the_typed_term(spark):
    workload = spark.createDataFrame(
        [("X", "  Piñón x ", dt.date(2024, 1, 2)), ("Y", None, dt.date(2024, 1, 2))],
        "dict_term string, raw_term string, search_date date",
    )
    bodies = [json.loads(r.body) for r in request_bodies(workload).collect()]
    assert bodies[0] == {"query": "  Piñón x ", "documents": False, "id_usuario": "Test", "id_cliente": "Test"}
    assert bodies[1] == {"query": None, "documents": False, "id_usuario": "Test", "id_cliente": "Test"}


def _reply(skus):
    hits = "".join(f"<fila><numero_refax>{s}</numero_refax><aplicacion>1</aplicacion></fila>" for s in skus)
    return json.dumps({"data": {"results": f"<busqueda>{hits}</busqueda>"}})


class ScriptedTransport:
    """In-process stand-in for the search service (made up for the test):
    the query text decides the reply; 'flaky' fails nine times before
    answering, 'down' never answers, 'many' returns 35 hits."""

    def __call__(self):
        calls: dict = {}

        def send(request):
            query = json.loads(request["body"])["query"]
            calls[query] = calls.get(query, 0) + 1
            if query == "down":
                raise ConnectionError("refused")
            if query == "flaky" and calls[query] < 10:
                raise TimeoutError("timed out")
            if query == "many":
                return _reply([f"{i:03d}" for i in range(35)])
            return _reply(["007"])

        return send


# The transports below run on executors, which do not import test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _workload(spark):
    return spark.createDataFrame(
        [("F", "flaky", dt.date(2024, 1, 2)), ("D", "down", dt.date(2024, 1, 2)), (None, "many", dt.date(2024, 1, 3)), ("O", "one", dt.date(2024, 1, 3))],
        "dict_term string, raw_term string, search_date date",
    )


def test_replay_retries_and_records_outcomes(spark):
    replies = replay_searches(request_bodies(_workload(spark)), ScriptedTransport(), 2, "run-1", attempts=10, delay_s=0)
    got = {r.raw_term: r for r in replies.collect()}
    assert got["flaky"].attempts == 10 and got["flaky"].error is None and got["flaky"].body is not None
    assert got["down"].attempts == 10 and got["down"].body is None and got["down"].error.startswith("ConnectionError")
    assert got["one"].attempts == 1
    outputs = {r.raw_term: (r.dict_term, r.status, r.n_results) for r in replay_outputs(replies).collect()}
    assert outputs == {
        "flaky": ("F", "ok", 1),
        "down": ("D", "failed", None),
        "many": ("many", "ok", 35),
        "one": ("O", "ok", 1),
    }
    hits = search_hits(replies).groupBy("raw_term").count().collect()
    assert {r.raw_term: r["count"] for r in hits} == {"flaky": 1, "many": 30, "one": 1}


def test_sender_passes_replies_on_before_it_has_sent_a_whole_batch():
    sent = []

    def answer(request):
        sent.append(request)
        return _reply(["007"])

    day = dt.date(2024, 1, 2)
    batch = pa.RecordBatch.from_pylist(
        [{"dict_term": None, "raw_term": str(n), "search_date": day, "body": "{}", "priority": n or None} for n in range(5000)]
    )
    replies = _send_partition(iter([batch]), lambda: answer, "run-1", 1, 0.0, None)
    first = next(replies).num_rows
    assert first == len(sent) <= 500
    assert first + sum(part.num_rows for part in replies) == 5000
    assert sent[0]["priority"] is None and (sent[4999]["raw_term"], sent[4999]["priority"]) == ("4999", 4999)


def test_url_transport_through_the_replay(spark, scratch):
    from searchlens.operators.replay import HttpTransport

    # A reply file made up for the test, read through a file URL, so the
    # transport runs end to end without any server.
    reply = _reply(["007"])
    path = os.path.join(scratch, "reply.json")
    with open(path, "w") as f:
        f.write(reply)
    requests = request_bodies(_workload(spark))
    got = replay_searches(requests, HttpTransport(f"file://{path}", timeout_s=5), 2, "run-u", delay_s=0).collect()
    assert {r.body for r in got} == {reply} and {r.attempts for r in got} == {1}
    missing = HttpTransport(f"file://{os.path.join(scratch, 'absent.json')}", timeout_s=5)
    failed = replay_searches(requests, missing, 2, "run-u", attempts=3, delay_s=0).collect()
    assert all(r.body is None and r.attempts == 3 and r.error.startswith("URLError") for r in failed)


class StoppingTransport(ScriptedTransport):
    """Stops the whole replay at the query 'stop' (made up for the test)."""

    def __call__(self):
        answer = super().__call__()

        def send(request):
            if json.loads(request["body"])["query"] == "stop":
                raise KeyboardInterrupt
            return answer(request)

        return send


class OnlyRestTransport(ScriptedTransport):
    """Answers any query but 'early', which was answered before (made up for the test)."""

    def __call__(self):
        def send(request):
            if json.loads(request["body"])["query"] == "early":
                raise KeyboardInterrupt
            return _reply(["8"])

        return send


def test_command_resumes_a_stopped_replay(spark, scratch):
    days = [T(2024, 1, d, 5) for d in (2, 3, 4)]
    log_path, out = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    _log(spark, [(n, None, q, d, d) for n, (q, d) in enumerate(zip(["early", "stop", "late"], days))]).write.parquet(log_path)
    command = ["http://search", log_path, out, "--start", "2024-01-02 00:00:00", "--end", "2024-01-05 00:00:00",
               "--run-id", "r", "--parallelism", "2", "--delay", "0", "--shuffle-partitions", "4"]
    with pytest.raises(Exception, match="KeyboardInterrupt"):
        replay(command, lambda url: StoppingTransport())
    assert [r.raw_term for r in spark.read.parquet(os.path.join(out, "responses")).collect()] == ["early"]
    paths = replay([*command, "--resume"], lambda url: OnlyRestTransport())
    hits = spark.read.parquet(paths["candidate_hits"]).select("raw_term", "sku").collect()
    assert rows(hits) == rows([("early", "007"), ("stop", "8"), ("late", "8")])


def test_counts_by_run_on_tables(spark, small_dir):
    responses = read_table(spark, small_dir, "responses")
    counts = search_counts(responses)
    assert counts.count() == responses.count()
    assert counts.where(F.col("status").isin("failed", "bad_shape") & F.col("n_results").isNotNull()).count() == 0


class FallingTransport:
    """Answers until the day 2024-01-03, then no more; counts its tries in a folder (made up for the test)."""

    def __init__(self, folder: str, down_from: str = "2024-01-03"):
        self.folder, self.down_from = folder, down_from

    def __call__(self):
        def send(request):
            with open(os.path.join(self.folder, str(request["search_date"])), "a") as tries:
                tries.write(".")
            if str(request["search_date"]) >= self.down_from:
                raise ConnectionError("refused")
            return _reply(["5"])

        return send

    def tries(self) -> dict[str, int]:
        return {day: os.path.getsize(os.path.join(self.folder, day)) for day in os.listdir(self.folder)}


def test_each_sender_gives_up_on_its_own(spark, tmp_path):
    days = [dt.date(2024, 1, 2)] * 20 + [dt.date(2024, 1, 3)] * 60
    requests = spark.createDataFrame([(None, f"q{n}", d, "{}") for n, d in enumerate(days)], "dict_term string, raw_term string, search_date date, body string")
    falling = FallingTransport(str(tmp_path))
    replies = replay_searches(requests, falling, 3, "r", attempts=1, delay_s=0, give_up_after=4).collect()
    assert 12 <= falling.tries()["2024-01-03"] < 60 and len(replies) == sum(falling.tries().values())
