"""Replay of logged searches against a candidate search service.

Each workload row's request body is POSTed to the service from an executor.
``parallelism`` fixes how many partitions send at once, and each partition
sends its rows one after another, so the service never sees more than
``parallelism`` concurrent requests whatever the cluster size. A failed try
(transport error or non-2xx reply) is retried up to ``attempts`` times with a
fixed pause; the outcome is recorded per row (``attempts``, ``error``) rather
than failing the task, because a Spark task retry would resend a whole
partition. A sender can give up after several searches in a row without a reply;
the searches it did not send then have no row.

The reply is stored raw. Decoding happens later, from storage: a lazy plan
that calls a service must run exactly once, so callers write the replies
before deriving anything from them (see ``searchlens.plans.replay``).
Delivery is at least once: a lost executor makes Spark rerun its partitions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = (
    "run_id string, dict_term string, raw_term string, search_date date, body string, "
    "attempts int, error string, replied_at timestamp_ntz"
)

_REPLY_FIELDS = pa.schema(
    [
        ("run_id", pa.string()),
        ("dict_term", pa.string()),
        ("raw_term", pa.string()),
        ("search_date", pa.date32()),
        ("body", pa.string()),
        ("attempts", pa.int32()),
        ("error", pa.string()),
        ("replied_at", pa.timestamp("us")),
    ]
)
# A sender holds this many requests and replies as Python objects at a time.
_ROWS_AT_ONCE = 200

Transport = Callable[[dict[str, Any]], str]


class HttpTransport:
    """Sends a request row's ``body`` as a JSON POST and returns the reply text.

    The object is picklable; executors call it once per partition to get the
    function that sends. Non-2xx replies raise, and so count as failed tries.
    """

    def __init__(self, url: str, timeout_s: float = 30.0, headers: dict[str, str] | None = None):
        self.url = url
        self.timeout_s = timeout_s
        self.headers = {"Content-Type": "application/json", **(headers or {})}

    def __call__(self) -> Transport:
        import urllib.request

        def send(request: dict[str, Any]) -> str:
            data = (request["body"] or "null").encode("utf-8")
            req = urllib.request.Request(self.url, data=data, headers=self.headers, method="POST")
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.read().decode("utf-8")

        return send


def _send_partition(
    batches: Iterator[pa.RecordBatch],
    transport_factory: Callable[[], Transport],
    run_id: str,
    attempts: int,
    delay_s: float,
    give_up_after: int | None,
) -> Iterator[pa.RecordBatch]:
    import time
    from datetime import datetime, timezone

    send, unanswered = transport_factory(), 0
    parts = (b.slice(start, _ROWS_AT_ONCE) for b in batches for start in range(0, b.num_rows, _ROWS_AT_ONCE))
    for part in parts:
        out = []
        for request in part.to_pylist():
            if give_up_after is not None and unanswered >= give_up_after:
                break
            reply, error, tries = None, None, 0
            while tries < attempts:
                tries += 1
                try:
                    reply, error = send(request), None
                    break
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                    if tries < attempts and delay_s > 0:
                        time.sleep(delay_s)
            unanswered = 0 if error is None else unanswered + 1
            out.append(
                {
                    "run_id": run_id,
                    "dict_term": request["dict_term"],
                    "raw_term": request["raw_term"],
                    "search_date": request["search_date"],
                    "body": reply,
                    "attempts": tries,
                    "error": error,
                    "replied_at": datetime.now(timezone.utc).replace(tzinfo=None),
                }
            )
        yield pa.RecordBatch.from_pylist(out, schema=_REPLY_FIELDS)


# Executors need no copy of this package to run the send loop: its functions
# and the transports defined here travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def replay_searches(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    parallelism: int,
    run_id: str,
    attempts: int = 10,
    delay_s: float = 1.0,
    give_up_after: int | None = None,
) -> DataFrame:
    """Send every request row to the service and return one reply row each.

    ``requests`` holds ``dict_term, raw_term, search_date, body`` and may
    carry more columns, which the transport receives with the row as Python values.
    ``transport_factory`` is a picklable callable that returns the send
    function; it runs once per partition, so connections can be reused.
    The result is lazy: write it once and read it back before using it.

    Each of the ``parallelism`` senders stops after ``give_up_after`` searches in a
    row that got no reply; what it has not sent by then is missing from the result.
    """
    spread = requests.repartition(parallelism)
    return spread.mapInArrow(
        lambda it: _send_partition(it, transport_factory, run_id, attempts, delay_s, give_up_after),
        REPLY_SCHEMA,
    )


def with_run(responses: DataFrame, run_id: str) -> DataFrame:
    """Replies relabelled as belonging to ``run_id``."""
    return responses.withColumn("run_id", F.lit(run_id))
