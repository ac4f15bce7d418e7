"""Run one job from the command line and write its result.

    python -m searchlens funnel_report /data/search /out/funnel_report --format parquet

The job name is any public function of ``searchlens.jobs`` taking
``(spark, base_dir)``; the session comes from ``spark-submit`` settings or a
local default.

    python -m searchlens replay http://search:5000/query /data/search/search_log.parquet /shared/replay \\
        --start "2024-05-02 00:00:00" --end "2024-05-04 00:00:00" --run-id run-20240702

sends the searches of a time window to the service and stores the replies and
what follows from them. With ``--resume``, only searches without a usable reply
are sent. A service that does not answer ends the replay after a few tries; resume
it once the service is back.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from collections.abc import Callable

from searchlens.jobs import counts, funnel, log, replies, report, shoppers, streams
from searchlens.operators.log import replay_workload
from searchlens.operators.replay import HttpTransport
from searchlens.plans.replay import derive_outputs, resume_replay, run_replay, store_unsent
from searchlens.session import build_session, new_output_dir
from searchlens.sources.sinks import write_table
from searchlens.sources.tables import read_stored

MODULES = [funnel, report, log, counts, replies, shoppers, streams]


def available_jobs() -> dict:
    jobs = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == mod.__name__:
                jobs[name] = fn
    return jobs


def replay(argv: list[str], connect: Callable[[str], Callable] = HttpTransport) -> dict[str, str]:
    """Replay a window of the log; returns the folders written. ``connect`` makes
    the transport for the service's address."""
    parser = argparse.ArgumentParser(prog="searchlens replay")
    parser.add_argument("url", help="address of the search service")
    parser.add_argument("log", help="search log table (Parquet)")
    parser.add_argument("output", help="folder of the replay's tables")
    parser.add_argument("--start", required=True, help="first search time, local, as in the log")
    parser.add_argument("--end", required=True, help="last search time")
    parser.add_argument("--run-id", required=True)
    parser.add_argument("--market", default="Peru")
    parser.add_argument("--parallelism", type=int, default=8, help="requests under way at once")
    parser.add_argument("--attempts", type=int, default=10)
    parser.add_argument("--delay", type=float, default=1.0, help="seconds between two tries")
    parser.add_argument("--resume", action="store_true", help="send only what the run has no usable reply to")
    parser.add_argument("--master", help="overrides the master of the submit command")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(args.master, "searchlens-replay", args.shuffle_partitions)
    log = spark.read.parquet(args.log)
    sending = {"attempts": args.attempts, "delay_s": args.delay}
    if not args.resume:
        return run_replay(
            spark, log, args.start, args.end, connect(args.url), args.output, args.run_id, args.parallelism,
            args.market, **sending,
        )
    replies = os.path.join(args.output, "responses")
    workload = replay_workload(log, args.start, args.end, ordered=False)
    staging = new_output_dir(spark, "resume")
    resume_replay(spark, workload, replies, staging, connect(args.url), args.run_id, args.parallelism, **sending)
    unsent = store_unsent(workload, read_stored(spark, replies, "responses"), os.path.join(args.output, "unsent"), args.run_id)
    return {"responses": replies, "unsent": unsent, **derive_outputs(spark, replies, args.output, args.run_id, args.market)}


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["replay"]:
        replay(argv[1:])
        return
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="searchlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("base_dir", help="folder holding the input tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", help="overrides the master of the submit command")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"searchlens-{args.job}", args.shuffle_partitions)
    write_table(jobs[args.job](spark, args.base_dir), args.output, args.format)
    spark.stop()


if __name__ == "__main__":
    main()
