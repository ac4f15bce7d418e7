"""Structured Streaming versions of the workload, traffic, reply and funnel jobs.

Each job reads its table as a file stream, keeps a checkpoint, and writes to
a sink that tolerates a restart: the Parquet file sink commits each
micro-batch once, and ``foreachBatch`` sinks write each batch into its own
``batch_id=<n>`` folder with overwrite, so a batch replayed after a crash
replaces its own output instead of adding to it.

Late rows are defined per row, by how long after the search it reached the
log (``logged_at - ts``). The log arrives in ``logged_at`` order, so a kept
row's day is never more than a few days behind the newest day already seen;
an event-time watermark a week behind therefore never drops a kept row, and
lets Spark evict state for days that can no longer change.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.replies import decode_replies
from searchlens.functions.terms import dict_term_fallback, search_date, truncated_pct
from searchlens.operators.funnel import FUNNEL_NODES, funnel_counts, node_predicates
from searchlens.operators.responses import SEARCH_KEYS, spread, without
from searchlens.sources.tables import SCHEMAS
from searchlens.streaming.batches import fold_batches, read_batches

# Rows written by ``stream_unique_searches``.
UNIQUE_SEARCH_SCHEMA = "search_id bigint, raw_term string, search_date date"
WORKLOAD_SCHEMA = "dict_term string, raw_term string, search_date date"
# Rows of the stored batches of ``stream_term_traffic`` and ``stream_replay_outputs``.
TERM_TRAFFIC_SCHEMA = "search_date date, raw_term string, n_searches bigint"
REPLAY_OUTPUT_SCHEMA = (
    "dict_term string, raw_term string, search_date date, status string, n_results bigint, replied_at timestamp_ntz"
)


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's files as a stream, with the table's declared schema.

    ``path`` is a folder of files or a single file. A file stream needs a
    folder or a pattern, so a single file is named by a one-name pattern
    (``folder/{file}``) with its folder as the base.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if path.endswith(".parquet"):
        folder, file_name = os.path.split(path)
        reader = reader.option("basePath", folder)
        path = os.path.join(folder, "{" + file_name + "}")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def kept_log_rows(log: DataFrame, late_after_hours: int = 72) -> DataFrame:
    """Log rows with a time that reached the log within ``late_after_hours``,
    with the time of their arrival for the watermark.

    Search times can lie in the future or far back; a watermark on them would
    drop valid rows. Arrival times only move on."""
    on_time = F.col("logged_at") <= F.col("ts") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    return (
        log.where(F.col("ts").isNotNull() & on_time)
        .withColumn("search_date", search_date(F.col("ts")))
        .withColumn("arrived", F.col("logged_at").cast("timestamp"))
    )


def _horizon(late_after_hours: int) -> str:
    """How long a search can reappear: its day, the allowed delay, and a day to spare."""
    return f"{late_after_hours + 48} hours"


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_workload(
    log: DataFrame, sink: str, checkpoint: str, late_after_hours: int = 72, available_now: bool = True
):
    """Maintain the replay workload (distinct dictionary term, raw term and
    day) as the log arrives, emitting each search once.

    A batch stores the searches that earlier batches lack. So a search is known for as
    long as the workload is kept, however far apart its log rows arrive.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        searches = batch.distinct().persist()
        days = [row[0] for row in searches.select("search_date").distinct().collect()]
        known = read_batches(batch.sparkSession, sink, WORKLOAD_SCHEMA, before=batch_id)
        _versioned_sink(sink)(without(searches, known.where(F.col("search_date").isin(days))), batch_id)
        searches.unpersist()

    rows = kept_log_rows(log, late_after_hours).select(*SEARCH_KEYS)
    return _run(rows.writeStream.foreachBatch(add), checkpoint, available_now)


def read_workload(spark: SparkSession, sink: str) -> DataFrame:
    """The replay workload from the sink of ``stream_workload``."""
    return read_batches(spark, sink, WORKLOAD_SCHEMA)


def fold_workload(spark: SparkSession, sink: str) -> None:
    """Fold the stored batches of ``stream_workload``; run it from time to time."""
    fold_batches(spark, sink, WORKLOAD_SCHEMA, lambda searches: searches)


def stream_unique_searches(
    log: DataFrame, sink: str, checkpoint: str, late_after_hours: int = 72, available_now: bool = True
):
    """Kept log rows with each ``search_id`` once, as a Parquet stream.

    Copies of a search share its arrival time, so deduplication state lives only as
    long as the watermark allows.
    """
    rows = (
        kept_log_rows(log, late_after_hours)
        .where(F.col("raw_term").isNotNull())
        .select("search_id", "raw_term", "search_date", "arrived")
        .withWatermark("arrived", _horizon(late_after_hours))
        .dropDuplicatesWithinWatermark(["search_id"])
        .drop("arrived")
    )
    writer = rows.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, available_now)


def _versioned_sink(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def stream_term_traffic(unique: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Running searches per term and day, from the stream of unique searches.

    Each batch writes the counts of its own rows, so the stream keeps no state
    and has no row to drop; ``read_term_traffic`` adds the batches up.
    """
    write = _versioned_sink(sink)

    def count(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("search_date", "raw_term").agg(F.count(F.lit(1)).alias("n_searches")), batch_id)

    return _run(unique.writeStream.foreachBatch(count), checkpoint, available_now)


def add_traffic(counts: DataFrame) -> DataFrame:
    """Searches per term and day, added up over batches."""
    return counts.groupBy("search_date", "raw_term").agg(F.sum("n_searches").alias("n_searches"))


def read_term_traffic(spark: SparkSession, sink: str) -> DataFrame:
    """Current searches per term and day."""
    return add_traffic(read_batches(spark, sink, TERM_TRAFFIC_SCHEMA))


def fold_term_traffic(spark: SparkSession, sink: str) -> None:
    """Fold the stored batches of ``stream_term_traffic``; run it from time to time."""
    fold_batches(spark, sink, TERM_TRAFFIC_SCHEMA, add_traffic)


def latest_outputs(outputs: DataFrame) -> DataFrame:
    """Each search's status and count by its latest reply."""
    latest = outputs.groupBy(*SEARCH_KEYS).agg(
        F.max_by(F.struct("status", "n_results", "replied_at"), F.col("replied_at")).alias("r")
    )
    return latest.select(*SEARCH_KEYS, "r.status", "r.n_results", "r.replied_at")


def stream_replay_outputs(responses: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Derive each search's status and count as replies arrive.

    Every batch keeps its own latest reply per search, decoded, with its
    ``replied_at``; reading the sink keeps the latest across batches, so a
    later reply replaces an earlier one and no state store is needed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        replies = spread(batch.select(*SEARCH_KEYS, "body", "replied_at"))
        _versioned_sink(sink)(latest_outputs(decode_replies(replies)), batch_id)

    writer = responses.writeStream.foreachBatch(write)
    return _run(writer, checkpoint, available_now)


def read_replay_outputs(spark: SparkSession, sink: str) -> DataFrame:
    """Current replay outputs from the sink of ``stream_replay_outputs``."""
    current = latest_outputs(read_batches(spark, sink, REPLAY_OUTPUT_SCHEMA))
    return current.select(
        dict_term_fallback(F.col("dict_term"), F.col("raw_term")).alias("dict_term"),
        "raw_term",
        "search_date",
        "status",
        "n_results",
    )


def fold_replay_outputs(spark: SparkSession, sink: str) -> None:
    """Fold the stored batches of ``stream_replay_outputs``; run it from time to time."""
    fold_batches(spark, sink, REPLAY_OUTPUT_SCHEMA, latest_outputs)


def stream_funnel(comparison: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Keep the outcome tree current while compared searches arrive.

    The aggregate's state is a single row of node counts; each batch writes
    the whole seven-row tree as a new version.
    """
    counts = comparison.agg(*[F.count_if(p).alias(f"n_{node}") for node, p in node_predicates().items()])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(node).alias("node"), F.col(f"n_{node}").cast("bigint").alias("n"))
                        for node, _, _ in FUNNEL_NODES
                    ]
                )
            )
        )
        rows.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return _run(writer, checkpoint, available_now)


def read_funnel(spark: SparkSession, sink: str) -> DataFrame:
    """The current tree from the sink of ``stream_funnel``, with parents,
    depths and shares."""
    versions = spark.read.parquet(sink)
    newest = versions.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return funnel_counts(spark.createDataFrame([], SCHEMAS["comparison"]))
    current = versions.where(F.col("batch_id") == newest).select("node", "n")
    wide = current.groupBy().pivot("node", [n for n, _, _ in FUNNEL_NODES]).agg(F.first("n"))
    tree = F.array(
        *[
            F.struct(
                F.lit(node).alias("node"),
                F.lit(parent).cast("string").alias("parent"),
                F.lit(depth).cast("int").alias("depth"),
                F.coalesce(F.col(node), F.lit(0)).cast("bigint").alias("n"),
                truncated_pct(F.coalesce(F.col(node), F.lit(0)), F.coalesce(F.col("total"), F.lit(0))).alias("pct"),
            )
            for node, parent, depth in FUNNEL_NODES
        ]
    )
    return wide.select(F.inline(tree))
