"""Chat transcripts rebuilt from event logs and rendered for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Hide control strings; ``unescape`` gives the same text back."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def fold_events(events: DataFrame) -> DataFrame:
    """``(conv_id, message, role, text)``: the final state of every message.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation),
    ``seq``, ``role``, ``kind`` and ``text``. In the order of ``seq``, a ``delta``
    adds to the message, an ``edit`` replaces what it says, and ``regenerate``
    drops the answer so far. Events of one message meet in one group; ties in
    ``seq`` are ordered by kind and text. Null texts add nothing.
    """
    step = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id", "message").agg(
        F.max("role").alias("role"), F.array_sort(F.collect_list(step)).alias("log")
    )
    resets = F.transform("log", lambda e, k: F.when(e["kind"] != "delta", k + 1))
    since = F.greatest(F.coalesce(F.array_max(resets), F.lit(1)), F.lit(1))
    live = F.filter(F.slice("log", since, F.size("log")), lambda e: e["kind"] != "regenerate")
    return logs.select(
        "conv_id", "message", "role", F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text")
    )


def render_chats(messages: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)``, one row per conversation.

    Each message becomes ``<|im_start|>role``, a line break, its text and
    ``<|im_end|>``. Control strings inside roles and texts are escaped. A loss span
    is the start (from 1) and length, in code points, of an assistant's text.

    Null roles and texts are rendered as empty ones. Messages with the same place
    are ordered by role and text. An empty table gives an empty result.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("&#10;"))
    text = escape(F.coalesce("text", F.lit("")))
    turns = messages.select("conv_id", F.struct("message", role.alias("role"), text.alias("text")).alias("turn"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    head = f"length('{START}') + length(t.role) + 1"
    chats = chats.withColumn(
        "loss_spans",
        F.expr(
            f"""aggregate(turns, struct(1L AS at, cast(array() AS array<struct<start: bigint, length: bigint>>) AS spans),
            (seen, t) -> struct(
                seen.at + {head} + length(t.text) + length('{END}') + 1 AS at,
                if(t.role = 'assistant',
                   concat(seen.spans, array(struct(seen.at + {head} AS start, bigint(length(t.text)) AS length))),
                   seen.spans) AS spans),
            seen -> seen.spans)"""
        ),
    )
    rendered = F.transform(
        "turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))
    )
    return chats.select("conv_id", F.array_join(rendered, "").alias("formatted"), "loss_spans")


def read_chats(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text) and ``loss_texts``, read back from ``formatted``."""
    parts = F.filter(F.split("formatted", r"\Q" + START + r"\E"), lambda part, k: k > 0)
    turn = (
        "transform(parts, p -> struct(substring_index(p, '\n', 1) AS role, "
        f"substr(p, instr(p, '\n') + 1, length(p) - instr(p, '\n') - length('{END}') - 1) AS text))"
    )
    read = formatted.withColumn("parts", parts).withColumn("turns", F.expr(turn))
    loss = F.transform("loss_spans", lambda s: F.substr("formatted", s["start"].cast("int"), s["length"].cast("int")))
    return read.select(
        *formatted.columns,
        F.transform(
            "turns",
            lambda t: F.struct(
                unescape(F.replace(t["role"], F.lit("&#10;"), F.lit("\n"))).alias("role"),
                unescape(t["text"]).alias("text"),
            ),
        ).alias("turns"),
        F.transform(loss, unescape).alias("loss_texts"),
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each transcript, from the rendered text alone."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return read_chats(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
