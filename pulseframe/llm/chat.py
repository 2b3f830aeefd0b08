"""Chat transcripts from event logs, rendered for training.

A chat service logs events, not messages: text arrives in pieces, users edit,
answers are regenerated. Events are folded into each message's final text and
the messages of a conversation rendered with a template:

    <|role|>
    text<|end|>

Inside roles and texts a backslash becomes two and "<|" becomes "<\\|", so no text
can imitate a mark and the original is read back exactly. Everything here is
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STARTS_ANEW = ("open", "edit", "regenerate", "delete")


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def fold(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of an event log.

    `events` has conv_id, message (any type that sorts; its order is that of
    the conversation), seq (order within the message), kind, role and text.
    `open`, `edit` and `regenerate` start a message's text anew with their own,
    `delta` adds to it, `delete` removes the message. Redelivered events (same
    seq) count once; null text is empty; the last role given holds.
    """
    once = events.groupBy("conv_id", "message", "seq").agg(F.min(F.struct("kind", "role", "text")).alias("e"))
    message = Window.partitionBy("conv_id", "message")
    since = F.max(F.when(F.col("e.kind").isin(*STARTS_ANEW), F.col("seq"))).over(message)
    pieces = F.when(
        F.col("since").isNull() | (F.col("seq") >= F.col("since")), F.struct("seq", F.coalesce("e.text", F.lit("")).alias("text"))
    )
    return (
        once.withColumn("since", since)
        .groupBy("conv_id", "message")
        .agg(
            F.max_by("e.role", F.when(F.col("e.role").isNotNull(), F.col("seq"))).alias("role"),
            F.array_join(F.transform(F.sort_array(F.collect_list(pieces)), lambda p: p["text"]), "").alias("text"),
            F.max_by("e.kind", F.when(F.col("seq") == F.col("since"), F.col("seq"))).alias("last"),
        )
        .where(F.coalesce(F.col("last") != "delete", F.lit(True)))
        .select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), "text")
    )


def render(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss: where the text to learn stands.

    `loss` has an entry per message of role `learned`: its place among the
    messages (turn, from 0), where the message's mark begins (opens) and where
    its text does (start, end), all in code points of `formatted`, end exclusive.
    Offsets come from a running sum, so a long conversation takes linear time.
    """
    head = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>\n"))
    parts = messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    whole = F.concat("head", "body", F.lit("<|end|>\n"))
    before = Window.partitionBy("conv_id").orderBy("message")
    placed = parts.select(
        "conv_id",
        "role",
        (F.row_number().over(before) - 1).alias("turn"),
        whole.alias("whole"),
        F.coalesce(F.sum(F.length(whole)).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("opens"),
        F.length("head").alias("head"),
        F.length("body").alias("body"),
    )
    start = F.col("opens") + F.col("head")
    mask = F.when(F.col("role") == learned, F.struct("turn", "opens", start.alias("start"), (start + F.col("body")).alias("end")))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("turn", "whole"))), lambda t: t["whole"]), "").alias("formatted"),
        F.sort_array(F.collect_list(mask)).alias("loss"),
    )


def turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a rendered conversation."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>\n", -1), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.regexp_extract(p, r"^<\|((?s).*?)\|>\n", 1)).alias("role"),
            unescape(F.regexp_replace(p, r"^<\|(?s).*?\|>\n", "")).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    pieces = F.split(formatted, r"(?<=<\|end\|>\n)", -1)
    cut = F.transform(
        loss,
        lambda s: unescape(
            F.substring(
                F.get(pieces, s["turn"]), (s["start"] - s["opens"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")
            )
        ),
    )
    return F.array_join(cut, "")


def digests(rendered: DataFrame) -> DataFrame:
    """Checksums of rendered conversations, read back from the rendering: turns, their texts, and the learned text."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rendered.select(
        "conv_id", "formatted", turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned")
    ).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
