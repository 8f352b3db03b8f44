"""Formatting conversations for training with a mask of what counts as loss.

Turns of a conversation are sorted, adjacent turns of one role share a block,
and the blocks are joined into one text:

    <|im_start|>role
    first text<|im_next|>second text<|im_end|>

Inside texts and roles every ``<|`` gets a backslash (``<\\|``), and one more
where backslashes stand there already, so that a text can never open or end a
turn and is read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|nl|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, *, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and its ``loss_spans``.

    ``turns`` has the columns conv_id, turn, role and text; others are left
    out. Rows are sorted by turn, then role and text; a null turn comes
    first, a null role or text is empty. Rows without a conv_id form one
    conversation. ``loss_spans`` gives start and end (characters, from 0) of
    every text by ``learn_from``, markers left out.
    """
    empty = F.lit("")
    told = turns.select(
        "conv_id", "turn",
        F.replace(escaped(F.coalesce("role", empty)), F.lit("\n"), F.lit(LINE)).alias("role"),
        escaped(F.coalesce("text", empty)).alias("text"),
        (F.coalesce("role", empty) == learn_from).alias("learned"),
    )
    chats = told.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "learned"))).alias("t"))

    def opened(turn: Column, i: Column) -> Column:
        """What stands before a turn's text: a marker between texts of one role, or a new block."""
        same = (i > 0) & (F.element_at("t", F.greatest(i, F.lit(1)))["role"] == turn["role"])
        fresh = F.concat(F.when(i > 0, F.lit(END)).otherwise(empty), F.lit(START), turn["role"], F.lit("\n"))
        return F.struct(F.when(same, F.lit(NEXT)).otherwise(fresh).alias("mark"), turn["text"].alias("text"),
                        turn["learned"].alias("learned"))

    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def passed(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["mark"])
        end = start + F.length(piece["text"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["learned"], F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return chats.select("conv_id", F.transform("t", opened).alias("pieces")).select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(END)).alias("formatted"),
        F.aggregate("pieces", state, passed, lambda done: done["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of role and text, as they went in."""
    blocks = F.split(formatted, r"<\|im_start\|>")
    blocks = F.slice(blocks, F.lit(2), F.size(blocks))

    def turns(block: Column) -> Column:
        role = F.replace(F.substring_index(block, "\n", 1), F.lit(LINE), F.lit("\n"))
        body = F.substring(block, F.instr(block, "\n") + 1, F.length(block))
        texts = F.split(F.substring(body, F.lit(1), F.length(body) - len(END)), r"<\|im_next\|>", -1)
        return F.transform(texts, lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order and without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read turns and loss text back, and return their sizes and SHA-256 digests."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        format_chats(turns)
        .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars"))
    )
