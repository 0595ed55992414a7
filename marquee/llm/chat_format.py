"""Conversations as training text, with a mask for the words a model should learn to say.

A conversation's turns are collected as structs, sorted, and joined with Spark expressions alone.
Adjacent turns of one role share a message. The template's control strings, and those of other
common chat templates, are escaped inside texts: a backslash after the first character takes their meaning
away, and one more backslash is added where some stand already, so every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, NEXT, END = "<|start|>", "<|says|>", "<|next|>", "<|end|>"

#: What follows the first character of a control string: of this template, or of others that models know.
_REST = r"(?=\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _REST, r"$1$2")


def formatted_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into structs (``text``, ``learn``); the mask is true for the texts of
    ``learn_role`` alone, not for the control strings around them. Turns are sorted by number, then role, then
    text, NULL first; repeated rows are turns of their own. A NULL role or text counts as empty, and turns without a
    conversation id form one conversation. A conversation is one value of the result, so one task
    has to hold it.
    """
    said = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def pieces(turn: Column, at: Column) -> Column:
        before = F.when(at > 0, F.get("turns", at - 1)["role"])
        opening = F.concat(F.when(at > 0, F.lit(END)).otherwise(F.lit("")), F.lit(START), escaped(turn["role"]), F.lit(SAYS))
        control = F.when(before == turn["role"], F.lit(NEXT)).otherwise(opening)
        return F.array(F.struct(control.alias("text"), F.lit(False).alias("learn")),
                       F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == learn_role).alias("learn")))

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")))
    segments = F.concat(F.flatten(F.transform("turns", pieces)), closing)
    return (chats.select("id", segments.alias("segments"))
            .select(F.col("id").alias(id_col), F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments"))


def parsed_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made of."""
    messages = F.filter(F.split(formatted, r"<\|start\|>|<\|end\|>"), lambda m: F.contains(m, F.lit(SAYS)))

    def turns(message: Column) -> Column:
        role, texts = F.substring_index(message, SAYS, 1), F.substring_index(message, SAYS, -1)
        return F.transform(F.split(texts, r"<\|next\|>"), lambda text: F.struct(
            unescaped(role).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def chat_digests(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Figures read back from formatted conversations, to check them against their source.

    ``turns_sha256`` covers role, newline, text and newline of every turn; ``loss_sha256`` all text under
    the mask. Lengths count characters.
    """
    turns = parsed_turns(F.col("formatted"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescaped(s["text"])), "")
    return (chats.select(id_col, turns.alias("turns"), learned.alias("learned"), F.length("formatted").cast("long").alias("chars"))
            .select(id_col, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                                        ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.col("chars").alias("formatted_chars")))
