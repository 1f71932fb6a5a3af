"""Turn event logs of conversations into formatted training text.

A conversation is the outcome of its events: ``message`` starts a turn, ``delta``
adds streamed text to it, ``edit`` replaces it and ``regenerate`` starts it anew.
An edit or a regeneration withdraws everything logged before it for its own turn
and for later turns. Each conversation's events are sorted by sequence number,
folded into final messages and rendered with turn markers. Control strings
inside texts are escaped, so a text can't end its turn or open another.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Strings that this or another common template gives a meaning.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNT = "assistant"


def _after_first(pattern: str) -> str:
    """``pattern`` between the first character and the rest of a control string."""
    firsts = sorted({c[0] for c in CONTROL})
    rests = {f: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == f) for f in firsts}
    return "|".join(pattern.format(first=re.escape(f), rest=rests[f]) for f in firsts)


def escape(text: Column) -> Column:
    r"""``text`` with a backslash after the first character of control strings:
    ``<s>`` becomes ``<\s>``, and ``<\s>`` becomes ``<\\s>``."""
    return F.regexp_replace(text, _after_first(r"(?<={first})(?=\\*(?:{rest}))"), r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _after_first(r"(?<={first})\\(?=\\*(?:{rest}))"), "")


def final_messages(events: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` as the events leave them.

    ``events`` has ``conv_id, seq, turn, kind, role, text``. A null text is empty,
    a null role an empty string; a role's line breaks become spaces. Events with
    equal ``seq`` count in the order of turn, kind and text.
    """
    order = ["seq", "turn", "kind", "text"]
    later = Window.partitionBy("conv_id").orderBy(*(F.desc(c) for c in order)).rowsBetween(Window.unboundedPreceding, -1)
    restart = F.min(F.when(F.col("kind").isin("edit", "regenerate"), F.col("turn"))).over(later)
    live = events.withColumn("restart", restart).where("restart is null or turn < restart")
    pieces = F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))))
    return (
        live.groupBy("conv_id", "turn")
        .agg(pieces.alias("pieces"))
        .select("conv_id", "turn", F.regexp_replace(F.col("pieces")[0]["role"], r"[\r\n]+", " ").alias("role"), F.array_join("pieces.text", "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """``(conv_id, formatted, turns)``: one training text per conversation.

    ``turns`` says where each turn stands in ``formatted``: ``at`` and ``size`` in
    characters, from 0, and ``loss_at`` and ``loss_size`` of the text to learn,
    which is that of assistant turns (size 0 for the others).
    """
    head = F.concat(F.lit(START), F.col("role"), F.lit("\n"))
    body = escape(F.col("text"))
    piece = F.concat(head, body, F.lit(f"{END}\n"))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    size = F.char_length("piece").cast("long")
    placed = (
        messages.select("conv_id", "turn", piece.alias("piece"), F.char_length(head).alias("head"), F.when(F.col("role") == LEARNT, F.char_length(body)).otherwise(0).alias("loss_size"))
        .withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)))
        .select("conv_id", F.struct("turn", "at", size.alias("size"), (F.col("at") + F.col("head")).alias("loss_at"), "loss_size", "piece").alias("t"))
    )
    turns = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return turns.select(
        "conv_id",
        F.array_join("t.piece", "").alias("formatted"),
        F.transform("t", lambda t: F.struct(t["at"], t["size"], t["loss_at"], t["loss_size"])).alias("turns"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """``(conv_id, formatted, messages, loss)`` from the output of ``render`` alone.

    ``messages`` has the ``role`` and ``text`` of each turn and ``loss`` the
    unescaped text under the loss mask."""
    parts = F.slice(F.split("formatted", re.escape(START)), F.lit(2), F.greatest(F.size("turns"), F.lit(1)))
    role = lambda p: F.substring_index(p, "\n", 1)
    text = lambda p: F.substring(p, F.char_length(role(p)) + 2, F.char_length(p) - F.char_length(role(p)) - 2 - len(END))
    masked = F.zip_with("parts", "turns", lambda p, t: F.substring(p, (t["loss_at"] - t["at"] - len(START) + 1).cast("int"), t["loss_size"]))
    return formatted.withColumn("parts", parts).select(
        "conv_id",
        "formatted",
        F.transform("parts", lambda p: F.struct(role(p).alias("role"), unescape(text(p)).alias("text"))).alias("messages"),
        F.array_join(F.transform(masked, unescape), "").alias("loss"),
    )
