"""Conversations as training texts: paths of reply trees in a chat template.

Messages point to the message they answer.  Self-joins that double their reach
list the messages of every path from a root to a leaf.  The paths of a tree are
ranked by score, and each chosen path becomes one text with its loss mask.

A turn is written as ``<|role|>``, the role, a line break, the message and
``<|end|>``.  In roles and messages a backslash becomes ``\\e`` and the first
character of ``<|`` becomes ``\\l``, so no message can imitate the template and
:func:`read_conversations` restores every character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wheelyard.session import cut_lineage

TURN, END = "<|role|>", "<|end|>"


def escape(text: Column) -> Column:
    """Message text that holds no control string."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\e")), F.lit("<|"), F.lit("\\l|"))


def unescape(text: Column) -> Column:
    """Inverse of :func:`escape`."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\e"), F.lit("\\"))


def reply_chain(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Linear conversations as a tree: every message answers the one before it.

    Adds (node, parent).  Messages follow their turn, null first; ties follow role and text.
    """
    order = Window.partitionBy(conv_col).orderBy(turn_col, "role", "text")
    return rows.withColumn("node", F.row_number().over(order).cast("long")).withColumn(
        "parent", F.when(F.col("node") > 1, F.col("node") - 1))


def paths(messages: DataFrame) -> DataFrame:
    """(conv, leaf, node, up) for every message between a leaf and its root; ``up`` is the distance from the leaf.

    ``messages`` has (conv, node, parent).  A parent that does not exist makes
    a root.  Messages whose parents form a circle have no root and no leaf of
    their own, and are in no path.
    """
    known = messages.select("conv", F.col("node").alias("parent")).distinct()
    jump = cut_lineage(messages.join(known, ["conv", "parent"], "left_semi").select("conv", "node", F.col("parent").alias("to")).distinct())
    leaves = messages.select("conv", "node").distinct().join(
        jump.select("conv", F.col("to").alias("node")), ["conv", "node"], "left_anti")
    # jumps over 1, 2, 4, ... messages, until no path is so long
    jumps, most = [jump], messages.groupBy("conv").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 1
    while 2 ** len(jumps) < most:
        last = jumps[-1]
        jumps.append(cut_lineage(last.join(last.select("conv", F.col("node").alias("to"), F.col("to").alias("far")), ["conv", "to"])
                                 .select("conv", "node", F.col("far").alias("to"))))
    found = leaves.select("conv", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up"))
    for i in reversed(range(len(jumps))):
        # written in every pass: each one uses the paths so far twice
        found = cut_lineage(found.unionByName(found.join(jumps[i], ["conv", "node"]).select(
            "conv", "leaf", F.col("to").alias("node"), (F.col("up") + 2 ** i).alias("up"))))
    return found


def format_conversations(messages: DataFrame, conv_col: str = "conv_id", best: int = 1) -> DataFrame:
    """The ``best`` paths of every conversation by mean score: (``conv_col``, path, formatted, loss_mask).

    ``messages`` has (``conv_col``, node, parent, role, text) and optionally a
    score; null scores count as 0.  ``path`` is the rank, ties to the smaller
    leaf.  ``loss_mask`` lists start (from 0) and length, in characters, of
    every message by an assistant.  Null roles and texts count as empty.
    Messages that repeat a node of a conversation follow each other in order
    of role and text.  Messages without a conversation form one of their own.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)) if "score" in messages.columns else F.lit(0.0)
    rows = cut_lineage(messages.select(
        F.struct(F.col(conv_col).isNull().alias("none"), F.coalesce(F.col(conv_col), F.lit(0)).alias("id")).alias("conv"), "node", "parent",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), score.alias("score")))
    walked = paths(rows)
    scores = walked.join(rows.groupBy("conv", "node").agg(F.avg("score").alias("score")), ["conv", "node"]).groupBy(
        "conv", "leaf").agg(F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("conv").orderBy(F.desc("score"), "leaf"))
    chosen = scores.withColumn("path", rank).where(F.col("path") <= best)
    turns = walked.join(chosen.select("conv", "leaf", "path"), ["conv", "leaf"]).join(rows.drop("score"), ["conv", "node"])
    ordered = turns.groupBy("conv", "path").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("up")).alias("at"), "role", "text"))).alias("turns"))
    head = F.transform("turns", lambda t: F.concat(F.lit(TURN), F.replace(escape(t["role"]), F.lit("\n"), F.lit("\\n")), F.lit("\n")))
    body = F.transform("turns", lambda t: escape(t["text"]))
    parts = ordered.select("conv", "path", F.arrays_zip(head.alias("head"), body.alias("body"), F.col("turns.role").alias("role")).alias("parts"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("mask"))

    def step(done: Column, part: Column) -> Column:
        begin, length = done["at"] + F.length(part["head"]), F.length(part["body"]).cast("long")
        return F.struct((begin + length + len(END)).alias("at"), F.when(part["role"] == "assistant", F.concat(
            done["mask"], F.array(F.struct(begin.alias("start"), length.alias("length"))))).otherwise(done["mask"]).alias("mask"))

    return parts.select(
        F.when(~F.col("conv.none"), F.col("conv.id")).alias(conv_col), "path",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", start, step, lambda done: done["mask"]).alias("loss_mask"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role, text) and ``loss_text``, both read back from the formatted text and its mask."""
    pieces = F.filter(F.split("formatted", F.lit(r"<\|end\|>")), lambda p: p != "")
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.replace(F.substring_index(F.substring(p, len(TURN) + 1, 1 << 30), "\n", 1), F.lit("\\n"), F.lit("\n"))).alias("role"),
        unescape(p.substr(F.locate("\n", p) + 1, F.length(p))).alias("text")))
    masked = F.transform("loss_mask", lambda m: unescape(
        F.col("formatted").substr((m["start"] + 1).cast("int"), m["length"].cast("int"))))
    return formatted.withColumn("turns", turns).withColumn("loss_text", F.array_join(masked, ""))


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Digests of what a reader of the formatted conversations gets back, for comparing them with their source."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(formatted).select(
        conv_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
