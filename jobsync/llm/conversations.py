"""Conversations out of reply trees, as training text with a loss mask.

Messages answer each other, so a tree of replies holds one conversation for each leaf.  The
paths are found by self-joins that double their reach each time: after k joins every leaf
knows its ancestors up to 2^k - 1 steps away, so a path of a thousand messages takes ten.
Paths are ranked by the mean score of their messages and the best of each tree are formatted.

Format: ``<|im_start|>role`` and a line end, the text, ``<|im_end|>`` and a line end.  In
roles and texts ``<|`` gains a bar (``<||``), and a line end in a role becomes ``<|line|>``,
so nothing in them can be taken for a mark, and ``unescaped`` restores them exactly.  The
result is a list of segments, each with whether the model learns from it (the texts of the
role ``assistant``), and their concatenation.

Defined results: null roles and texts count as empty; a message whose parent is missing or
null starts a tree; of replies in a circle none is returned; repeated rows need node ids of
their own.  One conversation is one row, so it must fit a task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsync.sinks import stage

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
LEARNT = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def paths(messages: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``node`` and ``up``, the steps from the leaf, for every message of every path."""
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    jumps = stage(nodes.join(known, ["tree", "parent"], "left_semi").select("tree", "node", F.col("parent").alias("to")), "replies_parents")
    reached = stage(nodes.join(jumps.select("tree", F.col("to").alias("node")), ["tree", "node"], "left_anti")
                    .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up")), "replies_paths")
    most = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < most and not jumps.isEmpty():
        further = reached.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("to").alias("node"), (F.col("up") + reach).alias("up"))
        reached = reached.union(stage(further, "replies_paths"))
        onward = jumps.select("tree", F.col("node").alias("to"), F.col("to").alias("end"))
        jumps = stage(jumps.join(onward, ["tree", "to"]).select("tree", "node", F.col("end").alias("to")), "replies_jumps")
        reach *= 2
    # A path that still goes on has met a circle.
    endless = jumps.select("tree", F.col("node").alias("leaf")) if reach >= most else jumps.limit(0).select("tree", F.col("node").alias("leaf"))
    return reached.join(endless, ["tree", "leaf"], "left_anti")


def chosen(walked: DataFrame, messages: DataFrame, most: int) -> DataFrame:
    """The paths with the best mean score of each tree, with their ``rank`` and ``score``."""
    scored = (walked.join(messages.select("tree", "node", "score"), ["tree", "node"])
              .groupBy("tree", "leaf").agg(F.coalesce(F.avg("score"), F.lit(0.0)).alias("score")))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)


def formatted(messages: DataFrame, most: int = 1) -> DataFrame:
    """The ``most`` best conversations of each tree of ``messages`` (tree, node, parent, role, text,
    score): ``tree``, ``leaf``, ``rank``, ``score``, ``segments`` (text, loss) and ``formatted``."""
    walked = stage(paths(messages), "replies_walked")
    texts = messages.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (walked.join(chosen(walked, messages, most), ["tree", "leaf"]).join(texts, ["tree", "node"])
             .groupBy("tree", "leaf", "rank", "score")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text"))).alias("turns")))
    piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        text, tail = escaped(turn["text"]), F.lit(END + "\n")
        return F.when(turn["role"] == LEARNT, F.array(piece(head, False), piece(text, True), piece(tail, False))).otherwise(
            F.array(piece(F.concat(head, text, tail), False)))

    return (turns.withColumn("segments", F.flatten(F.transform("turns", segments))).drop("turns")
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def parsed(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(unescaped(F.replace(F.substring(role, F.lit(len(START) + 1), F.length(role)), F.lit(LINE), F.lit("\n"))).alias("role"),
                        unescaped(F.substring(part, F.length(role) + 2, F.length(part))).alias("text"))

    parts = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learnt(segments: Column) -> Column:
    """All text that a model learns from, restored."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def chains(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as reply trees in which each row answers the one before."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.withColumn("node", F.row_number().over(order))
            .select(F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def digests(conversations: DataFrame) -> DataFrame:
    """Each conversation's training text in figures, read back from the text itself: turns, their
    digest, and the length and digest of what is learnt."""
    done = formatted(chains(conversations)).withColumn("turns", parsed(F.col("formatted"))).withColumn("learnt", learnt(F.col("segments")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
