"""Chat training texts from reply trees.

Messages point to the message they answer. Iterative self-joins on ids alone find
the path from the root to every leaf: each round doubles the length of the known
stretches, so a thread of n messages needs about log2(n) rounds. The best-scored
leaves of a tree are chosen, and the messages on each path become one conversation.

A turn reads ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed. A control
string inside a text gets a backslash after its first character, one more than it
had, so that the texts can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personlink.llm.shared import read_table, ship_package, written

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates; none is left bare inside a text.
CONTROL = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
BARE = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROL))
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    return BARE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[list[int]]]:
    """The formatted conversation and the character spans the loss covers: what the assistant says."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n", escape(text)
        if role == "assistant":
            spans.append([at + len(head), at + len(head) + len(body)])
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    plain = {"\\\\": "\\", "\\n": "\n"}
    return [(re.sub(r"\\\\|\\n", lambda m: plain[m[0]], unescape(role)), unescape(text)) for role, text in TURN.findall(formatted)]


def circles_opened(nodes: DataFrame, circled: DataFrame, longest: int) -> DataFrame:
    """``nodes`` in which the smallest message of every circle of replies answers none.

    ``circled`` holds ``tree_id, message_id`` of messages on circles of at most ``longest`` messages.
    """
    up = nodes.join(circled, ["tree_id", "message_id"], "left_semi").select("tree_id", "message_id", "parent_id", F.least("message_id", "parent_id").alias("least"))
    stride = 1
    while stride < longest:  # each message knows the least of the next `stride` above it
        above = up.select("tree_id", F.col("message_id").alias("parent_id"), F.col("parent_id").alias("up"), F.col("least").alias("least_above"))
        up = written(up.join(above, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("up").alias("parent_id"), F.least("least", "least_above").alias("least")), "circles")
        stride *= 2
    roots = up.filter("message_id = least").select("tree_id", "message_id", F.lit(True).alias("_root"))
    opened = nodes.join(roots, ["tree_id", "message_id"], "left").withColumn("parent_id", F.expr("if(_root, null, parent_id)"))
    return written(opened.select(*nodes.columns), "messages")


def best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """``tree_id, leaf, message_id, depth``: the messages on the paths to each tree's best leaves.

    ``messages`` has ``tree_id, message_id, parent_id, score``. Branches rank by the score of their leaf,
    then by its ``message_id``. Messages that answer themselves or a missing one are roots; where messages
    answer each other in a circle, the one with the smallest id is. Those without ``tree_id`` are one tree.
    """
    tree = F.struct("tree_id").alias("tree_id")  # joins match a missing id inside a struct
    parent = F.when(F.col("parent_id") != F.col("message_id"), F.col("parent_id")).alias("parent_id")
    nodes = written(messages.select(tree, "message_id", parent, "score"), "messages")
    paths = paths_to_leaves(nodes, paths_per_tree)
    return paths.select("tree_id.tree_id", "leaf", "message_id", "depth")


def paths_to_leaves(nodes: DataFrame, paths_per_tree: int) -> DataFrame:
    parents = nodes.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc_nulls_last("score"), F.desc("message_id")))
    leaves = nodes.join(parents, ["tree_id", "message_id"], "left_anti").withColumn("branch", rank).filter(F.col("branch") <= paths_per_tree)
    known = nodes.select("tree_id", "message_id")
    jumps = nodes.select("tree_id", "message_id", "parent_id").join(known.withColumnRenamed("message_id", "parent_id"), ["tree_id", "parent_id"])
    jumps = written(jumps.select("tree_id", "message_id", "parent_id"), "jumps")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("depth"))
    stride, largest = 1, None
    while not jumps.isEmpty():  # paths hold the last `stride` messages before each leaf; jumps lead `stride` messages up
        if stride >= 16 and largest is None:
            largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0]
        if largest and stride > largest:  # no tree is that deep
            circled = jumps.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
            return paths_to_leaves(circles_opened(nodes, circled, largest), paths_per_tree)
        hop = jumps.select("tree_id", "message_id", F.col("parent_id").alias("up"))
        longer = paths.join(hop, ["tree_id", "message_id"]).select("tree_id", "leaf", F.col("up").alias("message_id"), (F.col("depth") + stride).alias("depth"))
        paths = paths.unionByName(written(longer, "paths"))
        above = hop.select("tree_id", F.col("message_id").alias("parent_id"), F.col("up"))
        jumps = written(jumps.join(above, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("up").alias("parent_id")), "jumps")
        stride *= 2
    return paths


def format_trees(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """``tree_id, leaf, formatted, loss_spans`` for the best paths of every reply tree.

    ``messages`` has ``tree_id, message_id, parent_id, score, role, text``, ids unique within a tree. Null
    roles and texts are empty. Messages without ``tree_id`` are one tree, whose ``tree_id`` is null. Only the messages
    on a chosen path are brought together: a conversation is one row, so its size bounds memory.
    """
    ship_package(messages.sparkSession)
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    tree = F.struct("tree_id").alias("tree_id")
    chosen = best_paths(messages, paths_per_tree).select(tree, "leaf", "message_id", "depth")
    said = messages.select(tree, "message_id", role, text).join(chosen, ["tree_id", "message_id"])
    turns = F.sort_array(F.collect_list(F.struct("depth", "role", "text")), asc=False).alias("turns")

    def form(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [format_turns([(turn["role"], turn["text"]) for turn in turns]) for turns in batch["turns"]]
            yield pd.DataFrame({"tree_id": batch["tree_id"], "leaf": batch["leaf"], "formatted": [r[0] for r in rows], "loss_spans": [r[1] for r in rows]})

    paths = said.groupBy("tree_id", "leaf").agg(turns).select(F.col("tree_id.tree_id").cast("string").alias("tree_id"), "leaf", "turns")
    formed = paths.mapInPandas(form, "tree_id string, leaf long, formatted string, loss_spans array<array<long>>")
    return formed.withColumn("tree_id", F.col("tree_id").cast("long"))  # pandas would round long ids beside a null


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say, with digests of all turns and of the text under the loss."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for tree_id, text, spans in zip(batch["tree_id"], batch["formatted"], batch["loss_spans"], strict=True):
                turns, learned = read_turns(text), "".join(unescape(text[a:b]) for a, b in spans)
                rows.append((tree_id, len(turns), sha("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned), sha(learned), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    named = formatted.withColumn("tree_id", F.col("tree_id").cast("string"))
    read = named.mapInPandas(digest, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return read.withColumn("conv_id", F.col("conv_id").cast("long"))


def threads(conversations: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id, turn, role, text``) as reply trees in which every turn answers the one before."""
    order = Window.partitionBy("tree_id").orderBy("turn", "role", "_text")
    numbered = conversations.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text", F.xxhash64("text").alias("_text"))
    placed = numbered.withColumn("message_id", F.row_number().over(order).cast("long"))
    return placed.select("tree_id", "message_id", (F.col("message_id") - 1).alias("parent_id"), F.lit(0.0).alias("score"), "role", "text")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    return read_back(format_trees(threads(conversations)))
