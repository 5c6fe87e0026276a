"""The tree of all conversation beginnings, from double-array tries over prefix shards.

Conversations with the same turns are first counted as one sequence. The distinct sequences are
sorted by their turns and dealt out by ranges, so each stretch of them, a prefix shard, holds
whole subtrees whatever the turns' frequency. Every shard packs its sequences into a trie of two
arrays over dense turn ids: the child of node ``s`` by turn ``c`` lies at ``BASE[s] + c``, where
``CHECK`` names ``s`` as its parent. Only nodes on the way to a shard's first and last sequence may
continue in other shards; their counts are added up over all shards, the others are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from personlink.llm.shared import ship_package, words, written

#: Turns packed into one trie.
SHARD_TURNS = 200_000
FREE, ROOT = -1, -2
#: Places tried for a node's children before later searches begin further on.
CROWDED = 64

SHARD_NODES = pa.schema(
    [
        ("shard", pa.string()),  # the shard's first sequence
        ("path", pa.string()),  # for nodes shared with other shards: the sequence they lead to
        ("counted", pa.bool_()),  # false where such a node repeats one of the shard's other path
        ("node", pa.string()),  # digest of the turns up to here, for shared nodes and ends
        ("parent", pa.string()),  # the same of the parent, if that is shared
        *[(name, pa.int64()) for name in ("parent_conv_id", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "n_words")],
    ]
)


class DoubleArray:
    """A trie packed into BASE and CHECK."""

    def __init__(self) -> None:
        self.base, self.check, self.free = [0], [ROOT], 1

    def add_children(self, node: int, codes: list[int]) -> int:
        """Places the node's children by turns ``codes`` and returns its base."""
        least, reach, slot, tries, check = min(codes), max(codes), self.free, 0, self.check
        while True:
            missing = slot + reach - least + 1 - len(check)
            if missing > 0:
                check += [FREE] * missing
                self.base += [0] * missing
            base = slot - least
            if check[slot] == FREE:
                if all(check[base + code] == FREE for code in codes):
                    break
                tries += 1
                if tries % CROWDED == 0:
                    self.free = slot
            slot += 1
        for code in codes:
            check[base + code] = node
        self.base[node] = base
        while self.free < len(check) and check[self.free] != FREE:
            self.free += 1
        return base


def packed(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, list[np.ndarray], np.ndarray]:
    """The trie of sorted sequences, its nodes by depth, and the node at which each sequence ends."""
    trie, levels = DoubleArray(), [np.zeros(1, "int64")]
    at, active = np.zeros(len(starts), "int64"), np.flatnonzero(lengths > 0)
    while len(active):
        depth, node = len(levels) - 1, at[active]
        code = codes[starts[active] + depth]
        new_node = np.r_[True, node[1:] != node[:-1]]
        new_child = np.flatnonzero(new_node | np.r_[True, code[1:] != code[:-1]])
        first = np.flatnonzero(new_node)
        of_node = np.split(code[new_child], np.searchsorted(new_child, first[1:]))
        bases = [trie.add_children(parent, own.tolist()) for parent, own in zip(node[first].tolist(), of_node, strict=True)]
        at[active] = np.repeat(bases, np.diff(np.r_[first, len(active)])) + code
        levels.append(at[active[new_child]])
        active = active[lengths[active] > depth + 1]
    return trie, levels, at


def way_down(parent: np.ndarray, node: int) -> list[int]:
    """The nodes from the root to ``node``."""
    way = []
    while node >= 0:
        way.append(node)
        node = int(parent[node])
    return way[::-1]


def shard_nodes(shard: pa.Table) -> pa.Table:
    """All nodes of the trie over ``seq, keys, n_words, n_convs, conv_id``, which are sorted by ``keys``."""
    keys, ends = shard["keys"].combine_chunks(), shard["seq"].to_pylist()
    turns, lengths = keys.flatten(), keys.value_lengths().to_numpy().astype("int64")
    starts = np.cumsum(lengths) - lengths
    by_depth = np.argsort(np.arange(len(turns)) - np.repeat(starts, lengths), kind="stable")
    codes = np.empty(len(turns), "int64")  # numbered by depth, so that siblings mostly get neighbouring ids
    codes[by_depth] = turns.take(pa.array(by_depth)).dictionary_encode().indices.to_numpy()
    trie, levels, at = packed(codes, starts, lengths)
    parent, base = np.asarray(trie.check), np.asarray(trie.base)
    size = len(parent)

    depth, n_words = np.zeros(size, "int64"), np.zeros(size, "int64")
    words_of = np.zeros(len(turns) + 1, "int64")
    words_of[codes] = shard["n_words"].combine_chunks().flatten().to_numpy()
    for d, nodes in enumerate(levels[1:], 1):
        depth[nodes], n_words[nodes] = d, words_of[nodes - base[parent[nodes]]]

    digest, path = np.full(size, None, object), np.full(size, None, object)
    digest[at] = ends
    repeats = []
    for i in sorted({0, len(ends) - 1}):  # nodes on these two ways may have more sequences in other shards
        so_far = hashlib.md5(usedforsecurity=False)
        for node, key in zip(way_down(parent, int(at[i])), ["", *keys[i].as_py()], strict=True):
            so_far.update(key.encode())
            digest[node] = so_far.hexdigest()
            if path[node] is None:
                path[node] = ends[i]
            else:
                repeats.append({"shard": ends[0], "path": ends[i], "counted": False, "node": digest[node], "depth": int(depth[node])})
    shared = np.array([p is not None for p in path])

    n_convs, conv_id = np.zeros(size, "int64"), np.full(size, np.iinfo("int64").max)
    n_convs[at], conv_id[at] = shard["n_convs"].to_numpy(), shard["conv_id"].to_numpy()
    n_children, n_leaves, saved = (np.zeros(size, "int64") for _ in range(3))
    for nodes in reversed(levels):
        final, above = nodes[~shared[nodes]], parent[nodes]
        n_leaves[final] += n_children[final] == 0
        saved[final] += (n_convs[final] - 1) * n_words[final]
        if above[0] >= 0:
            np.add.at(n_children, parent[final], 1)
            np.minimum.at(conv_id, above, conv_id[nodes])
            for total in (n_convs, n_leaves, saved):
                np.add.at(total, above, total[nodes])

    nodes = np.concatenate(levels)
    above = np.maximum(parent[nodes], 0)
    orphan = shared[above] | (nodes == 0)  # the parent's smallest conversation is not known here
    found = pa.table(
        {
            "shard": pa.array([ends[0]] * len(nodes)), "path": pa.array(path[nodes], pa.string()), "counted": pa.array([True] * len(nodes)),
            "node": pa.array(digest[nodes], pa.string()), "parent": pa.array(np.where((nodes > 0) & shared[above], digest[above], None), pa.string()),
            "parent_conv_id": pa.array(conv_id[above], mask=orphan), "depth": depth[nodes], "conv_id": conv_id[nodes], "n_convs": n_convs[nodes],
            "n_children": n_children[nodes], "n_leaves": n_leaves[nodes], "saved_tokens": saved[nodes], "n_words": n_words[nodes],
        },
        SHARD_NODES,
    )
    return pa.concat_tables([found, pa.Table.from_pylist(repeats, SHARD_NODES)])


def shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one trie after another, each over sequences of about ``shard_turns`` turns."""
    waiting, n_turns = [], 0
    for batch in batches:
        for start in range(0, len(batch), 100):
            waiting.append(batch.slice(start, 100))
            n_turns += len(waiting[-1]["keys"].flatten())
            if n_turns >= shard_turns:
                yield from shard_nodes(pa.Table.from_batches(waiting)).to_batches()
                waiting, n_turns = [], 0
    if sum(map(len, waiting)):
        yield from shard_nodes(pa.Table.from_batches(waiting)).to_batches()


def sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, seq, keys, n_words``: each conversation's turns in order, as digests, and a digest of them all."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    said = F.when(F.col("is_turn"), F.struct("turn", key.alias("key"), F.size(words(text)).cast("long").alias("n_words")))
    ordered = turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
    return ordered.select("conv_id", F.md5(F.array_join("said.key", "").cast("binary")).alias("seq"), F.col("said.key").alias("keys"), F.col("said.n_words").alias("n_words"))


def end_digests(members: DataFrame) -> DataFrame:
    """``node, ends_sha256`` over the ascending ids of the conversations with the same ``seq``.

    The ids of one sequence are joined in pieces by many tasks; only the pieces meet in one, which reads them in turn.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            pieces = rows.groupby("seq", sort=False)["conv_id"].agg(["first", lambda ids: ",".join(map(str, ids))]).reset_index()
            yield pa.RecordBatch.from_pandas(pieces.set_axis(["seq", "first", "ids"], axis=1), preserve_index=False)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seq, so_far = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["seq"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if own == seq:
                    so_far.update(b",")
                else:
                    if seq is not None:
                        done.append((seq, so_far.hexdigest()))
                    seq, so_far = own, hashlib.sha256()
                so_far.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])
        if seq is not None:
            yield pa.RecordBatch.from_arrays([pa.array([seq]), pa.array([so_far.hexdigest()])], ["node", "ends_sha256"])

    ranged = members.select("seq", "conv_id").repartitionByRange("seq", "conv_id").sortWithinPartitions("seq", "conv_id")
    pieces = ranged.mapInArrow(join, "seq string, first long, ids string")
    return pieces.repartition("seq").sortWithinPartitions("seq", "first").mapInArrow(digest, "node string, ends_sha256 string")


def merged(nodes: DataFrame) -> DataFrame:
    """The nodes that several shards may share, with their counts over all shards."""
    sums = [F.sum(F.when(F.col("counted"), F.col(c))).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    once = nodes.groupBy("node").agg(*sums, F.min("conv_id").alias("conv_id"), F.max("n_words").alias("n_words"), F.max("parent").alias("parent"), F.min("path").alias("home"), F.max("depth").alias("depth"))
    children = once.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("_shared"))
    once = once.join(children, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("_shared", F.lit(0))).drop("_shared")
    once = written(once.withColumn("_saved", (F.col("n_convs") - 1) * F.col("n_words")).withColumn("_leaf", (F.col("n_children") == 0).cast("long")), "shared-nodes")

    # What shared nodes add to those above them: each counts on one path only, from its end upwards.
    at_home = F.when(F.col("path") == F.col("home"), 1).otherwise(0)
    upwards = Window.partitionBy("path").orderBy(F.desc("depth"))
    on_paths = nodes.select("path", "node").distinct().join(once.select("node", "home", "depth", "_saved", "_leaf"), "node")
    passed = on_paths.select("node", *[F.sum(at_home * F.col(c)).over(upwards).alias(c) for c in ("_saved", "_leaf")])
    added = passed.groupBy("node").agg(F.sum("_saved").alias("_saved"), F.sum("_leaf").alias("_leaf"))
    total = once.drop("_saved", "_leaf").join(added, "node")
    return total.withColumns({"saved_tokens": F.col("saved_tokens") + F.col("_saved"), "n_leaves": F.col("n_leaves") + F.col("_leaf")}).drop("_saved", "_leaf", "home", "n_words")


def turn_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns go by ``turn``, null first, and by content
    where it is equal. Null roles and texts are empty. ``conversations`` may name by ``conv_id`` further ones, without turns.
    Rows without ``conv_id`` are left out; a table without conversations has no rows. A conversation's turns are
    one row of digests, 33 bytes each, which bounds its length by memory; all else is dealt out evenly.

    A node's members are the conversations that begin with it. Columns: ``conv_id`` (smallest member), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes from here on),
    ``saved_tokens`` (words that need not be read again if shared beginnings are read once, from here on) and
    ``ends_sha256`` (over the ids of members that end here).
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", "turn", "role", "text", F.lit(True).alias("is_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")), allowMissingColumns=True)
    members = written(sequences(rows), "sequences")
    distinct = members.groupBy("seq", "keys", "n_words").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    in_order = distinct.repartitionByRange("keys").sortWithinPartitions("keys")
    ddl = ", ".join(f"{f.name} {({pa.int64(): 'long', pa.bool_(): 'boolean'}).get(f.type, 'string')}" for f in SHARD_NODES)
    nodes = written(in_order.mapInArrow(lambda batches: shards(batches, shard_turns), ddl), "trie-nodes")

    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    on_paths = nodes.filter(F.col("path").isNotNull())
    shared = written(merged(on_paths), "merged-nodes")
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    final = nodes.filter(F.col("path").isNull())
    below_final = final.filter(F.col("parent").isNull())
    met = on_paths.filter("counted").select("shard", F.col("node").alias("parent")).join(above, "parent")
    below_shared = final.filter(F.col("parent").isNotNull()).drop("parent_conv_id").join(met, ["shard", "parent"])
    every = shared.join(above, "parent", "left").select(columns).unionByName(below_final.select(columns)).unionByName(below_shared.select(columns))

    ending = every.filter(F.col("node").isNotNull()).join(end_digests(members), "node", "left")
    passing = every.filter(F.col("node").isNull()).withColumn("ends_sha256", F.lit(None).cast("string"))
    none = F.sha2(F.lit("").cast("binary"), 256)
    return ending.unionByName(passing).withColumn("ends_sha256", F.coalesce("ends_sha256", none)).drop("node")
