import hashlib
import random
from collections import Counter, defaultdict

import pytest

from personlink.llm.turn_trie import turn_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, path string"


def plain_tree(conversations):
    """The same nodes from a table of all beginnings."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    ends = {node: ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)) for node, own in members.items()}
    return Counter(
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ends[node].encode()).hexdigest())
        for node, own in members.items()
    )


def built(spark, conversations, **options):
    rows = [(c, i, role, text, "own", "own") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return Counter(tuple(row) for row in turn_tree(spark.createDataFrame(rows, SCHEMA), ids, **options).collect())


@pytest.mark.parametrize("shard_turns", [1, 200_000])
def test_tree_equals_table_of_beginnings(spark, shard_turns):
    # Invented turns: few different ones, so that beginnings are shared, and one long conversation that many repeat.
    draw = random.Random(shard_turns)
    said = ["yes", "", "tell me more", "no  thanks"]
    conversations = {c: [(draw.choice("ua"), draw.choice(said)) for _ in range(draw.choice([0, 1, 2, 3, 6, 9]))] for c in range(1500)}
    long = [("u", f"step {i}") for i in range(120)]
    conversations |= {c: long[: 120 - c % 3] for c in range(2000, 2300)}
    assert built(spark, conversations, shard_turns=shard_turns) == plain_tree(conversations)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, "u", "first", "", ""), (1, 0, None, None, "", ""), (1, 0, None, None, "", ""), (None, 0, "u", "lost", "", ""), (2, 5, "u", "first", "", "")]
    found = Counter(tuple(row) for row in turn_tree(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == plain_tree({1: [("u", "first"), ("", ""), ("", "")], 2: [("u", "first")]})
    assert turn_tree(spark.createDataFrame([], SCHEMA)).count() == 0
