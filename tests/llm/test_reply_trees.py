"""Conversations as training texts. The chat turns are made up for the test."""

import random

from personlink.llm.reply_trees import format_trees, formatted_conversations, read_turns


def test_turns_without_conversation_id_are_one_conversation(spark):
    long_id = 2**53 + 1
    rows = [(conv_id, turn, role, f"said {turn}") for conv_id in (None, 7, long_id) for turn, role in enumerate(("user", "assistant", "user"))]
    result = formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in result} == {(None, 3, 6), (7, 3, 6), (long_id, 3, 6)}
    assert len(result) == 3


def best_branch(messages):
    """The texts from the root to the best leaf of one tree, by walking up from it."""
    parent = {m: p if p in {row[0] for row in messages} and p != m else None for m, p, *_ in messages}
    for start in sorted(parent):  # a circle opens at its smallest message
        seen, node = [], start
        while node is not None and node not in seen:
            seen.append(node)
            node = parent[node]
        if node is not None:
            circle = seen[seen.index(node) :]
            parent[min(circle)] = None
    leaves = [row for row in messages if row[0] not in parent.values()]
    node = max(leaves, key=lambda row: (row[2], row[0]))[0]
    said, path = {row[0]: row[3] for row in messages}, []
    while node is not None:
        path.append(said[node])
        node = parent[node]
    return path[::-1]


def test_best_branches_equal_walking_up_from_the_best_leaf(spark):
    # Made-up trees, many of them broken: messages answer themselves, missing ones or each other in a circle.
    draw = random.Random(6)
    trees = {t: [(m, draw.choice([None, m, 99, *range(12)]), draw.random(), f"{t}/{m}") for m in range(12)] for t in range(40)}
    trees[100] = [(1, 1, 0.0, "root"), (2, 1, 0.0, "answer")]
    trees[101] = [(m, m % 30 + 1, 0.0, str(m)) for m in range(1, 31)]
    rows = [(t, m, p, score, "user", text) for t, messages in trees.items() for m, p, score, text in messages]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double, role string, text string")
    found = {row.tree_id: [text for _, text in read_turns(row.formatted)] for row in format_trees(messages).collect()}
    assert found == {t: best_branch(messages) for t, messages in trees.items()}


def test_empty_table(spark):
    assert formatted_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
