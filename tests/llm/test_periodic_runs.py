import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from personlink.llm.periodic_runs import collapse_runs, runs_of, strongest_runs


def plain_runs(said):
    """All runs by comparing the words at every distance."""
    found = []
    for q in range(1, len(said) // 4 + 1):
        i = 0
        while i + q < len(said):
            j = i
            while j + q < len(said) and said[j] == said[j + q]:
                j += 1
            length = j - i + q
            shorter = any(said[i : i + length - p] == said[i + p : i + length] for p in range(1, q))
            if j > i and length >= max(6, 4 * q) and not shorter:
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


pieces = st.lists(st.tuples(st.lists(st.integers(0, 4), min_size=1, max_size=9), st.integers(1, 60)), max_size=5)


@settings(max_examples=400, deadline=None)
@given(pieces, pieces)
def test_runs_equal_those_of_comparing_every_distance(first, second):
    texts = [[word for piece, length in text for word in (piece * 60)[:length]] for text in (first, second)]
    names, owner = np.array(texts[0] + texts[1], "int64"), np.repeat([0, 1], [len(t) for t in texts])
    expected = plain_runs(texts[0]) + [(start + len(texts[0]), length, q) for start, length, q in plain_runs(texts[1])]
    assert [tuple(run) for run in runs_of(names, owner).tolist()] == expected


def test_documents_keep_the_first_period(documents, odd_rows):
    made = [(20, "so it goes on and on and on and on and on and so", "a"), (21, "ha  " * 9, "a"), (22, "x y " * 40_000 + "end", "a")]
    docs = documents(odd_rows + made)
    found = {(r.doc_id, r.text): r for r in collapse_runs(docs.withColumnRenamed("key", "runs")).collect()}
    for (_, text), row in found.items():
        said = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(said) < 1000:
            assert [tuple(run) for run in row.runs] == plain_runs(said)
    assert found[20, made[0][1]].collapsed == "so it goes on and so"
    assert found[22, made[2][1]].collapsed == "x y end"
    assert "n_copies" in next(iter(found.values())).asDict()


def test_strongest_run(documents):
    text = "a b a b a b a b c c c c c c d d d d d d"
    row = strongest_runs(documents([(1, text, "a"), (2, None, "a")])).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 3, 8, 6, 1, 6000)
    assert row[1][:6] == (2, 0, None, None, None, None)
    assert strongest_runs(documents([])).count() == 0
