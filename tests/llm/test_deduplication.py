"""Repeated lines, passages and documents, against brute force over small texts made up for the test."""

import random
import re
from collections import Counter, defaultdict
from math import comb

from personlink.llm import near_duplicates as joins
from personlink.llm.near_duplicates import near_duplicates, one_of_each_class
from personlink.llm.repeated_windows import remove_repeats
from personlink.llm.site_spread import remove_boilerplate

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def passages(seed, n):
    draw = random.Random(seed)
    fresh = lambda k: [f"t{draw.randrange(10**6)}" for _ in range(k)]
    shared = [fresh(80) for _ in range(4)]
    texts = []
    for _ in range(n):
        words = fresh(draw.randrange(0, 90)) + draw.choice(shared)[draw.randrange(50) :] + fresh(draw.randrange(40))
        texts.append(" ".join(words))
        if draw.random() < 0.5:
            words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts


def test_repeated_windows_equal_brute_force(documents, odd_rows):
    rows = [(100 + i, text, "s") for i, text in enumerate(passages(1, 40))] + odd_rows
    split = [WORD.findall(text or "") for _, text, _ in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    expected = []
    for (doc_id, _, _), words in zip(rows, split, strict=True):
        gone = {i + k for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for k in range(35)}
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    result = remove_repeats(documents(rows))
    assert {"key", "n", "n_copies"} <= set(result.columns)
    found = [tuple(r) for r in result.select("doc_id", "n_words", "n_removed", "kept").collect()]
    assert Counter(found) == Counter(expected)


def test_near_duplicates_equal_brute_force(documents, odd_rows):
    rows = [(100 + i, text, "s") for i, text in enumerate(passages(2, 40))] + odd_rows
    sets = {}
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        if doc_id is not None:
            sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = defaultdict(set)
    for a in sets:
        for b in sets:
            if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b)

    def reach(start):
        found, left = {start}, [start]
        while left:
            new = links[left.pop()] - found
            found |= new
            left += new
        return min(found)

    result = {tuple(r) for r in near_duplicates(documents(rows)).collect() if r.doc_id is not None}
    assert result == {(i, reach(i), len(links[i])) for i in sets}
    kept = [r.doc_id for r in one_of_each_class(documents(rows)).select("doc_id").collect()]
    assert Counter(kept) == Counter([None, *{reach(i) for i in sets}])


def test_large_groups_of_near_copies_are_dealt_out(documents, monkeypatch):
    gather = joins.groups

    def small_groups(batches, keys):
        for group in gather(batches, keys):
            assert len(group) <= 45, "a task gathers a whole group"
            yield group

    monkeypatch.setattr(joins, "BLOCK", 10)
    monkeypatch.setattr(joins, "groups", small_groups)
    said = [f"said{i}" for i in range(100)]
    rows = [(i, " ".join([*said, f"end{i}"]), "s") for i in range(90)]
    assert {tuple(r) for r in near_duplicates(documents(rows)).collect()} == {(i, 0, 89) for i in range(90)}


def test_pairs_at_the_threshold_are_rarely_lost():
    equal = joins.THRESHOLD + (1 - joins.THRESHOLD) / 256  # values are compared by one byte
    chances, lost = {(0, False): 1.0}, 0.0  # by equal values so far, and whether a band is equal throughout
    for band in range(joins.BANDS):
        least, after = joins.least_matches((band + 1) * joins.ROWS, joins.THRESHOLD), Counter()
        for (matches, met), chance in chances.items():
            for k in range(joins.ROWS + 1):
                share = chance * comb(joins.ROWS, k) * equal**k * (1 - equal) ** (joins.ROWS - k)
                if matches + k < least:
                    lost += share
                else:
                    after[matches + k, met or k == joins.ROWS] += share
        chances = after
    lost += sum(chance for (_, met), chance in chances.items() if not met)
    assert lost < 1 / 120_000


def test_boilerplate_stays_once(documents, odd_rows):
    rows = [(100 + i, f"Own text {i}\n  Subscribe now \n\nmore {i}", f"site{i}") for i in range(12)]
    rows += [(200 + i, f"Only here {i}\nOn few sites", f"site{i % 9}") for i in range(18)]
    result = remove_boilerplate(documents(rows + odd_rows)).collect()
    assert len(result) == len(rows + odd_rows)
    texts = {r.doc_id: r.text for r in result}
    assert sum("Subscribe now" in (texts[100 + i]) for i in range(12)) == 1
    assert all(texts[200 + i] == f"Only here {i}\nOn few sites" for i in range(18))
    assert sorted(texts[100 + i] == f"Own text {i}\n\nmore {i}" for i in range(12)) == [False] + [True] * 11
    assert (texts[1], texts[2], texts[3]) == (None, "", " \n\t ")


def test_empty_tables(documents):
    empty = documents([(1, "x", "a")]).limit(0)
    for operator in (remove_repeats, near_duplicates, remove_boilerplate):
        assert operator(empty).collect() == []
