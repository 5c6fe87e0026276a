"""One-to-one matching, links under verdicts and as of a time, status periods, reviewers' load and outcomes."""

import random
from datetime import date, datetime
from statistics import median

import pytest

from personlink.operators import link as L
from personlink.operators.ordering import exact_median
from personlink.operators.standardize import standardize_sources, standardize_targets
from personlink.plans.reviews import review_load
from personlink.sources.tables import read_table
from tests.tables import write_tables


def tables_of(spark, **rows):
    folder = write_tables(spark, **rows)
    return [read_table(spark, folder, name) for name in rows]


def in_sequence(pairs):
    """Pairs one after another, the best first."""
    left, right, taken = set(), set(), set()
    for s, t, points in sorted(pairs, key=lambda pair: (-pair[2], pair[0], pair[1])):
        if s not in left and t not in right:
            left.add(s)
            right.add(t)
            taken.add((s, t, points))
    return taken


def pair_sets():
    draw = random.Random(5)
    yield [(i, j, 100 - i - j) for i in range(12) for j in (i, i + 1)]  # each pair waits for the one before
    yield [(i, 100 - j, 70) for i in range(40) for j in range(30)]  # namesakes
    yield [(i, j, 70 + (i == j) * 30) for i in range(20) for j in range(15)] + [(i, 99, 80) for i in range(5)]
    yield list({(draw.randrange(60), draw.randrange(60)): 0 for _ in range(400)})
    yield []


NAMES = ["Ada Stone", "Ada Stones", "Bo Lund", "Bo Q Lund", "Cy Marsh", None]


def people(draw, n, **own):
    return [
        {"individual_name": draw.choice(NAMES), "individual_birthdate": draw.choice(["1990-01-02", "1991-03-04", None]), "individual_gender": draw.choice("FM"),
         "profession": draw.choice(["RN", "LPN"])} | {name: make(i) for name, make in own.items()}
        for i in range(n)
    ]


def scored(src, tgt):
    """All pairs that reach the threshold."""
    return {(r.src_row_no, r.tgt_row_no): r.match_score for r in L.similarity_join(standardize_sources(src), standardize_targets(tgt)).collect()}


def best(pairs, allowed):
    found = {}
    for (s, t), score in sorted(pairs.items(), key=lambda pair: (-pair[1], pair[0][1])):
        if allowed(s, t):
            found.setdefault(s, t)
    return found


def test_review_load(spark):
    def at(hour):
        return datetime(2022, 1, 1, hour)

    given = [("1", "a", 1), ("1", "a", 1), ("1", "b", 3), ("2", "a", 5), ("2", "a", 8), ("3", "c", 1)]
    said = [("1", "a", 0), ("1", "a", 4), ("1", "a", 6), ("2", "a", 9), ("2", "d", 9)]
    assigned, decided = tables_of(
        spark, review_assignments=[{"record_id": i, "license_id": "x", "reviewer": r, "assigned_at": at(h)} for i, r, h in given],
        review_decisions=[{"record_id": i, "license_id": "x", "reviewer": r, "decided_at": at(h)} for i, r, h in said],
    )
    queue = spark.createDataFrame([("1", "x"), ("1", "x"), ("3", "x"), ("9", "x"), (None, "x")], "record_id string, license_id string")
    rows = {tuple(row) for row in review_load(queue, assigned, decided).collect()}
    assert rows == {("a", 0, 3, 3.0), ("b", 2, 0, None), ("c", 1, 0, None), ("d", 0, 0, None), (None, 2, 0, None)}


def test_exact_median(spark):
    draw = random.Random(4)
    values = [(draw.choice("abc"), draw.choice([None, *range(9)])) for _ in range(200)] + [("d", 3), ("e", None)]
    found = {row.g: row.median for row in exact_median(spark.createDataFrame(values, "g string, v int"), ["g"], "v").collect()}
    assert found == {g: median(v for own, v in values if own == g and v is not None) for g in "abcd"}
