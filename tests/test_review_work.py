"""Missed links, an even review queue and link probabilities, against plain models on made-up rows."""

import random
from collections import Counter

import numpy as np

from personlink.operators.standardize import standardize_sources, standardize_targets
from personlink.plans.review_work import balanced, likely_licences
from personlink.sources.tables import read_table
from tests.tables import write_tables


def test_even_queue_keeps_as_many_pairs_as_possible(spark):
    draw = random.Random(7)
    for held in ([12, 3, 0, 4, 7], [2, 2, 2], [0, 0, 9], [5]):
        owners = [f"rv-{i}" for i, n in enumerate(held) for _ in range(n)] + [None] * 4
        draw.shuffle(owners)
        pairs = spark.createDataFrame([(str(i), "x", owner) for i, owner in enumerate(owners)], "record_id string, license_id string, prev_reviewer string")
        dealt = balanced(pairs, spark.createDataFrame([(f"rv-{i}",) for i in range(len(held))], "reviewer string")).collect()
        assert sorted((r.record_id, r.prev_reviewer) for r in dealt) == sorted((str(i), o) for i, o in enumerate(owners))
        sizes = Counter(r.reviewer for r in dealt)
        least, larger = divmod(len(owners), len(held))
        assert sorted(sizes[f"rv-{i}"] for i in range(len(held))) == [least] * (len(held) - larger) + [least + 1] * larger
        most = sum(min(n, least) for n in held) + min(larger, sum(n > least for n in held))
        assert sum(r.reviewer == r.prev_reviewer for r in dealt) == most
    assert balanced(pairs, spark.createDataFrame([], "reviewer string")).count() == 0


def test_likely_licences(spark):
    folder = write_tables(
        spark,
        program_records=[{"record_id": "1", "individual_name": "Ada B Stone"}, {"record_id": "2", "individual_name": "Bo Lund", "individual_birthdate": "1900-01-01"}],
        license_records=[
            {"license_id": "A", "individual_name": "STONE, ADA"}, {"license_id": "A", "individual_name": "Ada Marsh"}, {"license_id": "A", "individual_name": "Ada Stone"},
            {"license_id": "B", "individual_name": "B Frost"}, {"license_id": "C", "individual_name": "Ada Frost", "profession": "LPN"},
            {"license_id": "D", "individual_name": "Bo Lund", "individual_birthdate": "1900-01-01"}, {"license_id": "E", "individual_name": "Eve Stone"},
            {"individual_name": "Ada Stone"},
        ],
        review_decisions=[{"record_id": "1", "license_id": "E", "decision": "non-match"}, {"record_id": "1", "license_id": "A", "decision": "unsure"}],
    )
    src, tgt, verdicts = (read_table(spark, folder, name) for name in ("program_records", "license_records", "review_decisions"))
    found = likely_licences(standardize_sources(src), standardize_targets(tgt), verdicts).collect()
    assert [tuple(row) for row in found] == [("1", "A", 1, 2)]
