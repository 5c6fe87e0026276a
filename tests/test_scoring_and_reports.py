"""Pair scoring cases, whole-table link rules, report order and writing."""

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from personlink.config import LinkSettings
from personlink.operators import link as L
from personlink.operators import report as R
from personlink.operators.ordering import global_rank, rank_within
from personlink.operators.standardize import standardize


def _people(spark, rows):
    """rows: (row_no, id, name, birthdate, gender)."""
    df = spark.createDataFrame(
        rows,
        "row_no long, pid string, individual_name string, individual_birthdate string, individual_gender string",
    )
    return standardize(df, "pid", profession_col=None)


SCORE_CASES = [
    # source, target, name score, (date+gender, date only, gender only)
    ("ada stone", "ada stone", 100.0, (100.0, 90.0, 70.0)),
    ("ada stne", "ada stone", 84.4, (90.64, 80.64, 60.64)),
    ("ada lee stone", "ada stone", 86.4, (91.84, 81.84, 61.84)),
    ("ada ann stone", "ada stone", 96.4, (97.84, 87.84, 67.84)),
    ("eva stone", "ada stone", 65.5, (79.30, 69.30, 49.30)),
    ("stone, ada", "ada stone", 20.0, (52.0, 42.0, 22.0)),
    ("ada ann featherstone,", "ada ann featherstone", 98.4, (99.04, 89.04, 69.04)),
]


@pytest.mark.parametrize("src,tgt,name,overall", SCORE_CASES)
def test_score_cases(spark, src, tgt, name, overall):
    s = _people(spark, [(1, "s", src, "1990-01-01", "f")])
    agreements = [("1990-01-01", "f"), ("1990-01-01", "m"), ("1991-01-01", "f")]
    t = _people(spark, [(i, "t", tgt, d, g) for i, (d, g) in enumerate(agreements)])
    sp = s.select(*[F.col(c).alias("s_" + c) for c in L.PAIR_COLUMNS])
    tp = t.select(*[F.col(c).alias("t_" + c) for c in L.PAIR_COLUMNS])
    scored = L.score_pairs(sp.join(tp, F.lit(True))).orderBy("t_row_no").collect()
    assert [r["name10"] / 10 for r in scored] == [name] * 3
    assert tuple(r["match_score"] for r in scored) == overall


def _links(spark, src_rows, tgt_rows, settings=LinkSettings()):
    links = L.link(_people(spark, src_rows), _people(spark, tgt_rows), settings)
    return {r["src_row_no"]: (r["tgt_row_no"], r["match_score"]) for r in links.collect()}


def test_whole_table_rules(spark):
    tgt = [
        (10, "T10", "Ada Stone", "1990-01-01", "Female"),
        (11, "T11", "ada  stone", "1990-01-01", "female"),
        (12, "T12", "Bo Lund", None, "Male"),
        (13, "T13", "Cy Moss", "1980-05-05", "Male"),
    ]
    src = [
        (1, "S1", "Dr. Ada Stone", "01/01/1990", " FEMALE "),  # exact, tie -> earliest target
        (2, "S2", "Dr. Ada Stone", "01/01/1990", " FEMALE "),  # repeated row links too
        (3, "S3", "Bo Lund", None, "male"),  # both dates missing: fuzzy at 70, not exact
        (4, "S4", "Cy Moss", "1970-01-01", "male"),  # namesake with another birthdate: 70
        (5, "S5", None, "1980-05-05", "male"),  # no name: never links
        (6, "S6", "Dr.", "1980-05-05", "male"),  # nothing left of the name: never links
    ]
    got = _links(spark, src, tgt)
    assert got == {1: (10, 100.0), 2: (10, 100.0), 3: (12, 70.0), 4: (13, 70.0)}
    assert _links(spark, src, tgt, LinkSettings(threshold=70)) == got
    assert _links(spark, src, tgt, LinkSettings(threshold="70.01")) == {1: (10, 100.0), 2: (10, 100.0)}
    assert _links(spark, src, tgt, LinkSettings(threshold=101)) == {1: (10, 100.0), 2: (10, 100.0)}


def test_fuzzy_tie_goes_to_earliest_target(spark):
    tgt = [(7, "a", "ada stone", "1990-01-02", "f"), (5, "b", "ada stone", "1990-01-03", "f")]
    assert _links(spark, [(1, "s", "ada stone", "1990-01-01", "f")], tgt) == {1: (5, 70.0)}


def test_review_order_example(spark):
    df = spark.createDataFrame([(1, 100.0), (2, 70.0), (3, 90.64), (4, 70.0)], "src_row_no long, match_score double")
    ranked = {r["src_row_no"]: r["review_rank"] for r in R.review_order(df).collect()}
    assert ranked == {3: 1, 2: 2, 4: 3, 1: 4}


def test_global_rank_is_gap_free_across_partitions(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 7).alias("g")).repartition(13)
    ranked = global_rank(df, [F.col("g"), F.col("id").desc()], "r").collect()
    assert sorted(r["r"] for r in ranked) == list(range(1, 5001))
    expected = sorted(ranked, key=lambda r: (r["g"], -r["id"]))
    assert [r["r"] for r in expected] == list(range(1, 5001))
    within = rank_within(df, ["g"], [F.col("id")], "r").collect()
    for r in within:
        assert r["r"] == sum(1 for x in range(r["g"], r["id"] + 1, 7))


def test_review_flags_and_column_profile(spark):
    df = spark.createDataFrame(
        [(90.64, "Ada", "0012", "LIC-1", date(2020, 1, 2), 7), (100.0, None, "0013", "LIC-22", None, 8)],
        "match_score double, sourcefile_individual_name string, sourcefile_id_number string, "
        "targetfile_license_id string, targetfile_issued_on date, src_row_no long",
    )
    flags = {r["src_row_no"]: r for r in R.review_flags(df).collect()}
    assert flags[7]["review_fields"] == ["sourcefile_individual_name"] and flags[7]["is_fuzzy"]
    assert flags[8]["review_fields"] == [] and not flags[8]["is_fuzzy"]
    assert flags[8]["id_fields"] == ["sourcefile_id_number", "targetfile_license_id"]
    prof = {r["column_name"]: (r["longest"], r["width"]) for r in R.column_profile(df).collect()}
    assert prof["match_score"] == (11, 15.6)
    assert prof["targetfile_issued_on"] == (20, (20 + 2) * 1.2)
    assert "src_row_no" not in prof


def test_write_report_round_trip_and_empty(spark):
    root = tempfile.mkdtemp(prefix="report-")
    df = spark.createDataFrame(
        [(1, 2, 90.5, "0007", "Zoë Ñ"), (2, 1, 80.0, None, "Ĳ")],
        "src_row_no long, review_rank int, match_score double, sourcefile_id_number string, name string",
    )
    assert R.write_report(df, os.path.join(root, "out"))
    back = spark.read.parquet(os.path.join(root, "out")).orderBy("review_rank").collect()
    assert [tuple(r) for r in back] == [(2, 1, 80.0, None, "Ĳ"), (1, 2, 90.5, "0007", "Zoë Ñ")]
    assert not R.write_report(df.limit(0), os.path.join(root, "empty"))
    assert not os.path.exists(os.path.join(root, "empty"))
