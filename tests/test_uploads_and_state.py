"""CSV uploads, keyed upserts, streaming jobs and same-person clustering."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F
from personlink.plans import linking, reviews
from personlink.sources import tables
from personlink.sources import uploads as U

# Made-up upload files for the tests: invented people, dirty on purpose.
SOURCE_CSV = (
    'Program,Individual Gender,Individual Name: ID Number,Individual Name,Individual Birthdate\r\n'
    'AAS RN,F,0000012,"Stone, Ada",1990-01-02\r\n'
    'AAS RN,NA,0000013,"Line\nBreak ""Q""",\r\n'
    'AAS RN, Male ,#N/A,Jos\xe9 Ruiz,N/A\r\n'
).encode("latin-1")
TARGET_CSV = (
    "License ID Number,Individual Name,Individual Birthdate,Individual Gender,Profession\n"
    "RN-001,ADA STONE,01/02/1990,F,RN\n"
    "\n"
    "RN-002,Bo Lund,null,M,RN\n"
).encode("latin-1")
MISSING_CSV = b"Name,Individual Birthdate,individual gender\nAda,1990-01-01,F\n"
SOURCE_WITHOUT_ID = b"Individual Name,Individual Birthdate,Individual Gender\nAda,1990-01-01,F\n"


def _uploads(spark):
    rows = [
        (1, "a.csv", "source", "RN", datetime(2024, 1, 1), bytearray(SOURCE_CSV)),
        (2, "b.csv", "target", "RN", datetime(2024, 1, 2), bytearray(TARGET_CSV)),
        (3, "c.csv", "target", "RN", datetime(2024, 1, 3), bytearray(MISSING_CSV)),
        (4, "d.csv", "source", "RN", datetime(2024, 1, 4), bytearray(SOURCE_WITHOUT_ID)),
    ]
    return spark.createDataFrame(
        rows, "upload_id long, file_name string, side string, profession string, uploaded_at timestamp, content binary"
    )


def test_read_people_parses_dirty_csv(spark):
    people = U.read_people(_uploads(spark)).orderBy("upload_id", "record_no").collect()
    assert [tuple(r) for r in people] == [
        (1, 1, "source", "0000012", "Stone, Ada", "1990-01-02", "F"),
        (1, 2, "source", "0000013", 'Line\nBreak "Q"', None, None),
        (1, 3, "source", None, "José Ruiz", None, " Male "),
        (2, 1, "target", "RN-001", "ADA STONE", "01/02/1990", "F"),
        (2, 2, "target", "RN-002", "Bo Lund", None, "M"),
    ]


def test_ingest_reports_quarantines_and_never_loads_twice(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    report = {r["upload_id"]: r for r in U.ingest(spark, _uploads(spark), root).collect()}
    assert report[1]["status"] == "loaded" and report[1]["n_records"] == 3
    assert report[3]["status"] == "rejected"
    assert report[3]["missing_columns"] == ["Individual Name", "Individual Gender"]
    assert report[4]["missing_columns"] == ["Individual Name: ID Number"]
    assert U.ingest(spark, _uploads(spark), root).count() == 0
    assert spark.read.parquet(os.path.join(root, "source_records")).count() == 3
    assert spark.read.parquet(os.path.join(root, "target_records")).count() == 2
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == 2


def test_review_disagreements_against_plain_python(spark, sf0001):
    links = {r["src_row_no"]: r for r in linking.link_records(spark, sf0001).collect()}
    latest = {
        (r["record_id"], r["license_id"]): r["decision"]
        for r in reviews.latest_review_decisions(spark, sf0001).collect()
    }
    expected = set()
    for row in tables.program_records(spark, sf0001).select("row_no", "record_id").collect():
        for (rid, lid), decision in latest.items():
            if rid != row["record_id"] or decision not in ("match", "non-match"):
                continue
            link = links.get(row["row_no"])
            on_pair = link is not None and link["license_id"] == lid
            if (decision == "match") != on_pair:
                expected.add((row["row_no"], rid, lid, decision))
    got = {
        (r["src_row_no"], r["record_id"], r["license_id"], r["decision"])
        for r in reviews.link_review_disagreements(spark, sf0001).collect()
    }
    assert got == expected and got
