"""Reports over the link table, on made-up people whose links can be worked out by hand."""

from datetime import date

import pytest

from personlink.plans import  linking
from personlink.session import published
from tests.tables import write_tables

STUDENTS = [
    {"record_id": "1", "individual_name": "Ada Stone"},
    {"record_id": "1", "individual_name": "ada  STONE"},
    {"record_id": "2", "individual_name": "Bo Lund", "individual_birthdate": "1991-01-01", "profession": "LPN"},
    {"record_id": "3", "individual_name": "Cy Marsh"},
    {"record_id": "4", "individual_name": " "},
    {"record_id": "5", "individual_name": "Zed Quill"},
]
LICENCES = [
    {"license_id": "R1", "individual_name": "ADA STONE", "individual_birthdate": "01/02/1990"},
    {"license_id": "R2", "individual_name": "Ada Stone"},
    {"license_id": "R3", "individual_name": "Bo Lund", "individual_birthdate": "1980-05-05", "license_status": "active "},
    {"license_id": "R4", "individual_name": "Cy Marshe", "license_status": "Lapsed"},
]
#: Surname 91, given name 100, no middle name, sorted names 94: name score 85.2; date and gender agree.
CLOSE = 91.12
LINKS = [(1, "1", 1, "R1", 100.0), (2, "1", 1, "R1", 100.0), (3, "2", 3, "R3", 70.0), (4, "3", 4, "R4", CLOSE)]


@pytest.fixture(scope="module")
def folder(spark):
    return write_tables(
        spark,
        program_records=STUDENTS,
        license_records=LICENCES,
        review_decisions=[{"record_id": "2", "license_id": "R3", "decision": "unsure"}, {"record_id": "3", "license_id": "R4", "decision": "non-match"}],
        professions=[{"profession_code": "RN", "profession_name": "Nurse"}],
        linkage_sets=[
            {"source_profession": "RN", "target_profession": "RN", "output_name": "nurses"},
            {"source_profession": "LPN", "output_name": "nothing"},
            {"source_profession": "ZZ", "target_profession": "ZZ", "output_name": "nobody"},
        ],
    )


def test_other_jobs_find_the_latest_link_table(spark, folder):
    assert published(spark, folder, "no_such_table") is None
    linking.link_records(spark, folder)
    assert sorted(map(tuple, published(spark, folder, "links").collect())) == LINKS
