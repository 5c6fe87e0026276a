"""Linking CSV files by path. The people in them are made up, and the files dirty on purpose."""

import tempfile

import pytest

from personlink.plans.files import link_file_pairs
from personlink.sources.csv_files import InvalidFile, read_people_file
from personlink.sources.uploads import parse_file

SOURCE = (
    "Program,Individual Gender,Individual Name: ID Number,Individual Name,Individual Birthdate,Individual Name\r\n"
    'AAS,F,0000012,"Stone, Ada",1990-01-02,other\r\n'
    "\r\n"
    'AAS,NA,0000013,"Line\nBreak ""Q""",\r\n'
    "AAS, Male ,#N/A,Jos\xe9 Ruiz,N/A\r\n"
    "AAS,M,0000015\r\n"
)
TARGET = "License ID Number,Individual Name,Individual Birthdate,Individual Gender\nRN-1,Ada Stone,1/2/1990,F\nRN-2,JOS\xc9 RUIZ,,male\nRN-3,Jos\xe9 Ruiz,,male\nRN-4,\"Stone, Ada\",01/02/1990,F\n"


@pytest.fixture(scope="module")
def files():
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, text in {"source": SOURCE, "target": TARGET, "misspelt": "Name\nAda\n", "header": TARGET.split("\n")[0] + "\n", "empty": ""}.items():
        with open(f"{folder}/{name}.csv", "w", encoding="latin-1", newline="") as file:
            file.write(text)
    return lambda name: f"{folder}/{name}.csv"


@pytest.mark.parametrize("side, text", [("source", SOURCE), ("target", TARGET)])
def test_files_read_like_uploads(spark, files, side, text):
    names = ("record_no", "id_number", "individual_name", "individual_birthdate", "individual_gender")
    uploaded = [tuple(row[n] for n in names) for row in parse_file(1, side, "", text.encode("latin-1")) if row["kind"] == "record"]
    assert [tuple(row) for row in read_people_file(spark, files(side), side).collect()] == uploaded


def test_faulty_pairs_fail_alone(spark, files):
    pairs = {1: ("source", "target"), 2: ("source", "missing"), 3: ("misspelt", "target"), 4: ("source", "header"), 5: ("empty", "target"), 6: ("source", "target")}
    result = link_file_pairs(spark, {set_id: tuple(map(files, names)) for set_id, names in pairs.items()})
    links = {tuple(row) for row in result.links.collect()}
    assert links == {(s, n, i, t, licence, score) for s in (1, 6) for n, i, t, licence, score in [(1, "0000012", 4, "RN-4", 100.0), (3, None, 2, "RN-2", 70.0)]}
    assert set(result.failures) == {2, 3, 5} and "Individual Name" in result.failures[3]
    with pytest.raises(InvalidFile):
        read_people_file(spark, files("misspelt"), "target")
