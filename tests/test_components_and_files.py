import csv

from personlink.operators.components import connected_components
from personlink.operators.report import write_report
from personlink.sources.uploads import parse_file

HEADER = "Individual Name,Individual Birthdate,Individual Gender,License ID Number\n"


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1001)]
    edges = spark.createDataFrame(chain, "a long, b long")
    nodes = spark.range(0, 301).union(spark.range(1000, 1003)).withColumnRenamed("id", "node")
    found = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000, 1002: 1002}


def test_carriage_return_alone_ends_no_record():
    rows = parse_file(1, "target", "f.csv", (HEADER + "Ada\rStone,1980-01-02,F,1\r\nBo,1981-01-02,M,2\n").encode())
    assert [r["individual_name"] for r in rows if r["kind"] == "record"] == ["Ada\rStone", "Bo"]


def test_very_long_field():
    name = "x" * 200_000
    rows = parse_file(1, "target", "f.csv", (HEADER + f"{name},,,1\n").encode())
    assert rows[0]["individual_name"] == name


def test_csv_report_tells_null_from_empty(spark, tmp_path):
    report = spark.createDataFrame([(1, None), (2, "")], "review_rank int, note string")
    assert write_report(report, str(tmp_path / "report"), "csv")
    lines = [row for part in sorted((tmp_path / "report").glob("part-*.csv")) for row in list(csv.reader(part.open()))[1:]]
    assert sorted(lines) == [["1", "\\N"], ["2", ""]]
