"""Linking agrees with an independent exhaustive model of the rules."""

from pyspark.sql import functions as F

from personlink.plans import linking
from personlink.sources import tables
from tests import model


def _rows(df, id_col):
    return [
        (r["row_no"], r[id_col], r["individual_name"], r["individual_birthdate"], r["individual_gender"])
        for r in df.select("row_no", id_col, "individual_name", "individual_birthdate", "individual_gender").collect()
    ]


def test_link_records_matches_exhaustive_model(spark, sf0001):
    src = _rows(tables.program_records(spark, sf0001), "record_id")
    tgt = _rows(tables.license_records(spark, sf0001), "license_id")
    expected = model.link(src, tgt)
    got = {
        r["src_row_no"]: (r["tgt_row_no"], round(r["match_score"] * 100))
        for r in linking.link_records(spark, sf0001).collect()
    }
    assert got == expected
    assert any(p < 10000 for _, p in expected.values())
    assert any(p == 10000 for _, p in expected.values())
