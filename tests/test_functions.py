"""Column functions against hand-derived cases and independent models."""

import random
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from personlink.functions import names
from personlink.functions.dates import date_layout, standardize_date
from personlink.functions.gender import normalize_gender
from personlink.functions.similarity import lcs_lengths, ratio_values
from tests import model


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


NAME_CASES = [
    ("Dr. Ada  Stone", "ada stone"),
    ("Mrs.Ada Stone", "ada stone"),
    ("Ada I. Stone", "ada stone"),
    ("Ada Stone III", "ada stone"),
    ("Ada Stone IV", "ada stone iv"),
    ("MR. ADA STONE", "mr. ada stone"),
    ("Ada Stone, Jr.", "ada stone,"),
    ("Drew Stone", "drew stone"),
    ("Iñigo Ruiz", "iñigo ruiz"),
    ("I-Chen Wu", "-chen wu"),
    ("Dr.", None),
    ("   ", None),
    (None, None),
    ("Ada\tStone  Lee\x1c", "ada stone lee"),
    ("Ms Ada Sr", "ada"),
    ("Élodie  O'Neil", "élodie o'neil"),
    ("Zoë Δημήτρης", "zoë δημήτρης"),
]


def test_normalize_name_cases(spark):
    got = _one(spark, names.normalize_name, [c for c, _ in NAME_CASES])
    assert got == [e for _, e in NAME_CASES]


def test_normalize_name_matches_python_rules_and_is_idempotent(spark):
    rng = random.Random(7)
    parts = ["Dr", "Dr.", "Mr", "MRS", "Mrs.", "I", "II", "III", "IV", "Jr.", "Sr", "ada", "Émile", "o'neil",
             "stone,", "x_y", "Δ", "\t", "  ", " ", "\x1d", "-", "."]
    values = ["".join(rng.choice(parts) + rng.choice([" ", "", "  "]) for _ in range(rng.randint(1, 6)))
              for _ in range(400)]
    got = _one(spark, names.normalize_name, values)
    assert got == [model.norm_name(v) for v in values]
    again = _one(spark, names.normalize_name, [g for g in got if g is not None])
    assert again == [g for g in got if g is not None]


DATE_CASES = [
    ("1990-03-04 10:11:12", "1990-03-04", "datetime"),
    ("1990-3-4 1:2:3", "1990-03-04", "datetime"),
    ("1990-03-04  10:11:12", "1990-03-04", "datetime"),
    ("03/04/1990", "1990-03-04", "us"),
    ("3/4/1990", "1990-03-04", "us"),
    ("3/ 4/1990", "1990-03-04", "us"),
    ("1990-3-4", "1990-03-04", "iso"),
    ("1900-01-01", "1900-01-01", "iso"),
    ("3/4/90", None, "invalid"),
    ("13/04/1990", None, "invalid"),
    ("1990-02-30", None, "invalid"),
    ("19900304", None, "invalid"),
    ("3/4/1990 0:00", None, "invalid"),
    ("1990-03-04T10:11:12", None, "invalid"),
    ("1990-03-04 10:11:12.5", None, "invalid"),
    ("1990-03-04 24:00:00", None, "invalid"),
    ("1990-03-04 23:59:60", None, "invalid"),
    (" 1990-03-04", None, "invalid"),
    ("1990-03-04\n", None, "invalid"),
    ("0000-01-01", None, "invalid"),
    ("unknown", None, "invalid"),
    ("", None, "invalid"),
    (None, None, "null"),
]


def test_standardize_date_cases(spark):
    raw = [c for c, _, _ in DATE_CASES]
    got = _one(spark, standardize_date, raw)
    assert [None if g is None else g.isoformat() for g in got] == [e for _, e, _ in DATE_CASES]
    assert _one(spark, date_layout, raw) == [k for _, _, k in DATE_CASES]


def test_standardize_date_matches_strptime(spark):
    rng = random.Random(3)
    pieces = ["1990", "0001", "2024", "-", "/", " ", "\t", "0", "1", "2", "3", "12", "29", "31", ":", "00", "59"]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(3, 9))) for _ in range(3000)]
    values += ["2024-2-29", "2023-2-29", "12/31/1999", "1/1/0001 ", "2020-01-01 23:59:59"]
    got = _one(spark, standardize_date, values)
    assert got == [model.norm_date(v) for v in values]


def test_normalize_gender(spark):
    values = ["Female", " M ", "\tf ", "", "   ", None, "NON-BINARY", "x"]
    assert _one(spark, normalize_gender, values) == ["female", "m", "f", "", "", None, "non-binary", "x"]


def test_split_and_sorted_key(spark):
    df = spark.createDataFrame([("ada ann lee stone",), ("stone,",), ("josé o'neil",), (None,)], "n string")
    toks = names.name_tokens(F.col("n"))
    rows = df.select(
        names.given_name(toks), names.middle_name(toks), names.surname(toks), names.sorted_token_key(F.col("n"))
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("ada", "ann lee", "stone", "ada ann lee stone"),
        ("stone,", None, "stone,", "stone"),
        ("josé", None, "o'neil", "jos neil o"),
        (None, None, None, None),
    ]
    assert model.sort_key("josé o'neil") == "jos neil o"


def test_ratio_examples():
    a = pd.Series(["maria", "stne", "eva", "", "x", "ab", None])
    b = pd.Series(["amira", "stone", "ada", "", "", "ab", "z"])
    assert list(ratio_values(a, b)) == [60, 89, 33, 100, 0, 100, pd.NA]
    g = ratio_values(pd.Series(["maria", "amira"]), pd.Series(["amira", "maria"]), "gestalt")
    assert list(g) == [40, 60]


def test_lcs_kernel_matches_textbook_table():
    rng = random.Random(11)
    alphabet = "abcé ñ,Δ"
    a = ["".join(rng.choice(alphabet) for _ in range(rng.choice([0, 1, 3, 7, 9, 20, 63, 64, 65, 90])))
         for _ in range(3000)]
    b = ["".join(rng.choice(alphabet) for _ in range(rng.choice([0, 1, 3, 7, 9, 20, 63, 64, 65, 90])))
         for _ in range(3000)]
    assert list(lcs_lengths(a, b)) == [model.lcs(x, y) for x, y in zip(a, b)]


def test_gestalt_never_above_lcs_and_matches_difflib():
    rng = random.Random(5)
    a = pd.Series(["".join(rng.choice("abcab") for _ in range(rng.randint(1, 12))) for _ in range(500)])
    b = pd.Series(["".join(rng.choice("abcab") for _ in range(rng.randint(1, 12))) for _ in range(500)])
    indel = np.array(ratio_values(a, b), dtype=float)
    gestalt = np.array(ratio_values(a, b, "gestalt"), dtype=float)
    assert (gestalt <= indel).all()
    expected = [
        100 if x == y else round(100 * SequenceMatcher(None, x, y, autojunk=False).ratio()) for x, y in zip(a, b)
    ]
    assert list(gestalt) == expected


def test_ratio_rejects_unknown_kernel():
    with pytest.raises(ValueError):
        ratio_values(pd.Series(["a"]), pd.Series(["b"]), "levenshtein")
