"""Uploaded CSV files: parse, validate and load into source and target tables.

Each upload is one binary cell holding a whole Latin-1, comma-separated file
with a header. Files are independent, so parsing runs per file inside
``mapInPandas`` (Arrow batches of uploads) with Python's quote-aware CSV
reader: quoted fields may hold commas, doubled quotes and line breaks, and
records end at LF or CRLF. Everything after parsing is DataFrame work.

A file is valid when its header holds the three match columns exactly, plus
the source ID column for source files. Missing-value tokens become NULL; all
other text is kept as it is (untrimmed, leading zeros intact).
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.session import found, materialize

# Functions of this module run in Python workers. Shipping them by value means
# the workers need not have this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATCH_COLUMNS = ("Individual Name", "Individual Birthdate", "Individual Gender")
SOURCE_ID_COLUMN = "Individual Name: ID Number"
TARGET_ID_COLUMN = "License ID Number"

# Field values read as missing, as the common CSV readers of data teams do.
MISSING_TOKENS = frozenset(
    [
        "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
        "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
    ]
)

#: Stands for a carriage return without a line feed, which ends no record; not a Latin-1 character.
LONE_CR = "\ue000"
LONGEST_FIELD = (1 << 31) - 1

PARSED_SCHEMA = (
    "kind string, upload_id bigint, side string, record_no int, id_number string, "
    "individual_name string, individual_birthdate string, individual_gender string, "
    "file_name string, missing_columns array<string>, n_records bigint"
)

PEOPLE_COLUMNS = (
    "upload_id", "record_no", "side", "id_number",
    "individual_name", "individual_birthdate", "individual_gender",
)


def required_columns(side: str) -> list[str]:
    """Required header names of a file, in reporting order."""
    first = [SOURCE_ID_COLUMN] if side == "source" else []
    return first + list(MATCH_COLUMNS)


def _value(fields: list[str], index: int | None) -> str | None:
    if index is None or index >= len(fields):
        return None
    text = fields[index].replace(LONE_CR, "\r")
    return None if text in MISSING_TOKENS else text


def parse_file(upload_id: int, side: str, file_name: str, content: bytes) -> list[dict]:
    """Rows of one uploaded file: its records (when valid) and one status row."""
    csv.field_size_limit(LONGEST_FIELD)
    text = re.sub("\r(?!\n)", LONE_CR, bytes(content).decode("latin-1"))
    reader = csv.reader(io.StringIO(text, newline=""))
    header = next(reader, [])
    missing = [c for c in required_columns(side) if c not in header]
    rows: list[dict] = []
    n = 0
    if not missing:
        pos = {name: i for i, name in reversed(list(enumerate(header)))}
        id_col = pos.get(SOURCE_ID_COLUMN, pos.get(TARGET_ID_COLUMN))
        name_i, date_i, gender_i = (pos[c] for c in MATCH_COLUMNS)
        for fields in reader:
            if not fields:
                continue
            n += 1
            rows.append(
                {
                    "kind": "record", "upload_id": upload_id, "side": side, "record_no": n,
                    "id_number": _value(fields, id_col),
                    "individual_name": _value(fields, name_i),
                    "individual_birthdate": _value(fields, date_i),
                    "individual_gender": _value(fields, gender_i),
                    "file_name": None, "missing_columns": None, "n_records": None,
                }
            )
    rows.append(
        {
            "kind": "file", "upload_id": upload_id, "side": side, "record_no": None,
            "id_number": None, "individual_name": None, "individual_birthdate": None,
            "individual_gender": None, "file_name": file_name, "missing_columns": missing,
            "n_records": n,
        }
    )
    return rows


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split(" ")[0] for c in PARSED_SCHEMA.split(", ")]
    for batch in batches:
        for upload_id, side, file_name, content in zip(
            batch["upload_id"], batch["side"], batch["file_name"], batch["content"]
        ):
            frame = pd.DataFrame(parse_file(int(upload_id), side, file_name, content), columns=columns)
            frame["record_no"] = frame["record_no"].astype("Int32")
            frame["n_records"] = frame["n_records"].astype("Int64")
            yield frame


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Record rows and per-file status rows of every upload (``kind`` tells which).

    Uploads are spread over tasks first so that large files parse in parallel.
    """
    spark = uploads.sparkSession
    files = uploads.select("upload_id", "side", "file_name", "content")
    n = max(spark.sparkContext.defaultParallelism, 1)
    return files.repartition(n, "upload_id").mapInPandas(_parse_batches, PARSED_SCHEMA)


def read_people(uploads: DataFrame) -> DataFrame:
    """Person rows of every valid uploaded file; invalid files give none."""
    return parse_uploads(uploads).where(F.col("kind") == "record").select(*PEOPLE_COLUMNS)


def upload_report(parsed: DataFrame) -> DataFrame:
    """One status row per upload: loaded or rejected, missing columns, record count."""
    files = parsed.where(F.col("kind") == "file")
    return files.select(
        "upload_id",
        "file_name",
        "side",
        F.when(F.size("missing_columns") == 0, "loaded").otherwise("rejected").alias("status"),
        "missing_columns",
        F.col("n_records").cast("long"),
    )


def _write_uploads(rows: DataFrame, path: str) -> None:
    """Each upload's rows in a partition of their own, which a repeated load replaces."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upload_id").parquet(path)


def ingest(spark: SparkSession, uploads: DataFrame, root: str) -> DataFrame:
    """Loads every new upload and returns the per-file report.

    Valid files add their records (with upload_id and record_no) to
    ``root/source_records`` or ``root/target_records``; rejected files go to
    ``root/quarantine`` with their missing columns. Uploads already recorded in
    ``root/upload_log`` are skipped. The log is written last: a stopped run
    loads its uploads again, in place of what it had written of them.
    """
    log_path = f"{root}/upload_log"
    pending = uploads
    if found(spark, f"{log_path}/*.parquet"):
        pending = uploads.join(spark.read.parquet(log_path).select("upload_id"), "upload_id", "left_anti")
    parsed = materialize(parse_uploads(pending))
    records = parsed.where(F.col("kind") == "record")
    report = materialize(upload_report(parsed))
    for side, folder in (("source", "source_records"), ("target", "target_records")):
        _write_uploads(records.where(F.col("side") == side).select(*PEOPLE_COLUMNS), f"{root}/{folder}")
    rejected = report.where(F.col("status") == "rejected").join(
        pending.select("upload_id", "content", "uploaded_at"), "upload_id"
    )
    _write_uploads(rejected, f"{root}/quarantine")
    report.write.mode("append").parquet(log_path)
    return report
