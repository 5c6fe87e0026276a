"""Small made-up input tables, written where the jobs read them."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

SCHEMAS = {
    "program_records": "row_no long, record_id string, individual_name string, individual_birthdate string, individual_gender string, "
    "profession string, program string, campus string, cohort_year int, completed_on date, exported_at timestamp, notes string",
    "license_records": "row_no long, license_id string, individual_name string, individual_birthdate string, individual_gender string, "
    "profession string, license_status string, issued_on date, expires_on date, jurisdiction string, updated_at timestamp, remarks string",
    "review_decisions": "decision_id long, record_id string, license_id string, reviewer string, decision string, decided_at timestamp, comment string",
    "review_assignments": "assignment_id long, record_id string, license_id string, reviewer string, assigned_at timestamp",
    "professions": "profession_code string, profession_name string, board_name string",
    "linkage_sets": "set_id long, source_profession string, target_profession string, output_name string",
}
DEFAULTS = {
    "individual_birthdate": "1990-01-02", "individual_gender": "F", "profession": "RN", "program": "AAS RN", "campus": "C01", "cohort_year": 2020,
    "completed_on": date(2021, 6, 1), "license_status": "Active", "issued_on": date(2021, 7, 1), "jurisdiction": "R01", "reviewer": "rv-01",
    "exported_at": datetime(2022, 1, 1), "updated_at": datetime(2022, 1, 1), "decided_at": datetime(2022, 1, 1), "assigned_at": datetime(2022, 1, 1),
}


def day(number: int) -> datetime:
    return datetime(2022, 1, number)


def write_tables(spark, folder=None, **tables):
    """Writes each table from dicts of its columns, numbering the rows, and returns the folder."""
    folder = folder or tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
        data = [tuple(({columns[0]: n} | row).get(c, DEFAULTS.get(c)) for c in columns) for n, row in enumerate(rows, 1)]
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
