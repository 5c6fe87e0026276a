"""Streaming jobs run to completion over the export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from personlink.operators.standardize import standardize_targets
from personlink.operators.upsert import read_current
from personlink.session import found, materialize, state_folder
from personlink.sources import tables
from personlink.streaming import jobs

LINK_COLUMNS = ("src_row_no", "record_id", "tgt_row_no", "license_id", "match_score")


def stream_link_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programme records linked as they arrive; the link table after the whole stream."""
    root = state_folder(spark, data_dir) + "/stream_link_new_records"
    targets = materialize(standardize_targets(tables.license_records(spark, data_dir)))
    jobs.link_stream(
        jobs.table_stream(spark, data_dir, tables.PROGRAM_RECORDS), targets,
        root + "/links", root + "/checkpoint",
    )
    schema = "src_row_no bigint, record_id string, tgt_row_no bigint, license_id string, match_score double"
    if not found(spark, root + "/links/batch_id=*"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root + "/links").select(*LINK_COLUMNS)


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct students per export day (UTC) of the programme stream."""
    root = state_folder(spark, data_dir) + "/stream_daily_intake"
    state = jobs.daily_intake_state(jobs.table_stream(spark, data_dir, tables.PROGRAM_RECORDS))
    jobs.upsert_stream(state, ["export_day", "has_id", "rid"], root + "/intake", root + "/checkpoint")
    counts = read_current(
        spark, root + "/intake", ["export_day", "has_id", "rid", "n_rows"],
        "export_day date, has_id boolean, rid string, n_rows bigint",
    )
    return jobs.daily_intake(counts)


def stream_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest verdict per reviewed pair, maintained from the decision stream."""
    root = state_folder(spark, data_dir) + "/stream_review_decisions"
    latest = jobs.latest_verdicts(jobs.table_stream(spark, data_dir, tables.REVIEW_DECISIONS))
    jobs.upsert_stream(latest, ["record_id", "license_id"], root + "/verdicts", root + "/checkpoint")
    return read_current(
        spark, root + "/verdicts",
        ["record_id", "license_id", "decision", "reviewer", "decided_at", "n_reviews"],
        "record_id string, license_id string, decision string, reviewer string, "
        "decided_at timestamp, n_reviews bigint",
    )


def stream_license_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current licence table maintained from the licence export stream."""
    root = state_folder(spark, data_dir) + "/stream_license_upserts"
    latest = jobs.latest_licences(jobs.table_stream(spark, data_dir, tables.LICENSE_RECORDS))
    jobs.upsert_stream(latest, ["license_id"], root + "/licences", root + "/checkpoint")
    return read_current(
        spark, root + "/licences",
        ["license_id", "row_no", "profession", "license_status", "updated_at"],
        "license_id string, row_no bigint, profession string, license_status string, updated_at timestamp",
    )
