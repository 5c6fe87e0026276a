"""Parquet tables of the linkage domain, read by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROGRAM_RECORDS = "program_records"
LICENSE_RECORDS = "license_records"
REVIEW_DECISIONS = "review_decisions"
REVIEW_ASSIGNMENTS = "review_assignments"
CSV_UPLOADS = "csv_uploads"
PROFESSIONS = "professions"
LINKAGE_SETS = "linkage_sets"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def program_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROGRAM_RECORDS)


def license_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LICENSE_RECORDS)


def review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEW_DECISIONS)


def review_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEW_ASSIGNMENTS)


def csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_UPLOADS)


def professions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROFESSIONS)


def linkage_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINKAGE_SETS)
