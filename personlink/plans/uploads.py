"""Jobs over uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.session import state_folder
from personlink.sources import tables
from personlink.sources import uploads as U


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows parsed from every valid uploaded file."""
    return U.read_people(tables.csv_uploads(spark, data_dir))


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load every upload; one status row per file."""
    root = state_folder(spark, data_dir) + "/uploads"
    U.ingest(spark, tables.csv_uploads(spark, data_dir), root)
    return spark.read.parquet(root + "/upload_log").select(
        "upload_id", "file_name", "side", "status", "missing_columns", F.col("n_records").cast("long")
    )
