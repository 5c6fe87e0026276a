"""What the corpus operators have in common: words, shared folders, written tables."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.session import checkpoint_dir

BLANKS = " \t\n\x0b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` reads it.

    Inside a higher-order function a plain column reference may be replaced by
    its whole expression and run again for every element; a lambda variable is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; none for null."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_BREAK))


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: ``spark.checkpoint.dir``, or a local one if a session on one machine names none."""
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, once per session, wherever they run."""
    sc = spark.sparkContext
    package = Path(__file__).resolve().parents[1]
    if not any(f"{package.name}-package" in name for name in sc.listFiles):
        folder = tempfile.mkdtemp(prefix="package-")
        sc.addPyFile(shutil.make_archive(f"{folder}/{package.name}-package", "zip", package.parent, package.name))


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back.

    Later steps then start from the table: a lost executor costs a re-read,
    and columns are still pruned when it is read.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
