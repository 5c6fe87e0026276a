"""Person records from CSV files given by path.

Files are Latin-1 and comma-separated, with a header; quoted fields may hold
commas, doubled quotes and line breaks. Spark streams each file, so its size is
not bound by memory, on any file system that Spark can read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.sources.uploads import MISSING_TOKENS, SOURCE_ID_COLUMN, TARGET_ID_COLUMN, required_columns


class InvalidFile(ValueError):
    """A file that lacks required columns."""


def read_people_file(spark: SparkSession, path: str, side: str) -> DataFrame:
    """``record_no, id_number`` and the match columns of a ``source`` or ``target`` file.

    Records count from 1 after the header. Missing-value tokens become NULL; all else is
    text as it stands. Of columns with the same name the first counts. Target files may
    lack an ID column. Raises :class:`InvalidFile` if a required column is missing.
    """
    raw = (
        spark.read.option("encoding", "ISO-8859-1").option("multiLine", True).option("escape", '"')
        .option("header", False).option("maxColumns", 100_000).option("maxCharsPerColumn", -1)
        .csv(path)
    )
    numbered = raw.withColumn("record_no", F.monotonically_increasing_id())  # one file is one partition
    header = list(raw.first() or [])
    missing = [name for name in required_columns(side) if name not in header]
    if missing:
        raise InvalidFile(f"{path} lacks the columns {', '.join(missing)}")

    def column(name: str) -> Column:
        value = F.col(raw.columns[header.index(name)])
        return F.when(~value.isin(*MISSING_TOKENS), value)

    id_column = next((name for name in (SOURCE_ID_COLUMN, TARGET_ID_COLUMN) if name in header), None)
    return numbered.where("record_no > 0").select(
        "record_no",
        (column(id_column) if id_column else F.lit(None).cast("string")).alias("id_number"),
        column("Individual Name").alias("individual_name"),
        column("Individual Birthdate").alias("individual_birthdate"),
        column("Individual Gender").alias("individual_gender"),
    )
