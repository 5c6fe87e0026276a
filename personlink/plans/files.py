"""Linking pairs of CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.config import LinkSettings
from personlink.operators import link as L
from personlink.operators.standardize import standardize
from personlink.plans.batches import finish_in_halves
from personlink.session import materialize
from personlink.sources.csv_files import read_people_file

FILE_LINKS = "set_id long, src_record_no long, record_id string, tgt_record_no long, license_id string, match_score double"


@dataclass
class FileLinks:
    """The links of all pairs that could be read and linked, and why the others failed."""

    links: DataFrame
    failures: dict[int, str]


def link_file_pairs(
    spark: SparkSession, pairs: Mapping[int, tuple[str, str]], settings: LinkSettings = LinkSettings()
) -> FileLinks:
    """Links each source file to its target file; ``pairs`` has both paths by set ID.

    Both files of a pair are found and their columns checked before anything is
    linked. A pair with a missing or invalid file fails alone, and so does one that
    breaks later on. Records keep their positions; the earliest target wins ties.
    """
    failures: dict[int, str] = {}
    read: dict[int, list[DataFrame]] = {}
    for set_id, paths in pairs.items():
        try:
            read[set_id] = [
                read_people_file(spark, path, side).withColumn("set_id", F.lit(set_id).cast("long"))
                for path, side in zip(paths, ("source", "target"), strict=True)
            ]
        except (PySparkException, Py4JJavaError, ValueError) as error:
            failures[set_id] = str(error).strip().split("\n")[0]
    parts = [spark.createDataFrame([], FILE_LINKS)]

    def link_part(set_ids: list[int]) -> None:
        src, tgt = (
            materialize(standardize(
                reduce(DataFrame.unionByName, [read[set_id][side] for set_id in set_ids]),
                "id_number", row_col="record_no", profession_col=None, by=["set_id"],
            ))
            for side in (0, 1)
        )
        links = L.link(src, tgt, settings, by=["set_id"])
        parts.append(materialize(links.select(
            "set_id", F.col("src_row_no").alias("src_record_no"), "record_id", F.col("tgt_row_no").alias("tgt_record_no"), "license_id", "match_score"
        )))

    failures |= finish_in_halves(sorted(read), link_part)
    return FileLinks(reduce(DataFrame.unionByName, parts), failures)
