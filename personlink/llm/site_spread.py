"""Removal of boilerplate lines by how many sites they spread over.

The sites of every distinct line are counted with HyperLogLog sketches, which
merge in the aggregation. Only lines whose estimate is near the threshold are
counted exactly. A line on enough sites is boilerplate: it stays in one document,
so that no content leaves the corpus, and goes from all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.llm.shared import BLANKS, read_table, written

MIN_SITES = 10
#: Log2 of a sketch's registers, and the relative error beyond which an estimate is trusted:
#: six standard errors.
SKETCH_BITS = 12
MARGIN = 0.1


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(BLANKS)))


def text_key() -> Column:
    return F.xxhash64("doc_id", "text")


def lines_of(docs: DataFrame, site: str) -> DataFrame:
    lines = docs.select(text_key().alias("key"), F.col(site).alias("site"), F.explode(F.split("text", "\n")).alias("line"))
    return lines.filter(F.trim("line", F.lit(BLANKS)) != "").select("key", "site", line_key(F.col("line")).alias("line"))


def boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of lines on at least ``min_sites`` sites (``line``), each with the document that keeps it (``keeper``)."""
    lines = lines_of(docs, site)
    counted = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("key").alias("keeper"))
    likely = written(counted.filter(F.col("sites") >= min_sites * (1 - MARGIN)), "shared-lines")
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    near = likely.filter(~sure)
    exact = lines.select("line", "site").join(near.select("line"), "line", "left_semi").distinct().groupBy("line").agg(F.count("site").alias("sites"))
    passed = near.select("line", "keeper").join(exact.filter(F.col("sites") >= min_sites).select("line"), "line", "left_semi")
    return likely.filter(sure).select("line", "keeper").unionByName(passed)


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_removed`` lines.

    Lines are compared without the white space around them; blank lines always
    stay. Every document is returned, with an empty text if nothing else was left.
    A null text stays null; a null site counts as no site; copies of one row are
    treated alike. An existing ``n_removed`` is replaced.
    """
    found = lines_of(docs, site).join(boilerplate(docs, site, min_sites), "line").filter(F.col("key") != F.col("keeper"))
    drops = found.groupBy("key").agg(F.collect_set("line").alias("_drop"))  # no more than the lines of a document
    marked = docs.withColumn("_key", text_key()).join(drops.withColumnRenamed("key", "_key"), "_key", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_drop", line_key(line)))
    touched = F.col("_drop").isNotNull()
    cleaned = marked.withColumn("n_removed", F.when(touched, F.size(lines) - F.size(kept)).otherwise(0))
    return cleaned.withColumn("text", F.when(touched, F.array_join(kept, "\n")).otherwise(F.col("text"))).select(*[c for c in docs.columns if c != "n_removed"], "n_removed")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return remove_boilerplate(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
