"""From raw documents to token ids: quality rules, line and document deduplication, mixing, encoding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.llm.merge_replay import encode_texts
from personlink.llm.near_duplicates import one_of_each_class
from personlink.llm.shared import read_table, written
from personlink.llm.site_spread import remove_boilerplate
from personlink.llm.source_mixture import repeated_by_mix
from personlink.llm.target_likeness import judge_quality, trusted_sample


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the plain rules and read like those labelled good.

    Those without text go; a table without labels is judged by the plain rules alone.
    """
    judged = judge_quality(docs, trusted_sample(read_table(spark, data_dir, "labels")))
    # A plain filter would move below the measures and repeat them for each use. It cannot pass the row number.
    numbered = judged.withColumn("_row", F.monotonically_increasing_id())
    return numbered.filter("kept and _row >= 0").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that many sources share."""
    cleaned = remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return repeated_by_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each starting from what the one before wrote."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), "stage")
    return STAGES[-1][1](spark, docs, data_dir)
