"""Link jobs over the programme (source) and licence (target) tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; the
data folder holds one parquet file per table. The source is every programme
record, the target every licence record, linked as one file pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.config import LinkSettings
from personlink.operators import link as L
from personlink.operators.standardize import standardize_sources, standardize_targets, written_keys
from personlink.session import materialize, publish
from personlink.sources import tables

LINK_OUTPUT = ("src_row_no", "record_id", "tgt_row_no", "license_id", "match_score")


@dataclass
class KeyTables:
    """Materialised match keys of both sides, reused by several joins."""

    src: DataFrame
    tgt: DataFrame


def key_tables(spark: SparkSession, data_dir: str) -> KeyTables:
    src = standardize_sources(tables.program_records(spark, data_dir))
    tgt = standardize_targets(tables.license_records(spark, data_dir))
    return KeyTables(written_keys(src), written_keys(tgt))


def links_from_keys(keys: KeyTables, settings: LinkSettings = LinkSettings()) -> DataFrame:
    """Internal link table: adds points and is_exact to the output columns."""
    return L.link(keys.src, keys.tgt, settings)


@dataclass
class LinkRun:
    """Key tables and the materialised link table of one run."""

    keys: KeyTables
    links: DataFrame


def link_run(spark: SparkSession, data_dir: str, settings: LinkSettings = LinkSettings()) -> LinkRun:
    keys = key_tables(spark, data_dir)
    return LinkRun(keys, materialize(links_from_keys(keys, settings)))


def link_table(spark: SparkSession, data_dir: str, settings: LinkSettings = LinkSettings()) -> DataFrame:
    """Materialised link table with points and is_exact (reused downstream)."""
    return link_run(spark, data_dir, settings).links


def link_records(spark: SparkSession, data_dir: str, settings: LinkSettings = LinkSettings()) -> DataFrame:
    """The main job: each programme record's single best licence record.

    Exact matches on name, birthdate and gender come first (score 100, lowest
    licence row on ties); every other record takes its best weighted fuzzy
    match scoring at least 69, or stays unlinked. The link table is published as
    ``links``.
    """
    return publish(link_table(spark, data_dir, settings).select(*LINK_OUTPUT), data_dir, "links")


def link_records_gestalt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job with the block-matching (Ratcliff-Obershelp) string kernel."""
    links = link_table(spark, data_dir, LinkSettings(kernel="gestalt"))
    return publish(links.select(*LINK_OUTPUT), data_dir, "links_gestalt")


def exact_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows whose standardised name, birthdate and gender equal a target's."""
    keys = key_tables(spark, data_dir)
    return L.exact_link(keys.src, keys.tgt).select(
        "src_row_no", "tgt_row_no", F.lit(100.0).alias("match_score")
    )


def unlinked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows without an exact link: the input of fuzzy matching."""
    keys = key_tables(spark, data_dir)
    exact = L.exact_link(keys.src, keys.tgt)
    return L.unlinked(keys.src, exact).select(
        F.col("row_no").alias("src_row_no"), F.col("id_number").alias("record_id")
    )


def _fuzzy_sources(keys: KeyTables) -> DataFrame:
    exact = L.exact_link(keys.src, keys.tgt)
    return materialize(L.unlinked(keys.src, exact).where(F.col("name_norm").isNotNull()))


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (source, target) pairs worth scoring at the default settings.

    Sources are the rows without an exact link; no pair that can reach the
    threshold is missing, and no pair appears twice.
    """
    keys = key_tables(spark, data_dir)
    pairs = L.candidate_pairs(_fuzzy_sources(keys), keys.tgt)
    return pairs.select(F.col("s_row_no").alias("src_row_no"), F.col("t_row_no").alias("tgt_row_no"))


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (source without exact link, target) pair scoring at least 69."""
    keys = key_tables(spark, data_dir)
    return L.similarity_join(_fuzzy_sources(keys), keys.tgt).select(
        "src_row_no", "tgt_row_no", "match_score"
    )


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source row of the similarity join, its best target (lowest row on ties)."""
    keys = key_tables(spark, data_dir)
    return L.best_targets(_fuzzy_sources(keys), keys.tgt).select("src_row_no", "tgt_row_no", "match_score")


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best targets at or above the threshold per source row without exact link."""
    keys = key_tables(spark, data_dir)
    return L.best_targets(_fuzzy_sources(keys), keys.tgt, k=3).select(
        "src_row_no", F.col("candidate_rank").cast("int"), "tgt_row_no", "match_score"
    )
