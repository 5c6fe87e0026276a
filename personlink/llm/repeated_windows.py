"""Removal of passages that occur more than once, by level-wise doubling.

Windows of half the length come first: of all half windows inside a full one, the
one with the smallest hash stands for it, so equal passages pick equal ones and
only a tenth of all positions is compared. Windows whose half is repeated are alone
extended to the full length and compared again; what survives is removed. All
counts are taken over the whole corpus, on the texts as they came.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personlink.llm.near_duplicates import mix
from personlink.llm.shared import read_table, ship_package, words

WINDOW = 35
ODD = np.uint64(0x9E3779B97F4A7C15)


def extended(hashes: np.ndarray, length: int, target: int) -> np.ndarray:
    """Hashes of ``target``-word windows from those of ``length`` words, of which two cover one."""
    return mix(hashes[: len(hashes) - (target - length)] * ODD + hashes[target - length :])


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` values in a row."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = best(values[:-step], values[step:])
        covered += step
    return values


def levels(hashed: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half-window hashes, the one that stands for each full window, and full-window hashes."""
    half, length, found = (window + 1) // 2, 1, hashed.view("uint64")
    while length < half:
        target = min(2 * length, half)
        found, length = extended(found, length, target), target
    return found, sliding(found, window - half + 1, np.minimum), extended(found, half, window)


def repeated_starts(docs: DataFrame, window: int) -> DataFrame:
    """``key, starts``: word positions at which a window begins that also begins elsewhere.

    Texts with the same ``key`` are copies: one of them is extended, with their number as its weight.
    """
    hashed = docs.select("key", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashed"))

    def halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            picked = []
            for own in batch["hashed"]:
                found, chosen, _ = levels(np.asarray(own, "int64"), window)
                reach = len(found) - len(chosen)
                near = sliding(np.pad(chosen, reach), reach + 1, np.maximum)
                picked.append(found[near == found].view("int64"))
            yield pd.DataFrame({"key": batch["key"], "halves": picked})

    long_enough = hashed.filter(F.size("hashed") >= window)
    half = long_enough.mapInPandas(halves, "key long, halves array<long>").select("key", F.explode("halves").alias("half"))
    again = half.withColumn("n", F.count("*").over(Window.partitionBy("half"))).filter(F.col("n") > 1)
    copies = docs.groupBy("key").agg(F.count("*").cast("int").alias("copies"))
    one = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    candidates = docs.join(again.groupBy("key").agg(F.collect_set("half").alias("halves")).join(copies, "key"), "key").withColumn("copy", one).filter(F.col("copy") == 1)

    def fulls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own, repeated in zip(batch["hashed"], batch["halves"], strict=True):
                _, chosen, full = levels(np.asarray(own, "int64"), window)
                start = np.flatnonzero(np.isin(chosen, np.asarray(repeated, "int64").view("uint64")))
                rows.append((start.astype("int32"), full[start].view("int64")))
            yield pd.DataFrame({"key": batch["key"], "copies": batch["copies"], "start": [r[0] for r in rows], "full": [r[1] for r in rows]})

    extend = candidates.select("key", "copies", "halves", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashed"))
    full = extend.mapInPandas(fulls, "key long, copies int, start array<int>, full array<long>").select("key", "copies", F.inline(F.arrays_zip("start", "full")))
    survivors = full.withColumn("n", F.sum("copies").over(Window.partitionBy("full"))).filter(F.col("n") > 1)
    return survivors.groupBy("key").agg(F.collect_set("start").alias("starts"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``kept``, the words outside repeated windows joined by one space, ``n_words`` and ``n_removed``.

    A word goes if any window of ``window`` words that covers it also starts elsewhere, in the same
    text or another. Null, empty and shorter texts lose nothing. Repeated rows are
    repeats of each other. Existing columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    keyed = docs.drop("kept", "n_words", "n_removed").withColumn("_key", F.xxhash64("text"))
    marked = keyed.join(repeated_starts(keyed.select(F.col("_key").alias("key"), "text"), window).toDF("_key", "_starts"), "_key", "left")

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts in batches:
            rows = []
            for text, found in zip(texts, starts, strict=True):
                said = text.encode().split()  # bytes split at ASCII white space only
                n_words = len(said)
                if found is not None:
                    edges = np.zeros(n_words + 1, "int64")
                    np.add.at(edges, found, 1)
                    np.add.at(edges, np.asarray(found) + window, -1)
                    said = [said[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
                rows.append((b" ".join(said).decode(), n_words, n_words - len(said)))
            yield pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    return marked.withColumn("_cut", cut(F.coalesce("text", F.lit("")), "_starts")).select(*[c for c in keyed.columns if c != "_key"], "_cut.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
