"""Stretches of text that repeat a short sequence of words over and over.

A run has a smallest period of ``q`` words, spans at least four periods and six words, and
cannot grow in either direction. So each of its words occurs four times or more within it.
Words that are rarer than that inside their segment cannot belong to a run and split it; this
recurs until no segment changes. Ordinary prose has no segment left by then. The others are
scanned for lags: inside a run, a window of at least a period returns after exactly that
period and not before. Windows double in length from one scan to the next, and windows that
return too rarely split the segments again, so the work grows with n log n at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personlink.llm.shared import ship_package

PERIODS, SHORTEST = 4, 6
#: Words of several texts looked at together; a longer text is looked at alone.
PORTION = 1 << 20
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def split_at_rare(at: np.ndarray, name: np.ndarray, segment: np.ndarray, often: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What is left once every name occurs ``often`` in its segment and no segment is shorter than ``length``.

    ``at`` holds positions in ascending order; a gap between them ends a segment.
    """
    while len(at):
        begins = np.r_[True, (np.diff(at) > 1) | (np.diff(segment) != 0)]
        segment = np.cumsum(begins) - 1
        long_enough = np.bincount(segment)[segment] >= length
        at, name, segment = at[long_enough], name[long_enough], segment[long_enough]
        if not len(at):
            break
        _, which, counts = np.unique(segment * (name.max() + 1) + name, return_inverse=True, return_counts=True)
        common = counts[which] >= often
        if common.all():
            break
        at, name, segment = at[common], name[common], segment[common]
    return at, name, segment


def lags(at: np.ndarray, name: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """How far on each name occurs next within its segment; 0 if it does not."""
    key = segment * (name.max() + 1) + name
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    lag = np.zeros(len(at), "int64")
    lag[order[again]] = at[order[again + 1]] - at[order[again]]
    return lag


def runs_of(names: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """``start, length, period`` of all runs, one a row, by start and period.

    ``names`` numbers the words of one or more texts, ``texts`` says which text each belongs to.
    """
    size, found = 1, []
    at, name, segment = split_at_rare(np.arange(len(names)), names.astype("int64"), texts, PERIODS, SHORTEST)
    while len(at):
        lag = lags(at, name, segment)
        edges = np.flatnonzero(np.r_[True, (np.diff(lag) != 0) | (np.diff(segment) != 0), True])
        first, windows = edges[:-1], np.diff(edges)
        period = lag[first]
        length = windows + size - 1 + period
        run = (period > size // 2) & (period <= size) & (length >= np.maximum(SHORTEST, PERIODS * period))
        found.append(np.stack([at[first], length, period], axis=1)[run])
        # Longer periods: a window of this size returns in a run of theirs at least three times.
        at, name, segment = split_at_rare(at, name, segment, PERIODS - 1, (PERIODS - 1) * size + PERIODS + 1)
        whole = np.flatnonzero(segment[size:] == segment[:-size])
        if not len(whole):
            break
        _, name = np.unique(name[whole] * (name.max() + 1) + name[whole + size], return_inverse=True)
        at, segment, size = at[whole], segment[whole], 2 * size
    runs = np.concatenate(found) if found else np.empty((0, 3), "int64")
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(said: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words outside all runs, and the first period of those in one, unless another run drops it."""
    dropped = np.zeros(len(said) + 1, "int64")
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return [said[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()]


def portions(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    portion, size = [], 0
    for text in texts:
        said = text.encode().split()  # bytes split at ASCII white space only
        if portion and size + len(said) > PORTION:
            yield portion
            portion, size = [], 0
        portion.append(said)
        size += len(said)
    if portion:
        yield portion


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of its ``text`` by start and period, and ``collapsed``.

    Positions count words, from 0. ``collapsed`` has the words joined by one space, without those that any
    run contains after its first period. Null and empty texts have no runs and an empty ``collapsed``.
    Rows are independent, repeated or not. Existing columns of the two names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for portion in portions(texts):
                ends = np.cumsum([len(said) for said in portion])
                said = pa.array([word for words in portion for word in words], pa.binary())
                names = said.dictionary_encode().indices.to_numpy()
                runs = runs_of(names, np.repeat(np.arange(len(portion)), np.diff(ends, prepend=0)))
                bounds = np.searchsorted(runs[:, 0], np.r_[0, ends])
                for i, own in enumerate(portion):
                    its = runs[bounds[i] : bounds[i + 1]] - [ends[i] - len(own), 0, 0]
                    kept = collapse(own, its) if len(its) else own
                    rows.append(([dict(zip(("start", "length", "period"), run)) for run in its.tolist()], b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    rest = docs.drop("runs", "collapsed")
    return rest.withColumn("_found", search(F.coalesce("text", F.lit("")))).select(*rest.columns, "_found.*")


def strongest_runs(docs: DataFrame) -> DataFrame:
    """Per document, how many runs it has, the one with most periods, and digests of all runs and of what is left."""
    strength = F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"]).cast("struct<times: double, start: bigint, period: bigint, length: bigint>"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("_most", F.array_max(strength))
    length, period = F.col("_most.length"), -F.col("_most.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_most.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
