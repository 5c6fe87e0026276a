"""Near-duplicate documents: a Jaccard join on word n-grams with Bayesian pruning.

Documents with the same set of five-word shingles are one class member from the
start. The others get a MinHash signature, and those that agree on a band of it meet
in a bucket. There, two signatures are compared a stretch at a time, and a pair is
dropped as soon as the posterior probability that its similarity reaches the
threshold falls below a tolerance. What is left joins documents into candidate groups,
whose pairs are compared the same way and verified on the shingle sets. Large buckets
and groups are dealt out as a grid of blocks; only links to a smaller member and sums
leave a task, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personlink.llm.shared import read_table, ship_package, words, written
from personlink.operators.components import connected_components

THRESHOLD = 0.8
WIDTH = 5
#: 30 bands of 5 values: a pair at the threshold misses all of them once in 160,000.
BANDS, ROWS = 30, 5
#: Applied after every band, this drops a pair at the threshold once in 530,000. Both together lose
#: one in 120,000 there, and one in 900,000 at a similarity of 0.82.
TOLERANCE = 1e-7
BLOCK = 1000
CHUNK = 512
#: Bands in the first stretch, which unlike signatures do not survive.
FIRST_BANDS = 4
#: Shingle sets compared with one other at a time.
SETS = 100


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashed: np.ndarray) -> np.ndarray:
    """Distinct hashes of all runs of ``WIDTH`` words; of the whole text if it is shorter."""
    if not len(hashed):
        return np.zeros(0, "uint64")
    width = min(WIDTH, len(hashed))
    out = np.full(len(hashed) - width + 1, width, "uint64")
    for i in range(width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashed[i : i + len(out)])
    return np.unique(out)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One byte of each of the ``BANDS * ROWS`` MinHash values of every (non-empty) set."""
    draw = np.random.default_rng(7)
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), BANDS * ROWS), "uint8")
    for k in range(BANDS * ROWS):
        factor = np.uint64(int(draw.integers(1, 1 << 62)) * 2 + 1)
        out[:, k] = mix(np.minimum.reduceat(values * factor, starts)) >> np.uint64(56)
    return out


@cache
def least_matches(compared: int, threshold: float) -> int:
    """Fewest equal values among ``compared`` that leave a posterior of ``TOLERANCE`` (uniform prior)."""
    posterior = 0.0
    for matches in range(compared + 1):
        posterior += comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if posterior >= TOLERANCE:
            return matches
    return compared


@cache
def floors(threshold: float) -> np.ndarray:
    """``least_matches`` after each band."""
    return np.array([[least_matches((b + 1) * ROWS, threshold)] for b in range(BANDS)], "uint8")


def by_band(column: pd.Series) -> np.ndarray:
    """Signatures as an array of bands, rows and documents."""
    return np.ascontiguousarray(np.frombuffer(b"".join(column), "uint8").reshape(len(column), BANDS, ROWS).transpose(1, 2, 0))


def likely(marks: np.ndarray, k: int, threshold: float) -> np.ndarray:
    """Positions of the signatures that survive the comparison with the one at ``k``."""
    left, matches = np.arange(marks.shape[2]), 0
    for stretch in (slice(0, FIRST_BANDS), slice(FIRST_BANDS, BANDS)):
        same = marks[stretch][:, :, left] == marks[stretch, :, k, None]
        counts = same.sum(1, dtype="uint8").cumsum(0, dtype="uint8") + matches
        keep = (counts >= floors(threshold)[stretch]).all(0)
        left, matches = left[keep], counts[-1, keep]
    return left


def reached(marks: np.ndarray, threshold: float) -> np.ndarray:
    """For each signature the first one that likely pairs connect it to; near copies cost one comparison each."""
    roots, start, todo = np.full(marks.shape[2], -1), 0, []
    while (roots < 0).any():
        if not todo:
            start = int((roots < 0).argmax())
            roots[start], todo = start, [start]
        near = likely(marks, todo.pop(), threshold)
        near = near[roots[near] < 0]
        roots[near] = start
        todo += near.tolist()
    return roots


def connect(roots: np.ndarray, members: np.ndarray) -> None:
    """Give all that is connected to ``members`` the smallest of their roots."""
    found = np.unique(roots[members])
    if len(found) > 1:
        roots[np.isin(roots, found)] = found[0]


def groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition sorted by ``keys``, however they fall into batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        if held and (held[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(held)
            held = []
        for start, end in zip([0, *cuts], cuts):
            yield pd.concat([*held, batch.iloc[start:end]]) if held else batch.iloc[start:end]
            held = []
        held.append(batch.iloc[cuts[-1] if len(cuts) else 0 :])
    if held:
        yield pd.concat(held)


def compact(rows: list[tuple], columns: list[str], size: int = 5000) -> Iterator[pd.DataFrame]:
    for start in range(0, len(rows), size):
        yield pd.DataFrame(rows[start : start + size], columns=columns)


def sketched(docs: DataFrame) -> DataFrame:
    """``doc_id, n, low, high, signature``: the shingle set's size, two checksums of it, and its signature."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.iloc[start : start + CHUNK]
                sets = [shingles(np.asarray(w, "int64").view("uint64")) for w in part["hashed"]]
                sums = [(int(s.sum().view("int64")), int(mix(s + np.uint64(1)).sum().view("int64"))) for s in sets]
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"].to_numpy(), "n": [len(s) for s in sets], "low": [s[0] for s in sums], "high": [s[1] for s in sums], "signature": [row.tobytes() for row in signatures(sets)]}
                )

    return hashed_words(docs).filter(F.size("hashed") > 0).mapInPandas(sketch, "doc_id long, n long, low long, high long, signature binary")


def hashed_words(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashed"))


def cells(rows: DataFrame) -> DataFrame:
    """``rows`` of groups of ``blocks`` blocks, once for each pair of blocks ``x <= y`` that has their ``own``."""
    placed = rows.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    spread = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return spread.withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other")).drop("other", "blocks")


def candidates(members: DataFrame, threshold: float) -> DataFrame:
    """``node, root``: links that connect all documents of which a pair shares a bucket and survives."""
    band_bytes = lambda b: F.conv(F.hex(F.substring("signature", b * ROWS + 1, ROWS)), 16, 10).cast("long")
    keyed = members.select("node", F.posexplode(F.array(*[band_bytes(b) for b in range(BANDS)])).alias("band", "bucket"))
    sizes = keyed.groupBy("band", "bucket").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    shared = keyed.join(written(sizes.select("band", "bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")), "buckets"), ["band", "bucket"])
    keys = ["band", "bucket", "x", "y"]
    met = cells(shared.join(members.select("node", "signature"), "node")).repartition(*keys).sortWithinPartitions(*keys, "node")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for group in groups(batches, keys):
            nodes, roots = group["node"].to_numpy(), reached(by_band(group["signature"]), threshold)
            rows += [(nodes[i], nodes[roots[i]]) for i in np.flatnonzero(roots != np.arange(len(roots))).tolist()]
            if len(rows) > 5000:
                yield from compact(rows, ["node", "root"])
                rows = []
        yield from compact(rows, ["node", "root"])

    return met.mapInPandas(compare, "node long, root long")


def verified(docs: DataFrame, members: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """``node, root, links``: exact links of each document inside a block pair, counting every copy at the other end."""
    edges = found.select(F.col("node").alias("a"), F.col("root").alias("b"))
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    grouped = connected_components(nodes, edges)
    sizes = grouped.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = grouped.join(sizes, "component").join(members.select("node", "copies", "signature"), "node")
    full = hashed_words(docs.join(placed.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")).withColumnRenamed("doc_id", "node").dropDuplicates(["node"])
    keys = ["component", "x", "y"]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for group in groups(batches, keys):
            nodes, own, copies = (group[c].to_numpy() for c in ("node", "own", "copies"))
            marks, roots, links = by_band(group["signature"]), np.arange(len(nodes)), np.zeros(len(nodes), "int64")
            sets = [shingles(np.asarray(w, "int64").view("uint64")) for w in group["hashed"]]
            sizes = np.array([len(s) for s in sets])
            values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            sets, held = np.split(numbers, np.cumsum(sizes)[:-1]), np.zeros(len(values), bool)
            same = group["x"].iloc[0] == group["y"].iloc[0]
            for i in range(len(nodes)):
                near = likely(marks, i, threshold)
                near = near[(near > i) & ((own[near] == own[i]) == same)]  # another cell holds the other pairs
                held[sets[i]] = True
                for start in range(0, len(near), SETS):
                    part = near[start : start + SETS]
                    starts = np.cumsum(sizes[part]) - sizes[part]
                    common = np.add.reduceat(held[np.concatenate([sets[j] for j in part])], starts, dtype="int64")
                    linked = part[common >= threshold * (sizes[i] + sizes[part] - common)]
                    links[i] += copies[linked].sum()
                    links[linked] += copies[i]
                    connect(roots, np.append(linked, i))
                held[sets[i]] = False
            rows += [(nodes[i], nodes[roots[i]], links[i]) for i in np.flatnonzero(links).tolist()]
            if len(rows) > 5000:
                yield from compact(rows, ["node", "root", "links"])
                rows = []
        yield from compact(rows, ["node", "root", "links"])

    return cells(placed.join(full, "node")).repartition(*keys).sortWithinPartitions(*keys, "node").mapInPandas(verify, "node long, root long, links long")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, class_id, n_links``.

    Documents are linked if their shingle sets have at least ``threshold`` in common; a class is what links
    connect, named by its smallest ``doc_id``. ``n_links`` counts the other documents linked directly, copies
    included. Null, empty and blank texts link to nothing. Rows without ``doc_id`` get a null class.
    """
    ship_package(docs.sparkSession)
    known = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    sketches = written(sketched(known), "sketches")
    same = ["n", "low", "high"]
    members = written(sketches.groupBy(*same).agg(F.min("doc_id").alias("node"), F.count_distinct("doc_id").alias("copies"), F.first("signature").alias("signature")), "members")
    found = written(candidates(members, threshold), "candidates")
    links = written(verified(known, members, found, threshold), "links")
    classes = connected_components(members.select("node"), links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = members.select(*same, "node", "copies").join(classes, "node").join(counts, "node", "left")
    result = sketches.select("doc_id", *same).distinct().join(named, same).select(
        "doc_id", F.col("component").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    result = result.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return docs.select("doc_id").join(result, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of every class, in one row; rows without ``doc_id`` stay."""
    classes = near_duplicates(docs, threshold)
    first = classes.filter(F.col("doc_id") == F.col("class_id")).select("doc_id").distinct()
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    kept = docs.join(first, "doc_id", "left_semi").withColumn("_copy", copy).filter(F.col("_copy") == 1)
    return kept.select(*docs.columns).unionByName(docs.filter(F.col("doc_id").isNull()))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
