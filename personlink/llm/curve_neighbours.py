"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions in several random ways, shifted, and
ordered along a Hilbert curve each time. Spark range-partitions all orderings into
small blocks. A query is compared exactly with the blocks around its place in each
ordering, and the best rows of all orderings are merged and ranked. Equal vectors are
one point of the orderings, which carries as many of their ids as a result can hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personlink.llm.shared import read_table, ship_package, written

CURVES = 8
DIMENSIONS, BITS = 12, 5
BLOCK_ROWS = 2000
#: Share of an ordering searched on either side of a query. Embeddings without local
#: structure need a fixed share of the table for a given recall, so the window grows with it.
REACH = 0.1


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer cells (one row each), as one integer."""
    axes = cells.T.astype("int64")
    n = len(axes)
    for bit in range(bits - 1, 0, -1):
        top, low = 1 << bit, (1 << bit) - 1
        for i in range(n):
            high = (axes[i] & top) != 0
            swap = np.where(high, 0, (axes[0] ^ axes[i]) & low)
            axes[0] ^= np.where(high, low, swap)
            if i:
                axes[i] ^= swap
    for i in range(1, n):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[n - 1] & (1 << bit), (1 << bit) - 1, 0)
    axes ^= turn
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((axes[i] >> bit) & 1)
    return key


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the most common length."""
    v = F.col("embedding")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", v.cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)
    )
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("embedding") == (common["n"] if common else 0))


def distinct_points(rows: DataFrame, size: int) -> DataFrame:
    """``point, embedding, ids, query``: each vector once, with its ``size`` smallest ids; ``point`` is the first."""
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ids = rows.select("embedding", "vec_id").distinct().withColumn("place", first).filter(F.col("place") <= size)
    asked = rows.filter("query").select("embedding").distinct().withColumn("query", F.lit(True))
    points = ids.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).join(asked, "embedding", "left")
    # Vectors that share their first id stay apart by the hash.
    return points.select(F.struct(F.col("ids")[0].alias("id"), F.xxhash64("embedding").alias("hash")).alias("point"), "embedding", "ids", F.coalesce("query", F.lit(False)).alias("query"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = CURVES, reach: float = REACH) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, vec_id, score`` (Euclidean distance).

    Ties go to the smaller ``vec_id``. Unusable vectors take no part; of rows that share a ``vec_id`` the
    nearest counts; an empty table has an empty result.
    """
    ship_package(vectors.sparkSession)
    rows = usable(vectors).withColumn("query", is_query)
    points = written(distinct_points(rows, k + 1), "points")
    n_rows, energy = points.agg(F.count("*"), F.avg(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).first()

    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            points, made = np.stack(batch.to_numpy()), []
            for curve in range(curves):
                draw = np.random.default_rng(curve)
                size = min(DIMENSIONS, points.shape[1])
                basis = np.linalg.qr(draw.normal(size=(points.shape[1], size)))[0]
                spread = points @ basis * math.sqrt(points.shape[1] / energy)  # about one unit wide each way
                cells = np.clip((spread + 3) / 12 + draw.random(size) / 2, 0, 1 - 1e-9) * (1 << BITS)
                made.append(hilbert_keys(cells.astype("int64"), BITS))
            yield pd.Series(list(np.stack(made, 1)), dtype=object)

    per_curve = max(12, math.ceil(n_rows / BLOCK_ROWS))
    steps = math.ceil(reach * per_curve)
    placed = points.select("*", F.posexplode(keys("embedding")).alias("curve", "key"))
    ordered = placed.repartitionByRange(curves * per_curve, "curve", "key", "point").withColumn("block", F.spark_partition_id())
    blocks = written(ordered.select("block", "point.*", "embedding", "ids", "query"), "curve-blocks")
    asked = blocks.filter("query").select(F.explode(F.sequence(F.col("block") - steps, F.col("block") + steps)).alias("block"), "id", "hash", "embedding")

    def compare(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or found.empty:
            return pd.DataFrame({"id": [], "hash": [], "vec_id": [], "score": []})
        places, out = np.stack(found["embedding"].to_numpy()), []
        ids, owner = np.concatenate(found["ids"].to_numpy()), np.repeat(np.arange(len(found)), found["ids"].map(len))
        for point, mark, own in zip(queries["id"], queries["hash"], queries["embedding"], strict=True):
            score = np.sqrt(((places - own) ** 2).sum(1))[owner]
            best = np.lexsort((ids, score))
            _, first = np.unique(ids[best], return_index=True)
            best = best[np.sort(first)[: k + 1]]  # one more, as a query is not its own neighbour
            out.append(pd.DataFrame({"id": point, "hash": mark, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(out)

    found = asked.groupBy("block").cogroup(blocks.select("block", "embedding", "ids").groupBy("block")).applyInPandas(
        compare, "id long, hash long, vec_id long, score double"
    )
    best = F.row_number().over(Window.partitionBy("id", "hash").orderBy("score", "vec_id"))
    around = found.groupBy("id", "hash", "vec_id").agg(F.min("score").alias("score")).withColumn("place", best).filter(F.col("place") <= k + 1)
    queries = rows.filter("query").select(F.col("vec_id").alias("query_id"), "embedding").join(points.filter("query").select("point.*", "embedding"), "embedding")
    merged = queries.select("query_id", "id", "hash").join(around, ["id", "hash"]).filter(F.col("query_id") != F.col("vec_id"))
    merged = merged.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
