"""Shards for training data, chosen by descending a weighted hash tree of regions, racks and shards.

At each level every branch draws a number from the row's key and its own name, and the least
``-ln(draw) / weight`` wins; a branch weighs as much as the shards below it. So shards receive
rows by their weight, and the key and the tree alone decide where a row goes. When a weight
changes, only draws of branches above it change: rows move into branches that became heavier or
out of those that became lighter, and none moves between the others. A shard added as a region
of its own therefore takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from personlink.llm.shared import new_folder, read_table

#: Bytes that a record takes besides its text.
RECORD_OVERHEAD = 8


@dataclass(frozen=True)
class ShardTree:
    """Weights of shards by region and rack, numbered from 0 in this order."""

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> ShardTree:
        return cls((((1.0,) * shards,) * racks,) * regions)

    def grown(self, weight: float = 1.0) -> ShardTree:
        """The tree with one more shard, in a region of its own."""
        return ShardTree((*self.regions, ((weight,),)))


def draw(key: Column, branch: str, weight: float) -> Column:
    """The branch's claim on the row; the least one wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(branch)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.lit(float(weight))


def winner(key: Column, branches: dict[str, float], numbers: list[int]) -> Column:
    """The number of the branch that wins among named ones with weights; without weight none does."""
    claims = [F.struct(draw(key, name, weight), F.lit(n)) for (name, weight), n in zip(branches.items(), numbers, strict=True) if weight > 0]
    return F.array_min(F.array(*claims))["col2"]


def place(rows: DataFrame, key: str, tree: ShardTree, suffix: str = "") -> DataFrame:
    """``rows`` with the ``region``, ``rack`` and ``shard`` that the column ``key`` leads to, all numbered from 0.

    Racks and shards count on from one region to the next. Rows with equal keys go together, those with a
    null key as well. ``suffix`` follows the three names, whose existing columns are replaced.
    """
    region, rack, shard = (name + suffix for name in ("region", "rack", "shard"))
    racks = [(i, f"{i}/{j}", weights) for i, region_racks in enumerate(tree.regions) for j, weights in enumerate(region_racks)]
    heavy = {f"{i}": sum(map(sum, region_racks)) for i, region_racks in enumerate(tree.regions)}
    placed = rows.withColumn(region, winner(F.col(key), heavy, list(range(len(heavy)))))

    below = F.lit(None).cast("int")
    for i in range(len(tree.regions)):
        own = {name: (sum(weights), n) for n, (r, name, weights) in enumerate(racks) if r == i}
        if heavy[f"{i}"] > 0:
            below = F.when(F.col(region) == i, winner(F.col(key), {k: w for k, (w, _) in own.items()}, [n for _, n in own.values()])).otherwise(below)
    placed = placed.withColumn(rack, below)

    below, first = F.lit(None).cast("int"), 0
    for n, (_, name, weights) in enumerate(racks):
        if sum(weights) > 0:
            leaves = {f"{name}/{k}": weight for k, weight in enumerate(weights)}
            below = F.when(F.col(rack) == n, winner(F.col(key), leaves, list(range(first, first + len(weights))))).otherwise(below)
        first += len(weights)
    return placed.withColumn(shard, below)


def write_shards(rows: DataFrame, order: list[str], folder: str) -> None:
    """Writes ``rows``, which have a ``shard``, as Parquet files of one shard each, in ``order``.

    Large shards are spread over several tasks and files, also where rows agree in ``order``.
    """
    numbered = rows.withColumn("_at", F.monotonically_increasing_id())
    sort = ["shard", *order, "_at"]
    ranged = numbered.repartitionByRange(*sort).sortWithinPartitions(*sort).drop("_at")
    ranged.withColumn("_position", F.monotonically_increasing_id()).write.option("compression", "zstd").partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows of :func:`write_shards`, with their ``schema`` there and a ``_position`` for :func:`with_slots`."""
    return spark.read.schema(StructType([*schema, StructField("_position", LongType())])).parquet(folder)


def with_slots(rows: DataFrame) -> DataFrame:
    """All rows read from shards with ``slot``, their place in their shard, from 0 and without gaps.

    ``rows`` may be shuffled, so leave out large columns that are not needed.
    """
    placed = rows.withColumn("_task", F.shiftright("_position", 33))
    parts = placed.groupBy("shard", "_task").agg(F.min("_position").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    slot = F.col("_start") + F.col("_position") - F.col("_first")
    return placed.join(starts, ["shard", "_task"]).withColumn("slot", slot).drop("_task", "_position", "_first", "_start")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards, read back from their files, with the shard each would have if there were one more."""
    tree = ShardTree.even(regions=3, racks=2, shards=4)
    placed = place(place(read_table(spark, data_dir, "documents"), "doc_id", tree), "doc_id", tree.grown(), "_grown")
    folder = new_folder(spark, "shards")
    write_shards(placed, ["doc_id"], folder)
    text = F.coalesce("text", F.lit(""))
    measured = read_shards(spark, folder, placed.schema).select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("shard_grown").alias("grown_shard"),
        "_position",
    )
    return with_slots(measured).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
