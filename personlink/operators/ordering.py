"""Gap-free global ranks without funnelling rows through one task.

A window with no PARTITION BY moves every row to a single partition. Instead,
the rows are sorted with Spark's range-partitioned sort (balanced, since the
sort key is a total order), each row takes its position inside its partition
from ``monotonically_increasing_id`` and the rank adds the row counts of all
earlier partitions. Only the per-partition counts (one row per partition) are
combined on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personlink.session import materialize

_LOCAL_BITS = 33


def position(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Adds ``rank_col``: the 1-based position of each row in ``order``, as a long."""
    positioned = materialize(
        df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    )
    with_part = positioned.withColumn("_part", F.shiftright(F.col("_pos"), _LOCAL_BITS))
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    local = F.col("_pos") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    return (
        with_part.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.coalesce(F.col("_offset"), F.lit(0)) + local + 1)
        .drop("_pos", "_part", "_offset")
    )


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Adds ``rank_col``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column) so that
    ranks are deterministic.
    """
    return position(df, order, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))


def rank_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """Adds ``rank_col``, the 1-based position inside each ``group``.

    Ranks globally with the group columns leading the order, then subtracts
    each group's first rank. A group holding most rows is still spread over
    many tasks. The per-group table holds one row per group.
    """
    ranked = position(df, [F.col(g) for g in group] + list(order), "_grank")
    starts = ranked.groupBy(*group).agg(F.min("_grank").alias("_gstart"))
    return (
        ranked.join(starts, list(group))
        .withColumn(rank_col, (F.col("_grank") - F.col("_gstart") + 1).cast("int"))
        .drop("_grank", "_gstart")
    )


def exact_median(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """``group`` and ``median``: the middle ``value``, or the mean of the two middle ones.

    Values are sorted over all tasks, so a group may hold any number of them.
    NULL values do not count.
    """
    keys = list(group)
    known = df.where(F.col(value).isNotNull()).select(*keys, value)
    ranked = position(known, [F.col(c) for c in [*keys, value]], "_at")
    sizes = ranked.groupBy(*keys).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    place = 2 * (F.col("_at") - F.col("_first")) + 1  # the middle of n values lies at n, or at n - 1 and n + 1
    middle = ranked.join(sizes, keys).where(F.abs(place - F.col("_n")) <= 1)
    return middle.groupBy(*keys).agg(F.avg(value).alias("median"))
