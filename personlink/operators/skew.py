"""Skew-safe inner equi-join for many-to-many key joins.

Candidate generation joins both sides on keys such as a birthdate, where one
value (a placeholder date, say) may hold a large share of the rows and produce
``n_left * n_right`` pairs in a single task. Here every key with more pairs than
a task should compare is cut into a grid: its left rows are dealt over rows of
cells and its right rows over columns, and each side is copied along the other
direction, so every cell is an ordinary join key with a bounded number of pairs.
All other keys are neither copied nor split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personlink.session import materialize

PAIRS_PER_TASK = 25_000_000
CELLS = ("_cell_left", "_cell_right")


def heavy_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], max_pairs: int) -> DataFrame:
    """Hashes of the keys with more than ``max_pairs`` pairs, and into how many parts each side is dealt."""
    edge = max(math.isqrt(max_pairs), 1)
    n_left, n_right, key = F.col("_n_left"), F.col("_n_right"), F.xxhash64(*keys).alias("_hash")
    counts = left.groupBy(key).agg(F.count(F.lit(1)).alias("_n_left")).join(
        right.groupBy(key).agg(F.count(F.lit(1)).alias("_n_right")), "_hash"
    )
    return counts.where(n_left.cast("double") * n_right > max_pairs).select(
        "_hash",
        F.ceil(n_left / edge).alias("_parts_left"),
        F.ceil(n_right / edge).alias("_parts_right"),
    )


def balanced_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str, max_pairs: int = PAIRS_PER_TASK
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides with heavy keys cut into cells, and the columns that then tell which rows meet.

    ``left_id`` and ``right_id`` are row identifiers used to deal a heavy key's rows evenly.
    """
    keys = list(keys)
    heavy = heavy_keys(left, right, keys, max_pairs)
    if heavy.isEmpty():
        return left, right, keys
    heavy = materialize(heavy)

    def parts(side: str) -> Column:
        return F.coalesce(F.col(f"_parts_{side}"), F.lit(1).cast("long"))

    def dealt(rows: DataFrame, row_id: str, own: str, other: str) -> DataFrame:
        return (
            rows.withColumn("_hash", F.xxhash64(*keys)).join(heavy, "_hash", "left")
            .withColumn(f"_cell_{own}", F.pmod(F.xxhash64(row_id), parts(own)))
            .withColumn(f"_cell_{other}", F.explode(F.sequence(F.lit(0).cast("long"), parts(other) - 1)))
            .drop("_hash", "_parts_left", "_parts_right")
        )

    return dealt(left, left_id, "left", "right"), dealt(right, right_id, "right", "left"), [*keys, *CELLS]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    *,
    max_pairs: int = PAIRS_PER_TASK,
    grown: bool = False,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on equal ``keys`` with heavy keys split.

    The result holds every column of both inputs once (keys once) and exactly the rows of
    the plain inner join. ``grown`` says that the sides hold many rows for each one stored;
    Spark would take them for small by their files and send one whole to the driver and
    every executor, so they are shuffled instead.
    """
    left, right, on = balanced_sides(left, right, keys, left_id, right_id, max_pairs)
    if grown:
        left, right = left.hint("merge"), right.hint("merge")
    return left.join(right, on).drop(*CELLS)
