"""Connected components of a graph in a logarithmic number of rounds.

Alternating stars: first every node links its larger neighbours to the smallest
node it sees, then its smaller ones. Paths fold up instead of being walked, so a
long chain needs no more rounds than a bushy group of its size. A node with many
neighbours is reduced by partial aggregation and never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personlink.session import materialize


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Edges ``(a, b)``, a > b, after linking each node's neighbours to the smallest of them."""
    seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    lowest = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = seen.join(lowest, "a")
    if both_ways:
        moved = linked.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node`` to ``component``, the smallest node of its component.

    ``nodes`` has ``node``; ``edges`` has ``a`` and ``b``, undirected, repeats and loops allowed.
    """
    current = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(F.col("a") != F.col("b")).distinct()
    )
    mark = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            break
        mark = state
        current = materialize(_stars(_stars(current, True), False))
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.select("node").join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
