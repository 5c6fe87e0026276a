"""Prefix filtering on surname characters, for low thresholds.

When a pass may pair surnames that share no token key, every qualifying pair
still has a surname ratio of at least ``r``. The longest common subsequence
never exceeds the overlap of the two character multisets, so such a pair has a
multiset overlap of at least ``alpha = ceil(r' * len / (2 - r'))`` for each
side (``r'`` is the ratio as a fraction, less half a point for rounding). By
the prefix-filtering lemma, two multisets with that overlap share an element
among their first ``len - alpha + 1`` elements under any common global order.
The order used is rarest element first (counted over both sides), which keeps
the join blocks small. A multiset element is a character with its occurrence
number, so repeated letters count separately. Where the bound is high, the
same argument holds for the first two shared elements, within the first
``len - alpha + 2``: rows then join on pairs of elements, which few names share.

Surnames shorter than the pass's token cut-off cannot differ at all, so they
join on the whole surname instead. The same holds for given names, and a pair
must reach both bounds, so the join key combines one surname element with one
given-name element. Each pair is emitted once: only for the first elements, in
the global order, that both prefixes share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEP = "\u0001"

# From this ratio on, few enough elements come first to join on every pair of them.
PAIRED_FROM = 75


def overlap_needed(length: Column, min_ratio: int) -> Column:
    """Lower bound on the character overlap of a surname of ``length`` with any qualifying partner."""
    r = max(min_ratio - 0.5, 0.0) / 100.0
    factor = r / (2.0 - r)
    return F.greatest(F.ceil(length * F.lit(factor) - F.lit(1e-9)), F.lit(1)).cast("int")


def elements(surname: Column) -> Column:
    """The surname as a multiset: each character tagged with its occurrence number."""

    def numbered(chars: Column) -> Column:
        def number(c: Column, i: Column) -> Column:
            return F.size(F.filter(F.slice(chars, 1, i + 1), lambda x: x == c))

        return F.transform(chars, lambda c, i: F.concat(c, F.lit(_SEP), number(c, i).cast("string")))

    # Inside the outer function the characters are a variable; a plain column would be split again for each of them.
    return F.element_at(F.transform(F.array(F.split(surname, "")), numbered), 1)


def prefix_keys(
    df: DataFrame,
    ids: Sequence[str],
    cutoff: int | None,
    min_ratio: int,
    frequencies: DataFrame,
    token: str = "surname",
    out: str = "prefix",
) -> DataFrame:
    """``ids`` (which name one row) and ``out``: the join elements of each row's ``token``, in global order."""
    long_name = F.lit(False) if cutoff is None else F.length(token) >= cutoff
    rows = df.select(*ids, F.col(token).alias("_token"), long_name.alias("_long"))
    short = rows.where(~F.col("_long")).select(
        *ids, F.array(F.concat(F.lit("="), F.col("_token"))).alias(out)
    )
    exploded = rows.where(F.col("_long")).select(
        *ids,
        overlap_needed(F.length("_token"), min_ratio).alias("_alpha"),
        F.length("_token").alias("_len"),
        F.explode(elements(F.col("_token"))).alias("element"),
    )
    ranked = exploded.join(frequencies, "element")
    grouped = ranked.groupBy(*ids, "_len", "_alpha").agg(
        F.array_sort(F.collect_list(F.struct("n", "element"))).alias("_sorted")
    )
    together = 2 if min_ratio >= PAIRED_FROM else 1
    first = F.slice("_sorted", 1, F.greatest(F.col("_len") - F.col("_alpha") + together, F.lit(1)))
    long = grouped.select(*ids, "_alpha", F.transform(first, lambda x: x["element"]).alias(out))
    if together == 2:
        paired = F.flatten(
            F.transform(out, lambda x, i: F.transform(F.slice(out, i + 2, F.size(out)), lambda y: F.concat(x, y)))
        )
        # Names so short that a single shared element may do also join on single ones.
        long = long.withColumn(out, F.when(F.col("_alpha") < 2, F.concat(paired, out)).otherwise(paired))
    return short.unionByName(long.drop("_alpha"))


def element_frequencies(sides: Sequence[DataFrame], cutoff: int | None, token: str = "surname") -> DataFrame:
    """Occurrences of each element of ``token`` over the given key tables (long tokens only)."""
    if cutoff is None:
        return sides[0].sparkSession.createDataFrame([], "element string, n long")
    parts = [
        s.where(F.length(token) >= cutoff).select(F.explode(elements(F.col(token))).alias("element"))
        for s in sides
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.groupBy("element").agg(F.count(F.lit(1)).alias("n"))
