"""Mixing sources to target weights by entropy balancing.

Document rates are sought that meet a word target for every source and otherwise
stay as close as possible, in relative entropy per word, to taking each document
once. The solution tilts rates exponentially, rate = exp(multiplier of the source),
and Newton's method on the convex dual finds the multipliers. The dual separates by
source, so all sources iterate in parallel. Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personlink.llm.shared import let, read_table, written

WORD = r"[^\x20\x09-\x0D]+"
SHARE = 1.5
MOST_COPIES = 2
WEIGHTS = (3, 1, 2)
NEWTON_STEPS = 60
#: Documents per group in which the last copies of a source are picked one by one.
POOL = 500


def word_targets(sources: DataFrame, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (``source, words, weight``) with ``target``: ``share`` of all words, dealt by weight.

    No target exceeds ``most`` times its source's words; the excess is dealt again
    among the others until none does.
    """
    cap, total = most * F.col("words"), sources.agg(F.sum("words")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level >= cap
        used, weight, capped = sources.agg(
            F.sum(F.when(above, cap).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight"))), F.count_if(above & (cap > 0))
        ).first()
        if capped == full or not weight:
            break
        full, level = capped, (share * total - used) / weight
    target = F.least(cap.cast("double"), F.col("weight") * F.lit(level)) if weight else cap.cast("double")
    return sources.withColumn("target", target)


def balanced_rate(words: Column, target: Column) -> Column:
    """exp(multiplier) after Newton steps on the dual words * exp(m) - target * m, which has its minimum there."""
    step = F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), lambda m, _: m - (1 - target / (words * F.exp(m)))
    )
    return F.when((words > 0) & (target > 0), F.exp(step)).otherwise(F.lit(0.0))


def copies(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Whole copies (``n_copies``) of each unit (``key, source, words``) so that every source comes close to its target.

    Every unit gets the whole part of its rate. The rest of the target goes to units in hash
    order, counted by groups of about ``POOL``; in the group where it runs out, units are
    taken from the largest down while they fit.
    """
    rated = sources.withColumn("rate", balanced_rate(F.col("words"), F.col("target"))).select(
        F.col("source").alias("_source"), F.floor(F.col("rate") + 1e-9).alias("whole"), "target", (F.col("words")).alias("source_size"), "n_units"
    )
    spread = F.shiftrightunsigned(F.xxhash64("key"), 11) / F.lit(float(1 << 53))
    placed = (
        units.join(rated, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("group", F.floor(spread * F.ceil(F.col("n_units") / POOL)))
        .withColumn("spare", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    groups = placed.groupBy("source", "group", "spare").agg(F.sum("words").alias("group_words"))
    ahead = F.coalesce(F.sum("group_words").over(Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = groups.withColumn("left", F.col("spare") - ahead).select(F.col("source").alias("_source"), F.col("group").alias("_group"), "left", "group_words")
    dealt = placed.join(left, F.col("source").eqNullSafe(F.col("_source")) & (F.col("group") == F.col("_group"))).drop("_source", "_group")
    last = dealt.filter((F.col("left") > 0) & (F.col("left") < F.col("group_words")))
    fitted = last.groupBy("source", "group", "left").agg(F.sort_array(F.collect_list(F.struct("words", "key")), asc=False).alias("pool"))
    start = F.struct(F.col("left").cast("double").alias("left"), F.array().cast("array<bigint>").alias("taken"))

    def take(state: Column, unit: Column) -> Column:
        fits = (unit["words"] > 0) & (unit["words"] <= state["left"] + 0.5)
        return F.when(
            fits, F.struct((state["left"] - unit["words"]).alias("left"), F.array_append(state["taken"], unit["key"]).alias("taken"))
        ).otherwise(state)

    picked = fitted.select(F.explode(F.aggregate("pool", start, take)["taken"]).alias("key")).withColumn("picked", F.lit(1))
    extra = F.when(F.col("left") >= F.col("group_words"), 1).otherwise(F.coalesce("picked", F.lit(0)))
    return dealt.join(picked, "key", "left").select("key", (F.col("whole") + extra).cast("int").alias("n_copies"), "source_size", "target")


def mix(docs: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per document ``key, doc_id, size, source_size, target, n_copies``; ``key`` hashes ``doc_id`` and ``text``.

    Sources weigh ``weights`` in turn, in code point order, null last. A null text has
    size 0. Copies of one row share a key and are taken or left together.
    """
    sized = written(
        docs.select(F.xxhash64("doc_id", "text", "source").alias("key"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes",
    )
    units = sized.groupBy("key", "source").agg(F.sum("size").alias("words"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    totals = units.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("n_units"))
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights))
    sources = word_targets(written(totals.withColumn("weight", weight), "sources"), share)
    return sized.select("key", "doc_id", "size").join(copies(units, sources), "key")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, towards its source's target."""
    mixed = mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("n_copies")).alias("taken"), "n_copies")


def repeated_by_mix(docs: DataFrame) -> DataFrame:
    """``docs`` as mixed: every row as often as the mix takes it."""
    taken = mix(docs).filter(F.col("n_copies") > 0).select(F.col("key").alias("_key"), F.col("n_copies").alias("_copies")).distinct()
    repeated = docs.withColumn("_key", F.xxhash64("doc_id", "text", "source")).join(taken, "_key")
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
