"""Quality rules: plain text checks, then a likelihood ratio against trusted text.

Each document is a bag of hashed word n-grams. Two multinomials are counted over
the hash buckets: one from trusted documents, one from the whole corpus. A document's
score is the mean over its n-grams of log(P(bucket | trusted) / P(bucket | corpus)),
so it does not depend on length, and one fixed threshold decides every document.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.llm.shared import BLANKS, let, read_table, words

SYMBOLS = "#*$%&|<>"
#: Hash buckets of the multinomials, a power of two.
BUCKETS = 1 << 16
#: More elements than any array has.
ALL = 1 << 30
#: Occurrences by which the trusted counts are drawn towards the corpus.
PRIOR = 10
MAX_TRUSTED = 20_000
#: Mean log ratio below which a document is unlike the trusted text. Clean prose lies
#: around 0, whatever share of the corpus is junk.
MIN_SCORE = -0.1


def pair_hashes(tokens: Column) -> Column:
    """A hash of each word with its successor; the last word stands alone."""
    return F.zip_with(tokens, F.slice(tokens, 2, ALL), lambda a, b: F.xxhash64(a, b))


def repeated_window_words(tokens: Column, pairs: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the same text."""
    width = 5

    def covered(keyed: Column) -> Column:
        again = F.filter(keyed, lambda x, i: (F.get(keyed, i - 1)["key"] == x["key"]) | (F.get(keyed, i + 1)["key"] == x["key"]))
        return let(
            F.sort_array(F.transform(again, lambda x: x["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width)))),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        )

    fours = F.zip_with(pairs, F.slice(pairs, 3, ALL), lambda a, b: F.xxhash64(a, b))
    fives = F.zip_with(fours, F.slice(tokens, 5, ALL), lambda a, b: F.xxhash64(a, b))
    count = let(
        F.slice(fives, F.lit(1), F.greatest(F.size(tokens) - (width - 1), F.lit(0))),
        lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(F.transform(g, lambda key, at: F.struct(key.alias("key"), at.alias("at")))), covered)
        ),
    )
    return F.when(F.size(tokens) < width, F.lit(0).cast("long")).otherwise(count)


def text_measures(text: Column, tokens: Column, pairs: Column) -> dict[str, Column]:
    """The measures behind the plain rules, all of the whole text."""
    filled = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    return {
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
        "n_symbols": F.coalesce(F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")), F.lit(0)).cast("long"),
        "n_dup_lines": let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_window_words(tokens, pairs),
    }


def bucket(gram_hash: Column, buckets: int) -> Column:
    return gram_hash.bitwiseAND(buckets - 1).cast("int")


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, ratio``: the log probability ratio of every bucket in use.

    Both multinomials are counted in one pass over all documents. The trusted one
    has the corpus as its prior, so a bucket seen too rarely to tell has a ratio near 0.
    """
    flagged = docs.join(F.broadcast(trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(1))), "doc_id", "left")
    tokens = flagged.select(F.coalesce("trusted", F.lit(0)).alias("trusted"), words(F.col("text")).alias("word"))
    neighbours = tokens.select("trusted", F.inline(F.arrays_zip("word", F.slice("word", 2, ALL).alias("next"))))
    grams = neighbours.select("trusted", F.explode(F.array(F.xxhash64("word"), F.xxhash64("word", "next"))).alias("gram")).select(
        "trusted", bucket(F.col("gram"), buckets).alias("bucket")
    )
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("trusted").alias("target"))
    table = counts.agg(F.collect_list(F.struct("bucket", "raw", "target")).alias("b"), F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    expected = lambda x: x["raw"] * F.col("share")
    ratio = F.transform("b", lambda x: F.struct(x["bucket"].alias("bucket"), F.log((x["target"] + PRIOR) / (expected(x) + PRIOR)).alias("ratio")))
    return table.withColumn("share", F.coalesce(F.try_divide("target", "raw"), F.lit(0.0))).select(F.inline(ratio))


def constant(values: list[float]) -> Column:
    """The numbers as one array constant, folded once when the query is planned."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


def trusted_sample(labels: DataFrame, at_most: int = MAX_TRUSTED) -> DataFrame:
    """Ids of documents labelled good and not toxic: all, or ``at_most`` picked by hash."""
    good = labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
    return good.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most)


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with the text measures, ``base_failed``, ``score`` and ``kept``.

    A document fails the plain rules with fewer than 10 words or when more than 20% of its words lie
    in repeated five-word windows; the others are kept if their score reaches
    ``min_score``. A null or empty text has no words and is not kept. Repeated rows are
    judged alike, each on its own. Without any trusted document all scores are 0 or
    near it and only the plain rules decide. Columns of ``docs`` that clash with
    a result column are replaced.
    """
    found = dict(log_ratios(docs.select("doc_id", "text"), trusted_ids, buckets).collect())  # at most one row per bucket
    ratios = constant([found.get(b, 0.0) for b in range(buckets)])
    tokens, pairs = "_tokens_of_text", "_pairs_of_text"
    split = docs.withColumn(tokens, words(F.col("text"))).withColumn(pairs, pair_hashes(F.col(tokens)))

    def ratio(gram: Column) -> Column:
        return F.get(ratios, bucket(gram, buckets))

    sums = F.aggregate(F.zip_with(tokens, pairs, lambda a, b: ratio(F.xxhash64(a)) + ratio(b)), F.lit(0.0), lambda total, x: total + x)
    mean = F.when(F.size(tokens) > 0, sums / (2 * F.size(tokens))).otherwise(F.lit(0.0))
    measured = split.withColumns({**text_measures(F.col("text"), F.col(tokens), F.col(pairs)), "score": mean}).drop(tokens, pairs)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text measures and verdict, trusting the documents labelled good."""
    docs = read_table(spark, data_dir, "documents")
    judged = judge_quality(docs.select("doc_id", "text"), trusted_sample(read_table(spark, data_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
