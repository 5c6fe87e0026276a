"""Work for reviewers: links the linkage may have missed, and who judges which open pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personlink.operators.ordering import position, rank_within
from personlink.operators.standardize import standardize_sources, standardize_targets
from personlink.plans.current import current_program_records, upsert_record_links
from personlink.plans.reports import output_root
from personlink.plans.reviews import FIRM, latest_decisions, review_queue
from personlink.session import materialize
from personlink.sources import tables

#: Stands for an unknown birthdate in many exports.
PLACEHOLDER_DATE = "1900-01-01"
PAIR = ["record_id", "license_id"]


def likely_licences(students: DataFrame, licences: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Licences of the student's profession and birthdate whose holder's name shares a word with the student's.

    Takes match keys of both sides and one ``decision`` per ID pair; firmly judged pairs are left
    out. Initials do not count as words. One row per student and licence, with the best of its rows.
    """

    def by_word(keys: DataFrame, row: str, number: str) -> DataFrame:
        words = F.filter(F.array_distinct(F.split("sorted_key", " ")), lambda word: F.length(word) >= 2)
        dated = keys.where((F.col("birth_date") != PLACEHOLDER_DATE) & F.col("id_number").isNotNull())
        return dated.select("profession", "birth_date", F.explode(words).alias("word"), F.col("id_number").alias(number), F.col("row_no").alias(row))

    shared = by_word(students, "src_row_no", "record_id").join(by_word(licences, "tgt_row_no", "license_id"), ["profession", "birth_date", "word"])
    pairs = shared.groupBy(*PAIR, "tgt_row_no").agg(F.count(F.lit(1)).cast("int").alias("shared_words"))
    best = pairs.groupBy(*PAIR).agg(F.max(F.struct("shared_words", -F.col("tgt_row_no")))).toDF(*PAIR, "_best")
    judged = verdicts.where(F.col("decision").isin(*FIRM))
    return best.join(judged, PAIR, "left_anti").select(*PAIR, (-F.col("_best.col2")).alias("tgt_row_no"), "_best.shared_words")


def missed_link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely licences of students without a link, for reviewers to judge."""
    linked = upsert_record_links(spark, data_dir)
    students = current_program_records(spark, data_dir).join(linked, "record_id", "left_anti")
    return likely_licences(
        standardize_sources(students), standardize_targets(tables.license_records(spark, data_dir)), latest_decisions(tables.review_decisions(spark, data_dir))
    )


def balanced(pairs: DataFrame, reviewers: DataFrame) -> DataFrame:
    """``pairs`` (``record_id, license_id, prev_reviewer``) with the ``reviewer`` who gets each.

    Everyone gets the same number, rounded down or up, and keeps as many of their own pairs as that
    allows: those with too many are the first to get the larger number. What they give away, and
    pairs without reviewer, fills up the others in order. Without reviewers there are no rows.
    """
    n_pairs, n_reviewers = pairs.count(), reviewers.count()
    if not n_reviewers:
        return pairs.withColumn("reviewer", F.lit(None).cast("string")).limit(0)
    least, larger = divmod(n_pairs, n_reviewers)
    held = pairs.groupBy(F.col("prev_reviewer").alias("reviewer")).agg(F.count(F.lit(1)).alias("held"))
    people = reviewers.join(held, "reviewer", "left").fillna(0, ["held"])
    ranked = position(people, [(F.col("held") > least).desc(), F.col("reviewer")], "_place")
    quota = F.lit(least) + F.when(F.col("_place") <= larger, 1).otherwise(0)
    quotas = ranked.select("reviewer", quota.alias("quota"), F.greatest(quota - F.col("held"), F.lit(0)).alias("free"))

    own = rank_within(pairs.where("prev_reviewer is not null"), ["prev_reviewer"], [F.col(c) for c in PAIR], "_nth")
    placed = own.join(quotas.select(F.col("reviewer").alias("prev_reviewer"), "quota"), "prev_reviewer")
    kept = placed.where("_nth <= quota").withColumn("reviewer", F.col("prev_reviewer"))
    columns = [*PAIR, "prev_reviewer"]
    open_pairs = placed.where("_nth > quota").select(*columns).unionByName(pairs.where("prev_reviewer is null").select(*columns))
    taken = F.coalesce(F.sum("free").over(Window.orderBy("reviewer").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = quotas.where("free > 0").withColumn("_taken", taken).select("reviewer", F.explode(F.expr("sequence(_taken + 1, _taken + free)")).alias("_slot"))
    given = position(open_pairs, [F.col(c) for c in PAIR], "_slot").join(places, "_slot")
    return kept.select(*columns, "reviewer").unionByName(given.select(*columns, "reviewer"))


def balance_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals the review queue out evenly, and writes a new assignment for each pair that changes hands."""
    assignments, decisions = tables.review_assignments(spark, data_dir), tables.review_decisions(spark, data_dir)
    latest = F.max(F.struct("assigned_at", "assignment_id", "reviewer"))["reviewer"]
    holders = assignments.groupBy(*PAIR).agg(latest.alias("prev_reviewer"))
    queue = review_queue(spark, data_dir).select(*PAIR).dropna().distinct()
    reviewers = assignments.select("reviewer").union(decisions.select("reviewer")).distinct()
    dealt = balanced(materialize(queue.join(holders, PAIR, "left")), reviewers)
    path = output_root(spark)
    dealt.write.parquet(f"{path}/review_division")
    dealt = spark.read.parquet(f"{path}/review_division")
    changed = dealt.where(~F.col("reviewer").eqNullSafe(F.col("prev_reviewer")))
    changed.select(*PAIR, "reviewer", F.current_timestamp().alias("assigned_at")).write.parquet(f"{path}/review_assignments")
    return dealt
