"""Reviewer verdicts: latest decisions, queues, reviewed links and pair scoring.

Reviewers judge proposed (record ID, licence ID) pairs. A pair expands into
every programme row with that record ID and every licence row with that
licence ID (:func:`review_pairs`); the scoring queries explain how the linker
scores exactly those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personlink.config import LinkSettings
from personlink.operators import link as L
from personlink.operators.conditional import links_under_verdicts
from personlink.operators.ordering import exact_median
from personlink.plans.linking import KeyTables, key_tables, link_run
from personlink.session import materialize, publish
from personlink.sources import tables

FIRM = ("match", "non-match")


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Latest verdict per (record_id, license_id) and how often the pair was reviewed.

    The latest row has the greatest decided_at, then the greatest decision_id.
    A max over a struct aggregates partially on each task, so a pair reviewed
    very often is still reduced before the shuffle.
    """
    latest = F.max(F.struct("decided_at", "decision_id", "decision", "reviewer"))
    return decisions.groupBy("record_id", "license_id").agg(
        latest.alias("_latest"), F.count(F.lit(1)).alias("n_reviews")
    ).select(
        "record_id",
        "license_id",
        F.col("_latest.decision").alias("decision"),
        F.col("_latest.reviewer").alias("reviewer"),
        F.col("_latest.decided_at").alias("decided_at"),
        "n_reviews",
    )


def latest_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reviewer verdict per reviewed ID pair, with the review count."""
    return latest_decisions(tables.review_decisions(spark, data_dir))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inexact links that no reviewer has firmly accepted or rejected yet."""
    links = link_run(spark, data_dir).links.where(F.col("match_score") < 100)
    firm = latest_decisions(tables.review_decisions(spark, data_dir)).where(F.col("decision").isin(*FIRM))
    return links.join(firm, ["record_id", "license_id"], "left_anti").select(
        "src_row_no", "record_id", "tgt_row_no", "license_id", "match_score"
    )


def apply_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine links minus rejected ones, each with its latest verdict; written once."""
    links = link_run(spark, data_dir).links
    latest = latest_decisions(tables.review_decisions(spark, data_dir)).select(
        "record_id", "license_id", "decision"
    )
    reviewed = links.join(latest, ["record_id", "license_id"], "left").where(
        F.col("decision").isNull() | (F.col("decision") != "non-match")
    )
    columns = ("src_row_no", "record_id", "tgt_row_no", "license_id", "match_score", "decision")
    return publish(reviewed.select(*columns), data_dir, "reviewed_links")


def relink_after_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link table under reviewers' verdicts, written: confirmed pairs hold, and the next best replaces a rejected one."""
    keys = key_tables(spark, data_dir)
    verdicts = latest_decisions(tables.review_decisions(spark, data_dir))
    return publish(links_under_verdicts(keys.src, keys.tgt, verdicts), data_dir, "links_after_review")


def review_load(queue: DataFrame, assignments: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per reviewer: open pairs of ``queue`` held, assignments answered, and the median hours an answer took.

    A pair is held by whom it was assigned to last. An assignment is answered by
    the first later verdict of the same reviewer on the same pair: assignments
    and verdicts are put in one timeline per pair and reviewer, where each looks ahead.
    """
    pair = ["record_id", "license_id"]
    holders = assignments.groupBy(*pair).agg(F.max(F.struct("assigned_at", "assignment_id", "reviewer"))["reviewer"].alias("reviewer"))
    n_open = queue.join(holders, pair, "left").groupBy("reviewer").agg(F.count(F.lit(1)).alias("n_open"))

    given = assignments.select(*pair, "reviewer", F.col("assigned_at").alias("at"), F.lit(None).cast("timestamp").alias("answer")).distinct()
    answers = decisions.groupBy(*pair, "reviewer", F.col("decided_at").alias("at")).agg(F.first("decided_at").alias("answer"))
    ahead = Window.partitionBy(*pair, "reviewer").orderBy("at", F.asc_nulls_first("answer")).rowsBetween(0, Window.unboundedFollowing)
    timeline = given.unionByName(answers).withColumn("next", F.first("answer", ignorenulls=True).over(ahead))
    hours = (F.unix_micros("next") - F.unix_micros("at")) / 3_600_000_000
    answered = timeline.where("answer is null and next is not null").select("reviewer", hours.alias("hours"))

    reviewers = assignments.select("reviewer").union(decisions.select("reviewer")).union(n_open.select("reviewer")).distinct()
    counts = answered.groupBy("reviewer").agg(F.count(F.lit(1)).alias("n_answered")).join(exact_median(answered, ["reviewer"], "hours"), "reviewer")
    held = n_open.withColumnRenamed("reviewer", "holder")
    return reviewers.join(held, F.col("reviewer").eqNullSafe(F.col("holder")), "left").join(counts, "reviewer", "left").select(
        "reviewer",
        F.coalesce("n_open", F.lit(0)).cast("long").alias("n_open"),
        F.coalesce("n_answered", F.lit(0)).cast("long").alias("n_answered"),
        F.col("median").alias("median_hours"),
    )


def review_load_by_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's share of the review queue and how fast they answer."""
    return review_load(
        review_queue(spark, data_dir), tables.review_assignments(spark, data_dir), tables.review_decisions(spark, data_dir)
    )


def _review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = tables.review_decisions(spark, data_dir).select("record_id", "license_id").distinct()
    src = tables.program_records(spark, data_dir).select(F.col("row_no").alias("src_row_no"), "record_id")
    tgt = tables.license_records(spark, data_dir).select(F.col("row_no").alias("tgt_row_no"), "license_id")
    return pairs.join(src, "record_id").join(tgt, "license_id").select(
        "src_row_no", "tgt_row_no", "record_id", "license_id"
    )


def review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every programme row and licence row named by a reviewed ID pair."""
    return _review_pairs(spark, data_dir)


def _pair_rows(spark: SparkSession, data_dir: str, keys: KeyTables | None = None) -> DataFrame:
    """Reviewed pairs with the ``s_``/``t_`` key columns the scorer expects."""
    keys = keys or key_tables(spark, data_dir)
    pairs = _review_pairs(spark, data_dir)
    src = keys.src.select(*[F.col(c).alias("s_" + c) for c in L.PAIR_COLUMNS])
    tgt = keys.tgt.select(*[F.col(c).alias("t_" + c) for c in L.PAIR_COLUMNS])
    return pairs.join(src, pairs.src_row_no == src.s_row_no).join(tgt, pairs.tgt_row_no == tgt.t_row_no)


def _named(value: Column) -> Column:
    """NULL unless both names are usable."""
    return F.when(F.col("s_name_norm").isNotNull() & F.col("t_name_norm").isNotNull(), value)


def _scored_pairs(spark: SparkSession, data_dir: str, kernel: str = "indel") -> DataFrame:
    return L.score_pairs(_pair_rows(spark, data_dir), LinkSettings(kernel=kernel))


def _ratios(spark: SparkSession, data_dir: str, kernel: str) -> DataFrame:
    pairs = L.name_components(_pair_rows(spark, data_dir), kernel)
    return pairs.select(
        "src_row_no",
        "tgt_row_no",
        _named(F.col("surname_ratio")).alias("surname_ratio"),
        _named(F.col("given_ratio")).alias("given_ratio"),
    )


def string_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surname and given-name LCS ratios of every reviewed row pair."""
    return _ratios(spark, data_dir, "indel")


def string_ratio_gestalt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surname and given-name block-matching ratios (source string first)."""
    return _ratios(spark, data_dir, "gestalt")


def token_sort_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-token keys of both names and their ratio, per reviewed row pair."""
    pairs = L.name_components(_pair_rows(spark, data_dir))
    return pairs.select(
        "src_row_no",
        "tgt_row_no",
        _named(F.col("s_sorted_key")).alias("src_sorted"),
        _named(F.col("t_sorted_key")).alias("tgt_sorted"),
        _named(F.col("token_sort_ratio")).alias("token_sort_ratio"),
    )


def middle_name_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Middle-name score of every reviewed row pair (one-sided initial rule)."""
    pairs = L.name_components(_pair_rows(spark, data_dir))
    return pairs.select(
        "src_row_no", "tgt_row_no", _named(F.col("middle_score")).cast("int").alias("middle_score")
    )


def name_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined name score of every reviewed row pair."""
    scored = _scored_pairs(spark, data_dir)
    return scored.select("src_row_no", "tgt_row_no", (F.col("name10") / 10.0).alias("name_score"))


def field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing birthdate and gender agreement of every reviewed row pair."""
    pairs = _pair_rows(spark, data_dir)
    return pairs.select(
        "src_row_no",
        "tgt_row_no",
        L.agreement(F.col("s_birth_date"), F.col("t_birth_date")).cast("int").alias("date_score"),
        L.agreement(F.col("s_gender_norm"), F.col("t_gender_norm")).cast("int").alias("gender_score"),
    )


def match_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted overall score of every reviewed row pair (exact arithmetic)."""
    scored = _scored_pairs(spark, data_dir)
    return scored.select(
        "src_row_no",
        "tgt_row_no",
        (F.col("name10") / 10.0).alias("name_score"),
        F.col("date_score").cast("int"),
        F.col("gender_score").cast("int"),
        "match_score",
    )


def link_precision_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of firmly reviewed links confirmed as matches, per score band."""
    links = link_run(spark, data_dir).links
    latest = latest_decisions(tables.review_decisions(spark, data_dir)).where(F.col("decision").isin(*FIRM))
    judged = links.join(latest.select("record_id", "license_id", "decision"), ["record_id", "license_id"])
    s = F.col("match_score")
    band = (
        F.when(s >= 100, "100")
        .when(s >= 90, "90-100")
        .when(s >= 80, "80-90")
        .otherwise("69-80")
    )
    return judged.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_reviewed"),
        F.count(F.when(F.col("decision") == "match", 1)).alias("n_match"),
    ).withColumn("precision", F.col("n_match") / F.col("n_reviewed"))


def _labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firmly judged pairs with their best score over the pair's rows."""
    latest = latest_decisions(tables.review_decisions(spark, data_dir)).where(F.col("decision").isin(*FIRM))
    scored = _scored_pairs(spark, data_dir).where(F.col("points").isNotNull())
    row = F.struct(
        "points", F.col("match_score").alias("score"), (F.col("name10") / 10.0).alias("name_score"), "date_score", "gender_score"
    )
    best = scored.groupBy("record_id", "license_id").agg(F.max(row).alias("best")).select("record_id", "license_id", "best.*")
    return latest.join(best, ["record_id", "license_id"]).withColumn(
        "label", (F.col("decision") == "match").cast("int")
    )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold with the best F1 between reviewer-confirmed and rejected pairs.

    Counts are first reduced to one row per distinct score (the score domain is
    small and bounded), then swept with cumulative sums.
    """
    labelled = materialize(_labelled_scores(spark, data_dir))
    per_score = labelled.groupBy("score").agg(
        F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")
    )
    at_or_above = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    swept = per_score.select(
        "score",
        F.sum("pos").over(at_or_above).alias("tp"),
        F.sum("n").over(at_or_above).alias("predicted"),
        F.sum("pos").over(everything).alias("P"),
        F.sum("n").over(everything).alias("N"),
    )
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("P") > 0, F.col("tp") / F.col("P")).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return (
        swept.select(
            F.col("score").alias("threshold"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1.alias("f1"),
            F.col("N").alias("n_labelled"),
        )
        .orderBy(F.col("f1").desc(), F.col("threshold").asc())
        .limit(1)
    )


def learn_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit name, date and gender weights on reviewer verdicts with logistic regression.

    Features are the three component scores scaled to 0..1 of each firmly
    judged pair (its best-scoring rows). Returns one row per feature with the
    fitted coefficient and the coefficients rescaled to sum to one (comparable
    with the hand-set weights), plus the intercept, and the accuracy and area
    under ROC on a held-out fifth of the pairs.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler

    labelled = materialize(_labelled_scores(spark, data_dir))
    features = labelled.select(
        (F.col("name_score") / 100.0).alias("name"),
        (F.col("date_score") / 100.0).alias("date"),
        (F.col("gender_score") / 100.0).alias("gender"),
        F.col("label").cast("double").alias("label"),
        F.xxhash64("record_id", "license_id").alias("_h"),
    )
    assembled = VectorAssembler(inputCols=["name", "date", "gender"], outputCol="features").transform(features)
    held_out = F.pmod(F.col("_h"), F.lit(5)) == 0
    train, test = assembled.where(~held_out), assembled.where(held_out)
    model = LogisticRegression(maxIter=100, regParam=0.0).fit(train)
    predictions = model.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(predictions) if not test.isEmpty() else None
    accuracy = predictions.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    coefs = [float(c) for c in model.coefficients]
    positive = sum(c for c in coefs if c > 0) or 1.0
    rows = [
        (name, coef, max(coef, 0.0) / positive, float(model.intercept), accuracy, auc)
        for name, coef in zip(["name", "date", "gender"], coefs)
    ]
    return spark.createDataFrame(
        rows,
        "feature string, coefficient double, weight double, intercept double, "
        "held_out_accuracy double, held_out_auc double",
    )


def review_disagreements(links: DataFrame, latest: DataFrame, sources: DataFrame) -> DataFrame:
    """Firm verdicts the machine links contradict, one row per source row and reviewed pair.

    A 'non-match' pair disagrees when the source row is linked to a licence
    row with that licence ID; a 'match' pair disagrees when it is not (the
    row is linked elsewhere or not at all). ``sources`` has row_no and
    record_id; ``links`` is the link table.
    """
    firm = latest.where(F.col("decision").isin(*FIRM)).select("record_id", "license_id", "decision")
    rows = sources.where(F.col("record_id").isNotNull()).select(F.col("row_no").alias("src_row_no"), "record_id")
    judged = firm.join(rows, "record_id")
    linked = links.select(
        "src_row_no",
        F.col("license_id").alias("linked_license_id"),
        F.col("tgt_row_no").alias("linked_tgt_row_no"),
        "match_score",
    )
    both = judged.join(linked, "src_row_no", "left")
    on_pair = F.coalesce(F.col("linked_license_id") == F.col("license_id"), F.lit(False))
    disagree = ((F.col("decision") == "match") & ~on_pair) | ((F.col("decision") == "non-match") & on_pair)
    return both.where(disagree).select(
        "src_row_no", "record_id", "license_id", "decision", "linked_tgt_row_no", "linked_license_id", "match_score"
    )


def link_review_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the linker against firm reviewer verdicts: rejected links kept, confirmed pairs missed."""
    links = link_run(spark, data_dir).links
    latest = latest_decisions(tables.review_decisions(spark, data_dir))
    return review_disagreements(links, latest, tables.program_records(spark, data_dir))
