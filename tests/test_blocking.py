"""Blocking loses no qualifying pair, and splitting hot keys changes nothing."""

from pyspark.sql import functions as F

from personlink.config import LinkSettings
from personlink.operators import link as L
from personlink.operators.blocking import plan_passes, token_cutoff
from personlink.operators.standardize import standardize
from personlink.plans import linking


def _pairs(df):
    return {(r["src_row_no"], r["tgt_row_no"], r["points"]) for r in df.collect()}


def test_default_cutoffs():
    passes = plan_passes(LinkSettings())
    assert [(p.date_equal, p.gender_equal) for p in passes] == [(True, False), (False, True)]
    assert not passes[0].keys.uses_given and not passes[0].keys.uses_surname
    assert passes[1].keys.given_cutoff == 9 and passes[1].keys.surname_cutoff == 11
    assert token_cutoff(4, 0) == 100


def test_blocked_similarity_equals_unblocked(spark, odd_dir):
    """Compare with all pairs, pruned only by an independent necessary condition.

    A pair without equal birthdates needs equal gender and a sorted-token ratio
    of at least 92, so the Levenshtein distance of the sorted keys is at most
    8.5% of their total length; every other pair must share the birthdate.
    """
    keys = linking.key_tables(spark, odd_dir)
    src = linking._fuzzy_sources(keys)
    blocked = L.similarity_join(src, keys.tgt)
    s = src.select(*[F.col(c).alias("s_" + c) for c in L.PAIR_COLUMNS])
    t = keys.tgt.where(F.col("name_norm").isNotNull()).select(*[F.col(c).alias("t_" + c) for c in L.PAIR_COLUMNS])
    total = F.length("s_sorted_key") + F.length("t_sorted_key")
    possible = (F.col("s_birth_date") == F.col("t_birth_date")) | (
        (F.col("s_gender_norm") == F.col("t_gender_norm"))
        & (F.levenshtein("s_sorted_key", "t_sorted_key") <= F.floor(total * 0.085))
    )
    everything = s.join(t, possible)
    scored = L.score_pairs(everything).where(F.col("points") >= 6900).select(
        F.col("s_row_no").alias("src_row_no"), F.col("t_row_no").alias("tgt_row_no"), "points"
    )
    expected = _pairs(scored)
    assert expected
    assert _pairs(blocked) == expected


def test_table_paired_with_itself_meets_each_pair_once(spark, odd_dir):
    people = linking.key_tables(spark, odd_dir).tgt
    both_ways = {(r["s_row_no"], r["t_row_no"]) for r in L.candidate_pairs(people, people).collect()}
    once = [(r["s_row_no"], r["t_row_no"]) for r in L.candidate_pairs(people, people, ascending=True).collect()]
    assert once
    assert sorted(once) == sorted(pair for pair in both_ways if pair[0] < pair[1])


def test_hot_key_splitting_keeps_links(spark, odd_dir):
    keys = linking.key_tables(spark, odd_dir)
    plain = {tuple(r) for r in L.link(keys.src, keys.tgt).select("src_row_no", "tgt_row_no", "points").collect()}
    split = {
        tuple(r)
        for r in L.link(keys.src, keys.tgt, max_pairs=9).select("src_row_no", "tgt_row_no", "points").collect()
    }
    assert plain == split


def test_few_pairs_are_left_where_only_the_best_count(spark):
    """All names are made up of a few syllables and share one birthdate, so that nearly all pairs qualify."""
    names = [f"{a}{b} {c}{d}" for a in ("bre", "ka", "mi") for b in ("nor", "lo") for c in ("sel", "ta") for d in ("vik", "ren", "mo")]
    people = [(n, str(n), name, "1990-01-02", "fm"[n % 2], "RN") for n, name in enumerate([*names, "ka", "mi t. talo", "kalo m. selmo"])]
    columns = ["row_no", "id_number", "individual_name", "individual_birthdate", "individual_gender", "profession"]
    table = spark.createDataFrame(people, columns)
    src = standardize(table.withColumn("individual_name", F.regexp_replace("individual_name", "e|mo", "u")), "id_number")
    tgt = standardize(table, "id_number")
    for k, kernel in ((1, "indel"), (3, "indel"), (1, "gestalt")):
        settings = LinkSettings(kernel=kernel)
        everything, few = L.similarity_join(src, tgt, settings), L.similarity_join(src, tgt, settings, best=k)
        assert _pairs(L.rank_candidates(few, k)) == _pairs(L.rank_candidates(everything, k))
    assert 2 * L.candidate_pairs(src, tgt, best=1).count() < L.candidate_pairs(src, tgt).count()


def test_no_cartesian_product_in_plan(spark, sf0001):
    keys = linking.key_tables(spark, sf0001)
    plan = L.link(keys.src, keys.tgt)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_low_threshold_prefix_blocking_is_lossless(spark, sf0001):
    """At threshold 60 the prefix-filtered pairs equal an all-pairs comparison."""
    keys = linking.key_tables(spark, sf0001)
    src = linking._fuzzy_sources(keys)
    settings = LinkSettings(threshold=60)
    assert any(p.method == "prefix" for p in plan_passes(settings))
    blocked = L.similarity_join(src, keys.tgt, settings)
    s = src.select(*[F.col(c).alias("s_" + c) for c in L.PAIR_COLUMNS])
    t = keys.tgt.where(F.col("name_norm").isNotNull()).select(
        *[F.col(c).alias("t_" + c) for c in L.PAIR_COLUMNS]
    )
    # Every pair is compared; an equi-join on a constant keeps the plan free of cross joins.
    everything = s.withColumn("_one", F.lit(1)).join(t.withColumn("_one", F.lit(1)), "_one")
    scored = L.score_pairs(everything, settings).where(F.col("points") >= 6000).select(
        F.col("s_row_no").alias("src_row_no"), F.col("t_row_no").alias("tgt_row_no"), "points"
    )
    assert _pairs(blocked) == _pairs(scored)


def test_middle_names_split_pairs_without_loss(spark):
    """Names made up for the test: every mix of missing, fitting and other middle names, and a few letters off."""
    from personlink.operators.standardize import standardize

    firsts, middles = ["Ada", "Adah", "Bo"], ["", "Ann", "Anna", "B", "Bo"]
    lasts = ["Stonebridge", "Stonebrige", "Stone", "Li", "Lin", "O"]
    names = [" ".join(filter(None, (f, m, s))) for f in firsts for m in middles for s in lasts]
    rows = [(i, str(i), None, n, None, "f") for i, n in enumerate(names)]
    people = spark.createDataFrame(
        rows,
        "row_no long, id string, profession string, individual_name string, "
        "individual_birthdate string, individual_gender string",
    )
    keys = standardize(people, "id")
    s, t = (keys.select(*[F.col(c).alias(tag + c) for c in L.PAIR_COLUMNS]) for tag in ("s_", "t_"))
    everything = s.withColumn("_one", F.lit(1)).join(t.withColumn("_one", F.lit(1)), "_one")
    for threshold in (60, 64, 69):
        settings = LinkSettings(threshold=threshold)
        found = L.similarity_join(keys, keys, settings)
        scored = L.score_pairs(everything, settings).where(F.col("points") >= settings.threshold_points)
        expected = _pairs(scored.select(F.col("s_row_no").alias("src_row_no"), F.col("t_row_no").alias("tgt_row_no"), "points"))
        assert len(expected) > len(names)
        assert _pairs(found) == expected
        assert found.count() == len(expected)


def test_rows_with_many_keys_are_never_sent_whole_to_every_executor(spark, sf0001):
    keys = linking.key_tables(spark, sf0001)
    pairs = L.candidate_pairs(keys.src, keys.tgt, LinkSettings(threshold=60), date_passes=False)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "_k_element" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def _people(spark, rows):
    columns = "row_no long, id_number string, individual_name string, individual_birthdate string, individual_gender string, profession string"
    return standardize(spark.createDataFrame([(n, str(n), *row, "f", "RN") for n, row in enumerate(rows)], columns), "id_number")


def test_best_targets_on_long_names_are_those_of_all_pairs(spark):
    """Names made up for the test: long parts with a letter off, and namesakes on many birthdates."""
    firsts, lasts = ["christopher", "christophe", "ada", "bartholomew"], ["featherstonehaugh", "featherstonehaug", "stone", "wolfeschlegelsteinhausen"]
    names = [" ".join(filter(None, (f, m, s))) for f in firsts for m in ("", "ann", "anna") for s in lasts]
    src = _people(spark, [(name, "1990-01-02") for name in names])
    tgt = _people(spark, [(name, f"19{50 + n % 40}-03-0{1 + k}") for n, name in enumerate(names[::-1]) for k in range(4)])
    for k, threshold in ((1, 69), (3, 69), (3, 68)):
        settings = LinkSettings(threshold=threshold)
        everything = L.rank_candidates(L.similarity_join(src, tgt, settings), k)
        assert everything.count() >= len(names) * k
        assert _pairs(L.best_targets(src, tgt, settings, k=k)) == _pairs(everything)


def test_exact_links_leave_namesakes_to_the_search(spark):
    src = _people(spark, [("ada stone", "1990-01-02"), ("ada stone", "1991-01-02"), ("ada stone", "1990-01-02")])
    tgt = _people(spark, [("ada stone", "1980-05-05"), ("ada stone", "1990-01-02"), ("ada stone", "1990-01-02")])
    links = {(r.src_row_no, r.tgt_row_no, r.is_exact) for r in L.link(src, tgt).collect()}
    assert links == {(0, 1, True), (1, 0, False), (2, 1, True)}
    assert L.link(src, tgt).count() == 3
