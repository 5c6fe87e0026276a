"""Record linkage: exact links first, then the best weighted fuzzy match.

Inputs are key tables from :mod:`personlink.operators.standardize` (one for
the source side, one for the target side). Every step is a DataFrame operator:

* :func:`exact_link` - equi-join on (name, birthdate, gender); the lowest target
  row wins and scores 100 whatever the weights;
* :func:`unlinked` - anti-join: the source rows left for fuzzy matching;
* :func:`candidate_pairs` - lossless blocking (see :mod:`.blocking`), keys with
  very many pairs split by :func:`.skew.salted_join`, and an upper bound on the
  score that drops hopeless pairs before any string is compared;
* :func:`score_pairs` - name, date and gender scores and the weighted total;
* :func:`similarity_join` - the scored pairs reaching the threshold;
* :func:`best_targets` - the best few targets per source row, lowest target row
  on ties, without building every pair of a shared name;
* :func:`link` - all of the above: one row per linked source row.

Optional ``by`` columns (a manifest set ID) partition every join and window, so
several independent source/target pairs link in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from personlink.config import LinkSettings
from personlink.functions.closest import closest_pairs
from personlink.functions.similarity import string_ratio
from personlink.operators.blocking import GIVEN_WEIGHT, SURNAME_WEIGHT, by_middle_name, plan_passes
from personlink.operators.prefix import element_frequencies, prefix_keys
from personlink.operators.skew import PAIRS_PER_TASK, balanced_sides, salted_join
from personlink.operators.standardize import name_parts
from personlink.session import materialize

PAIR_COLUMNS = (
    "row_no", "id_number", "name_norm", "birth_date", "gender_norm",
    "given_name", "middle_name", "surname", "sorted_key",
)
GROUP_KEYS = ("name_norm", "birth_date", "gender_norm")
NAME_KEYS = ("name_norm", "gender_norm")
#: All that linking needs of a row; its name's parts follow from the name.
ROW_COLUMNS = ("row_no", "id_number", *GROUP_KEYS)
#: How many rows of both sides are compared in one call, unless a single key has more.
ROWS_PER_GROUP = 20_000
#: How many best targets are looked at first where the very best may be taken or barred.
FEW = 3
COMPARED_PARTS = ("surname", "given_name", "sorted_key")
LETTER_COLUMNS = (
    *(f"{part}_{what}" for part in COMPARED_PARTS for what in ("letters", "length")), "middle_initial", "given_initial",
)


def _by(by: Sequence[str]) -> list[str]:
    return list(by)


def exact_link(src: DataFrame, tgt: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Source rows whose three keys all equal some target row's.

    Returns ``by``, src_row_no, record_id, tgt_row_no (the lowest such target
    row), license_id (its ID), n_tied (how many target rows agree) and
    max_tgt_row_no. NULL keys never
    match; an empty gender matches an empty gender.
    """
    keys = _by(by) + ["name_norm", "birth_date", "gender_norm"]
    present = (
        F.col("name_norm").isNotNull()
        & F.col("birth_date").isNotNull()
        & F.col("gender_norm").isNotNull()
    )
    targets = (
        tgt.where(present)
        .groupBy(keys)
        .agg(
            # The lowest row and its ID travel together, so the ID needs no
            # second pass over the target table.
            F.min(F.struct("row_no", "id_number")).alias("_first"),
            F.max("row_no").alias("max_tgt_row_no"),
            F.count(F.lit(1)).alias("n_tied"),
        )
        .select(
            *keys,
            F.col("_first.row_no").alias("tgt_row_no"),
            F.col("_first.id_number").alias("license_id"),
            "max_tgt_row_no",
            "n_tied",
        )
    )
    return (
        src.where(present)
        .select(*keys, F.col("row_no").alias("src_row_no"), F.col("id_number").alias("record_id"))
        .join(targets, keys)
        .select(*_by(by), "src_row_no", "record_id", "tgt_row_no", "license_id", "n_tied", "max_tgt_row_no")
    )


def unlinked(src: DataFrame, exact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Source key rows without an exact link (NULL names included)."""
    return src.join(
        exact.select(*_by(by), F.col("src_row_no").alias("row_no")),
        _by(by) + ["row_no"],
        "left_anti",
    )


def _token_key(token: Column, cutoff: int | None) -> Column:
    if cutoff is None:
        return token
    return F.when(F.length(token) < cutoff, token).otherwise(F.lit("*"))


def with_parts(rows: DataFrame, tag: str = "") -> DataFrame:
    """Adds the parts of each row's name, unless it has them."""
    return rows if f"{tag}surname" in rows.columns else rows.withColumns(name_parts(tag))


def with_letters(keys: DataFrame) -> DataFrame:
    """Adds the letters of each compared name part as a 64-bit set, its length, and initials; keys that have them stay as they are.

    Letters fall into 32 classes by code point. The low bits tell which classes
    occur, the high bits which occur again. So sets may merge letters but never
    tell equal ones apart. All of these are plain numbers without NULLs, since
    they are compared for very many pairs: a missing part counts as one letter
    that fits any other.
    """
    if LETTER_COLUMNS[0] in keys.columns:
        return keys

    def add(seen: Column, letter: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter).bitwiseAND(31))
        return seen.bitwiseOR(bit).bitwiseOR(F.shiftleft(seen.bitwiseAND(bit), 32))

    none = F.lit(0).cast("long")
    numbers = {"middle_initial": F.coalesce(F.ascii("middle_name"), F.lit(-1)), "given_initial": F.coalesce(F.ascii("given_name"), F.lit(-2))}
    for part in COMPARED_PARTS:
        numbers[f"{part}_letters"] = F.coalesce(F.aggregate(F.split(part, ""), none, add), none)
        numbers[f"{part}_length"] = F.coalesce(F.greatest(F.length(part), F.lit(1)), F.lit(1)).cast("double")
    return with_parts(keys).withColumns(numbers)


def ratio_bound(part: str) -> Column:
    """A ratio that neither string kernel exceeds: letters without a counterpart cannot match."""

    def matched(a: str, b: str) -> Column:
        lost = F.bit_count(F.col(f"{a}_{part}_letters").bitwiseAND(F.bitwise_not(f"{b}_{part}_letters")))
        return F.col(f"{a}_{part}_length") - lost

    common = F.least(matched("s", "t"), matched("t", "s"))
    return F.ceil(200.0 * common / (F.col(f"s_{part}_length") + F.col(f"t_{part}_length")))


def can_qualify(settings: LinkSettings) -> Column:
    """Whether a pair with letter sets may still reach the threshold."""
    wn, wd, wg = settings.integer_weights
    s_middle, t_middle = F.col("s_middle_initial"), F.col("t_middle_initial")
    scores = ((s_middle >= 0) & (t_middle >= 0)) | (s_middle == F.col("t_given_initial")) | (t_middle == F.col("s_given_initial"))
    parts = 4 * ratio_bound("surname") + 3 * ratio_bound("given_name") + 2 * ratio_bound("sorted_key")
    name = F.when(F.col("s_name_norm") == F.col("t_name_norm"), 1000).otherwise(parts + F.when(scores, 100).otherwise(0))
    dates = agreement(F.col("s_birth_date"), F.col("t_birth_date"))
    genders = agreement(F.col("s_gender_norm"), F.col("t_gender_norm"))
    return wn * name + wd * 10 * dates + wg * 10 * genders >= settings.threshold_points


def candidate_pairs(
    src: DataFrame,
    tgt: DataFrame,
    settings: LinkSettings = LinkSettings(),
    by: Sequence[str] = (),
    *,
    max_pairs: int = PAIRS_PER_TASK,
    date_passes: bool | None = None,
    ascending: bool = False,
    best: int | None = None,
) -> DataFrame:
    """Every (source, target) pair that can reach the threshold, each once.

    Columns: ``by``, then ``s_``/``t_`` prefixed pair columns. Rows with a NULL
    normalised name take no part: they can never link. ``date_passes`` keeps
    only the passes on equal birthdates (True) or only the others (False).
    ``ascending`` is for a table paired with itself: only pairs whose source is
    the lower row are looked at. ``best`` leaves out pairs that cannot be among that
    many best ones of their source row.
    """
    src, tgt = (side.where(F.col("name_norm").isNotNull()) for side in (src, tgt))
    passes = [
        part
        for p in plan_passes(settings)
        if date_passes is None or p.date_equal == date_passes
        for part in ([p] if best and p.method == "keys" else by_middle_name(p))
    ]
    out = [_pass_pairs(src, tgt, p, settings, by, max_pairs, ascending, best) for p in passes]
    if not out:
        # Nothing can reach the threshold: an empty pair table of the same shape.
        s = with_parts(src).select(*[F.col(c) for c in by], *[F.col(c).alias("s_" + c) for c in PAIR_COLUMNS])
        t = with_parts(tgt).select(*[F.col(c).alias("t_" + c) for c in PAIR_COLUMNS])
        return src.sparkSession.createDataFrame([], StructType(s.schema.fields + t.schema.fields))
    return reduce(DataFrame.unionByName, out)


def _middle_keys(own: str, other: str) -> Column:
    """Keys that two names share, exactly one, if their middle names may score.

    That takes two middle names, or one whose initial is that of the other's
    given name. ``own`` marks the side that holds the middle name.
    """
    return F.when(
        F.col("middle_name").isNotNull(), F.array(F.lit("both"), F.concat(F.lit(own), F.substring("middle_name", 1, 1)))
    ).otherwise(F.array(F.concat(F.lit(other), F.substring("given_name", 1, 1))))


def _unequal_name_keys(p) -> Column:
    """Keys that two names share if they may reach what the pass needs, by which parts differ.

    Those with equal surnames share a key that starts with ``s``. Where surnames differ, they must
    be long, and given names are equal (``g``) or so long that both differences can be afforded (``*``).
    """

    def lost(part: str, weight: int) -> Column:
        twice = 2.0 * F.length(part)
        return weight * (100 - F.rint(100.0 * (twice / (twice + 1))))

    surname, given = F.col("surname"), F.col("given_name")
    keys = [F.concat(F.lit("s "), surname, F.lit(" "), _token_key(given, p.keys.given_cutoff))]
    if p.keys.surname_cutoff is not None:
        keys.append(F.when(F.length(surname) >= p.keys.surname_cutoff, F.concat(F.lit("g "), given)))
        keys.append(F.when(lost("surname", SURNAME_WEIGHT) + lost("given_name", GIVEN_WEIGHT) <= 1000 - p.need, F.lit("*")))
    return F.filter(F.array(*keys), lambda key: key.isNotNull())


def _pass_pairs(
    src: DataFrame, tgt: DataFrame, p, settings: LinkSettings, by: Sequence[str], max_pairs: int, ascending: bool, best: int | None
) -> DataFrame:
    """The pairs of one blocking pass (see :mod:`.blocking`)."""
    keys: list[tuple[str, Column]] = []
    if p.date_equal:
        keys.append(("_k_date", F.col("birth_date")))
    if p.gender_equal:
        keys.append(("_k_gender", F.col("gender_norm")))
    prefix, closest = p.method == "prefix", bool(best) and p.method == "keys"
    unequal = closest and p.need > 0 and p.keys.uses_given and p.keys.uses_surname
    # Rows of these passes are many and take part in few pairs: their names are taken apart once they have met.
    slim = closest or p.method == "name"
    src, tgt = (with_parts(rows) if slim else with_letters(rows) for rows in (src, tgt))
    if prefix:
        s_cut, g_cut = p.keys.surname_cutoff, p.keys.given_cutoff
        s_freq = materialize(element_frequencies([src, tgt], s_cut, "surname"))
        g_freq = materialize(element_frequencies([src, tgt], g_cut, "given_name"))

        def with_prefixes(df: DataFrame) -> DataFrame:
            ids = _by(by) + ["row_no"]
            sur = prefix_keys(df, ids, s_cut, p.min_surname_ratio, s_freq, "surname", "prefix")
            giv = prefix_keys(df, ids, g_cut, p.min_given_ratio, g_freq, "given_name", "gprefix")
            return materialize(df.join(sur, ids).join(giv, ids))

        src, tgt = with_prefixes(src), with_prefixes(tgt)
        pair_key = F.explode(
            F.flatten(F.transform("prefix", lambda e: F.transform("gprefix", lambda g: F.concat(e, F.lit("|"), g))))
        )
        keys.append(("_k_element", pair_key))
    elif unequal:
        keys.append(("_k_names", F.explode(_unequal_name_keys(p))))
    elif p.method == "name":
        src, tgt = (rows.where(F.col("middle_name").isNull()) for rows in (src, tgt))
        keys.append(("_k_name", F.col("name_norm")))
    else:
        if p.keys.uses_given:
            keys.append(("_k_given", _token_key(F.col("given_name"), p.keys.given_cutoff)))
        if p.keys.uses_surname:
            keys.append(("_k_surname", _token_key(F.col("surname"), p.keys.surname_cutoff)))
    if p.middle == "scored":
        src = src.withColumn("_middle", F.explode(_middle_keys("s ", "t ")))
        tgt = tgt.withColumn("_middle", F.explode(_middle_keys("t ", "s ")))
        keys.append(("_k_middle", F.col("_middle")))
    key_names = [k for k, _ in keys]
    extra = ["prefix", "gprefix"] if prefix else []

    def side(df: DataFrame, tag: str) -> DataFrame:
        cols = [F.col(c) for c in by] + [expr.alias(k) for k, expr in keys]
        cols += [F.col(c).alias(tag + c) for c in (ROW_COLUMNS if slim else [*PAIR_COLUMNS, *LETTER_COLUMNS, *extra])]
        projected = df.select(*cols)
        for k in key_names:
            projected = projected.where(F.col(k).isNotNull())
        return projected

    left, right, shared = side(src, "s_"), side(tgt, "t_"), _by(by) + key_names
    if closest:
        if unequal:
            left = left.withColumn("s_shares", F.substring("_k_names", 1, 1))
        least = settings.threshold_points - settings.integer_weights[1] * 1000 * p.date_equal
        pairs = _closest(left, right, shared, settings, best, max_pairs, least, src.count() + tgt.count())
    elif shared:
        pairs = salted_join(left, right, shared, "s_row_no", "t_row_no", max_pairs=max_pairs, grown=prefix)
    else:
        pairs = left.join(right)  # no key at all: only settings that opt in to broad blocking get here
    if ascending:
        pairs = pairs.where(F.col("s_row_no") < F.col("t_row_no"))
    wanted = F.lit(True) if slim else can_qualify(settings)
    if prefix:
        first = F.concat(
            F.element_at(F.array_intersect("s_prefix", "t_prefix"), 1),
            F.lit("|"),
            F.element_at(F.array_intersect("s_gprefix", "t_gprefix"), 1),
        )
        # Filters may run in any order; this keeps the arrays of hopeless pairs from being compared.
        wanted = F.when(wanted, F.col("_k_element") == first).otherwise(False)
    pairs = pairs.where(wanted).drop(*key_names, *[tag + c for tag in ("s_", "t_") for c in [*LETTER_COLUMNS, *extra]])
    pairs = with_parts(with_parts(pairs, "s_"), "t_")
    if unequal:  # a pair that shares several keys counts once
        same = [F.col(f"s_{part}") == F.col(f"t_{part}") for part in ("surname", "given_name")]
        pairs = pairs.where(F.col("s_shares") == F.when(same[0], "s").when(same[1], "g").otherwise("*")).drop("s_shares")
    if p.middle == "lost":
        middles = [F.col(c) for c in ("s_given_name", "s_middle_name", "t_given_name", "t_middle_name")]
        pairs = pairs.where(middle_score(*middles, F.lit(100)) == 0)
    if not p.date_equal:
        pairs = pairs.where(~F.coalesce(F.col("s_birth_date") == F.col("t_birth_date"), F.lit(False)))
    if p.gender == "differ":
        pairs = pairs.where(~F.coalesce(F.col("s_gender_norm") == F.col("t_gender_norm"), F.lit(False)))
    return pairs


def _closest(left: DataFrame, right: DataFrame, keys: list[str], settings: LinkSettings, k: int, max_pairs: int, least: int, n_rows: int) -> DataFrame:
    """The pairs on equal ``keys`` that may be among the ``k`` best of their left row, with ``least`` points apart from the birthdate.

    Rows meet in groups of many keys, told apart by a 64-bit hash, so that rare birthdates cost no call each.
    """
    (wn, _, wg), kernel = settings.integer_weights, settings.kernel
    n_groups = max(n_rows // ROWS_PER_GROUP, left.sparkSession.sparkContext.defaultParallelism)
    left, right, on = balanced_sides(left, right, keys, "s_row_no", "t_row_no", max_pairs)

    def grouped(side: DataFrame, tag: str, others: Sequence[str] = ()) -> DataFrame:
        """The rows, dealt by their group before their names are taken apart."""
        key = F.xxhash64(*on)
        kept = [c for c in side.columns if not c.startswith("_") and c not in others]
        return with_parts(side.select(*kept, key.alias("_key"), F.pmod(key, F.lit(n_groups)).alias("_group")).repartition("_group"), tag)

    left = grouped(left, "s_")
    right = grouped(right, "t_", left.columns)
    fields = [f for f in [*left.schema.fields, *right.schema.fields] if not f.name.startswith("_")]

    def pairs(a: pa.Table, b: pa.Table) -> pa.Table:
        i, j = closest_pairs(a, b, (wn, wg), least, k, kernel)
        a, b = a.take(pa.array(i)), b.take(pa.array(j))
        return pa.table({f.name: (a if f.name in a.column_names else b)[f.name] for f in fields})

    return left.groupBy("_group").cogroup(right.groupBy("_group")).applyInArrow(pairs, StructType(fields))


def middle_score(
    s_given: Column, s_middle: Column, t_given: Column, t_middle: Column, middle_ratio: Column
) -> Column:
    """Middle-name score: ratio of both middles, else the one-sided initial rule."""

    def initial(c: Column) -> Column:
        return F.substring(c, 1, 1)

    return (
        F.when(s_middle.isNotNull() & t_middle.isNotNull(), middle_ratio)
        .when(s_middle.isNotNull(), F.when(initial(s_middle) == initial(t_given), 100).otherwise(0))
        .when(t_middle.isNotNull(), F.when(initial(s_given) == initial(t_middle), 100).otherwise(0))
        .otherwise(0)
    )


def name_components(pairs: DataFrame, kernel: str = "indel") -> DataFrame:
    """Adds surname_ratio, given_ratio, middle_score and token_sort_ratio.

    All four ratios are evaluated in one Arrow pass; the middle ratio is NULL
    unless both names have a middle part.
    """
    with_ratios = pairs.select(
        "*",
        string_ratio(F.col("s_surname"), F.col("t_surname"), kernel).alias("surname_ratio"),
        string_ratio(F.col("s_given_name"), F.col("t_given_name"), kernel).alias("given_ratio"),
        string_ratio(F.col("s_middle_name"), F.col("t_middle_name"), kernel).alias("_middle_ratio"),
        string_ratio(F.col("s_sorted_key"), F.col("t_sorted_key"), kernel).alias("token_sort_ratio"),
    )
    return with_ratios.withColumn(
        "middle_score",
        middle_score(
            F.col("s_given_name"), F.col("s_middle_name"),
            F.col("t_given_name"), F.col("t_middle_name"), F.col("_middle_ratio"),
        ),
    ).drop("_middle_ratio")


def name10() -> Column:
    """Name score times ten: 1000 for equal names, else 4L + 3F + M + 2T."""
    both = F.col("s_name_norm").isNotNull() & F.col("t_name_norm").isNotNull()
    weighted = (
        4 * F.col("surname_ratio")
        + 3 * F.col("given_ratio")
        + F.col("middle_score")
        + 2 * F.col("token_sort_ratio")
    )
    return F.when(both, F.when(F.col("s_name_norm") == F.col("t_name_norm"), F.lit(1000)).otherwise(weighted))


def agreement(a: Column, b: Column) -> Column:
    """100 when both values are known and equal, else 0."""
    return F.when(a == b, F.lit(100)).otherwise(F.lit(0))


def score_pairs(pairs: DataFrame, settings: LinkSettings = LinkSettings()) -> DataFrame:
    """Adds name10, date_score, gender_score, points and match_score to pairs."""
    wn, wd, wg = settings.integer_weights
    scored = name_components(pairs, settings.kernel).withColumn("name10", name10())
    scored = scored.withColumns(
        {
            "date_score": agreement(F.col("s_birth_date"), F.col("t_birth_date")),
            "gender_score": agreement(F.col("s_gender_norm"), F.col("t_gender_norm")),
        }
    )
    points = (
        F.lit(wn) * F.col("name10")
        + F.lit(wd * 10) * F.col("date_score")
        + F.lit(wg * 10) * F.col("gender_score")
    ).cast("long")
    return scored.withColumn("points", points).withColumn(
        "match_score", F.col("points") / F.lit(float(settings.scale))
    )


def similarity_join(
    src: DataFrame,
    tgt: DataFrame,
    settings: LinkSettings = LinkSettings(),
    by: Sequence[str] = (),
    *,
    max_pairs: int = PAIRS_PER_TASK,
    date_passes: bool | None = None,
    best: int | None = None,
) -> DataFrame:
    """Scored pairs at or above the threshold (sources should exclude exact links).

    With ``best``, pairs that cannot be among that many best ones of their source row may be missing.
    """
    reaches = F.col("points") >= F.lit(settings.threshold_points)
    pairs = candidate_pairs(src, tgt, settings, by, max_pairs=max_pairs, date_passes=date_passes, best=best)
    if settings.kernel != "indel":
        # No kernel exceeds this one, which is much faster: it leaves few pairs to the other.
        pairs = score_pairs(pairs, replace(settings, kernel="indel")).where(reaches).select(*pairs.columns)
    return score_pairs(pairs, settings).where(reaches).select(
        *_by(by),
        F.col("s_row_no").alias("src_row_no"),
        F.col("s_id_number").alias("record_id"),
        F.col("t_row_no").alias("tgt_row_no"),
        F.col("t_id_number").alias("license_id"),
        "points",
        "match_score",
    )


def rank_candidates(similar: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` best targets per source row, rank 1 first (score desc, row asc)."""
    w = Window.partitionBy(*_by(by), "src_row_no").orderBy(F.col("points").desc(), F.col("tgt_row_no"))
    return similar.withColumn("candidate_rank", F.row_number().over(w)).where(
        F.col("candidate_rank") <= k
    )


def lowest_rows(keys: DataFrame, by: Sequence[str] = (), k: int = 1, shared: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """The ``k`` lowest key rows with equal ``shared`` columns; NULLs form groups of their own."""
    w = Window.partitionBy(*_by(by), *shared).orderBy("row_no")
    return keys.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n")


def named_rows(keys: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows that may link, with no more than linking needs."""
    return keys.where(F.col("name_norm").isNotNull()).select(*_by(by), *ROW_COLUMNS)


def distinct_rows(keys: DataFrame, by: Sequence[str] = (), k: int = 1) -> DataFrame:
    """The ``k`` lowest rows of each name, birthdate and gender, written."""
    return materialize(lowest_rows(named_rows(keys, by), by, k))


def best_targets(
    src: DataFrame,
    tgt: DataFrame,
    settings: LinkSettings = LinkSettings(),
    by: Sequence[str] = (),
    k: int = 1,
    *,
    max_pairs: int = PAIRS_PER_TASK,
) -> DataFrame:
    """The ``k`` best rows of the similarity join per source row, with their ``candidate_rank``.

    Rows with the same name, birthdate and gender score alike against every
    counterpart, so one source row of such a group is scored, against the ``k``
    lowest rows of each target group. Where birthdates differ they do not
    matter at all: there, rows are grouped by name and gender alone. A pair met
    that way whose birthdates do agree is also met, with a higher score, among
    the pairs on equal birthdates.
    """
    return _best_of_distinct(src, distinct_rows(src, by), distinct_rows(tgt, by, k), settings, by, k, max_pairs)


def _best_of_distinct(
    src: DataFrame, sources: DataFrame, targets: DataFrame, settings: LinkSettings, by: Sequence[str], k: int, max_pairs: int
) -> DataFrame:
    """:func:`best_targets` of the ``src`` rows that are like one of ``sources``, given the :func:`distinct_rows` of both sides."""
    no_date = F.lit(None).cast("date")
    answers = []
    for dated, shared in ((True, GROUP_KEYS), (False, NAME_KEYS)):
        if not dated:
            sources = materialize(lowest_rows(sources, by, 1, NAME_KEYS))
            if any(p.method != "keys" for p in plan_passes(settings)):  # else this is done where rows meet
                targets = lowest_rows(targets, by, k, NAME_KEYS)
            sources, targets = (rows.withColumn("birth_date", no_date) for rows in (sources, targets))
        similar = similarity_join(sources, targets, settings, by, max_pairs=max_pairs, date_passes=dated, best=k)
        best = rank_candidates(similar, k, by).drop("record_id", "candidate_rank")
        scored = sources.select(*_by(by), *shared, F.col("row_no").alias("src_row_no"))
        found = best.join(scored, _by(by) + ["src_row_no"]).drop("src_row_no").alias("found")
        same = [F.col(f"row.{c}").eqNullSafe(F.col(f"found.{c}")) for c in [*_by(by), *shared]]
        answers.append(
            src.alias("row").join(found, same).select(
                *[F.col(f"row.{c}") for c in by],
                F.col("row.row_no").alias("src_row_no"),
                F.col("row.id_number").alias("record_id"),
                "found.tgt_row_no", "found.license_id", "found.points", "found.match_score",
            )
        )
    either = answers[0].unionByName(answers[1])
    if k > 1:
        pair = [c for c in either.columns if c not in ("points", "match_score")]
        either = either.groupBy(*pair).agg(F.max("points").alias("points"), F.max("match_score").alias("match_score"))
    return rank_candidates(either, k, by)


def link(
    src: DataFrame,
    tgt: DataFrame,
    settings: LinkSettings = LinkSettings(),
    by: Sequence[str] = (),
    *,
    max_pairs: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Link each source key row to its single best target row.

    Returns ``by``, src_row_no, record_id, tgt_row_no, license_id, points,
    match_score and is_exact. Exact links score 100; other source rows take
    their best target scoring at least the threshold, or stay unlinked.
    """
    keys, src = [*_by(by), *GROUP_KEYS], materialize(named_rows(src, by))
    sides = [
        lowest_rows(rows, by).select(*keys, *[F.col(c).alias(tag + c) for c in ("row_no", "id_number")])
        for rows, tag in ((src, "s_"), (named_rows(tgt, by), "t_"))
    ]
    # Both sides are dealt once to find equal keys, and what meets no equal is kept for the search.
    met = materialize(sides[0].join(sides[1], keys, "full"))
    equal = met.where("s_row_no is not null and t_row_no is not null").select(*keys, "t_row_no", "t_id_number")
    tried = materialize(src.join(equal, keys, "left"))
    exact_rows = tried.where("t_row_no is not null").select(
        *_by(by), F.col("row_no").alias("src_row_no"), F.col("id_number").alias("record_id"),
        F.col("t_row_no").alias("tgt_row_no"), F.col("t_id_number").alias("license_id"),
        F.lit(100 * settings.scale).cast("long").alias("points"),
        F.lit(100.0).alias("match_score"),
        F.lit(True).alias("is_exact"),
    )
    sources, targets = (
        met.where(wanted).select(*keys, *[F.col(tag + c).alias(c) for c in ("row_no", "id_number")])
        for wanted, tag in (("s_row_no is not null and t_row_no is null", "s_"), ("t_row_no is not null", "t_"))
    )
    fuzzy = _best_of_distinct(tried.where("t_row_no is null"), sources, targets, settings, by, 1, max_pairs)
    return exact_rows.unionByName(fuzzy.drop("candidate_rank").withColumn("is_exact", F.lit(False)))
