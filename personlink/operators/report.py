"""Review report: the wide link row, its layout, order, flags, sizes and files.

* :func:`attach_records` joins each link back to its source and target rows
  (late materialisation: only linked rows are widened);
* :func:`report_layout` renames to the report's prefixes, score first;
* :func:`review_order` ranks inexact links first, best score first;
* :func:`review_flags` marks the cells a reviewer must check;
* :func:`column_profile` measures each column's longest rendered value;
* :func:`write_report` writes the ordered report, or nothing when empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from personlink.operators.ordering import global_rank, rank_within

SOURCE_MATCH_FIELDS = ("individual_name", "individual_birthdate", "individual_gender")
ID_FIELDS = ("sourcefile_id_number", "targetfile_license_id")


def attach_records(
    links: DataFrame,
    source_rows: DataFrame,
    target_rows: DataFrame,
    target_keys: DataFrame,
    *,
    source_id: str = "record_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """The wide link row.

    ``links`` has src_row_no, tgt_row_no and match_score; ``source_rows`` and
    ``target_rows`` are the raw tables keyed by ``row_no``; ``target_keys`` the
    target's standardised keys. Output: ``by``, src_row_no, the source match
    fields and ID as ``file1_*``, every target column as ``file2_*``, the
    target's derived keys under the report's names, and match_score.
    """
    src = source_rows.select(
        F.col("row_no").alias("src_row_no"),
        *[F.col(c).alias("file1_" + c) for c in SOURCE_MATCH_FIELDS],
        F.col(source_id).alias("file1_id_number"),
    )
    tgt = target_rows.select(
        F.col("row_no").alias("tgt_row_no"),
        *[F.col(c).alias("file2_" + c) for c in target_rows.columns],
    )
    derived = target_keys.select(
        F.col("row_no").alias("tgt_row_no"),
        F.col("name_norm").alias("file2_preprocessed_name"),
        F.col("birth_date").alias("file2_standardized_date"),
        F.col("gender_norm").alias("file2_gender_lower"),
    )
    wide = (
        links.select(*by, "src_row_no", "tgt_row_no", "match_score")
        .join(src, "src_row_no")
        .join(tgt, "tgt_row_no")
        .join(derived, "tgt_row_no")
    )
    ordered = (
        list(by)
        + ["src_row_no"]
        + ["file1_" + c for c in SOURCE_MATCH_FIELDS]
        + ["file1_id_number"]
        + ["file2_" + c for c in target_rows.columns]
        + ["file2_preprocessed_name", "file2_standardized_date", "file2_gender_lower", "match_score"]
    )
    return wide.select(*ordered)


def report_layout(attached: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score first, ``file1_``/``file2_`` renamed ``sourcefile_``/``targetfile_``, row id last."""
    renamed = []
    for c in attached.columns:
        if c.startswith("file1_"):
            renamed.append(F.col(c).alias("sourcefile_" + c[len("file1_"):]))
        elif c.startswith("file2_"):
            renamed.append(F.col(c).alias("targetfile_" + c[len("file2_"):]))
    return attached.select(*by, "match_score", *renamed, "src_row_no")


def review_sort_keys(score: Column | None = None) -> list[Column]:
    """Inexact (< 100) first, higher score first, then source order."""
    score = F.col("match_score") if score is None else score
    return [(score < 100).desc(), score.desc(), F.col("src_row_no").asc()]


def review_order(report: DataFrame, by: Sequence[str] = (), rank_col: str = "review_rank") -> DataFrame:
    """Adds the 1-based review rank (within ``by`` groups when given)."""
    if by:
        return rank_within(report, by, review_sort_keys(), rank_col)
    return global_rank(report, review_sort_keys(), rank_col)


def review_flags(report: DataFrame) -> DataFrame:
    """Adds is_fuzzy, review_fields and id_fields.

    Source match fields of inexact links need review; ID columns are marked on
    every row, and the ID mark wins, so no column is in both lists.
    """
    source_cols = [c for c in report.columns if c.startswith("sourcefile_")]
    id_cols = [c for c in report.columns if "id_number" in c or c == "targetfile_license_id"]
    review_cols = [c for c in source_cols if c not in id_cols]
    is_fuzzy = F.col("match_score") < 100
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return report.withColumns(
        {
            "is_fuzzy": is_fuzzy,
            "review_fields": F.when(is_fuzzy, F.array(*[F.lit(c) for c in review_cols])).otherwise(empty),
            "id_fields": F.array(*[F.lit(c) for c in id_cols]),
        }
    )


def render(col: Column, data_type: T.DataType) -> Column:
    """A value as the report shows it: shortest decimals, ISO dates and times (UTC)."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.regexp_replace(col.cast("string"), r"\.0$", "")
    if isinstance(data_type, T.TimestampType):
        utc = F.to_utc_timestamp(col, F.current_timezone())
        micros = F.pmod(F.unix_micros(col), F.lit(1_000_000))
        base = F.date_format(utc, "yyyy-MM-dd HH:mm:ss")
        return F.when(
            micros != 0, F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
        ).otherwise(base)
    if isinstance(data_type, T.TimestampNTZType):
        micros = F.pmod(F.unix_micros(col.cast("timestamp")), F.lit(1_000_000))
        base = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        return F.when(
            micros != 0, F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
        ).otherwise(base)
    return col.cast("string")


def column_profile(report: DataFrame, exclude: Sequence[str] = ("src_row_no",)) -> DataFrame:
    """One row per column: longest rendered value (header included) and width.

    One aggregation pass computes every column's maximum length; the wide
    result is unpivoted into rows.
    """
    cols = [f for f in report.schema.fields if f.name not in exclude]
    maxima = report.agg(
        *[F.max(F.length(render(F.col(f.name), f.dataType))).alias(f"c{i}") for i, f in enumerate(cols)]
    )
    stacked = maxima.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("value_len"))
                    for i, f in enumerate(cols)
                ]
            )
        ).alias("c")
    ).select("c.*")
    longest = F.greatest(F.coalesce(F.col("value_len"), F.lit(0)), F.length("column_name")).cast("int")
    return stacked.select(
        "column_name",
        longest.alias("longest"),
        ((longest + 2) * F.lit(1.2)).alias("width"),
    )


def write_report(report: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Writes the ordered report to ``path``; nothing at all when it has no rows.

    Rows are written sorted by ``review_rank``. Returns whether a report was
    written. CSV output keeps a header and quotes text so IDs keep their
    leading zeros; a null is written as ``\\N``, unlike an empty text.
    """
    if report.isEmpty():
        return False
    ordered = report.orderBy("review_rank")
    writer = ordered.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).option("quoteAll", True).option("nullValue", "\\N").option("escape", '"').csv(path)
    else:
        raise ValueError(f"unsupported report format {fmt!r}")
    return True
