"""Per-row standardisation views and data-quality profiles of both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.functions import names
from personlink.functions.dates import date_layout, standardize_date
from personlink.functions.gender import normalize_gender as gender_expr
from personlink.operators.standardize import standardize_people as people_keys
from personlink.session import publish
from personlink.sources import tables

_SIDE_COLUMNS = ("row_no", "individual_name", "individual_birthdate", "individual_gender", "profession")


def _both_sides(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = list(_SIDE_COLUMNS) + list(extra)
    src = tables.program_records(spark, data_dir).select(F.lit("S").alias("side"), *cols)
    tgt = tables.license_records(spark, data_dir).select(F.lit("T").alias("side"), *cols)
    return src.unionByName(tgt)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison form of every name on both sides."""
    return _both_sides(spark, data_dir).select(
        "side", "row_no", "individual_name", names.normalize_name(F.col("individual_name")).alias("name_norm")
    )


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date of every raw birthdate on both sides, NULL when unreadable."""
    return _both_sides(spark, data_dir).select(
        "side", "row_no", "individual_birthdate",
        standardize_date(F.col("individual_birthdate")).alias("birth_date"),
    )


def normalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, stripped gender of every row on both sides."""
    return _both_sides(spark, data_dir).select(
        "side", "row_no", "individual_gender", gender_expr(F.col("individual_gender")).alias("gender_norm")
    )


def split_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Given name, middle part, surname and token count of every normalised name."""
    normed = _both_sides(spark, data_dir).select(
        "side", "row_no", names.normalize_name(F.col("individual_name")).alias("name_norm")
    )
    tokens = names.name_tokens(F.col("name_norm"))
    return normed.select(
        "side",
        "row_no",
        names.given_name(tokens).alias("given_name"),
        names.middle_name(tokens).alias("middle_name"),
        names.surname(tokens).alias("surname"),
        F.when(F.col("name_norm").isNotNull(), F.size(tokens)).cast("int").alias("n_tokens"),
    )


def standardize_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keys of both sides in one published table."""
    keys = people_keys(tables.program_records(spark, data_dir), tables.license_records(spark, data_dir))
    return publish(keys, data_dir, "match_keys")


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each side's birthdates were read: datetime, us, iso, null or invalid."""
    sides = _both_sides(spark, data_dir)
    return sides.groupBy("side", date_layout(F.col("individual_birthdate")).alias("date_format")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def gender_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised gender values per side, with counts."""
    sides = _both_sides(spark, data_dir)
    return sides.groupBy("side", gender_expr(F.col("individual_gender")).alias("gender_norm")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def match_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side and profession: rows lacking a usable name, date or gender."""
    sides = _both_sides(spark, data_dir).select(
        "side",
        "profession",
        names.normalize_name(F.col("individual_name")).alias("name_norm"),
        standardize_date(F.col("individual_birthdate")).alias("birth_date"),
        gender_expr(F.col("individual_gender")).alias("gender_norm"),
    )
    return sides.groupBy("side", "profession").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("name_norm").isNull(), 1)).alias("name_missing"),
        F.count(F.when(F.col("birth_date").isNull(), 1)).alias("date_missing"),
        F.count(F.when(F.col("gender_norm").isNull() | (F.col("gender_norm") == ""), 1)).alias("gender_missing"),
        F.count(F.when(F.col("birth_date") == F.lit("1900-01-01").cast("date"), 1)).alias("placeholder_dates"),
    )


def repeated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source IDs exported on several lines, with their number of distinct versions."""
    rows = tables.program_records(spark, data_dir).where(F.col("record_id").isNotNull())
    # One row per (ID, version) first: the per-ID count of versions then needs no
    # distinct set held in a single aggregation buffer.
    versions = rows.groupBy("record_id", "individual_name", "individual_birthdate", "individual_gender").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("exported_at").alias("first_at"),
        F.max("exported_at").alias("last_at"),
    )
    return (
        versions.groupBy("record_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("first_at").alias("first_exported_at"),
            F.max("last_at").alias("last_exported_at"),
        )
        .where(F.col("n_rows") >= 2)
    )


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct normalised names per side and profession (HyperLogLog++)."""
    sides = _both_sides(spark, data_dir).select(
        "side", "profession", names.normalize_name(F.col("individual_name")).alias("name_norm")
    )
    return sides.groupBy("side", "profession").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("name_norm", 0.01).alias("approx_names"),
    )


def blocking_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 birthdates pairing the most source and target rows."""
    def per_date(df: DataFrame, name: str) -> DataFrame:
        return (
            df.select(standardize_date(F.col("individual_birthdate")).alias("birth_date"))
            .where(F.col("birth_date").isNotNull())
            .groupBy("birth_date")
            .agg(F.count(F.lit(1)).alias(name))
        )

    src = per_date(tables.program_records(spark, data_dir), "n_source")
    tgt = per_date(tables.license_records(spark, data_dir), "n_target")
    return (
        src.join(tgt, "birth_date")
        .withColumn("n_pairs", F.col("n_source") * F.col("n_target"))
        .orderBy(F.col("n_pairs").desc(), F.col("birth_date"))
        .limit(100)
    )
