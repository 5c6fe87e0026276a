"""Match keys of person records: normalised name, birthdate, gender, name parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personlink.functions import names
from personlink.functions.dates import standardize_date_any
from personlink.functions.gender import normalize_gender
from personlink.session import materialize, spread

NAME_COL = "individual_name"
DATE_COL = "individual_birthdate"
GENDER_COL = "individual_gender"

KEY_COLUMNS = (
    "row_no",
    "id_number",
    "profession",
    "name_norm",
    "birth_date",
    "gender_norm",
    "given_name",
    "middle_name",
    "surname",
    "n_tokens",
    "sorted_key",
)


def standardize(
    df: DataFrame,
    id_col: str,
    *,
    row_col: str = "row_no",
    profession_col: str | None = "profession",
    by: Sequence[str] = (),
) -> DataFrame:
    """One row of match keys per input row.

    ``id_col`` is the side's ID column (kept as text, leading zeros intact) and
    ``row_col`` the unique, orderable row position that breaks ties. ``by``
    columns (a batch's set ID, say) are carried through unchanged.
    """
    date_type = df.schema[DATE_COL].dataType.simpleString()
    profession = F.col(profession_col) if profession_col else F.lit(None).cast("string")
    raw = spread(
        df.select(
            *[F.col(c) for c in by],
            F.col(row_col).cast("long").alias("row_no"),
            F.col(id_col).cast("string").alias("id_number"),
            profession.alias("profession"),
            NAME_COL,
            DATE_COL,
            GENDER_COL,
        )
    )
    base = raw.select(
        *[F.col(c) for c in by],
        "row_no",
        "id_number",
        "profession",
        names.normalize_name(F.col(NAME_COL)).alias("name_norm"),
        standardize_date_any(F.col(DATE_COL), date_type).alias("birth_date"),
        normalize_gender(F.col(GENDER_COL).cast("string")).alias("gender_norm"),
    )
    return base.withColumns(name_parts() | {"n_tokens": n_tokens()}).select(*[F.col(c) for c in by], *KEY_COLUMNS)


def written_keys(keys: DataFrame) -> DataFrame:
    """Match keys written as a table, without the columns that follow from the name: those are worked out where they are read."""
    kept = [c for c in keys.columns if c not in {*name_parts(), "n_tokens"}]
    return materialize(keys.select(*kept)).withColumns(name_parts() | {"n_tokens": n_tokens()}).select(*keys.columns)


def n_tokens() -> Column:
    return F.when(F.col("name_norm").isNotNull(), F.size(names.name_tokens(F.col("name_norm"))))


def name_parts(tag: str = "") -> dict[str, Column]:
    """The parts of the normalised name ``<tag>name_norm`` that are compared, by column name."""
    name = F.col(f"{tag}name_norm")
    tokens = names.name_tokens(name)
    parts = {
        "given_name": names.given_name(tokens),
        "middle_name": names.middle_name(tokens),
        "surname": names.surname(tokens),
        "sorted_key": names.sorted_token_key(name),
    }
    return {tag + part: value for part, value in parts.items()}


def standardize_sources(program_records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Match keys of programme records (the source side)."""
    return standardize(program_records, "record_id", by=by)


def standardize_targets(license_records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Match keys of licence records (the target side)."""
    return standardize(license_records, "license_id", by=by)


def standardize_people(program_records: DataFrame, license_records: DataFrame) -> DataFrame:
    """Match keys of both sides in one table, tagged 'S' and 'T'."""
    cols = [
        "side", "row_no", "id_number", "profession", "name_norm", "birth_date",
        "gender_norm", "given_name", "middle_name", "surname",
    ]
    src = standardize_sources(program_records).withColumn("side", F.lit("S"))
    tgt = standardize_targets(license_records).withColumn("side", F.lit("T"))
    return src.select(*cols).unionByName(tgt.select(*cols))
