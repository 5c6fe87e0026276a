"""Birthdate parsing as JVM-side column expressions.

Raw birthdates arrive as free text. Three layouts are accepted, tried in this
order, and the first whose pattern matches the whole text decides the reading:

1. ``year-month-day<white space>hour:minute:second`` (the time is dropped),
2. ``month/day/year``,
3. ``year-month-day``.

Years have exactly four digits and are at least 0001; month, day, hour, minute
and second have one or two digits, and a day may also be written as a space and
one digit (``3/ 4/1990``). The result must be a real calendar date with a valid
time of day. Anything else, including surrounding white space, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from personlink.functions.names import WS

_YEAR = r"([0-9]{4})"
_MONTH = r"(1[0-2]|0[1-9]|[1-9])"
_DAY = r"(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])"
_HOUR = r"(2[0-3]|[01][0-9]|[0-9])"
_MINSEC = r"([0-5][0-9]|[0-9])"

# \z (not $) so that a trailing line break never counts as the end of the text.
DATETIME_RE = r"(?U)^" + _YEAR + "-" + _MONTH + "-" + _DAY + WS + "+" + _HOUR + ":" + _MINSEC + ":" + _MINSEC + r"\z"
US_RE = r"^" + _MONTH + "/" + _DAY + "/" + _YEAR + r"\z"
ISO_RE = r"^" + _YEAR + "-" + _MONTH + "-" + _DAY + r"\z"


def _make_date(year: Column, month: Column, day: Column) -> Column:
    """A DATE from text parts, or NULL when they do not form a real date."""
    text = F.concat_ws(
        "-",
        year,
        F.lpad(F.trim(month), 2, "0"),
        F.lpad(F.trim(day), 2, "0"),
    )
    return F.when(year != "0000", F.try_to_date(text, "yyyy-MM-dd"))


def _reading(raw: Column, pattern: str, year: int, month: int, day: int) -> Column:
    matched = raw.rlike(pattern)
    parsed = _make_date(
        F.regexp_extract(raw, pattern, year),
        F.regexp_extract(raw, pattern, month),
        F.regexp_extract(raw, pattern, day),
    )
    return F.when(matched, parsed)


def datetime_reading(raw: Column) -> Column:
    return _reading(raw, DATETIME_RE, 1, 2, 3)


def us_reading(raw: Column) -> Column:
    return _reading(raw, US_RE, 3, 1, 2)


def iso_reading(raw: Column) -> Column:
    return _reading(raw, ISO_RE, 1, 2, 3)


def standardize_date(raw: Column) -> Column:
    """Calendar date of a raw birthdate string (first readable layout wins)."""
    return F.coalesce(datetime_reading(raw), us_reading(raw), iso_reading(raw))


def standardize_date_any(raw: Column, data_type: str) -> Column:
    """Like :func:`standardize_date`, but typed inputs keep their calendar date."""
    if data_type == "string":
        return standardize_date(raw)
    if data_type in ("date", "timestamp", "timestamp_ntz"):
        return F.to_date(raw)
    return standardize_date(raw.cast("string"))


def date_layout(raw: Column) -> Column:
    """Which layout read a raw birthdate: datetime, us, iso, null or invalid."""
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(datetime_reading(raw).isNotNull(), F.lit("datetime"))
        .when(us_reading(raw).isNotNull(), F.lit("us"))
        .when(iso_reading(raw).isNotNull(), F.lit("iso"))
        .otherwise(F.lit("invalid"))
    )
