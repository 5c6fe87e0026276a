"""Gender standardisation: lower-case and strip, never recode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from personlink.functions.names import WS

_EDGE_WS = r"(?U)^" + WS + "+|" + WS + r"+\z"


def normalize_gender(raw: Column) -> Column:
    """Lower-cased value with surrounding Unicode white space removed.

    NULL stays NULL and blank text becomes ''. 'f', 'female' and 'x' stay
    distinct: the comparison is on the text, as the exports give it.
    """
    return F.regexp_replace(F.lower(raw), _EDGE_WS, "")
