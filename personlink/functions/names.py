"""Person-name standardisation as JVM-side column expressions.

Every function here maps Columns to Columns, so Catalyst keeps them inside
whole-stage codegen and no row crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F, which Java's (?U)\s leaves out.
WS = r"[\s\x{1C}-\x{1F}]"

# Word characters: Unicode letters, digits and '_'.
WORD = r"[\p{L}\p{N}_]"

# Honorifics and generational suffixes removed from names as whole words,
# case-sensitive: Mr, Mrs, Ms, Dr, Jr, Sr, I, II, III.
TITLE_WORDS = ("Mr", "Mrs", "Ms", "Dr", "Jr", "Sr", "I", "II", "III")

_TITLE_RE = (
    r"(?U)(?=[DIJMS])(?<!" + WORD + r")(?:" + "|".join(TITLE_WORDS) + r")(?!" + WORD + r")\.?" + WS + "*"
)


def normalize_name(name: Column) -> Column:
    """Comparison form of a free-text name, or NULL when nothing usable is left.

    Removes title and suffix words (with one following dot and any white space),
    lower-cases, collapses white-space runs to one space and trims. Punctuation
    other than that dot is kept, so 'Stone, Jr.' becomes 'stone,'.
    """
    stripped = F.regexp_replace(name, _TITLE_RE, "")
    collapsed = F.regexp_replace(F.lower(stripped), "(?U)" + WS + "+", " ")
    cleaned = F.trim(collapsed)
    return F.when(cleaned != "", cleaned)


def name_tokens(name_norm: Column) -> Column:
    """Tokens of a normalised name (single spaces only), NULL for a NULL name."""
    return F.split(name_norm, " ")


def given_name(tokens: Column) -> Column:
    return F.try_element_at(tokens, F.lit(1))


def surname(tokens: Column) -> Column:
    return F.try_element_at(tokens, F.lit(-1))


def middle_name(tokens: Column) -> Column:
    """Tokens between the first and the last joined by a space; NULL below three tokens."""
    n = F.size(tokens)
    return F.when(
        n > 2, F.array_join(F.slice(tokens, 2, F.greatest(n - 2, F.lit(1))), " ")
    )


def sorted_token_key(name_norm: Column) -> Column:
    """Order-free form of a name used by the token-sort ratio.

    Deletes code points U+0080..U+00FF, turns every non-word character into a
    space, lower-cases, splits on white space, sorts the tokens by code point
    (UTF-8 byte order is code point order) and joins them with one space. Most
    names are plain, so that only their tokens need sorting.
    """
    plain = F.array_join(F.array_sort(name_tokens(name_norm)), " ")
    ascii_only = F.regexp_replace(name_norm, r"[\x{80}-\x{FF}]", "")
    spaced = F.lower(F.regexp_replace(ascii_only, r"(?U)[^\p{L}\p{N}_]", " "))
    trimmed = F.trim(F.regexp_replace(spaced, "(?U)" + WS + "+", " "))
    tokens = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )
    return F.when(name_norm.rlike(r"^[a-z0-9_]+(?: [a-z0-9_]+)*+\z"), plain).otherwise(F.array_join(F.array_sort(tokens), " "))
