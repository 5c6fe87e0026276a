"""Lossless blocking: the candidate pairs worth scoring, derived from the settings.

A pair's score is ``wn*name + wd*date + wg*gender`` where date and gender agree
all or nothing. For each of the four agreement patterns the settings fix the
name score a pair needs; that need bounds how different the surnames and the
given names may be. Two different tokens whose shorter one has ``k`` code points
have a ratio of at most ``round(200k / (2k + 1))``, so below some length ``k``
any difference already costs more than the pattern can afford. Tokens shorter
than that cut-off must be equal, longer ones may differ: the blocking key of a
token is the token itself when short and ``'*'`` when long.

Pairs are then found with equi-joins only:

* date pass: equal birthdate (plus equal gender when only gender-agreeing pairs
  can reach the threshold), plus the name keys both date patterns allow;
* no-date pass: the name keys (plus equal gender when required), keeping only
  pairs whose birthdates are not both known and equal, so the passes are disjoint.

Every pair that can reach the threshold is in exactly one pass, for either
string kernel, because the gestalt ratio never exceeds the LCS ratio.

Most pairs of unequal names get no middle-name points at all: neither has a
middle name, or only one has and its initial fits nothing. Such pairs can
afford far less difference elsewhere, often none, so :func:`by_middle_name`
searches them apart from the pairs whose middle names may score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from personlink.config import LinkSettings

SURNAME_WEIGHT = 4
GIVEN_WEIGHT = 3
MIDDLE_POINTS = 100
_MAX_TOKEN = 10_000


def best_different_ratio(k: int) -> int:
    """Highest ratio two different tokens can score when the shorter has ``k`` code points."""
    return int(np.rint(100.0 * (2.0 * k / (2 * k + 1))))


def token_cutoff(weight: int, budget: int) -> int | None:
    """Smallest length at which two different tokens may still qualify.

    ``budget`` is how many of the 1000 name points a pair may lose. Returns
    ``None`` when no length allows a difference (tokens must always be equal).
    """
    for k in range(1, _MAX_TOKEN):
        if weight * (100 - best_different_ratio(k)) <= budget:
            return k
    return None


@dataclass(frozen=True)
class NameKeys:
    """Cut-offs for the surname and given-name keys; ``None`` means no '*' ever."""

    given_cutoff: int | None
    surname_cutoff: int | None

    @property
    def uses_given(self) -> bool:
        return self.given_cutoff != 1

    @property
    def uses_surname(self) -> bool:
        return self.surname_cutoff != 1


@dataclass(frozen=True)
class Pass:
    """One equi-join pass.

    ``date_equal``: pairs share a known birthdate (else: not both known and
    equal). ``gender``: 'any', 'equal' (join key) or 'differ' (not both known
    and equal). ``method``: 'keys' joins on the token keys; 'prefix' joins on
    the rarest characters of the surname (see :mod:`.prefix`), for budgets too
    large for token keys; ``min_surname_ratio`` is then the surname ratio every
    qualifying pair reaches. 'name' joins on the whole name. ``need`` is the name
    score times ten that the pass asks for. ``middle``: 'any', 'scored' (pairs
    whose middle names may score) or 'lost' (pairs whose middle names cannot).
    """

    date_equal: bool
    gender: str
    keys: NameKeys
    method: str = "keys"
    min_surname_ratio: int = 0
    min_given_ratio: int = 0
    need: int = 0
    middle: str = "any"

    @property
    def gender_equal(self) -> bool:
        return self.gender == "equal"

    @property
    def is_broad(self) -> bool:
        """True when the pass has no selective equi-key at all."""
        if self.method == "prefix":
            return self.min_surname_ratio <= 0 and self.min_given_ratio <= 0
        return (
            not self.date_equal
            and not self.keys.uses_given
            and not self.keys.uses_surname
        )


def name_need(settings: LinkSettings, date: int, gender: int) -> int | None:
    """Name score times ten that a pair with this agreement needs, or None if unreachable."""
    wn, wd, wg = settings.integer_weights
    rest = settings.threshold_points - wd * 10 * 100 * date - wg * 10 * 100 * gender
    if wn <= 0:
        return 0 if rest <= 0 else None
    need = math.ceil(rest / wn)
    if need > 1000:
        return None
    return max(need, 0)


def _keys(need: int) -> NameKeys:
    budget = 1000 - need
    return NameKeys(
        given_cutoff=token_cutoff(GIVEN_WEIGHT, budget),
        surname_cutoff=token_cutoff(SURNAME_WEIGHT, budget),
    )


def _coarser(a: NameKeys, b: NameKeys) -> NameKeys:
    def pick(x: int | None, y: int | None) -> int | None:
        if x is None:
            return y
        if y is None:
            return x
        return min(x, y)

    return NameKeys(pick(a.given_cutoff, b.given_cutoff), pick(a.surname_cutoff, b.surname_cutoff))


def _min_ratio(need: int, weight: int) -> int:
    """Token ratio below which a pair of unequal names cannot reach ``need``."""
    budget = 1000 - need
    return max(math.ceil(100 - budget / weight), 0)


# Token keys whose given-name cut-off is below this length leave almost every
# given name as '*'; character prefix filtering is far more selective then.
WEAK_GIVEN_CUTOFF = 5


def _pass(date: int, gender: str, need: int) -> Pass:
    keys = _keys(need)
    candidate = Pass(bool(date), gender, keys, need=need)
    weak = keys.given_cutoff is not None and keys.given_cutoff < WEAK_GIVEN_CUTOFF
    if gender == "equal" and not date and (candidate.is_broad or weak):
        return Pass(
            bool(date), gender, keys, "prefix",
            _min_ratio(need, SURNAME_WEIGHT), _min_ratio(need, GIVEN_WEIGHT), need,
        )
    return candidate


def by_middle_name(p: Pass) -> list[Pass]:
    """A pass on equal gender alone as two disjoint ones, by whether middle names may score."""
    if p.date_equal or not p.gender_equal:
        return [p]
    need = p.need + MIDDLE_POINTS
    lost = _pass(0, p.gender, need) if need <= 1000 else replace(p, method="name")
    return [replace(p, middle="scored"), replace(lost, middle="lost")]


def plan_passes(settings: LinkSettings) -> list[Pass]:
    """The passes that together hold every pair able to reach the threshold."""
    if any(w < 0 for w in settings.integer_weights):
        raise ValueError("blocking needs non-negative weights")
    passes: list[Pass] = []
    for date in (1, 0):
        with_gender = name_need(settings, date, 1)
        without_gender = name_need(settings, date, 0)
        if with_gender is None and without_gender is None:
            continue
        if without_gender is None:
            passes.append(_pass(date, "equal", with_gender))
            continue
        if with_gender is None:
            passes.append(_pass(date, "any", without_gender))
            continue
        merged = Pass(bool(date), "any", _coarser(_keys(with_gender), _keys(without_gender)))
        if not merged.is_broad:
            passes.append(merged)
        else:
            passes.append(_pass(date, "equal", with_gender))
            passes.append(_pass(date, "differ", without_gender))
    for p in passes:
        if p.is_broad and not settings.allow_broad_blocking:
            raise ValueError(
                "these settings let pairs qualify with no birthdate or name key in "
                "common, which means comparing nearly every pair; pass "
                "allow_broad_blocking=True to run it anyway"
            )
    return passes
