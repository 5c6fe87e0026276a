"""A slow, independent model of the linking rules, used as a test oracle.

Written with plain Python (word runs, date layouts, a textbook LCS table)
and an exhaustive pass over all pairs; it shares no code with the library.
Only exact score bounds are used to skip pairs that cannot reach the threshold.
"""

from __future__ import annotations

import itertools
import re
from datetime import datetime
from functools import lru_cache

TITLES = {"Mr", "Mrs", "Ms", "Dr", "Jr", "Sr", "I", "II", "III"}
DAY = re.compile(r"(?P<y>\d{4})-(?P<m>\d\d?)-(?P<d> [1-9]|\d\d?)(?:\s+(?P<hour>\d\d?):(?P<minute>\d\d?):(?P<second>\d\d?))?")
US_DAY = re.compile(r"(?P<m>\d\d?)/(?P<d> [1-9]|\d\d?)/(?P<y>\d{4})")


def norm_name(name):
    """Whole words that are titles go, each with a full stop and white space behind it."""
    kept, after_title = [], False
    for is_word, piece in zip(itertools.cycle([False, True]), re.split(r"(\w+)", name or "")):
        if is_word:
            after_title = piece in TITLES
            kept.append("" if after_title else piece)
        else:
            kept.append(piece.removeprefix(".").lstrip() if after_title else piece)
    return " ".join("".join(kept).lower().split()) or None


def norm_date(text):
    """A full match of one of the layouts that names a real day and time."""
    found = DAY.fullmatch(text or "") or US_DAY.fullmatch(text or "")
    if not found:
        return None
    part = {name: int(value) for name, value in found.groupdict().items() if value}
    try:
        return datetime(part.pop("y"), part.pop("m"), part.pop("d"), **part).date()
    except ValueError:
        return None


def norm_gender(text):
    return None if text is None else text.lower().strip()


@lru_cache(maxsize=None)
def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(a: str, b: str) -> int:
    if a == b:
        return 100
    if not a or not b:
        return 0
    return round(100 * (2.0 * lcs(a, b) / (len(a) + len(b))))


def sort_key(name: str) -> str:
    s = "".join(ch for ch in name if not 128 <= ord(ch) <= 255)
    s = re.sub(r"(?ui)\W", " ", s).lower().strip()
    return " ".join(sorted(s.split()))


def middle(a: list[str], b: list[str]) -> int:
    """Middle parts if both names have one; else the initial of the only one against the other given name."""
    have = [name for name in (a, b) if name[1:-1]]
    if len(have) == 2:
        return ratio(*(" ".join(name[1:-1]) for name in have))
    if not have:
        return 0
    other = b if have[0] is a else a
    return 100 * have[0][1].startswith(other[0][0])


def name10(n1: str, n2: str) -> int:
    if n1 == n2:
        return 1000
    a, b = n1.split(), n2.split()
    return 4 * ratio(a[-1], b[-1]) + 3 * ratio(a[0], b[0]) + middle(a, b) + 2 * ratio(sort_key(n1), sort_key(n2))


def keys(rows):
    """rows: iterable of (row_no, id, name, date, gender)."""
    return [(r[0], r[1], norm_name(r[2]), norm_date(r[3]), norm_gender(r[4])) for r in rows]


def link(src_rows, tgt_rows, threshold_points=6900):
    """{src_row_no: (tgt_row_no, points)} with points = 100 * score at weights .6/.3/.1."""
    src = keys(src_rows)
    tgt = sorted(keys(tgt_rows))
    exact = {}
    for row, _, n, d, g in tgt:
        if n is not None and d is not None and g is not None:
            exact.setdefault((n, d, g), row)
    out = {}
    for s_row, _, sn, sd, sg in src:
        if sn is None:
            continue
        if sd is not None and sg is not None and (sn, sd, sg) in exact:
            out[s_row] = (exact[(sn, sd, sg)], 10000)
            continue
        best = None
        for t_row, _, tn, td, tg in tgt:
            if tn is None:
                continue
            d = 100 if (sd is not None and sd == td) else 0
            g = 100 if (sg is not None and sg == tg) else 0
            rest = 30 * d + 10 * g
            if rest + 6000 < threshold_points:
                continue
            if not d and sn != tn:
                # Unequal names lose at least 4 points per surname point below 100.
                t1, t2 = sn.split(), tn.split()
                if rest + 6 * (1000 - 4 * (100 - ratio(t1[-1], t2[-1]))) < threshold_points:
                    continue
            pts = 6 * name10(sn, tn) + rest
            if pts >= threshold_points and (best is None or pts > best[1]):
                best = (t_row, pts)
        if best is not None:
            out[s_row] = best
    return out
