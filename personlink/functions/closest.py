"""Which pairs of two sets of rows may be the best ones, decided for whole blocks at once.

A row usually shares its birthdate with very many others, and only its best
counterpart is wanted. An upper bound on the score, from letter sets and lengths,
takes a few NumPy operations per pair. The pairs with the highest bounds are then
scored, which gives every row a score that it reaches in any case: pairs with a lower
bound than that cannot be its best and are dropped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from personlink.functions.similarity import ratio_arrow, utf8_code_points

# As in the string ratio: workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_WEIGHTS = (("surname", 4), ("given_name", 3), ("sorted_key", 2))
#: Pairs compared at once.
BLOCK = 1 << 14
#: Pairs that may qualify kept at once before most are dropped.
MOST_ABLE = 1 << 18
#: How many pairs per row are scored to find out what it reaches, for each one wanted.
TRIED = 4


def _codes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that are equal where the values are; NULL equals nothing."""
    both = pa.concat_arrays([*left.chunks, *right.chunks]).dictionary_encode().indices
    codes = both.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int32)
    a, b = codes[: len(left)], codes[len(left) :]
    return a, np.where(b < 0, np.int32(-2), b)


def _letters(part: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's first letter, its length, and its letters as a 64-bit set.

    Letters fall into 32 classes by code point. The low bits tell which classes occur, the
    high bits which occur again. A missing text counts as one letter that fits any other.
    """
    found = []
    for at in range(0, len(part), BLOCK):
        flat, starts, lengths, nulls = utf8_code_points(part.slice(at, BLOCK))
        row = np.repeat(np.arange(lengths.size), lengths)
        counts = np.bincount(row * 32 + (flat & 31), minlength=lengths.size * 32).reshape(-1, 32)
        letters = np.packbits(np.hstack([counts > 0, counts > 1]), axis=1, bitorder="little").view(np.uint64)[:, 0]
        first = np.where(lengths > 0, np.append(flat, 0)[starts].astype(np.int32), 0)
        found.append((np.where(nulls, -1, first), np.maximum(lengths, 1), letters))
    return tuple(np.concatenate(numbers) for numbers in zip(*found))


def _numbers(rows: pa.Table, tag: str) -> dict[str, np.ndarray]:
    """What the bound needs of each row, in small types: all pairs are compared with them."""
    out = {"middle_initial": _letters(rows[tag + "middle_name"])[0]}
    for part, _ in PART_WEIGHTS:
        first, length, letters = _letters(rows[tag + part])
        out[f"{part}_letters"], out[f"{part}_length"] = letters, length.astype(np.float32)
        out[f"{part}_unmarked"] = (length - np.bitwise_count(letters)).astype(np.float32)  # letters beyond the second of a kind
        if part == "given_name":
            out["given_initial"] = np.where(first < 0, -2, first)  # equals no missing middle name
    return out


def _highest(s: dict[str, np.ndarray], t: dict[str, np.ndarray], weights: tuple[int, int]) -> np.ndarray:
    """Points that each pair of rows cannot exceed, apart from those for the birthdate.

    Letters without a counterpart cannot match. Ratios are rounded, by half a point at most.
    """
    s = {name: value[:, None] for name, value in s.items()}
    s_middle, t_middle = s["middle_initial"], t["middle_initial"]
    scores = ((s_middle >= 0) & (t_middle >= 0)) | (s_middle == t["given_initial"]) | (t_middle == s["given_initial"])
    name = scores * np.float32(100)
    name += np.float32(0.5 * sum(weight for _, weight in PART_WEIGHTS) + 0.1)
    for part, weight in PART_WEIGHTS:
        common = np.minimum(s[f"{part}_unmarked"], t[f"{part}_unmarked"])
        common += np.bitwise_count(s[f"{part}_letters"] & t[f"{part}_letters"])
        common /= s[f"{part}_length"] + t[f"{part}_length"]
        common *= np.float32(200 * weight)
        name += common
    np.putmask(name, s["name"] == t["name"], np.float32(1000))
    name *= np.float32(weights[0])
    name += (s["gender"] == t["gender"]) * np.float32(1000 * weights[1])
    return name


def _reached(left: pa.Table, right: pa.Table, i: np.ndarray, j: np.ndarray, same_name: np.ndarray, kernel: str) -> np.ndarray:
    """Name scores times ten that the pairs (i, j) reach at least: without middle names, 0 where a part is missing."""
    name = np.zeros(i.size)
    for part, weight in PART_WEIGHTS:
        ratio = ratio_arrow(left["s_" + part].take(pa.array(i)), right["t_" + part].take(pa.array(j)), kernel)
        name += weight * ratio.cast(pa.float64()).fill_null(-1e9).to_numpy(zero_copy_only=False)
    return np.where(same_name, 1000, np.maximum(name, 0))


def _blocks(key: np.ndarray, keys: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Rows of both sides with the same key, ``BLOCK`` pairs at most unless a single left row has more."""
    values, starts = np.unique(key, return_index=True)
    stops = [*starts[1:].tolist(), key.size]
    firsts, lasts = (np.searchsorted(keys, values, side).tolist() for side in ("left", "right"))
    for start, stop, first, last in zip(starts.tolist(), stops, firsts, lasts):
        if last > first:
            step = max(1, BLOCK // (last - first))
            for at in range(start, stop, step):
                yield slice(at, min(at + step, stop)), slice(first, last)


def _place(sorted_rows: np.ndarray) -> np.ndarray:
    """The place of each entry among those with the same row, from 0."""
    return np.arange(sorted_rows.size) - np.searchsorted(sorted_rows, sorted_rows, "left")


def closest_pairs(left: pa.Table, right: pa.Table, weights: tuple[int, int], least: int, k: int, kernel: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs with equal ``_key`` that may be among the ``k`` best of their left row.

    ``weights`` are those of name and gender, ``least`` the points that a pair needs from them.
    No pair is lost that reaches ``least`` and is outdone by fewer than ``k`` others.
    """
    if not left.num_rows or not right.num_rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    orders = [np.argsort(side["_key"].to_numpy(), kind="stable") for side in (left, right)]
    left, right = (side.take(pa.array(order)) for side, order in zip((left, right), orders))
    s, t = _numbers(left, "s_"), _numbers(right, "t_")
    for name, column in (("name", "name_norm"), ("gender", "gender_norm")):
        s[name], t[name] = _codes(left["s_" + column], right["t_" + column])

    # Rows of one name and gender score alike, and the lowest ones win.
    alike = np.lexsort((right["t_row_no"].to_numpy(), t["gender"], t["name"], right["_key"].to_numpy()))
    marks = np.stack([right["_key"].to_numpy()[alike], t["name"][alike], t["gender"][alike]])
    group = np.cumsum(np.append(True, (marks[:, 1:] != marks[:, :-1]).any(axis=0))[: alike.size])
    lowest = np.sort(alike[_place(group) < k])
    right, t, orders[1] = right.take(pa.array(lowest)), {name: value[lowest] for name, value in t.items()}, orders[1][lowest]

    def likeliest(i: np.ndarray, j: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs left when some of each row's pairs, those with the highest bounds, have been scored."""
        order = np.lexsort((-most, i))
        i, j, most = i[order], j[order], most[order]
        tried = np.nonzero(_place(i) < TRIED * k)[0]
        a, b = i[tried], j[tried]
        points = weights[0] * _reached(left, right, a, b, s["name"][a] == t["name"][b], kernel)
        points += weights[1] * 1000 * (s["gender"][a] == t["gender"][b])
        order = np.lexsort((-points, a))
        a, points = a[order], points[order]
        kth = _place(a) == k - 1
        reached = np.full(left.num_rows, float(least))
        reached[a[kth]] = points[kth]
        kept = most >= reached[i]
        return orders[0][i[kept]], orders[1][j[kept]]

    found, able, n_able = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], [], 0
    for rows, others in _blocks(left["_key"].to_numpy(), right["_key"].to_numpy()):
        most = _highest({name: v[rows] for name, v in s.items()}, {name: v[others] for name, v in t.items()}, weights)
        i, j = np.nonzero(most >= least)
        able.append((i + rows.start, j + others.start, most[i, j]))
        n_able += i.size
        if n_able >= MOST_ABLE:
            found.append(likeliest(*map(np.concatenate, zip(*able))))
            able, n_able = [], 0
    if able:
        found.append(likeliest(*map(np.concatenate, zip(*able))))
    return tuple(np.concatenate(side) for side in zip(*found))
