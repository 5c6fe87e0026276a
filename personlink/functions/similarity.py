"""String similarity ratio, 0 to 100, computed in Arrow batches.

``ratio(a, b)`` is 100 when the strings are equal (both empty included), 0 when
exactly one is empty, and otherwise ``100 * 2m / (len(a) + len(b))`` rounded half
to even in double arithmetic, lengths in code points. Two kernels give ``m``:

* ``indel``: the longest common subsequence. Symmetric. Computed with the
  bit-parallel recurrence of Hyyrö ("Bit-parallel LCS-length computation
  revisited", 2004), vectorised with NumPy over a whole Arrow batch: one 64-bit
  word per pair holds the state, one loop step per character of the longer
  side. UTF-8 is decoded straight from the Arrow buffers, so no Python string
  is built. Strings over 64 code points fall back to Python integers as bit sets.
* ``gestalt``: the Ratcliff-Obershelp matched length (longest common substring,
  earliest in the first string on ties, then recursively left and right), which
  never exceeds the LCS and depends on argument order. No character is junk.

Spark has no LCS built-in, so this is the one place where Python runs on
pairs; the Arrow UDF receives whole batches, never single rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

# Functions of this module run in Python workers. Shipping them by value means
# the workers need not have this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KERNELS = ("indel", "gestalt")

_WORD = 64
_PAD_A = np.uint32(0xFFFFFFFF)
_PAD_B = np.uint32(0xFFFFFFFE)


def utf8_code_points(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of a string array without creating Python strings.

    Returns (flat code points, start of each row in them, row lengths in code
    points, null mask). UTF-8 is decoded with vectorised byte arithmetic.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if pa.types.is_large_string(arr.type):
        offset_type = np.int64
    else:
        arr = arr.cast(pa.string()) if not pa.types.is_string(arr.type) else arr
        offset_type = np.int32
    n = len(arr)
    nulls = np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    _, off_buf, data_buf = arr.buffers()
    offsets = np.frombuffer(off_buf, dtype=offset_type)[arr.offset : arr.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    data = data[offsets[0] : offsets[-1]] if n else data[:0]
    offsets = offsets - (offsets[0] if n else 0)
    lead = (data & 0xC0) != 0x80
    before = np.zeros(data.size + 1, dtype=np.int64)
    np.cumsum(lead, out=before[1:])
    starts = before[offsets[:-1]]
    lengths = before[offsets[1:]] - starts
    pos = np.nonzero(lead)[0]
    b0 = data[pos].astype(np.uint32)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    b1, b2, b3 = padded[pos + 1] & 0x3F, padded[pos + 2] & 0x3F, padded[pos + 3] & 0x3F
    flat = np.where(
        b0 < 0x80,
        b0,
        np.where(
            b0 < 0xE0,
            ((b0 & 0x1F) << 6) | b1,
            np.where(b0 < 0xF0, ((b0 & 0x0F) << 12) | (b1 << 6) | b2, ((b0 & 0x07) << 18) | (b1 << 12) | (b2 << 6) | b3),
        ),
    ).astype(np.uint32)
    return flat, starts, lengths, nulls


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int, pad: np.uint32) -> np.ndarray:
    """Rows of code points from ``flat``, padded to ``width`` with ``pad``."""
    n = starts.size
    out = np.full((n, max(width, 1)), pad, dtype=np.uint32)
    if n == 0 or width == 0 or flat.size == 0:
        return out
    cols = np.arange(width, dtype=np.int64)
    valid = cols[None, :] < lengths[:, None]
    idx = np.minimum(starts[:, None] + cols[None, :], flat.size - 1)
    out[:, :width] = np.where(valid, flat[idx], pad)
    return out


# Upper bound on the cells compared at once by the gestalt kernel, and on the letter masks kept at once by the other.
_CHUNK_CELLS = 8_000_000
_CHUNK_MASKS = 1 << 17


def _numbered_letters(flat: np.ndarray) -> tuple[np.ndarray, int]:
    """Code points replaced by numbers without gaps, and how many there are."""
    known = np.zeros(int(flat.max(initial=0)) + 1, dtype=bool)
    known[flat] = True
    return (np.cumsum(known) - 1)[flat], int(np.count_nonzero(known))


def _still_open(lengths: np.ndarray) -> np.ndarray:
    """For each position, how many of the strings, longest first, reach it."""
    return np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), "left")


def _lcs_bitparallel(flat, sa, la, sb, lb) -> np.ndarray:
    """LCS lengths for pairs whose first string has at most 64 code points.

    The work per pair is one step for each character of either string: bit i of
    a letter's mask says whether the first string has that letter at i.
    """
    out = np.zeros(sa.size, dtype=np.int64)
    letter, n_letters = _numbered_letters(flat)
    one, full = np.uint64(1), ~np.uint64(0)
    order = np.argsort(-lb, kind="stable")
    step = max(1, _CHUNK_MASKS // max(n_letters, 1))
    for at in range(0, order.size, step):
        rows = order[at : at + step]
        a, na, b, nb = sa[rows], la[rows], sb[rows], lb[rows]
        masks = np.zeros(rows.size * n_letters, dtype=np.uint64)
        own = np.arange(rows.size) * n_letters
        longest = np.argsort(-na, kind="stable")
        own_a, start_a = own[longest], a[longest]
        for i, k in enumerate(_still_open(na[longest])):
            masks[own_a[:k] + letter[start_a[:k] + i]] |= one << np.uint64(i)
        V = np.full(rows.size, full)
        for j, k in enumerate(_still_open(nb)):
            v = V[:k]
            U = v & masks[own[:k] + letter[b[:k] + j]]
            V[:k] = (v + U) | (v - U)
        low = np.where(na >= _WORD, full, (one << np.minimum(na, _WORD - 1).astype(np.uint64)) - one)
        out[rows] = na - np.bitwise_count(V & low)
    return out


def _lcs_python(a: list[int], b: list[int]) -> int:
    """Bit-parallel LCS with Python integers as bit sets, for long strings."""
    if len(a) < len(b):
        a, b = b, a
    masks: dict[int, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def _lcs_flat(flat, sa, la, sb, lb) -> np.ndarray:
    """LCS of each pair of code-point slices of ``flat``."""
    n = sa.size
    out = np.zeros(n, dtype=np.int64)
    # LCS is symmetric: put the shorter string in the 64-bit word.
    swap = lb < la
    xa, xla = np.where(swap, sb, sa), np.where(swap, lb, la)
    xb, xlb = np.where(swap, sa, sb), np.where(swap, la, lb)
    short = xla <= _WORD
    sel = np.nonzero(short & (xla > 0))[0]
    if sel.size:
        out[sel] = _lcs_bitparallel(flat, xa[sel], xla[sel], xb[sel], xlb[sel])
    for i in np.nonzero(~short)[0]:
        out[i] = _lcs_python(
            flat[xa[i] : xa[i] + xla[i]].tolist(), flat[xb[i] : xb[i] + xlb[i]].tolist()
        )
    return out


def lcs_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """Longest-common-subsequence length of each pair (a[i], b[i])."""
    flat, sa, la, sb, lb, _ = _pair_codes(pa.array(a, pa.string()), pa.array(b, pa.string()))
    return _lcs_flat(flat, sa, la, sb, lb)


def _pair_codes(a: pa.Array, b: pa.Array):
    fa, sa, la, na = utf8_code_points(a)
    fb, sb, lb, nb = utf8_code_points(b)
    flat = np.concatenate([fa, fb])
    return flat, sa, la, sb + fa.size, lb, na | nb


def _longest_blocks(flat, sa, la, sb, lb) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length and both offsets of each pair's longest common block, the first one in ``a``, then in ``b``."""
    n, wb = sa.size, int(lb.max())
    A, B = _gather(flat, sa, la, int(la.max()), _PAD_A), _gather(flat, sb, lb, wb, _PAD_B)
    size, end_a, end_b = (np.zeros(n, dtype=np.int64) for _ in range(3))
    run = np.zeros((n, wb + 1), dtype=np.int32)  # run[r, j + 1]: how long the block is that ends here in both
    for i in range(A.shape[1]):
        run[:, 1:] = np.where(A[:, i, None] == B[:, :wb], run[:, :-1] + 1, 0)
        last = run.argmax(axis=1)
        longest = run[np.arange(n), last]
        better = longest > size
        size[better], end_a[better], end_b[better] = longest[better], i + 1, last[better]
    return size, end_a - size, end_b - size


def _gestalt_flat(flat, sa, la, sb, lb) -> np.ndarray:
    """Ratcliff-Obershelp matched length of each pair of code-point slices of ``flat``.

    All pairs advance together: the longest common blocks of all open stretches are found at
    once, and what lies before and after them is open next.
    """
    out = np.zeros(sa.size, dtype=np.int64)
    pair = np.arange(sa.size)
    while True:
        some = (la > 0) & (lb > 0)
        pair, sa, la, sb, lb = (x[some] for x in (pair, sa, la, sb, lb))
        if not pair.size:
            return out
        order = np.argsort(np.maximum(la, lb), kind="stable")  # one long name must not widen every row
        pair, sa, la, sb, lb = (x[order] for x in (pair, sa, la, sb, lb))
        found, start = [], 0
        while start < pair.size:
            widths = np.maximum(la[start:], lb[start:])
            stop = start + max(1, int(np.searchsorted(widths * np.arange(1, widths.size + 1), _CHUNK_CELLS // 4, "right")))
            stop = min(stop, start + max(1, int(np.searchsorted(widths, 2 * widths[0] + 8, "right"))))
            found.append(_longest_blocks(flat, *(x[start:stop] for x in (sa, la, sb, lb))))
            start = stop
        size, at_a, at_b = (np.concatenate(parts) for parts in zip(*found))
        np.add.at(out, pair, size)
        after_a, after_b, matched = at_a + size, at_b + size, size > 0
        pair, sa, la, sb, lb = (
            np.concatenate([before[matched], after[matched]])
            for before, after in ((pair, pair), (sa, sa + after_a), (at_a, la - after_a), (sb, sb + after_b), (at_b, lb - after_b))
        )


def _finish(m: np.ndarray, la: np.ndarray, lb: np.ndarray) -> np.ndarray:
    total = la + lb
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled = np.rint(100.0 * (2.0 * m / np.where(total == 0, 1, total)))
    one_empty = (la == 0) ^ (lb == 0)
    # Equal strings (both empty included) score 100: their LCS is their length.
    return np.where(total == 0, 100, np.where(one_empty, 0, scaled)).astype(np.int32)


def ratio_arrow(a: pa.Array, b: pa.Array, kernel: str = "indel") -> pa.Array:
    """Ratio of two Arrow string arrays; NULL where either side is NULL."""
    if kernel not in KERNELS:
        raise ValueError(f"unknown string kernel {kernel!r}; expected one of {KERNELS}")
    flat, sa, la, sb, lb, nulls = _pair_codes(a, b)
    matched = _lcs_flat if kernel == "indel" else _gestalt_flat
    m = matched(flat, sa, la, sb, lb)
    values = _finish(m, la, lb)
    return pa.array(values, type=pa.int32(), mask=nulls)


def ratio_values(a: pd.Series, b: pd.Series, kernel: str = "indel") -> pd.Series:
    """Vectorised ratio of two string Series; NULL when either side is NULL."""
    out = ratio_arrow(pa.array(a, pa.string(), from_pandas=True), pa.array(b, pa.string(), from_pandas=True), kernel)
    return pd.Series(out.to_pandas(types_mapper={pa.int32(): pd.Int32Dtype()}.get), index=a.index)


@arrow_udf(IntegerType())
def _indel_ratio(a: pa.Array, b: pa.Array) -> pa.Array:
    return ratio_arrow(a, b, "indel")


@arrow_udf(IntegerType())
def _gestalt_ratio(a: pa.Array, b: pa.Array) -> pa.Array:
    return ratio_arrow(a, b, "gestalt")


# Marked non-deterministic only so that Catalyst never copies the call into a
# pushed-down filter: each pair then crosses into Python exactly once.
_INDEL = _indel_ratio.asNondeterministic()
_GESTALT = _gestalt_ratio.asNondeterministic()


def string_ratio(a: Column, b: Column, kernel: str = "indel") -> Column:
    """Column of ``ratio(a, b)`` with the chosen kernel (NULL if either is NULL)."""
    if kernel == "indel":
        return _INDEL(a, b)
    if kernel == "gestalt":
        return _GESTALT(a, b)
    raise ValueError(f"unknown string kernel {kernel!r}; expected one of {KERNELS}")
