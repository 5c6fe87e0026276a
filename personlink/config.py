"""Link settings and their exact integer arithmetic.

Scores are compared and tie-broken as exact integers ("points") rather than
floats, so mathematically equal scores are equal and the threshold is exact.
With weights carrying ``s`` decimal places, one point is ``10**-(s+1)`` score
units: at the default 0.6/0.3/0.1 a score of 90.64 is 9064 points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from personlink.functions.similarity import KERNELS

DEFAULT_THRESHOLD = 69
DEFAULT_WEIGHTS = (0.6, 0.3, 0.1)


def _decimal(value: float | int | str | Decimal) -> Decimal:
    return value if isinstance(value, Decimal) else Decimal(str(value))


@dataclass(frozen=True)
class LinkSettings:
    """How pairs are scored and which pairs link.

    ``threshold`` is inclusive. ``weights`` are (name, date, gender) and are
    neither checked nor rescaled. ``kernel`` picks the string ratio. Blocking
    that would degenerate into comparing every pair needs ``allow_broad_blocking``.
    """

    threshold: float | int | str | Decimal = DEFAULT_THRESHOLD
    weights: tuple = DEFAULT_WEIGHTS
    kernel: str = "indel"
    allow_broad_blocking: bool = False

    def __post_init__(self) -> None:
        if self.kernel not in KERNELS:
            raise ValueError(f"unknown string kernel {self.kernel!r}; expected one of {KERNELS}")
        if len(self.weights) != 3:
            raise ValueError("weights must be (name, date, gender)")

    @property
    def decimal_places(self) -> int:
        places = 0
        for w in self.weights:
            exponent = _decimal(w).normalize().as_tuple().exponent
            places = max(places, -exponent if isinstance(exponent, int) and exponent < 0 else 0)
        return places

    @property
    def scale(self) -> int:
        """Points per score unit."""
        return 10 ** (self.decimal_places + 1)

    @property
    def integer_weights(self) -> tuple[int, int, int]:
        """Weights times 10**decimal_places, exact."""
        factor = Decimal(10) ** self.decimal_places
        return tuple(int(_decimal(w) * factor) for w in self.weights)

    @property
    def threshold_points(self) -> int:
        """Smallest point total that links."""
        return math.ceil(_decimal(self.threshold) * self.scale)

    def points(self, name10: int, date_score: int, gender_score: int) -> int:
        """Point total of a pair; ``name10`` is the name score times ten."""
        wn, wd, wg = self.integer_weights
        return wn * name10 + wd * 10 * date_score + wg * 10 * gender_score
