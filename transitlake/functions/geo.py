"""Coordinate expressions: lookup keys, feed cells and planar interpolation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinate_key(deg, decimals: int = 6) -> Column:
    """Degrees times 10**decimals, rounded half to even, as a long; null stays null.

    With six decimals 21.0000001 and 21.0000004 both give 21000000. Integer
    keys make equality joins exact where rounded doubles would not be.
    """
    return F.bround(_col(deg) * F.lit(float(10**decimals)), 0).try_cast("long")


def cell_key(deg) -> Column:
    """The feed cell of a coordinate: hundredths of a degree (21.01 -> 2101)."""
    return coordinate_key(deg, 2)


def interpolation_ratio(elapsed, t1, t2) -> Column:
    """(elapsed - t1) / (t2 - t1), or 0 for a zero-length segment."""
    e, a, b = _col(elapsed), _col(t1), _col(t2)
    return F.when(b == a, F.lit(0.0)).otherwise((e - a) / (b - a))


def lerp(ratio, a, b) -> Column:
    """a + ratio * (b - a), on plain degrees."""
    r, x, y = _col(ratio), _col(a), _col(b)
    return x + r * (y - x)
