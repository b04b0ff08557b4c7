"""Quality formulas: specification conformance and exactly rounded rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_spec(value, lower, upper) -> Column:
    """(value >= lower) AND (value <= upper) in three-valued logic; bounds inclusive."""
    v = _as_col(value)
    return (v >= _as_col(lower)) & (v <= _as_col(upper))


def rounded_ratio(numerator, denominator, places: int, scale: int = 1) -> Column:
    """numerator * scale / denominator rounded half away from zero, as a double.

    Exact: computed in integer decimal arithmetic, so 57/800 gives 0.0712 (the
    nearest double of 0.07125 lies below it) and no double rounding occurs.
    NULL unless the denominator is positive.
    """
    n = _as_col(numerator).cast("decimal(38,0)")
    d = _as_col(denominator).cast("decimal(38,0)")
    factor = F.lit(scale * 10**places).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    # floor((2|n|f + d) / 2d) with exact remainders: x - x % m is divisible by m.
    x = two * F.abs(n) * factor + d
    m = two * d
    q = ((x - x % m) / m).cast("decimal(38,0)")
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, (signed / F.lit(10**places).cast("decimal(38,0)")).cast("double"))


def ratio(numerator, denominator) -> Column:
    """Unrounded numerator / denominator as a double, NULL unless the denominator is positive."""
    d = _as_col(denominator)
    return F.when(d > 0, _as_col(numerator).cast("double") / d.cast("double"))


def ppm(defects, units) -> Column:
    """Defects per million units, rounded to 2 places; NULL unless units are positive."""
    return rounded_ratio(defects, units, 2, scale=1_000_000)
