"""Exact ratios.

Report averages and percentages are ratios of two integers. Dividing in
floating point and then rounding makes exact halves depend on float error, so
:func:`half_up_ratio` rounds the exact rational value half away from zero using
integer arithmetic on ``decimal(38,0)`` (wide enough that products of counts do
not overflow at any realistic scale).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def half_up_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``round(numerator / denominator, digits)`` rounded half away from zero.

    NULL unless the denominator is positive. Both inputs are integral (counts
    or sums of counts); they may be long columns or wider products.
    """
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    scale = 10**digits
    # q = floor((2*scale*|n| + d) / (2*d)) is scale*|n|/d rounded half up; the
    # floor is taken exactly as (x - x mod y) / y.
    x = F.abs(n) * F.lit(2 * scale) + d
    y = F.greatest(d * F.lit(2), F.lit(1).cast(_WIDE))
    q = ((x - F.pmod(x, y)) / y).cast("long")
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))


def wide(c: Column) -> Column:
    """A count as ``decimal(38,0)``, for products that could overflow a long."""
    return c.cast(_WIDE)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point ratio, NULL when the denominator is zero or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
