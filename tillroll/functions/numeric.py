"""Exact decimal arithmetic helpers.

Spark's decimal division keeps only a bounded scale, so rounding its quotient can round
twice.  These helpers compute ``num / den`` rounded half away from zero with integer
division on ``decimal(38, 0)`` operands, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_units(c: Column, in_scale: int) -> Column:
    return (c * F.lit(10**in_scale)).cast("decimal(38,0)") if in_scale else c.cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, places: int = 2, in_scale: int = 0,
                  times: int = 1) -> Column:
    """``times * num / den`` rounded half away from zero to ``places`` decimals.

    ``in_scale`` is the number of decimals carried by ``num`` and ``den`` (2 for money),
    so both become whole numbers of the smallest unit before dividing.  The result is
    ``decimal(38, places)``; it is null when ``den`` is null or zero.
    """
    n = _as_units(num, in_scale)
    d = _as_units(den, in_scale)
    # round(x) half up == floor((2 * |num| * 10^places + |den|) / (2 * |den|)); the floor is
    # taken by subtracting the remainder first, so the division below is exact.
    q = (F.abs(n) * F.lit(2 * times * 10**places) + F.abs(d)).cast("decimal(38,0)")
    den2 = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    whole = ((q - q % den2) / den2).cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    signed = F.when(n == 0, F.lit(0)).otherwise(sign) * whole
    result = (signed.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal(38,{places})")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast(f"decimal(38,{places})")).otherwise(result)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is null or zero."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))
