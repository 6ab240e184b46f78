"""Exact division and rounding.

Business ratios here are rounded half away from zero, as accountants expect.
Integer operands are widened to ``decimal(20,0)`` (any long fits), so the
quotient is an exact decimal with at least 14 fractional digits before it is
rounded; doubles never enter. A zero divisor gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, scale: int, *, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    Returns ``decimal(38, scale)``; NULL when ``den`` is 0 or either side is NULL.
    ``num_scale`` is the scale of a decimal numerator (for example a sum of
    2-place averages); it is widened to ``decimal(22, num_scale)`` so the
    quotient keeps 18 fractional digits.
    """
    n = _col(num).cast(DecimalType(20 + num_scale, num_scale))
    q = F.try_divide(n, _col(den).cast(DecimalType(20, 0)))
    return F.round(q, scale).cast(DecimalType(38, scale))


def pct(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero to ``scale`` places."""
    return ratio(_col(part).cast(DecimalType(20, 0)) * F.lit(100), whole, scale)


def int_div(num: Column | str, den: Column | str) -> Column:
    """Integer division truncating toward zero (SQL ``div``); NULL when ``den`` is 0."""
    d = _col(den).cast("long")
    return F.when(d != 0, F.call_function("div", _col(num).cast("long"), d))
