"""Exact decimal arithmetic for report figures.

Report ratios are rounded once, to one decimal, half away from zero, from the
exact quotient. Spark's wide decimal division keeps only six places, which can
round twice, so quotients are computed on integers instead:
``round(n / d, 1) = sign * floor((20|n| + |d|) / (2|d|)) / 10``.
The floor is taken as ``(a - a % b) / b``, which is exact for decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT = "decimal(38,0)"
TENTHS = "decimal(38,1)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_int(c: Column | str) -> Column:
    """Exact integer decimal, wide enough for sums of 64-bit amounts."""
    return _col(c).cast(INT)


def round_div(num: Column | str, den: Column | str) -> Column:
    """``round(num / den, 1)`` half away from zero, exact; NULL when ``den`` is 0 or NULL.

    Both inputs must be integers (or integer-valued decimals).
    """
    n = as_int(num)
    d = as_int(den)
    a = F.abs(n) * F.lit(20) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = ((a - a % b) / b).cast(INT)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed / F.lit(10)).cast(TENTHS))


def pct_change(cur: Column | str, prev: Column | str) -> Column:
    """``round(100 * (cur - prev) / prev, 1)``; NULL when ``prev`` is 0 or NULL."""
    cur, prev = as_int(cur), as_int(prev)
    return round_div((cur - prev) * F.lit(100), prev)


def rate_pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` to one decimal, and 0.0 when ``den`` is 0."""
    den = as_int(den)
    return F.when(den == 0, F.lit(0).cast(TENTHS)).otherwise(round_div(as_int(num) * F.lit(100), den))


def in_thousands(c: Column | str) -> Column:
    """``round(x / 1000, 1)`` half away from zero, applied after summing."""
    return round_div(c, F.lit(1000))


def tenths(c: Column | str) -> Column:
    """A one-decimal value as an integer count of tenths."""
    return (_col(c).cast(TENTHS) * F.lit(10)).cast(INT)


def mean_tenths(sum_of_tenths: Column, count: Column) -> Column:
    """Rounded mean of one-decimal values given the sum of their tenths and their count."""
    return round_div(sum_of_tenths, as_int(count) * F.lit(10))
