"""Window measures over a weekly series: week over week, trailing four weeks, year to date.

Series rows are ordered by ``(week_id, year)``; a week split by New Year is two
rows. Frames never look forward. The series has one row per reporting week
(about 53 per year per group), so the windows run over tiny partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from weekwise.functions.numbers import INT, TENTHS, mean_tenths, pct_change, tenths


def series_window(by: Sequence[str] = (), order: Sequence[str] = ("week_id", "year")) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(*order)


def to_date_window(by: Sequence[str] = (), period: str = "year", order: str = "week_id") -> WindowSpec:
    return (
        Window.partitionBy(*by, period)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def pct_vs_prior(c: str, w: WindowSpec) -> Column:
    """Percent change against the previous series row; NULL when it is 0 or missing."""
    return pct_change(F.col(c), F.lag(c).over(w))


def delta_vs_prior(c: str, w: WindowSpec) -> Column:
    """Change against the previous series row, in the value's own unit."""
    return (F.col(c) - F.lag(c).over(w)).cast(TENTHS)


def trailing_sum(c: str, w: WindowSpec, n: int = 4) -> Column:
    """Sum of this row and the ``n - 1`` before."""
    return F.sum(c).over(w.rowsBetween(-(n - 1), 0))


def prior_trailing_sum(c: str, w: WindowSpec, n: int = 4) -> Column:
    """Sum of rows ``2n - 1`` to ``n`` before; NULL when there are none."""
    return F.sum(c).over(w.rowsBetween(-(2 * n - 1), -n))


def trailing_pct(c: str, w: WindowSpec, n: int = 4) -> Column:
    """Percent change of the trailing sum against the ``n`` rows before it."""
    return pct_change(trailing_sum(c, w, n).cast(INT), prior_trailing_sum(c, w, n).cast(INT))


def trailing_avg(c: str, w: WindowSpec, n: int = 4) -> Column:
    """Unweighted mean of a one-decimal value over this row and the ``n - 1`` before, rounded once."""
    frame = w.rowsBetween(-(n - 1), 0)
    return mean_tenths(F.sum(tenths(c)).over(frame), F.count(c).over(frame))


def to_date_sum(c: str, w: WindowSpec) -> Column:
    return F.sum(c).over(w)


def to_date_avg(c: str, w: WindowSpec) -> Column:
    """Running unweighted mean of a one-decimal value, rounded once."""
    return mean_tenths(F.sum(tenths(c)).over(w), F.count(c).over(w))
