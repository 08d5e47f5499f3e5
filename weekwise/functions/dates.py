"""Date functions for Sunday-to-Saturday reporting weeks.

Week ids are ``YYYYWW`` where ``YYYY`` is the year of the week's Sunday and ``WW``
is the ordinal of that Sunday within its year (``floor((day_of_year - 1) / 7) + 1``).
They are not ISO weeks: 2024-01-01..06 belong to ``202353``. Never do arithmetic
on a week id; use the calendar's look-back columns instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday(d: Column | str) -> Column:
    """Day of week with 0 = Sunday ... 6 = Saturday."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def is_weekend(d: Column | str) -> Column:
    """TRUE on Saturday and Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def week_start(d: Column | str) -> Column:
    """The Sunday on or before the date."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_end(d: Column | str) -> Column:
    """The Saturday ending the date's week."""
    return F.date_add(week_start(d), 6)


def week_id_of_start(ws: Column | str) -> Column:
    """Week id from a week's Sunday."""
    ws = _col(ws)
    return (F.year(ws) * 100 + F.floor((F.dayofyear(ws) - 1) / 7) + 1).cast("int")


def week_id(d: Column | str) -> Column:
    """Week id of the week holding the date."""
    return week_id_of_start(week_start(d))


def day_name(d: Column | str, pad: bool = True) -> Column:
    """English day name, blank-padded to 9 characters unless ``pad=False``."""
    name = F.date_format(_col(d), "EEEE")
    return F.rpad(name, 9, " ") if pad else name


def last_month_start(d: Column | str) -> Column:
    """First day of the month before the date's month."""
    return F.trunc(F.add_months(_col(d), -1), "month")


def last_month_end(d: Column | str) -> Column:
    """Last day of the month before the date's month."""
    return F.date_sub(F.trunc(_col(d), "month"), 1)


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


_EPOCH = "1970-01-01 00:00:00"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, without any time-zone shift."""
    ts = _col(ts)
    minutes = (F.hour(ts) * 60 + F.minute(ts)).cast("bigint")
    seconds_us = (F.extract(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("bigint")
    return F.unix_date(ts.cast("date")) * F.lit(MICROS_PER_DAY) + minutes * F.lit(60 * MICROS_PER_SECOND) + seconds_us


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` on the clock they were written by; days always have 24 hours."""
    return epoch_micros(end) - epoch_micros(start)


def hour_start(ts: Column | str) -> Column:
    """The start of the clock hour holding a zone-less timestamp."""
    hour = 3_600 * MICROS_PER_SECOND
    return from_epoch_micros(floor_div(epoch_micros(ts), hour) * F.lit(hour))


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward minus infinity (exact for bigint)."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days (floor) from ``start`` to ``end``; negative when ``end`` is earlier."""
    return floor_div(micros_between(start, end), MICROS_PER_DAY)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds (floor) from ``start`` to ``end``."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def from_epoch_micros(us: Column | str) -> Column:
    """The zone-less timestamp ``us`` microseconds after 1970-01-01."""
    return F.timestamp_add("MICROSECOND", _col(us), F.lit(_EPOCH).cast("timestamp_ntz"))


def as_instant(ts: Column | str) -> Column:
    """A zone-less timestamp as the instant with the same UTC wall clock (for event-time watermarks)."""
    return F.timestamp_micros(epoch_micros(ts))
