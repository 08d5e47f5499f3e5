"""The reporting calendar: one row per day with Sunday-to-Saturday weeks.

The calendar is generated, not read: its size depends only on the date range
(5,844 days and 836 weeks for 2020-2035), never on the data, so it is always
safe to broadcast.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekwise.functions import dates as D
from weekwise.operators.merge import insert_if_absent

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2035-12-31"


def date_series(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when ``end < start``."""
    n_days = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    return spark.range(max(n_days, 0)).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("full_date")
    )


def week_lookbacks(days: DataFrame) -> DataFrame:
    """One row per week with the ids and bounds of earlier weeks.

    Weeks are reduced to one row each before lagging, so lag 1 is the previous
    week, lag 4 four weeks back and lag 52 the same week a year (364 days) back.
    The "last 4 weeks" span runs from the start of the week 4 back to the end of
    the previous week: the 28 days before this week. The window is over at most
    a few hundred rows (one per calendar week), so a single partition is fine.
    """
    weeks = days.select("week_id", "week_start_date", "week_end_date").distinct()
    w = Window.orderBy("week_start_date")
    return weeks.select(
        "week_id",
        F.lag("week_id").over(w).alias("last_1_week_id"),
        F.lag("week_start_date").over(w).alias("last_1_week_start_date"),
        F.lag("week_end_date").over(w).alias("last_1_week_end_date"),
        F.lag("week_id", 4).over(w).alias("last_4_weeks_start_week_id"),
        F.lag("week_start_date", 4).over(w).alias("last_4_weeks_start_date"),
        F.lag("week_end_date", 1).over(w).alias("last_4_weeks_end_date"),
        F.lag("week_id", 52).over(w).alias("last_year_week_id"),
        F.lag("week_start_date", 52).over(w).alias("last_year_start_date"),
        F.lag("week_end_date", 52).over(w).alias("last_year_end_date"),
    )


def build_calendar(
    spark: SparkSession,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    existing: DataFrame | None = None,
    pad_day_name: bool = True,
) -> DataFrame:
    """The 22-column day calendar; with ``existing``, only days it lacks are added.

    The calendar's weeks are contiguous, so "k weeks back" is the week starting
    7k days earlier, NULL when that lies before the calendar's first week. The
    look-backs are therefore plain date arithmetic on each row (equal to lagging
    over one row per week, see :func:`week_lookbacks`) and the whole calendar is
    a projection of a range: no shuffle and no single-partition window.
    """
    d = F.col("full_date")
    s = date.fromisoformat(start)
    first_week = s - timedelta(days=(s.weekday() + 1) % 7)
    days = date_series(spark, start, end).select(
        "full_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        D.day_name(d, pad_day_name).alias("day_name"),
        D.weekday(d).alias("weekday"),
        D.week_start(d).alias("week_start_date"),
        D.week_end(d).alias("week_end_date"),
    ).withColumn("week_id", D.week_id_of_start("week_start_date"))

    def back(weeks: int) -> Column:
        return F.date_sub("week_start_date", 7 * weeks)

    def if_in(weeks: int, value: Column) -> Column:
        return F.when(back(weeks) >= F.lit(first_week), value)

    days = days.select(
        "*",
        if_in(1, D.week_id_of_start(back(1))).alias("last_1_week_id"),
        if_in(1, back(1)).alias("last_1_week_start_date"),
        if_in(1, F.date_add(back(1), 6)).alias("last_1_week_end_date"),
        if_in(4, D.week_id_of_start(back(4))).alias("last_4_weeks_start_week_id"),
        if_in(4, back(4)).alias("last_4_weeks_start_date"),
        if_in(1, F.date_add(back(1), 6)).alias("last_4_weeks_end_date"),
        if_in(52, D.week_id_of_start(back(52))).alias("last_year_week_id"),
        if_in(52, back(52)).alias("last_year_start_date"),
        if_in(52, F.date_add(back(52), 6)).alias("last_year_end_date"),
    )
    cal = days.select(
        D.date_key(d).alias("date_key"),
        "full_date",
        "year",
        "month",
        "day",
        "day_name",
        "weekday",
        D.is_weekend(d).alias("is_weekend"),
        "week_id",
        "week_start_date",
        "week_end_date",
        "last_1_week_id",
        "last_1_week_start_date",
        "last_1_week_end_date",
        "last_4_weeks_start_week_id",
        "last_4_weeks_start_date",
        "last_4_weeks_end_date",
        D.last_month_start(d).alias("last_month_start_date"),
        D.last_month_end(d).alias("last_month_end_date"),
        "last_year_week_id",
        "last_year_start_date",
        "last_year_end_date",
    )
    if existing is not None:
        cal = insert_if_absent(existing, cal, ["date_key"], [F.col("full_date")])
    return cal


def completed_weeks(cal: DataFrame, as_of: str | None = None, min_week_id: int = 202401) -> DataFrame:
    """Report spine: calendar days of weeks that ended before ``as_of`` (today by default)."""
    cutoff = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return cal.where((F.col("week_end_date") < cutoff) & (F.col("week_id") >= min_week_id)).select(
        "date_key",
        "full_date",
        "week_id",
        F.col("week_start_date").alias("week_start"),
        "week_end_date",
        "year",
    )
