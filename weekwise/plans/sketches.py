"""Approximate aggregates for dashboards over the full history: distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekwise.plans.report import SERIES_KEY, _series_grid, report_spine, within_report


def weekly_distinct_approx(
    cal: DataFrame, events: DataFrame, as_of: str, min_week_id: int, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimates of weekly distinct jobs started, completed and active accounts.

    Same spine and series rows as the weekly KPIs; each estimate is one
    mergeable sketch per row (relative standard deviation ``rsd``), so the
    aggregation never shuffles distinct values. Empty rows are exactly 0.
    """
    spine = report_spine(cal, as_of, min_week_id)
    ev = within_report(events, as_of, min_week_id).join(F.broadcast(spine.select("date_key", *SERIES_KEY)), "date_key")
    est = ev.groupBy(*SERIES_KEY).agg(
        F.approx_count_distinct(F.when(F.col("is_job_start"), F.col("job_id")), rsd).alias("s"),
        F.approx_count_distinct(F.when(F.col("is_job_complete"), F.col("job_id")), rsd).alias("c"),
        F.approx_count_distinct("account_id", rsd).alias("a"),
    )
    return _series_grid(spine, None).join(est, list(SERIES_KEY), "left").select(
        "week_id",
        "year",
        F.coalesce("s", F.lit(0)).cast("double").alias("approx_jobs_started"),
        F.coalesce("c", F.lit(0)).cast("double").alias("approx_jobs_completed"),
        F.coalesce("a", F.lit(0)).cast("double").alias("approx_active_accounts"),
    )


def heavy_hitter_accounts(raw_events: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Accounts sending at least ``min_share`` of all landed rows with a non-NULL account.

    One scan of the landing table: per-account counts are combined map-side
    (each map task emits one row per account it saw) and the result, one row
    per account, is checkpointed so the total and the filter reuse it instead
    of rescanning. Counts are exact, so any share threshold between 0.5% and 1%
    meets the heavy-hitter guarantee.
    """
    counts = (
        raw_events.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("approx_events"))
        .checkpoint()
    )
    total = counts.agg(F.sum("approx_events").alias("n")).first()["n"] or 0
    return counts.where(F.col("approx_events") >= F.lit(min_share * total))


def daily_account_summaries(events: DataFrame, size: int = 14) -> DataFrame:
    """One small summary (HyperLogLog sketch) of the active accounts per day with events.

    Summaries of any days can be united, so a late day is added by adding its row. ``size`` is the logarithm of a sketch's slots: 14 takes 16 KB at most
    and is within 5% by a wide margin.
    """
    return events.where(F.col("account_id").isNotNull()).groupBy("event_date").agg(F.hll_sketch_agg("account_id", size).alias("accounts"))


def active_accounts(summaries: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct active accounts in the 7 and 28 days up to each day of ``days`` (``full_date``), and since 1 January, from daily summaries alone.

    A day may have several summaries. All windows run over days, at most one row each.
    """
    spans = days.agg(F.min("full_date").alias("first"), F.max("full_date").alias("last")).select(
        F.explode(F.sequence(F.least(F.date_sub("first", 27), F.trunc("first", "year")), F.col("last"))).alias("day")
    )
    one = summaries.groupBy(F.col("event_date").alias("day")).agg(F.hll_union_agg("accounts").alias("accounts"))
    by_day = spans.join(one, "day", "left").withColumn("number", F.unix_date("day"))
    back = lambda n: Window.orderBy("number").rangeBetween(1 - n, 0)
    this_year = Window.partitionBy(F.year("day")).orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    known = lambda window: F.when(F.count("accounts").over(window) > 0, F.hll_sketch_estimate(F.hll_union_agg("accounts").over(window)))
    counts = {"accounts_7d": back(7), "accounts_28d": back(28), "accounts_ytd": this_year}
    found = by_day.select("day", *[F.coalesce(known(w), F.lit(0)).cast("double").alias(c) for c, w in counts.items()])
    return found.join(days.select(F.col("full_date").alias("day")), "day")
