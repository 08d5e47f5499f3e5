"""Account and activity analytics over the cleaned event table.

Events are placed in calendar weeks by joining their ``event_date`` to the
broadcast calendar (bounded by its date range, never by the data). Distinct
counts are taken from distinct projections so a hot account that sends a
large share of all rows is reduced to one row per map task before any shuffle.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekwise.functions import dates as D
from weekwise.functions.numbers import INT, pct_change

# A Sunday long before any calendar: week indexes count whole weeks from it.
_INDEX_SUNDAY = date(1899, 12, 31)


def week_index(week_start: F.Column) -> F.Column:
    """Contiguous week number of a week's Sunday, so adjacent weeks differ by one."""
    return (F.datediff(week_start, F.lit(_INDEX_SUNDAY)) / 7).cast("int")


def last_closed_week_index(as_of: str) -> int:
    """Index of the last Sunday-to-Saturday week that ended before ``as_of``."""
    day = date.fromisoformat(as_of) - timedelta(days=1)
    saturday = day - timedelta(days=(day.weekday() - 5) % 7)
    return (saturday - timedelta(days=6) - _INDEX_SUNDAY).days // 7


def day_weeks(cal: DataFrame) -> DataFrame:
    """Calendar days with their week and a contiguous week index."""
    return cal.select(
        F.col("full_date").alias("event_date"),
        "date_key",
        "week_id",
        "week_start_date",
        "week_end_date",
        week_index(F.col("week_start_date")).alias("week_idx"),
    )


def in_weeks(events: DataFrame, cal: DataFrame, *cols: str) -> DataFrame:
    """Events joined to their calendar week; events outside the calendar drop out."""
    wk = F.broadcast(day_weeks(cal).select("event_date", *cols))
    return events.join(wk, "event_date")


def reporting_weeks(cal: DataFrame, as_of: str, min_week_id: int) -> DataFrame:
    """One row per week that ended before ``as_of`` from ``min_week_id`` on."""
    return (
        day_weeks(cal)
        .where((F.col("week_end_date") < F.lit(as_of).cast("date")) & (F.col("week_id") >= min_week_id))
        .select("week_id", "week_start_date", "week_end_date", "week_idx")
        .distinct()
    )


def _when_job(cond: str) -> F.Column:
    return F.when(F.col(cond), F.col("job_id"))


def account_weekly_activity(cal: DataFrame, events: DataFrame) -> DataFrame:
    """Per account and week: events, jobs, starts, completions and error events."""
    ev = in_weeks(events.where(F.col("account_id").isNotNull()), cal, "week_id")
    return ev.groupBy("account_id", "week_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct(_when_job("is_job_start")).alias("jobs_started"),
        F.count_distinct(_when_job("is_job_complete")).alias("jobs_completed"),
        F.count_if(F.col("is_error")).alias("error_events"),
    )


def account_concentration(cal: DataFrame, events: DataFrame, top_n: int = 10) -> DataFrame:
    """Per week: events, accounts, the busiest account and the shares of the top 1 and top ``top_n``."""
    per_acct = (
        in_weeks(events.where(F.col("account_id").isNotNull()), cal, "week_id")
        .groupBy("week_id", "account_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_acct.groupBy("week_id").agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("accounts"))
    w = Window.partitionBy("week_id").orderBy(F.desc("n"), "account_id")
    top = (
        per_acct.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .groupBy("week_id")
        .agg(
            F.max(F.when(F.col("rank") == 1, F.col("account_id"))).alias("top_account"),
            F.max(F.when(F.col("rank") == 1, F.col("n"))).alias("top1"),
            F.sum("n").alias("top_sum"),
        )
    )
    return totals.join(top, "week_id").select(
        "week_id",
        F.col("events").cast("bigint").alias("events"),
        F.col("accounts").cast("bigint").alias("accounts"),
        "top_account",
        (F.col("top1") / F.col("events")).alias("top1_share"),
        (F.col("top_sum") / F.col("events")).alias("top10_share"),
    )


def account_weeks(cal: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct (account, week) pairs with activity, for non-NULL accounts inside the calendar."""
    return (
        in_weeks(events.where(F.col("account_id").isNotNull()), cal, "week_id", "week_idx", "week_end_date")
        .select("account_id", "week_id", "week_idx", "week_end_date")
        .distinct()
    )


def new_accounts_weekly(cal: DataFrame, events: DataFrame, as_of: str, min_week_id: int) -> DataFrame:
    """Per reporting week: active accounts, those seen for the first time, and returning ones."""
    aw = account_weeks(cal, events)
    first = aw.groupBy("account_id").agg(F.min("week_idx").alias("week_idx"))
    new = first.groupBy("week_idx").agg(F.count(F.lit(1)).alias("new_accounts"))
    active = aw.groupBy("week_idx").agg(F.count(F.lit(1)).alias("active_accounts"))
    weeks = reporting_weeks(cal, as_of, min_week_id)
    out = weeks.join(active, "week_idx", "left").join(new, "week_idx", "left")
    act = F.coalesce("active_accounts", F.lit(0)).cast("bigint")
    nw = F.coalesce("new_accounts", F.lit(0)).cast("bigint")
    return out.select("week_id", act.alias("active_accounts"), nw.alias("new_accounts"), (act - nw).alias("returning_accounts"))


def account_retention_cohorts(
    cal: DataFrame, events: DataFrame, as_of: str, min_week_id: int, horizon: int = 12
) -> DataFrame:
    """Of the accounts first seen in a week, how many are active 0..``horizon`` weeks later."""
    aw = account_weeks(cal, events)
    first = aw.groupBy("account_id").agg(F.min("week_idx").alias("cohort_idx"))
    weeks = day_weeks(cal).select("week_id", "week_idx", "week_end_date").distinct()
    cutoff = F.lit(as_of).cast("date")
    cohorts = (
        first.groupBy("cohort_idx")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
        .join(F.broadcast(weeks.withColumnRenamed("week_idx", "cohort_idx")), "cohort_idx")
        .where((F.col("week_id") >= min_week_id) & (F.col("week_end_date") < cutoff))
        .select(F.col("week_id").alias("cohort_week_id"), "cohort_idx", "cohort_size")
    )
    grid = cohorts.withColumn("weeks_after", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    grid = grid.join(
        F.broadcast(weeks.select(F.col("week_idx").alias("k_idx"), F.col("week_end_date").alias("k_end"))),
        F.col("k_idx") == F.col("cohort_idx") + F.col("weeks_after"),
    ).where(F.col("k_end") < cutoff)
    active = (
        aw.join(first, "account_id")
        .withColumn("weeks_after", F.col("week_idx") - F.col("cohort_idx"))
        .where(F.col("weeks_after").between(0, horizon))
        .groupBy("cohort_idx", "weeks_after")
        .agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    return grid.join(active, ["cohort_idx", "weeks_after"], "left").select(
        "cohort_week_id",
        F.col("weeks_after").cast("int").alias("weeks_after"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce("active_accounts", F.lit(0)).cast("bigint").alias("active_accounts"),
    )


def account_streaks(cal: DataFrame, events: DataFrame, as_of: str) -> DataFrame:
    """Per account: active weeks, the longest run of consecutive active weeks, and the current run.

    Runs are found as gaps-and-islands over the account's distinct active weeks,
    at most one row per calendar week per account, so even the busiest account's
    window is bounded by the calendar.
    """
    cutoff = F.lit(as_of).cast("date")
    aw = account_weeks(cal, events).where(F.col("week_end_date") < cutoff)
    weeks = day_weeks(cal).select("week_id", "week_idx", "week_end_date").distinct()
    last_idx = last_closed_week_index(as_of)
    w = Window.partitionBy("account_id").orderBy("week_idx")
    runs = (
        aw.withColumn("island", F.col("week_idx") - F.row_number().over(w))
        .groupBy("account_id", "island")
        .agg(F.count(F.lit(1)).alias("len"), F.min("week_idx").alias("start_idx"), F.max("week_idx").alias("end_idx"))
    )
    per = runs.groupBy("account_id").agg(
        F.sum("len").alias("active_weeks"),
        F.max(F.struct("len", (-F.col("start_idx")).alias("neg_start"))).alias("best"),
        F.max(F.when(F.col("end_idx") == F.lit(last_idx), F.col("len"))).alias("current"),
    )
    starts = F.broadcast(weeks.select(F.col("week_idx").alias("best_start"), F.col("week_id").alias("longest_start_week_id")))
    return per.withColumn("best_start", -F.col("best.neg_start")).join(starts, "best_start").select(
        "account_id",
        F.col("active_weeks").cast("bigint").alias("active_weeks"),
        F.col("best.len").cast("bigint").alias("longest_streak"),
        "longest_start_week_id",
        F.coalesce("current", F.lit(0)).cast("bigint").alias("current_streak"),
    )


def daily_event_counts(cal: DataFrame, events: DataFrame, start: str, end: str) -> DataFrame:
    """Zero-filled per-day events, distinct jobs, distinct accounts and distinct started jobs."""
    days = cal.where(F.col("full_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(
        "date_key", "full_date", "is_weekend"
    )
    counts = (
        events.join(F.broadcast(days.select("date_key")), "date_key")
        .groupBy("date_key")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("job_id").alias("jobs"),
            F.count_distinct("account_id").alias("accounts"),
            F.count_distinct(_when_job("is_job_start")).alias("starts"),
        )
    )
    return days.join(counts, "date_key", "left").select(
        "date_key",
        "full_date",
        "is_weekend",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("events", "jobs", "accounts", "starts")],
    )


def weekend_share_weekly(cal: DataFrame, events: DataFrame) -> DataFrame:
    """Per week with events: events, those on Saturday or Sunday, and their share."""
    ev = in_weeks(events, cal, "week_id")
    return (
        ev.groupBy("week_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(D.is_weekend("event_date")).alias("weekend_events"))
        .withColumn("weekend_share", F.col("weekend_events") / F.col("events"))
    )


def _period_counts(events: DataFrame, period: str) -> DataFrame:
    return events.groupBy(period).agg(
        F.count_distinct(_when_job("is_job_start")).alias("jobs_started"),
        F.count_distinct(_when_job("is_job_complete")).alias("jobs_completed"),
        F.count_distinct("account_id").alias("active_accounts"),
    )


def monthly_kpis(events: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Per calendar month: distinct jobs started and completed and active accounts, with month-over-month change."""
    months = (
        events.sparkSession.range(1)
        .select(
            F.explode(
                F.sequence(
                    F.add_months(F.lit(first_month).cast("date"), -1),
                    F.lit(last_month).cast("date"),
                    F.expr("INTERVAL 1 MONTH"),
                )
            ).alias("month_start")
        )
    )
    counts = _period_counts(events.withColumn("month_start", D.month_start("event_date")), "month_start")
    series = months.join(counts, "month_start", "left").select(
        "month_start", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("jobs_started", "jobs_completed", "active_accounts")]
    )
    w = Window.orderBy("month_start")
    cols = []
    for c in ("jobs_started", "jobs_completed", "active_accounts"):
        cols += [F.col(c), pct_change(F.col(c), F.lag(c).over(w)).alias(f"{c}_mom_pct")]
    return series.select("month_start", *cols).where(F.col("month_start") >= F.lit(first_month).cast("date"))


def wbr_year_over_year(cal: DataFrame, events: DataFrame, as_of: str, min_week_id: int) -> DataFrame:
    """Weekly distinct jobs and accounts beside the same counts for the calendar's last-year week."""
    counts = _period_counts(in_weeks(events, cal, "week_id"), "week_id")
    weeks = (
        cal.where((F.col("week_end_date") < F.lit(as_of).cast("date")) & (F.col("week_id") >= min_week_id))
        .select("week_id", F.col("last_year_week_id").alias("ly_week_id"))
        .distinct()
    )
    cur = counts.alias("c")
    ly = counts.alias("l")
    j = weeks.alias("w").join(cur, F.col("w.week_id") == F.col("c.week_id"), "left").join(
        ly, F.col("w.ly_week_id") == F.col("l.week_id"), "left"
    )
    cols = []
    for c in ("jobs_started", "jobs_completed", "active_accounts"):
        v = F.coalesce(F.col(f"c.{c}"), F.lit(0)).cast("bigint")
        p = F.coalesce(F.col(f"l.{c}"), F.lit(0)).cast("bigint")
        cols += [v.alias(c), p.alias(f"ly_{c}"), pct_change(v, p).alias(f"{c}_yoy_pct")]
    return j.select(F.col("w.week_id").alias("week_id"), F.col("w.ly_week_id").alias("ly_week_id"), *cols)


def last_4_weeks_kpis(cal: DataFrame, events: DataFrame, as_of: str, min_week_id: int, span: int = 4) -> DataFrame:
    """Distinct jobs and accounts over the ``span`` whole weeks before each reporting week.

    Each distinct (entity, week) pair is sent to the ``span`` following weeks,
    whose trailing windows contain it, and distinct counts are taken there: a
    fixed fan-out of ``span`` with no join between weeks.
    """
    ev = in_weeks(events, cal, "week_idx")
    forward = F.explode(F.sequence(F.lit(1), F.lit(span))).alias("ahead")

    def spread(col, cond=None):
        base = ev.where(F.col(col).isNotNull())
        if cond:
            base = base.where(F.col(cond))
        return (
            base.select(F.col(col).alias("entity"), "week_idx")
            .distinct()
            .select("entity", "week_idx", forward)
            .select("entity", (F.col("week_idx") + F.col("ahead")).alias("week_idx"))
            .groupBy("week_idx")
            .agg(F.count_distinct("entity").alias("n"))
        )

    weeks = (
        cal.where((F.col("week_end_date") < F.lit(as_of).cast("date")) & (F.col("week_id") >= min_week_id))
        .select("week_id", F.col("last_4_weeks_start_date").alias("window_start"), F.col("last_4_weeks_end_date").alias("window_end"))
        .distinct()
        .join(F.broadcast(day_weeks(cal).select("week_id", "week_idx").distinct()), "week_id")
    )
    out = (
        weeks.join(spread("job_id", "is_job_start").withColumnRenamed("n", "jobs_started"), "week_idx", "left")
        .join(spread("job_id", "is_job_complete").withColumnRenamed("n", "jobs_completed"), "week_idx", "left")
        .join(spread("account_id").withColumnRenamed("n", "active_accounts"), "week_idx", "left")
    )
    return out.select(
        "week_id",
        "window_start",
        "window_end",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("jobs_started", "jobs_completed", "active_accounts")],
    )


def job_accounts(events: DataFrame) -> DataFrame:
    """Each job's most frequent non-NULL account, ties to the smallest id."""
    per = (
        events.where(F.col("job_id").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("job_id", "account_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("job_id").orderBy(F.desc("n"), "account_id")
    return per.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1).select("job_id", "account_id")


def top_accounts_by_loc(events: DataFrame, loc: DataFrame, top_n: int = 10) -> DataFrame:
    """Per month, the ``top_n`` accounts by transformed lines of code of their jobs' latest amounts."""
    rows = (
        loc.where((F.col("agent_type") == "transformation") & F.col("job_id").isNotNull())
        .select("job_id", D.month_start("event_date").alias("month_start"), F.col("metered_amount").cast(INT).alias("amount"))
        .join(job_accounts(events), "job_id")
        .groupBy("month_start", "account_id")
        .agg(F.sum("amount").cast(INT).alias("loc_transformed"), F.count(F.lit(1)).alias("jobs"))
    )
    w = Window.partitionBy("month_start").orderBy(F.desc("loc_transformed"), "account_id")
    return (
        rows.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top_n)
        .select("month_start", "rank", "account_id", "loc_transformed", "jobs")
    )


def account_usage_monthly(increments: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Per account, month and agent type: jobs with readings, and the lines of code that their meters counted.

    ``increments`` are meter readings with their increase over the meter's previous one (``meter_increments``); a meter's first
    reading counts whole, and a falling meter counts as negative use. A job belongs to its most frequent account.
    """
    used = (
        increments.where(F.col("job_id").isNotNull())
        .groupBy("job_id", D.month_start(F.to_date("event_timestamp")).alias("month_start"), "agent_type")
        .agg(F.sum(F.coalesce("increment", F.col("metered_amount").cast(INT))).cast(INT).alias("used"))
    )
    return (
        used.join(job_accounts(raw_events), "job_id", "left")
        .groupBy("account_id", "month_start", "agent_type")
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("used").cast(INT).alias("loc_used"))
    )


def wbr_change_drivers(spine: DataFrame, events: DataFrame, loc: DataFrame) -> DataFrame:
    """Which accounts caused each week-over-week change of jobs started, jobs completed and lines of code.

    ``spine`` has the days of the reported weeks (``date_key``, ``week_id``, ``week_start``). Each job counts wholly for its most
    frequent account. An account is listed where its value differs from the week before, the largest change first.
    """
    days = F.broadcast(spine.select("date_key", "week_start"))
    jobs = events.where(F.col("job_id").isNotNull()).join(days, "date_key").groupBy("week_start", "job_id").agg(
        F.max(F.when(F.col("is_job_start"), 1).otherwise(0)).alias("job_started"),
        F.max(F.when(F.col("is_job_complete"), 1).otherwise(0)).alias("job_completed"),
        F.count(F.lit(1)).alias("events"),
    )
    amounts = loc.where("agent_type = 'transformation' and job_id is not null").groupBy("job_id").agg(F.sum(F.col("metered_amount").cast(INT)).alias("amount"))
    weekly = (
        jobs.join(amounts, "job_id", "left")
        .withColumn("loc", F.col("events").cast(INT) * F.coalesce("amount", F.lit(0).cast(INT)))
        .join(job_accounts(events), "job_id", "left")
        .groupBy("week_start", "account_id")
        .agg(*[F.sum(m).cast(INT).alias(m) for m in ("job_started", "job_completed", "loc")])
    )
    metrics = F.array(*[F.struct(F.lit(m).alias("metric_type"), F.col(m).alias("amount")) for m in ("job_started", "job_completed", "loc")])
    weeks = F.explode(F.array(F.struct("week_start", F.lit(True).alias("own")), F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit(False).alias("own"))))
    value, prev = (F.coalesce(F.sum(F.when(own, F.col("amount"))), F.lit(0)).cast(INT) for own in (F.col("week.own"), ~F.col("week.own")))
    compared = (
        weekly.select("week_start", "account_id", F.inline(metrics))
        .select("account_id", "metric_type", "amount", weeks.alias("week"))
        .groupBy("week.week_start", "metric_type", "account_id")
        .agg(value.alias("value"), prev.alias("prev_value"))
        .where("value != prev_value")
        .withColumn("change", (F.col("value") - F.col("prev_value")).cast(INT))
    )
    reported = spine.select("week_id", "week_start").distinct()
    first = reported.agg(F.min("week_start").alias("first_week"))
    later = reported.join(F.broadcast(first), F.col("week_start") > F.col("first_week"))
    rank = F.row_number().over(Window.partitionBy("week_id", "metric_type").orderBy(F.desc(F.abs("change")), F.asc_nulls_last("account_id")))
    return compared.join(F.broadcast(later), "week_start").select(
        "week_id", "metric_type", "account_id", "value", "prev_value", "change", rank.cast("bigint").alias("driver_rank")
    )
