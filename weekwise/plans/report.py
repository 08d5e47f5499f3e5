"""The weekly business review (WBR).

Three steps, each a DataFrame function:

1. :func:`weekly_metrics` - five zero-filled KPIs per completed week.
2. :func:`weekly_comparisons` - week-over-week (T1W), trailing-four-week (T4W)
   and year-to-date (YTD) measures over that series.
3. :func:`wbr_report` - the long report: four metric rows per series row.

Series rows are ``(week_id, year)`` where ``year`` is the year of each day, so a
week spanning New Year becomes two rows; ``year_basis="week"`` uses the year of
the week's Sunday instead and keeps one row per week.

Scalable form of the weekly aggregate. Written literally, the KPI query joins
every event to every latest-amount row of its job and counts distinct values
over the product, which multiplies the fact table and, with three distinct
counts, copies every row again. Here events are joined to the broadcast spine
(bounded by the calendar), pre-aggregated per (week, year, job), and only then
joined to one summed transformation amount per job. A job's amount counting
once per event row is reproduced as ``events x amount``. Accounts are counted
from a separate distinct projection, so no step fans out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.functions.dates import date_key
from weekwise.functions.numbers import INT, TENTHS, in_thousands, rate_pct
from weekwise.operators import compare as C
from weekwise.operators.joins import attach_week_start, join_null_safe
from weekwise.plans.calendar import completed_weeks

SERIES_KEY = ("week_id", "year")


def report_spine(
    cal: DataFrame, as_of: str | None = None, min_week_id: int = 202401, year_basis: str = "day"
) -> DataFrame:
    """Spine days of completed weeks with the series year chosen by ``year_basis``."""
    spine = completed_weeks(cal, as_of, min_week_id)
    if year_basis == "week":
        spine = spine.withColumn("year", F.year("week_start"))
    elif year_basis != "day":
        raise ValueError(f"year_basis must be 'day' or 'week', not {year_basis!r}")
    return spine


def within_report(events: DataFrame, as_of: str | None, min_week_id: int) -> DataFrame:
    """Events that a report's weeks can hold, by constant bounds that let the scan skip older and newer files.

    The first week may begin in the December before its year. The join with the spine decides exactly.
    """
    end = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    first = (min_week_id // 100 - 1) * 10000 + 1201
    return events.where((F.col("date_key") >= first) & (F.col("date_key") < date_key(end)))


def _flag(c: str) -> Column:
    return F.max(F.when(F.col(c), 1).otherwise(0))


def _series_grid(spine: DataFrame, groups: DataFrame | None) -> DataFrame:
    """All series rows to report: per group when ``groups`` is given."""
    keys = spine.select(*SERIES_KEY).distinct()
    if groups is None:
        return keys
    bounds = spine.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        empty = groups.where(F.lit(False))
        return empty.select("*", F.lit(None).cast("int").alias("week_id"), F.lit(None).cast("int").alias("year"))
    days = groups.withColumn(
        "full_date", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
    )
    return days.join(F.broadcast(spine.select("full_date", *SERIES_KEY)), "full_date").drop("full_date").distinct()


def weekly_metrics(
    cal: DataFrame,
    events: DataFrame,
    loc: DataFrame,
    as_of: str | None = None,
    min_week_id: int = 202401,
    by: Sequence[str] = (),
    year_basis: str = "day",
) -> DataFrame:
    """Five KPIs per series row, zero-filled for rows without events.

    * ``jobs_started`` / ``jobs_completed``: distinct non-NULL jobs with a start /
      completion event in the row's days.
    * ``active_accounts_weekly``: distinct non-NULL accounts with any event.
    * ``loc_transformed``: for each event, the amounts of its job's latest-amount
      rows whose type is exactly ``transformation``; exact decimal sum.
    * ``success_rate_pct``: ``100 * completed / started`` to one decimal, 0.0 when
      nothing started.

    ``by`` computes the series separately per group of event columns; each group
    with at least one event on the spine gets every series row.
    """
    by = list(by)
    spine = report_spine(cal, as_of, min_week_id, year_basis)
    day_to_row = F.broadcast(spine.select("date_key", *SERIES_KEY))
    reported = within_report(events, as_of, min_week_id)
    ev = reported.select("date_key", "job_id", "account_id", "is_job_start", "is_job_complete", *by).join(
        day_to_row, "date_key"
    )
    row_key = [*by, *SERIES_KEY]

    per_job = (
        ev.where(F.col("job_id").isNotNull())
        .groupBy(*row_key, "job_id")
        .agg(
            _flag("is_job_start").alias("started"),
            _flag("is_job_complete").alias("completed"),
            F.count(F.lit(1)).alias("n_events"),
        )
    )
    job_loc = (
        loc.where((F.col("agent_type") == "transformation") & F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.sum(F.col("metered_amount").cast(INT)).alias("job_loc"))
    )
    jobs = (
        per_job.join(job_loc, "job_id", "left")
        .groupBy(*row_key)
        .agg(
            F.sum("started").alias("jobs_started"),
            F.sum("completed").alias("jobs_completed"),
            F.sum(F.col("n_events").cast(INT) * F.col("job_loc")).cast(INT).alias("loc_transformed"),
        )
    )
    accounts = (
        ev.where(F.col("account_id").isNotNull())
        .select(*row_key, "account_id")
        .distinct()
        .groupBy(*row_key)
        .agg(F.count(F.lit(1)).alias("active_accounts_weekly"))
    )
    groups = ev.select(*by).distinct() if by else None
    grid = _series_grid(spine, groups)
    if by:
        out = join_null_safe(join_null_safe(grid, jobs, row_key), accounts, row_key)
    else:
        out = grid.join(jobs, row_key, "left").join(accounts, row_key, "left")
    started = F.coalesce(F.col("jobs_started"), F.lit(0)).cast("bigint")
    completed = F.coalesce(F.col("jobs_completed"), F.lit(0)).cast("bigint")
    return out.select(
        *by,
        "week_id",
        "year",
        started.alias("jobs_started"),
        completed.alias("jobs_completed"),
        F.coalesce(F.col("active_accounts_weekly"), F.lit(0)).cast("bigint").alias("active_accounts_weekly"),
        F.coalesce(F.col("loc_transformed"), F.lit(0).cast(INT)).cast(INT).alias("loc_transformed"),
        rate_pct(completed, started).alias("success_rate_pct"),
    )


def weekly_comparisons(weekly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All T1W, T4W and YTD measures of the weekly series (22 measures per row).

    'Previous' is the previous series row in ``(week_id, year)`` order within the
    group. T4W sums cover this row and up to three before; their percentages
    compare with rows 4 to 7 before and are NULL when those are missing or sum
    to 0. YTD sums and means restart with each series year.
    """
    by = list(by)
    w = C.series_window(by)
    ytd = C.to_date_window(by)
    bigint = "bigint"
    return weekly.select(
        *by,
        "week_id",
        "year",
        F.col("jobs_started").alias("t1w_jobs_started"),
        F.col("jobs_completed").alias("t1w_jobs_completed"),
        F.col("active_accounts_weekly").alias("t1w_active_accounts"),
        F.col("loc_transformed").alias("t1w_loc_transformed"),
        F.col("success_rate_pct").alias("t1w_success_rate_pct"),
        C.pct_vs_prior("jobs_started", w).alias("t1w_jobs_started_pct"),
        C.pct_vs_prior("jobs_completed", w).alias("t1w_jobs_completed_pct"),
        C.pct_vs_prior("active_accounts_weekly", w).alias("t1w_active_accounts_pct"),
        C.pct_vs_prior("loc_transformed", w).alias("t1w_loc_pct"),
        C.delta_vs_prior("success_rate_pct", w).alias("t1w_success_delta"),
        C.trailing_sum("jobs_started", w).cast(bigint).alias("t4w_jobs_started"),
        C.trailing_sum("jobs_completed", w).cast(bigint).alias("t4w_jobs_completed"),
        C.trailing_sum("loc_transformed", w).cast(INT).alias("t4w_loc_transformed"),
        C.trailing_avg("success_rate_pct", w).alias("t4w_success_rate_avg_pct"),
        C.trailing_pct("jobs_started", w).alias("t4w_jobs_started_pct"),
        C.trailing_pct("jobs_completed", w).alias("t4w_jobs_completed_pct"),
        C.trailing_pct("loc_transformed", w).alias("t4w_loc_pct"),
        C.to_date_sum("jobs_started", ytd).cast(bigint).alias("ytd_jobs_started"),
        C.to_date_sum("jobs_completed", ytd).cast(bigint).alias("ytd_jobs_completed"),
        C.to_date_sum("active_accounts_weekly", ytd).cast(bigint).alias("ytd_active_accounts"),
        C.to_date_sum("loc_transformed", ytd).cast(INT).alias("ytd_loc_transformed"),
        C.to_date_avg("success_rate_pct", ytd).alias("ytd_success_rate_avg_pct"),
    )


def _metric(name: str, t1w, t1w_pct, t4w, t4w_pct, ytd) -> Column:
    def dec(c):
        return F.lit(None).cast(TENTHS) if c is None else F.col(c).cast(TENTHS) if isinstance(c, str) else c.cast(TENTHS)

    return F.struct(
        F.lit(name).alias("metric_type"),
        dec(t1w).alias("t1w"),
        dec(t1w_pct).alias("t1w_pct"),
        dec(t4w).alias("t4w"),
        dec(t4w_pct).alias("t4w_pct"),
        dec(ytd).alias("ytd"),
        F.lit(None).cast(TENTHS).alias("ytd_pct"),
    )


def to_long(comparisons: DataFrame, ids: Sequence[str]) -> DataFrame:
    """One labelled row per metric from the wide comparisons, in a single pass."""
    metrics = F.array(
        _metric(
            "job_started",
            "t1w_jobs_started",
            "t1w_jobs_started_pct",
            "t4w_jobs_started",
            "t4w_jobs_started_pct",
            "ytd_jobs_started",
        ),
        _metric(
            "job_completed",
            "t1w_jobs_completed",
            "t1w_jobs_completed_pct",
            "t4w_jobs_completed",
            "t4w_jobs_completed_pct",
            "ytd_jobs_completed",
        ),
        _metric("active_account", "t1w_active_accounts", "t1w_active_accounts_pct", None, None, "ytd_active_accounts"),
        _metric(
            "loc",
            in_thousands("t1w_loc_transformed"),
            "t1w_loc_pct",
            in_thousands("t4w_loc_transformed"),
            "t4w_loc_pct",
            in_thousands("ytd_loc_transformed"),
        ),
    )
    return comparisons.select(*ids, F.inline(metrics))


def wbr_report(
    cal: DataFrame,
    events: DataFrame,
    loc: DataFrame,
    as_of: str | None = None,
    min_week_id: int = 202401,
    by: Sequence[str] = (),
    year_basis: str = "day",
) -> DataFrame:
    """The long-format weekly business review, newest week first.

    Each series row gives four rows (``job_started``, ``job_completed``,
    ``active_account``, ``loc``). ``loc`` figures are in thousands, its
    percentages unscaled. ``active_account`` has no T4W figures and ``ytd_pct``
    is always NULL. A week split by New Year yields two sets of four rows.
    """
    by = list(by)
    weekly = weekly_metrics(cal, events, loc, as_of, min_week_id, by, year_basis)
    return report_from_comparisons(weekly_comparisons(weekly, by), report_spine(cal, as_of, min_week_id, year_basis), by)


def report_from_comparisons(cmp: DataFrame, spine: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    by = list(by)
    long = to_long(attach_week_start(cmp, spine), [*by, "week_id", "week_start"])
    return long.orderBy(*by, F.desc("week_id"), "metric_type")


def loc_by_reading_week(
    cal: DataFrame, loc: DataFrame, as_of: str | None = None, min_week_id: int = 202401
) -> DataFrame:
    """Transformed lines of code per series row, each latest-amount row counted once.

    The opt-in reading basis: a row of type exactly ``transformation`` adds its
    amount to the series row of its own ``date_key``, whatever its events.
    """
    spine = report_spine(cal, as_of, min_week_id)
    sums = (
        loc.where(F.col("agent_type") == "transformation")
        .select("date_key", F.col("metered_amount").cast(INT).alias("amount"))
        .join(F.broadcast(spine.select("date_key", *SERIES_KEY)), "date_key")
        .groupBy(*SERIES_KEY)
        .agg(F.sum("amount").alias("loc_transformed"), F.count(F.lit(1)).alias("readings"))
    )
    return _series_grid(spine, None).join(sums, list(SERIES_KEY), "left").select(
        "week_id",
        "year",
        F.coalesce(F.col("loc_transformed"), F.lit(0).cast(INT)).cast(INT).alias("loc_transformed"),
        F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"),
    )


def loc_basis_gap(weekly: DataFrame, by_reading: DataFrame) -> DataFrame:
    """Per series row, transformed lines of code on the event basis beside the reading basis.

    The review counts a job's latest amount once per event of the job in the
    week; the reading basis counts each latest amount once, in the week of its
    own date. Their ratio shows how much the event basis inflates or shifts LOC.
    """
    j = weekly.select(*SERIES_KEY, F.col("loc_transformed").alias("loc_event_basis")).join(
        by_reading.select(*SERIES_KEY, F.col("loc_transformed").alias("loc_reading_basis"), "readings"), list(SERIES_KEY)
    )
    ratio = F.when(
        F.col("loc_reading_basis") != 0, F.col("loc_event_basis").cast("double") / F.col("loc_reading_basis").cast("double")
    )
    return j.select(*SERIES_KEY, "loc_event_basis", "loc_reading_basis", "readings", ratio.alias("event_to_reading_ratio"))
