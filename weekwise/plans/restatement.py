"""Restatement history: the weekly review as it would have been published each Sunday.

For every Sunday ``S_k`` (k = 0..K, a week apart), the refresh loads the landed
rows with ``ingested_at`` before ``S_k`` that earlier Sundays had not loaded,
then reports as of ``S_k``. Instead of replaying K loads and reports, each
landed row is tagged with the index of the Sunday that loads it, and every KPI
of every series row is expressed as deltas at those indexes:

* a distinct count (jobs started, completed, accounts) grows by one at the
  first index at which an entity appears in the row's days;
* transformed lines of code are ``events x amount`` per job, a product of two
  step functions of the index (the job's event count and its latest
  transformation amount after each load); its change is emitted only at the
  indexes where either factor changes.

A running sum over the indexes then gives each series row's value at every
Sunday in one pass, and the usual comparisons and long report run per as-of
date. Work grows with the data and the number of change points, not with the
number of Sundays times the data.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekwise.functions import dates as D
from weekwise.functions import text as T
from weekwise.functions.numbers import INT, rate_pct
from weekwise.operators.merge import first_per_key, new_keys_only
from weekwise.plans.loads import clean_event_rows
from weekwise.plans.report import SERIES_KEY, report_from_comparisons, weekly_comparisons
from weekwise.schemas import EVENT_KEY, RESTATEMENT, columns
from weekwise.sources.tables import append, ensure_table, read_path

WEEK_MICROS = 7 * D.MICROS_PER_DAY
SUNDAYS_PER_JOB = 27  # about half a year, all that a stop can lose
LOG = columns("step string, folder string, as_of date")


def sundays(first: str, last: str) -> list[date]:
    start, end = date.fromisoformat(first), date.fromisoformat(last)
    return [start + timedelta(days=7 * k) for k in range((end - start).days // 7 + 1)]


def load_index(ingested_at: Column, first_sunday: str, last_index: int) -> Column:
    """Index of the first Sunday ``S_k`` with ``ingested_at < S_k``; NULL if never loaded."""
    since = D.micros_between(F.lit(first_sunday).cast("timestamp_ntz"), ingested_at)
    k = F.greatest(D.floor_div(since, WEEK_MICROS) + 1, F.lit(0))
    return F.when(ingested_at.isNotNull() & (k <= last_index), k)


def _event_loads(raw: DataFrame, clean: DataFrame, first_sunday: str, last_index: int) -> DataFrame:
    """Rows of the event state with the index that adds them (-1 for rows already stored)."""
    batch = clean_event_rows(raw).withColumn("k", load_index(F.col("ingested_at"), first_sunday, last_index))
    batch = batch.where(F.col("k").isNotNull())
    added = new_keys_only(clean, batch, list(EVENT_KEY), [F.col("k"), F.col("raw_event_id")], row_id="raw_event_id", by_day="event_timestamp")
    cols = ["date_key", "job_id", "account_id", "is_job_start", "is_job_complete"]
    return clean.select(*cols, F.lit(-1).alias("k")).unionByName(added.select(*cols, "k"))


def _transformation_amounts(raw_loc: DataFrame, loc: DataFrame, first_sunday: str, last_index: int) -> DataFrame:
    """Per job, the total stored transformation amount after each load that changes it (index -1: as given)."""
    initial = (
        loc.where((F.col("agent_type") == "transformation") & F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("m0"), F.sum(F.col("metered_amount").cast(INT)).alias("t0"))
    )
    readings = (
        raw_loc.where(F.col("metered_amount").isNotNull() & F.col("job_id").isNotNull())
        .where(T.clean_agent_type("agent_type") == "transformation")
        .withColumn("k", load_index(F.col("ingested_at"), first_sunday, last_index))
        .where(F.col("k").isNotNull())
    )
    winners = first_per_key(readings, ["job_id", "k"], [F.col("event_timestamp").desc(), F.col("raw_loc_id").desc()])
    updates = winners.join(initial, "job_id", "left").select(
        "job_id",
        "k",
        (F.greatest(F.coalesce("m0", F.lit(0)), F.lit(1)).cast(INT) * F.col("metered_amount").cast(INT)).cast(INT).alias("t"),
    )
    return initial.select("job_id", F.lit(-1).alias("k"), F.col("t0").cast(INT).alias("t")).unionByName(updates)


def _deltas(ev: DataFrame, amounts: DataFrame) -> DataFrame:
    """Per (week, year, index): increments of the five KPI numerators."""
    row = list(SERIES_KEY)

    def first_seen(cond: Column, entity: str, name: str) -> DataFrame:
        return (
            ev.where(cond & F.col(entity).isNotNull())
            .groupBy(*row, entity)
            .agg(F.min("k").alias("k"))
            .groupBy(*row, "k")
            .agg(F.count(F.lit(1)).alias(name))
        )

    started = first_seen(F.coalesce(F.col("is_job_start"), F.lit(False)), "job_id", "d_started")
    completed = first_seen(F.coalesce(F.col("is_job_complete"), F.lit(False)), "job_id", "d_completed")
    accounts = first_seen(F.lit(True), "account_id", "d_accounts")

    counts = ev.where(F.col("job_id").isNotNull()).groupBy(*row, "job_id", "k").agg(F.count(F.lit(1)).alias("n"))
    job_rows = counts.select(*row, "job_id").distinct()
    steps = counts.select(*row, "job_id", "k", "n", F.lit(None).cast(INT).alias("t")).unionByName(
        job_rows.join(amounts, "job_id").select(*row, "job_id", "k", F.lit(0).cast("bigint").alias("n"), "t")
    )
    per_point = steps.groupBy(*row, "job_id", "k").agg(F.sum("n").alias("n"), F.max("t").alias("t"))
    w = Window.partitionBy(*row, "job_id").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = (
        F.sum("n").over(w).cast(INT) * F.coalesce(F.last("t", ignorenulls=True).over(w), F.lit(0).cast(INT))
    ).cast(INT)
    valued = per_point.select(*row, "job_id", "k", value.alias("c"))
    lw = Window.partitionBy(*row, "job_id").orderBy("k")
    loc = (
        valued.select(*row, "k", (F.col("c") - F.coalesce(F.lag("c").over(lw), F.lit(0).cast(INT))).cast(INT).alias("d_loc"))
        .groupBy(*row, "k")
        .agg(F.sum("d_loc").cast(INT).alias("d_loc"))
    )
    keys = [*row, "k"]
    return (
        started.join(completed, keys, "full_outer")
        .join(accounts, keys, "full_outer")
        .join(loc, keys, "full_outer")
        .fillna(0, subset=["d_started", "d_completed", "d_accounts"])
        .withColumn("d_loc", F.coalesce("d_loc", F.lit(0).cast(INT)))
    )


def load_state(
    raw_events: DataFrame, clean: DataFrame, raw_loc: DataFrame, loc: DataFrame, first_sunday: str, last_sunday: str
) -> tuple[DataFrame, DataFrame]:
    """The state after every Sunday in compact form.

    Returns (events, amounts): the event rows of the state tagged with the
    index of the Sunday that added them (-1: stored before the first Sunday),
    and per job the stored transformation amount after each Sunday that changed
    it. The state after Sunday ``k`` is every row tagged ``k`` or less.
    """
    last_index = len(sundays(first_sunday, last_sunday)) - 1
    return (
        _event_loads(raw_events, clean, first_sunday, last_index),
        _transformation_amounts(raw_loc, loc, first_sunday, last_index),
    )


def _spine(cal: DataFrame, last_sunday: str, min_week_id: int) -> DataFrame:
    """The days of the series' weeks, those completed by the last Sunday."""
    return cal.where((F.col("week_id") >= min_week_id) & (F.col("week_end_date") < F.lit(last_sunday).cast("date"))).select(
        "date_key", "week_id", "year", "week_start_date", "week_end_date"
    )


def kpi_changes(cal: DataFrame, events: DataFrame, amounts: DataFrame, last_sunday: str, min_week_id: int = 202401) -> DataFrame:
    """What each Sunday adds to the KPIs of each series row, from :func:`load_state`: a small table that all reports share."""
    days = _spine(cal, last_sunday, min_week_id).select("date_key", *SERIES_KEY)
    return _deltas(events.join(F.broadcast(days), "date_key"), amounts)


def series_from_changes(
    cal: DataFrame,
    deltas: DataFrame,
    first_sunday: str,
    last_sunday: str,
    min_week_id: int = 202401,
    indexes: list[int] | None = None,
) -> DataFrame:
    """Weekly KPI series as of the Sundays ``indexes`` (all by default), from :func:`kpi_changes`."""
    last_index = len(sundays(first_sunday, last_sunday)) - 1
    spine = _spine(cal, last_sunday, min_week_id)
    since = F.datediff("week_end_date", F.lit(first_sunday).cast("date"))
    first_k = F.greatest(F.floor(since / 7).cast("int") + 1, F.lit(0))
    grid = (
        spine.select(*SERIES_KEY, "week_end_date")
        .distinct()
        .select(*SERIES_KEY, F.explode(F.sequence(first_k, F.lit(last_index))).alias("k"))
    )
    zero = grid.select(
        *SERIES_KEY, "k", F.lit(1).alias("kind"), *[F.lit(0).cast("bigint").alias(c) for c in ("d_started", "d_completed", "d_accounts")],
        F.lit(0).cast(INT).alias("d_loc"),
    )
    marks = deltas.select(*SERIES_KEY, "k", F.lit(0).alias("kind"), "d_started", "d_completed", "d_accounts", "d_loc")
    w = Window.partitionBy(*SERIES_KEY).orderBy("k", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = zero.unionByName(marks).select(
        *SERIES_KEY,
        "k",
        "kind",
        F.sum("d_started").over(w).cast("bigint").alias("jobs_started"),
        F.sum("d_completed").over(w).cast("bigint").alias("jobs_completed"),
        F.sum("d_accounts").over(w).cast("bigint").alias("active_accounts_weekly"),
        F.sum("d_loc").over(w).cast(INT).alias("loc_transformed"),
    )
    first = date.fromisoformat(first_sunday)
    if indexes is not None:
        running = running.where(F.col("k").isin(indexes))
    return running.where(F.col("kind") == 1).select(
        F.date_add(F.lit(first), (F.col("k") * 7).cast("int")).alias("as_of"),
        *SERIES_KEY,
        "jobs_started",
        "jobs_completed",
        "active_accounts_weekly",
        "loc_transformed",
        rate_pct("jobs_completed", "jobs_started").alias("success_rate_pct"),
    )


def restatement_history(
    cal: DataFrame,
    raw_events: DataFrame,
    clean: DataFrame,
    raw_loc: DataFrame,
    loc: DataFrame,
    first_sunday: str,
    last_sunday: str,
    min_week_id: int = 202401,
) -> DataFrame:
    """Every Sunday's long-format review, each row tagged with its ``as_of`` Sunday."""
    events, amounts = load_state(raw_events, clean, raw_loc, loc, first_sunday, last_sunday)
    changes = kpi_changes(cal, events, amounts, last_sunday, min_week_id)
    return reports_from_state(cal, changes, first_sunday, last_sunday, min_week_id)


def reports_from_state(
    cal: DataFrame,
    changes: DataFrame,
    first_sunday: str,
    last_sunday: str,
    min_week_id: int = 202401,
    indexes: list[int] | None = None,
) -> DataFrame:
    """The reviews as of the Sundays ``indexes`` (all by default), from the state's :func:`kpi_changes`."""
    series = series_from_changes(cal, changes, first_sunday, last_sunday, min_week_id, indexes)
    cmp = weekly_comparisons(series, by=["as_of"])
    spine = cal.where(F.col("week_id") >= min_week_id).select("week_id", F.col("week_start_date").alias("week_start"))
    return report_from_comparisons(cmp, spine, by=["as_of"])


def restatement_run(
    cal: DataFrame,
    raw_events: DataFrame,
    clean: DataFrame,
    raw_loc: DataFrame,
    loc: DataFrame,
    first_sunday: str,
    last_sunday: str,
    work: str,
    min_week_id: int = 202401,
    sundays_per_job: int = SUNDAYS_PER_JOB,
) -> DataFrame:
    """The restatement history kept in ``work`` so that a stopped run resumes.

    The per-Sunday state (:func:`load_state`) and the changes it makes to the KPIs are written once; each job then reports a group of Sundays. Every write goes to a new folder, which
    is recorded when it is complete. A restart reads recorded folders only and does the rest, so files that a stop left half written never count.
    """
    spark = raw_events.sparkSession
    log = f"{work}/log"

    def written(step: str, days: list[date | None], **tables: DataFrame) -> None:
        folder = f"{work}/{step}-{uuid.uuid4().hex[:12]}"
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}")
        append(spark.createDataFrame([(step, folder, day) for day in days], LOG).coalesce(1), log, LOG)

    if ensure_table(spark, log, LOG).where("step = 'state'").isEmpty():
        events, amounts = load_state(raw_events, clean, raw_loc, loc, first_sunday, last_sunday)
        written("state", [None], events=events, amounts=amounts)
    state = read_path(spark, log, LOG).where("step = 'state'").first().folder
    if read_path(spark, log, LOG).where("step = 'changes'").isEmpty():
        events, amounts = spark.read.parquet(f"{state}/events"), spark.read.parquet(f"{state}/amounts")
        written("changes", [None], changes=kpi_changes(cal, events, amounts, last_sunday, min_week_id).coalesce(1))
    changes = spark.read.parquet(f"{read_path(spark, log, LOG).where(F.col('step') == 'changes').first().folder}/changes")
    done = {r.as_of for r in read_path(spark, log, LOG).where("step = 'reports'").collect()}
    pending = [k for k, d in enumerate(sundays(first_sunday, last_sunday)) if d not in done]
    for i in range(0, len(pending), sundays_per_job):
        part = pending[i : i + sundays_per_job]
        reports = reports_from_state(cal, changes, first_sunday, last_sunday, min_week_id, part)
        days = [date.fromisoformat(first_sunday) + timedelta(weeks=k) for k in part]
        written("reports", days, reports=reports.select(*RESTATEMENT.fieldNames()))
    folders = [f"{r.folder}/reports" for r in read_path(spark, log, LOG).where("step = 'reports'").select("folder").distinct().collect()]
    return spark.read.schema(RESTATEMENT).parquet(*folders) if folders else spark.createDataFrame([], RESTATEMENT)
