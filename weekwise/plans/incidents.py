"""Hours in which errors pile up across the fleet, and the jobs that ran through them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekwise.functions import dates as D
from weekwise.plans.jobs import job_runs

MICROS_PER_HOUR = 3_600 * D.MICROS_PER_SECOND


def hour_number(ts: Column | str) -> Column:
    """Whole hours since 1970."""
    return D.floor_div(D.epoch_micros(ts), MICROS_PER_HOUR)


def incidents(events: DataFrame, first: str, end: str, factor: int = 3) -> DataFrame:
    """Runs of successive hours from ``first`` up to ``end`` with at least ``factor`` times the mean number of errors an hour.

    Returns the hour numbers ``first_hour`` and ``end_hour`` (the hour after the last) and ``error_events``. Windows run over the bad hours, at most one row an hour.
    """
    first_ts, end_ts = (F.lit(d).cast("timestamp_ntz") for d in (first, end))
    ts = F.col("event_timestamp")
    hourly = events.where(F.col("is_error") & (ts >= first_ts) & (ts < end_ts)).groupBy(hour_number(ts).alias("hour")).agg(F.count(F.lit(1)).alias("errors"))
    hours = hour_number(end_ts) - hour_number(first_ts)
    everything = Window.partitionBy(F.lit(1))
    bad = hourly.withColumn("total", F.sum("errors").over(everything)).where(F.col("errors") * hours >= factor * F.col("total"))
    run = F.col("hour") - F.row_number().over(Window.orderBy("hour"))
    return (
        bad.withColumn("run", run)
        .groupBy("run")
        .agg(F.min("hour").alias("first_hour"), (F.max("hour") + 1).alias("end_hour"), F.sum("errors").alias("error_events"))
        .drop("run")
    )


def incident_impact(events: DataFrame, first: str, end: str) -> DataFrame:
    """Each incident with the jobs that ran at any moment of it, and those of them that never completed.

    A job overlaps an incident unless it started at its end or later, or ended before it began. So the overlaps are the jobs started
    before the end less those ended before the beginning: two running totals over hours, and no job is paired with an incident.
    """
    found = incidents(events, first, end).persist()
    runs = job_runs(events)
    steps = F.array(
        F.struct(hour_number("start").alias("hour"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(hour_number("end").alias("hour"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    marks = found.select(F.explode(F.array("first_hour", "end_hour")).alias("hour")).distinct()
    measures = {"started": "started", "ended": "ended", "open_started": "started * int(not completed)", "open_ended": "ended * int(not completed)"}
    hourly = runs.select("completed", F.inline(steps)).groupBy("hour").agg(*[F.sum(F.expr(e)).alias(m) for m, e in measures.items()])
    before = Window.orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    totals = (
        hourly.unionByName(marks, allowMissingColumns=True)
        .select("hour", *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(m) for m in measures])
        .distinct()
    )
    at_end = totals.select(F.col("hour").alias("end_hour"), "started", "open_started")
    at_start = totals.select(F.col("hour").alias("first_hour"), "ended", "open_ended")
    at = lambda hour: D.from_epoch_micros(F.col(hour) * MICROS_PER_HOUR)
    return found.join(at_end, "end_hour").join(at_start, "first_hour").select(
        at("first_hour").alias("started_at"),
        at("end_hour").alias("ended_at"),
        F.col("error_events").cast("bigint").alias("error_events"),
        (F.col("started") - F.col("ended")).cast("bigint").alias("running_jobs"),
        (F.col("open_started") - F.col("open_ended")).cast("bigint").alias("unfinished_jobs"),
    )
