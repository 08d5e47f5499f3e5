"""Sequences of events that often precede a job's failure."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.plans.jobs import FAILED_NAME, job_times

LONGEST_PATTERN = 1000


def job_items(events: DataFrame) -> DataFrame:
    """Per ended job whether it ``failed`` and its ``items``: what happened before its first completion or failure, in order.

    An item is ``error``, ``start`` or the event's name. Equal items at one moment count once.
    """
    ended = job_times(events).where("final_state != 'open'").select("job_id", (F.col("final_state") == "failed").alias("failed"), "first_complete_at")
    failures = events.where(F.col("job_event_name") == FAILED_NAME).groupBy("job_id").agg(F.min("event_timestamp").alias("first_failed_at"))
    ends = ended.join(failures, "job_id", "left").select("job_id", "failed", F.when(F.col("failed"), F.col("first_failed_at")).otherwise(F.col("first_complete_at")).alias("end"))
    item = F.when(F.col("is_error"), "error").when(F.col("is_job_start"), "start").otherwise(F.replace("job_event_name", F.lit(">"), F.lit("-")))
    steps = F.array_sort(F.collect_set(F.when((F.col("event_timestamp") < F.col("end")) & item.isNotNull(), F.struct("event_timestamp", item.alias("item")))))
    return (
        ends.join(events.where(F.col("job_id").isNotNull()), "job_id")
        .groupBy("job_id", "failed")
        .agg(steps.alias("steps"))
        .select("failed", F.transform("steps", lambda s: s["item"]).alias("items"))
    )


def failure_sequences(events: DataFrame, least_jobs: int = 10, least_percent: int = 5) -> DataFrame:
    """Patterns of items that at least ``least_jobs`` and ``least_percent`` percent of the failed jobs have, with their share among completed jobs.

    A job has a pattern if its items occur in this order, with or without others between. Jobs with the same items are counted together. The number of
    patterns depends on the least share, not on the number of jobs.
    """
    jobs = job_items(events).groupBy("failed", "items").agg(F.count(F.lit(1)).alias("jobs")).checkpoint()
    sizes = {r.failed: r.jobs for r in jobs.groupBy("failed").agg(F.sum("jobs").alias("jobs")).collect()}
    failed, completed = sizes.get(True, 0), sizes.get(False, 0)
    least = max(least_jobs, -(-failed * least_percent // 100))
    sequences = jobs.where("failed").select(F.explode(F.array_repeat("items", F.col("jobs").cast("int"))).alias("items"))
    singles = sequences.select(F.transform("items", lambda i: F.array(i)).alias("sequence"))
    # Half a job less than the least number, so that rounding the share can't shut out a pattern that just reaches it.
    span = PrefixSpan(minSupport=min((least - 0.5) / max(failed, 1), 1.0), maxPatternLength=LONGEST_PATTERN)
    patterns = span.findFrequentSequentialPatterns(singles).where(F.col("freq") >= least).select(F.flatten("sequence").alias("items"), F.col("freq").alias("failed_jobs"))
    patterns = patterns.checkpoint()
    every = patterns.agg(F.collect_list("items").alias("patterns"))
    reached = lambda pattern: F.aggregate("items", F.lit(0), lambda at, item: at + F.coalesce(F.get(pattern, at) == item, F.lit(False)).cast("int"))
    held = (
        jobs.where("not failed")
        .join(F.broadcast(every))  # one row
        .select("jobs", F.explode(F.filter("patterns", lambda p: reached(p) == F.size(p))).alias("items"))
        .groupBy("items")
        .agg(F.sum("jobs").alias("completed_jobs"))
    )
    share = lambda n, of: (F.col(n) / F.lit(of or None)).cast("double").alias(n.replace("jobs", "share"))
    return (
        patterns.join(held, "items", "left")
        .select(F.array_join("items", ">").alias("pattern"), "failed_jobs", F.coalesce("completed_jobs", F.lit(0)).cast("bigint").alias("completed_jobs"))
        .select("*", share("failed_jobs", failed), share("completed_jobs", completed))
    )
