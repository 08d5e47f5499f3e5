"""Meter analytics over landed readings: increments, regressions and amount distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.functions import text as T
from weekwise.functions.numbers import INT
from weekwise.operators.asof import attach_latest
from weekwise.operators.sequence import lag_within_key
from weekwise.plans.loads import latest_readings


def meter_increments(raw_loc: DataFrame) -> DataFrame:
    """Every non-NULL reading with the previous reading of its (job, cleaned type) and the increase.

    Readings of a key are ordered by event time, then ``raw_loc_id``; NULL keys
    group together. Repeated deliveries stay separate readings. The previous
    reading is found per (key, day) plus a carry from the key's previous day, so
    a key with a huge share of the readings is still spread over many tasks.
    """
    r = raw_loc.where(F.col("metered_amount").isNotNull()).select(
        "raw_loc_id", "job_id", T.clean_agent_type("agent_type").alias("agent_type"), "event_timestamp", "metered_amount"
    )
    with_prev = lag_within_key(r, ["job_id", "agent_type"], ["event_timestamp", "raw_loc_id"], "metered_amount", "prev_amount")
    return with_prev.select(
        "raw_loc_id",
        "job_id",
        "agent_type",
        "event_timestamp",
        "metered_amount",
        "prev_amount",
        (F.col("metered_amount").cast(INT) - F.col("prev_amount").cast(INT)).cast(INT).alias("increment"),
    )


def meter_regressions(raw_loc: DataFrame) -> DataFrame:
    """Keys whose running meter went down: readings, number of drops, largest drop, last amount."""
    inc = meter_increments(raw_loc)
    neg = F.col("increment") < 0
    return (
        inc.groupBy("job_id", "agent_type")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(neg).alias("drops"),
            F.max(F.when(neg, -F.col("increment"))).cast(INT).alias("max_drop"),
            F.max_by("metered_amount", F.struct("event_timestamp", "raw_loc_id")).alias("last_amount"),
        )
        .where(F.col("drops") > 0)
    )


def loc_quantiles_approx(raw_loc: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cleaned agent type: exact count and approximate p50, p90 and p99 of current amounts."""
    cur = latest_readings(raw_loc)
    q = F.percentile_approx("metered_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        cur.groupBy("agent_type")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "agent_type",
            "readings",
            F.col("q")[0].cast("bigint").alias("approx_p50"),
            F.col("q")[1].cast("bigint").alias("approx_p90"),
            F.col("q")[2].cast("bigint").alias("approx_p99"),
        )
    )


def meter_event_reconciliation(raw_loc: DataFrame, events: DataFrame) -> DataFrame:
    """Jobs whose meter readings fall outside the span of the job's events.

    Per non-NULL job with cleaned events, readings (NULL amounts included)
    before the job's first event or after its last event are counted, for
    example a meter still running on a finished job or clock faults on one
    side. Only jobs with at least one such reading are listed.
    """
    span = (
        events.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.min("event_timestamp").alias("first_event_at"), F.max("event_timestamp").alias("last_event_at"))
    )
    ts = F.col("event_timestamp")
    per_job = (
        raw_loc.where(F.col("job_id").isNotNull())
        .join(span, "job_id")
        .groupBy("job_id", "first_event_at", "last_event_at")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(ts < F.col("first_event_at")).alias("before_first_event"),
            F.count_if(ts > F.col("last_event_at")).alias("after_last_event"),
            F.min(ts).alias("first_reading_at"),
            F.max(ts).alias("last_reading_at"),
        )
    )
    return per_job.where((F.col("before_first_event") > 0) | (F.col("after_last_event") > 0))


def event_loc_in_force(raw_events: DataFrame, raw_loc: DataFrame) -> DataFrame:
    """Every landed event with the transformed lines that its job had metered by then, and when they were read; NULL before the first reading."""
    readings = raw_loc.where(F.col("metered_amount").isNotNull() & (T.clean_agent_type("agent_type") == "transformation")).select(
        "job_id", "event_timestamp", "raw_loc_id", F.col("metered_amount").alias("loc_in_force"), F.col("event_timestamp").alias("read_at")
    )
    events = raw_events.select("raw_event_id", "job_id", "event_timestamp")
    return attach_latest(events, readings, "job_id", "event_timestamp", "raw_loc_id", ["loc_in_force", "read_at"])
