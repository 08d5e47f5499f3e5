"""Streaming jobs over the landing tables.

Each job consumes a stream of landed rows and keeps an output table current.
``*_stream`` functions take the streaming DataFrame and a working folder and
return the final table once everything available has been processed; a stop
and restart with the same folder resumes from the last committed micro-batch.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.functions import dates as D
from weekwise.functions import text as T
from weekwise.operators.merge import new_keys_only, upsert
from weekwise.plans.accounts import day_weeks
from weekwise.plans.loads import BY_DAY_KEY, CLEAN_COLUMNS, LOC_COLUMNS, clean_event_rows
from weekwise.schemas import AGENT_EVENTS_CLEAN, AGENT_LOC, LOC_KEY, QUARANTINE, RAW_AGENT_EVENTS, columns
from weekwise.sources import landing
from weekwise.streaming.common import (
    BATCH,
    latest_rows,
    read_batches,
    run_until_caught_up,
    write_batch,
)

AGENT_LOC_CHANGES = columns("job_id string, agent_type string, ts timestamp_ntz, id bigint, agent_id string, metered_amount bigint")
PAIR_SCHEMA = columns("week_id int, job_id string")
TOTALS_SCHEMA = columns("week_id int, events bigint, jobs_started bigint")
HOURLY_SCHEMA = columns("window_start timestamp_ntz, agent_type string, error_events bigint, events bigint")
JOB_STATUS_SCHEMA = columns("job_id string, last_event_at timestamp_ntz, job_status string, job_event_name string, events bigint")
HOURLY_CLOSED_SCHEMA = columns("window_start timestamp_ntz, window_end timestamp_ntz, events bigint")


def clean_events_stream(stream: DataFrame, existing: DataFrame, work: str) -> DataFrame:
    """Clean landed events as they arrive, adding each unless its key is already stored.

    Every micro-batch is cleaned, deduplicated (lowest ``raw_event_id`` per key)
    and anti-joined with the stored keys: the starting table plus all rows added
    by earlier batches. Rows with a NULL key part are always added.
    """
    spark = stream.sparkSession
    table = f"{work}/agent_events_clean"
    base = existing.select(*CLEAN_COLUMNS)

    def process(batch: DataFrame, batch_id: int) -> None:
        stored = base.unionByName(read_batches(spark, table, AGENT_EVENTS_CLEAN, batch_id).drop(BATCH))
        added = new_keys_only(
            stored,
            clean_event_rows(batch),
            BY_DAY_KEY,
            [F.col("raw_event_id")],
            row_id="raw_event_id",
            by_day="event_timestamp",
            prune=True,
            within_day="job_id",
        )
        write_batch(added.select(*CLEAN_COLUMNS), table, batch_id)

    run_until_caught_up(stream, process, f"{work}/_checkpoint")
    return base.unionByName(read_batches(spark, table, AGENT_EVENTS_CLEAN).drop(BATCH))


def latest_loc_stream(stream: DataFrame, existing: DataFrame, work: str) -> DataFrame:
    """Keep the latest-amount table current as readings arrive.

    Spark's state store keeps, per (job, cleaned type), the newest non-NULL
    reading so far (an update-mode streaming aggregation of the maximum
    (timestamp, id) pair). Each micro-batch receives the keys that changed and
    publishes the table: the starting table upserted with every key's newest
    reading, which equals one batch upsert of all readings seen so far.
    """
    spark = stream.sparkSession
    changes_root = f"{work}/latest_readings"
    published = f"{work}/agent_loc"
    newest = (
        stream.where(F.col("metered_amount").isNotNull())
        .withColumn("agent_type", T.clean_agent_type("agent_type"))
        .groupBy("job_id", "agent_type")
        .agg(F.max(F.struct(F.col("event_timestamp").alias("ts"), F.col("raw_loc_id").alias("id"), "agent_id", "metered_amount")).alias("m"))
    )
    change_schema = AGENT_LOC_CHANGES
    base = existing.select(*LOC_COLUMNS)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("job_id", "agent_type", "m.ts", "m.id", "m.agent_id", "m.metered_amount")
        write_batch(rows, changes_root, batch_id)
        current = latest_rows(read_batches(spark, changes_root, change_schema, batch_id + 1), ["job_id", "agent_type"])
        event_date = F.to_date("ts")
        loc_rows = current.select(
            "job_id",
            "agent_id",
            "agent_type",
            "metered_amount",
            event_date.alias("event_date"),
            D.date_key(event_date).alias("date_key"),
        )
        table = upsert(base, loc_rows, list(LOC_KEY), ["metered_amount", "event_date", "date_key"])
        write_batch(table.select(*LOC_COLUMNS), published, batch_id)

    run_until_caught_up(newest, process, f"{work}/_checkpoint", output_mode="update")
    last = read_batches(spark, published, AGENT_LOC).agg(F.max(BATCH).alias("b")).first()["b"]
    if last is None:
        return base
    return read_batches(spark, published, AGENT_LOC).where(F.col(BATCH) == last).drop(BATCH)


def weekly_counts_stream(stream: DataFrame, cal: DataFrame, work: str) -> DataFrame:
    """Running weekly event counts and distinct started jobs by event time, late events included.

    Event counts are a streaming aggregation in Spark's state store; distinct
    started jobs are kept as the set of (week, job) pairs seen so far, to which
    each micro-batch appends only its new pairs. Each batch records the new
    totals of the weeks it changed.
    """
    spark = stream.sparkSession
    pairs_root = f"{work}/start_pairs"
    totals_root = f"{work}/week_totals"
    weeks = F.broadcast(day_weeks(cal).select("event_date", "week_id"))
    ev = stream.withColumn("event_date", F.to_date("event_timestamp")).join(weeks, "event_date")

    def process(batch: DataFrame, batch_id: int) -> None:
        pairs = (
            batch.where(F.col("job_id").isNotNull() & T.is_job_start("job_event_name"))
            .select("week_id", "job_id")
            .distinct()
        )
        seen = read_batches(spark, pairs_root, PAIR_SCHEMA, batch_id).drop(BATCH)
        new_pairs = pairs.join(seen, ["week_id", "job_id"], "left_anti")
        write_batch(new_pairs, pairs_root, batch_id)
        before = latest_rows(read_batches(spark, totals_root, TOTALS_SCHEMA, batch_id), ["week_id"])
        delta = (
            batch.groupBy("week_id")
            .agg(F.count(F.lit(1)).alias("d_events"))
            .join(new_pairs.groupBy("week_id").agg(F.count(F.lit(1)).alias("d_starts")), "week_id", "full_outer")
        )
        totals = delta.join(before, "week_id", "left").select(
            "week_id",
            (F.coalesce("events", F.lit(0)) + F.coalesce("d_events", F.lit(0))).cast("bigint").alias("events"),
            (F.coalesce("jobs_started", F.lit(0)) + F.coalesce("d_starts", F.lit(0))).cast("bigint").alias("jobs_started"),
        )
        write_batch(totals, totals_root, batch_id)

    run_until_caught_up(ev, process, f"{work}/_checkpoint")
    return latest_rows(read_batches(spark, totals_root, TOTALS_SCHEMA), ["week_id"])


def error_alerts_stream(stream: DataFrame, work: str, threshold: int = 5) -> DataFrame:
    """Hourly error alerts per cleaned agent type; late events are never dropped.

    An update-mode streaming aggregation keeps per (hour, type) counts in the
    state store; each micro-batch logs the changed counts. The alert table is
    every (hour, type) whose error events reached ``threshold``.
    """
    spark = stream.sparkSession
    root = f"{work}/hourly_counts"
    hourly = (
        stream.select(
            D.hour_start("event_timestamp").alias("window_start"),
            T.clean_agent_type("agent_type").alias("agent_type"),
            F.col("error").isNotNull().alias("is_error"),
        )
        .groupBy("window_start", "agent_type")
        .agg(F.count_if("is_error").alias("error_events"), F.count(F.lit(1)).alias("events"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    run_until_caught_up(hourly, process, f"{work}/_checkpoint", output_mode="update")
    current = latest_rows(read_batches(spark, root, HOURLY_SCHEMA), ["window_start", "agent_type"])
    return current.where(F.col("error_events") >= threshold)


def job_status_stream(stream: DataFrame, work: str) -> DataFrame:
    """Current status of every job: its event with the newest timestamp (ties to the highest id).

    The per-job newest event and row count live in Spark's state store
    (update-mode aggregation), so arrival order does not matter and a restart
    resumes from the checkpoint.
    """
    spark = stream.sparkSession
    root = f"{work}/job_status"
    per_job = (
        stream.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.max(F.struct("event_timestamp", "raw_event_id", "job_status", "job_event_name")).alias("m"),
            F.count(F.lit(1)).alias("events"),
        )
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.select(
                "job_id",
                F.col("m.event_timestamp").alias("last_event_at"),
                T.clean_status("m.job_status").alias("job_status"),
                T.normalize("m.job_event_name").alias("job_event_name"),
                "events",
            ),
            root,
            batch_id,
        )

    run_until_caught_up(per_job, process, f"{work}/_checkpoint", output_mode="update")
    return latest_rows(read_batches(spark, root, JOB_STATUS_SCHEMA), ["job_id"])


def ingest_files_stream(stream: DataFrame, landed: DataFrame, work: str, ingested_at: datetime | None = None) -> DataFrame:
    """Land event file lines as files arrive, skipping files already landed (also by this stream).

    Each micro-batch classifies its lines against the landed table plus the
    files this stream has landed or quarantined, numbers the valid lines above
    every earlier id, and writes landed rows and quarantined lines.
    """
    spark = stream.sparkSession
    out = f"{work}/raw_agent_events"
    bad = f"{work}/quarantine"
    stamp = ingested_at or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, out, RAW_AGENT_EVENTS, batch_id).drop(BATCH)
        quarantined = read_batches(spark, bad, QUARANTINE, batch_id).drop(BATCH)
        known = (
            landed.select("source_file")
            .unionByName(earlier.select("source_file"))
            .unionByName(quarantined.select("source_file"))
        )
        classified = landing.classify_event_lines(batch, known)
        write_batch(landing.quarantine(classified, "event_drops"), bad, batch_id)
        start = landing.next_id(landed.select("raw_event_id").unionByName(earlier.select("raw_event_id")), "raw_event_id")
        write_batch(landing.land_event_lines(classified, start, stamp), out, batch_id)

    run_until_caught_up(stream, process, f"{work}/_checkpoint")
    return read_batches(spark, out, RAW_AGENT_EVENTS).drop(BATCH)


def ahead_of_arrival(hours: int) -> Column:
    """Whether an event claims to have happened more than ``hours`` after it landed (now, if that time is missing)."""
    landed = F.coalesce(D.epoch_micros("ingested_at"), F.unix_micros(F.current_timestamp()))
    return F.coalesce(D.epoch_micros("event_timestamp") - landed > F.lit(hours * 3_600 * D.MICROS_PER_SECOND), F.lit(False))


def clock_faults_stream(stream: DataFrame, work: str, ahead_hours: int = 24) -> DataFrame:
    """The events that ``watermarked_hourly_counts_stream`` sets aside because their clock ran ahead."""
    root = f"{work}/clock_faults"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    run_until_caught_up(stream.where(ahead_of_arrival(ahead_hours)), process, f"{work}/_checkpoint_clock_faults")
    return read_batches(stream.sparkSession, root, RAW_AGENT_EVENTS).drop(BATCH)


def watermarked_hourly_counts_stream(stream: DataFrame, work: str, lateness: str = "2 hours", ahead_hours: int = 24) -> DataFrame:
    """Hourly event counts by event time, each hour closed once the watermark passes it.

    The watermark trails the newest event time seen by ``lateness``; an hour is
    emitted once (append mode) when it closes, and events for closed hours
    arriving later are dropped. Events dated more than ``ahead_hours`` after they
    landed would close every hour before them, so they don't count here;
    ``clock_faults_stream`` keeps them.
    """
    spark = stream.sparkSession
    root = f"{work}/hourly"
    hourly = (
        stream.where(~ahead_of_arrival(ahead_hours))
        .withColumn("event_time", D.as_instant("event_timestamp"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            D.from_epoch_micros(F.unix_micros(F.col("window.start"))).alias("window_start"),
            D.from_epoch_micros(F.unix_micros(F.col("window.end"))).alias("window_end"),
            "events",
        )
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    run_until_caught_up(hourly, process, f"{work}/_checkpoint", output_mode="append")
    return read_batches(spark, root, HOURLY_CLOSED_SCHEMA).drop(BATCH)
