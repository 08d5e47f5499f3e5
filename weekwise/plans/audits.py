"""Audits of the landed tables: spellings, flags, error classes, constraints, repeats and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.functions import dates as D
from weekwise.functions import text as T
from weekwise.operators.merge import new_keys_only
from weekwise.operators.quality import violations
from weekwise.schemas import EVENT_KEY, RAW_EVENT_MAX_LENGTH, RAW_LOC_MAX_LENGTH
from weekwise.sources import landing


def status_spellings(raw_events: DataFrame) -> DataFrame:
    """Each raw job status spelling (NULL as one row), its standard status and row count."""
    return (
        raw_events.groupBy(F.col("job_status").alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_status", T.clean_status("raw_status").alias("clean_status"), "rows")
    )


def agent_type_spellings(raw_events: DataFrame, raw_loc: DataFrame) -> DataFrame:
    """Each raw agent type spelling in either table with its cleaned type and rows per source."""
    ev = raw_events.groupBy(F.col("agent_type").alias("raw_type")).agg(F.count(F.lit(1)).alias("event_rows"))
    rd = raw_loc.groupBy(F.col("agent_type").alias("raw_type")).agg(F.count(F.lit(1)).alias("reading_rows"))
    e, r = ev.alias("e"), rd.alias("r")
    j = e.join(r, F.col("e.raw_type").eqNullSafe(F.col("r.raw_type")), "full_outer")
    raw_type = F.when(F.col("e.event_rows").isNotNull(), F.col("e.raw_type")).otherwise(F.col("r.raw_type"))
    return j.select(
        raw_type.alias("raw_type"),
        T.clean_agent_type(raw_type).alias("clean_type"),
        F.coalesce("e.event_rows", F.lit(0)).cast("bigint").alias("event_rows"),
        F.coalesce("r.reading_rows", F.lit(0)).cast("bigint").alias("reading_rows"),
    )


def event_name_flags(raw_events: DataFrame) -> DataFrame:
    """Each raw event name with its cleaned form, lifecycle flags and row count."""
    return (
        raw_events.groupBy(F.col("job_event_name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "raw_name",
            T.normalize("raw_name").alias("clean_name"),
            T.is_job_start("raw_name").alias("is_job_start"),
            T.is_job_complete("raw_name").alias("is_job_complete"),
            "rows",
        )
    )


def error_class(error: Column) -> Column:
    """``none``, ``blank`` (empty or spaces only), ``timeout`` or ``other``."""
    return (
        F.when(error.isNull(), "none")
        .when(T.is_blank(error), "blank")
        .when(T.contains_timeout(error), "timeout")
        .otherwise("other")
    )


def error_classes(raw_events: DataFrame) -> DataFrame:
    """Landed events per cleaned agent type and error class, with the rows the error flag marks."""
    return (
        raw_events.select(
            T.clean_agent_type("agent_type").alias("agent_type"),
            error_class(F.col("error")).alias("error_class"),
            F.col("error").isNotNull().alias("flagged"),
        )
        .groupBy("agent_type", "error_class")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("flagged").alias("flagged"))
    )


def raw_event_violations(raw_events: DataFrame) -> DataFrame:
    return violations(raw_events, ["raw_event_id", "event_timestamp"], RAW_EVENT_MAX_LENGTH, "raw_event_id")


def raw_loc_violations(raw_loc: DataFrame) -> DataFrame:
    return violations(raw_loc, ["raw_loc_id", "event_timestamp"], RAW_LOC_MAX_LENGTH, "raw_loc_id")


def duplicate_delivery_audit(raw_events: DataFrame) -> DataFrame:
    """Per event day: landed rows, distinct events, repeats, and repeated events whose payloads differ.

    The event key is (event_timestamp, job_id, agent_id, normalised name); a row
    with a NULL key part is its own event. Payload variants are counted by
    grouping, which treats NULL as equal to NULL.
    """
    key = ["event_timestamp", "job_id", "agent_id", "name"]
    payload = ["account_id", "job_status", "agent_type", "error"]
    rows = raw_events.select(
        F.to_date("event_timestamp").alias("event_date"),
        "event_timestamp",
        "job_id",
        "agent_id",
        T.normalize("job_event_name").alias("name"),
        *payload,
    )
    keyed = rows.where(F.col("job_id").isNotNull() & F.col("agent_id").isNotNull() & F.col("name").isNotNull())
    per_key = (
        keyed.groupBy("event_date", *key, *payload)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("event_date", *key)
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))
        .groupBy("event_date")
        .agg(
            F.sum("n").alias("keyed_rows"),
            F.count(F.lit(1)).alias("keyed_events"),
            F.count_if((F.col("n") > 1) & (F.col("variants") > 1)).alias("conflicting_events"),
        )
    )
    unkeyed = (
        rows.where(F.col("job_id").isNull() | F.col("agent_id").isNull() | F.col("name").isNull())
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("unkeyed_rows"))
    )
    j = per_key.join(unkeyed, "event_date", "full_outer")
    keyed_rows = F.coalesce("keyed_rows", F.lit(0))
    unkeyed_rows = F.coalesce("unkeyed_rows", F.lit(0))
    distinct_events = F.coalesce("keyed_events", F.lit(0)) + unkeyed_rows
    landed = keyed_rows + unkeyed_rows
    return j.select(
        "event_date",
        landed.cast("bigint").alias("landed_rows"),
        distinct_events.cast("bigint").alias("distinct_events"),
        (landed - distinct_events).cast("bigint").alias("repeat_rows"),
        F.coalesce("conflicting_events", F.lit(0)).cast("bigint").alias("conflicting_events"),
    )


def late_arrival_weekly(cal: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Per calendar week: landed events, and how many landed after the week had closed.

    Late rows landed on or after the Sunday after the week (a report run that
    Sunday could not see them); very late rows at least 28 days after the week's
    last day began.
    """
    weeks = F.broadcast(cal.select(F.col("full_date").alias("event_date"), "week_id", "week_end_date"))
    ev = raw_events.select(
        F.to_date("event_timestamp").alias("event_date"), "event_timestamp", "ingested_at"
    ).join(weeks, "event_date")
    week_end_midnight = F.col("week_end_date").cast("timestamp_ntz")
    ing = F.col("ingested_at")
    return ev.groupBy("week_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(ing.isNull()).alias("unknown_rows"),
        F.count_if(ing >= F.date_add("week_end_date", 1).cast("timestamp_ntz")).alias("late_rows"),
        F.count_if(ing >= week_end_midnight + F.expr("INTERVAL 28 DAYS")).alias("very_late_rows"),
        F.max(D.whole_days_between("event_timestamp", "ingested_at")).alias("max_lag_days"),
    )


def orphan_readings(raw_loc: DataFrame, raw_events: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Meter readings whose job never appears in landed or cleaned events."""
    known = raw_events.select("job_id").unionByName(clean_events.select("job_id")).where(F.col("job_id").isNotNull()).distinct()
    return (
        raw_loc.where(F.col("job_id").isNotNull())
        .join(known, "job_id", "left_anti")
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("event_timestamp").alias("first_reading_at"),
            F.max("event_timestamp").alias("last_reading_at"),
            F.max("metered_amount").alias("max_amount"),
        )
    )


def event_file_trace(drops: DataFrame, raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per event file: its lines and invalid lines as delivered, its landed rows, and how many of them the cleaned table takes in.

    Shows files that wait, were cut short or only repeat known events. Landed rows without a file name form one row.
    """
    lines = landing.classify_event_lines(drops, raw.where(F.lit(False))).groupBy("source_file").agg(
        F.count("line_no").alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("invalid_lines")
    )
    landed = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at")
    )
    keys = raw.select("raw_event_id", "source_file", "event_timestamp", "job_id", "agent_id", T.normalize("job_event_name").alias("job_event_name"))
    added = new_keys_only(clean, keys, list(EVENT_KEY), [F.col("raw_event_id")], row_id="raw_event_id", by_day="event_timestamp")
    added = added.groupBy("source_file").agg(F.count(F.lit(1)).alias("added_rows"))
    counts = lines.unionByName(landed, allowMissingColumns=True).unionByName(added, allowMissingColumns=True)
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("lines", "invalid_lines", "landed_rows", "added_rows")}
    return counts.groupBy("source_file").agg(
        *[v.alias(c) for c, v in total.items()],
        (total["landed_rows"] - total["added_rows"]).alias("repeat_rows"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
