"""Loading landed rows into the two state tables.

* :func:`clean_event_rows` standardises, flags and dates landed events.
* :func:`load_events` adds cleaned events whose key is not yet in the cleaned table
  (insert if absent; among repeats the lowest ``raw_event_id`` wins).
* :func:`latest_readings` keeps the newest non-NULL meter reading per job and
  cleaned agent type, and :func:`load_loc` upserts them into the latest-amount table.

All but :func:`load_events_by_day` and :func:`load_events_without`, which write tables, are pure DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.functions import dates as D
from weekwise.functions import text as T
from weekwise.operators.merge import insert_if_absent, insert_if_absent_within, insert_with_and_without, latest_per_key, new_keys_only, upsert
from weekwise.schemas import AGENT_EVENTS_CLEAN, AGENT_LOC, EVENT_KEY, LOC_KEY
from weekwise.sources.tables import read_path, table_exists, write_snapshot

CLEAN_COLUMNS = AGENT_EVENTS_CLEAN.fieldNames()
LOC_COLUMNS = AGENT_LOC.fieldNames()
BY_DAY_KEY = sorted(EVENT_KEY, key=lambda c: c != "job_id")  # rows of a day are stored by job


def clean_event_rows(raw: DataFrame, trim_flags: bool = False, error_null_as_false: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One cleaned row per landed event, keeping ``raw_event_id`` (and ``ingested_at``) for ordering, and the columns ``keep``.

    ``trim_flags`` tests the normalised event name for the lifecycle flags, and
    ``error_null_as_false`` makes ``is_error`` FALSE rather than NULL without an error.
    """
    event_date = F.to_date("event_timestamp")
    extra = [c for c in ("raw_event_id", "ingested_at") if c in raw.columns]
    return raw.select(
        "account_id",
        "job_id",
        "agent_id",
        T.clean_status("job_status").alias("job_status"),
        T.clean_agent_type("agent_type").alias("agent_type"),
        "event_timestamp",
        event_date.alias("event_date"),
        T.normalize("job_event_name").alias("job_event_name"),
        F.col("error").alias("error_message"),
        D.date_key(event_date).alias("date_key"),
        T.is_job_start("job_event_name", trim_flags).alias("is_job_start"),
        T.is_job_complete("job_event_name", trim_flags).alias("is_job_complete"),
        T.error_flag("error", error_null_as_false).alias("is_error"),
        *extra,
        *keep,
    )


def load_events(existing: DataFrame, raw: DataFrame, strict: bool = False) -> DataFrame:
    """Cleaned event table after loading ``raw`` into ``existing``.

    Existing rows are kept unchanged (repeats included). A cleaned row is added
    when its key (event_timestamp, job_id, agent_id, job_event_name) is absent;
    among landed repeats the lowest ``raw_event_id`` wins, and a key with a NULL
    part never matches, so such rows are always added. ``strict`` applies the
    three opt-in corrections: trimmed lifecycle flags, an error flag that is never
    NULL, and NULL-safe key matching (so a second load adds nothing).
    """
    batch = clean_event_rows(raw, trim_flags=strict, error_null_as_false=strict)
    return insert_if_absent(
        existing.select(*CLEAN_COLUMNS),
        batch,
        list(EVENT_KEY),
        [F.col("raw_event_id")],
        null_safe=strict,
        row_id="raw_event_id",
        by_day="event_timestamp",
    )


def load_events_by_day(existing: DataFrame, raw: DataFrame, path: str) -> DataFrame:
    """Load ``raw`` into the day-partitioned event table at ``path`` and return the table.

    The first load writes the table, with the rows of ``existing``. A later one only adds files with its new rows to their days, so it costs what has arrived and
    not what is stored. A load that stopped half-way is simply repeated: rows whose key is stored already aren't added again.
    """
    spark = raw.sparkSession
    layout = {"partition_by": "event_date", "cluster_by": ("event_date", "job_id")}
    if not table_exists(spark, path):
        loaded = insert_if_absent_within(
            "event_date", existing.select(*CLEAN_COLUMNS), clean_event_rows(raw), BY_DAY_KEY, [F.col("raw_event_id")], row_id="raw_event_id"
        )
        loaded.write.partitionBy("event_date").parquet(path)
        return read_path(spark, path, AGENT_EVENTS_CLEAN)
    stored = read_path(spark, path, AGENT_EVENTS_CLEAN)
    added = new_keys_only(stored, clean_event_rows(raw), list(EVENT_KEY), [F.col("raw_event_id")], row_id="raw_event_id", by_day="event_timestamp", prune=True)
    return write_snapshot(added.select(*CLEAN_COLUMNS), path, AGENT_EVENTS_CLEAN, **layout, mode="append")


def load_events_without(existing: DataFrame, raw: DataFrame, doubtful: Column, both_path: str, path: str) -> tuple[DataFrame, DataFrame]:
    """The event table after loading ``raw``, and after loading it without its ``doubtful`` rows.

    The landed rows are shuffled once for both. The rows of either table are written at ``both_path``, and the second table, partitioned by day, at ``path``.
    """
    spark = raw.sparkSession
    batch = clean_event_rows(raw.withColumn("doubtful", doubtful), keep=("doubtful",))
    both = insert_with_and_without("event_date", existing.select(*CLEAN_COLUMNS), batch, BY_DAY_KEY, [F.col("raw_event_id")], "raw_event_id", "doubtful")
    both.write.partitionBy("event_date").parquet(both_path)
    both = read_path(spark, both_path, both.schema)
    both.where("without_doubtful").select(*CLEAN_COLUMNS).write.partitionBy("event_date").parquet(path)
    return both.where("with_doubtful").select(*CLEAN_COLUMNS), read_path(spark, path, AGENT_EVENTS_CLEAN)


def latest_readings(raw: DataFrame) -> DataFrame:
    """Newest non-NULL reading per (job_id, cleaned agent_type); NULL groups with NULL.

    Ties on ``event_timestamp`` go to the highest ``raw_loc_id``. The type is
    cleaned before ranking, so two spellings of one type compete as one key.
    """
    readings = raw.where(F.col("metered_amount").isNotNull()).withColumn(
        "agent_type", T.clean_agent_type("agent_type")
    )
    return latest_per_key(readings, list(LOC_KEY), "event_timestamp", "raw_loc_id")


def loc_batch(raw: DataFrame) -> DataFrame:
    """Latest readings shaped as rows of the latest-amount table."""
    event_date = F.to_date("event_timestamp")
    return latest_readings(raw).select(
        "job_id",
        "agent_id",
        "agent_type",
        "metered_amount",
        event_date.alias("event_date"),
        D.date_key(event_date).alias("date_key"),
    )


def load_loc(existing: DataFrame, raw: DataFrame, newer_only: bool = False) -> DataFrame:
    """Latest-amount table after upserting the newest readings of ``raw``.

    A reading whose job and type equal an existing row (both non-NULL) replaces
    its amount, date and date key and keeps its agent; there is no recency check
    unless ``newer_only``, which skips readings dated before the stored row.
    Readings with a NULL key part are always inserted.
    """
    return upsert(
        existing.select(*LOC_COLUMNS),
        loc_batch(raw),
        list(LOC_KEY),
        ["metered_amount", "event_date", "date_key"],
        newer_by="event_date" if newer_only else None,
    )
