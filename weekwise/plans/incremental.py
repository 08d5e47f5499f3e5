"""Incremental loads by ingestion day, resumable after a stop.

Landed rows form batches by the date of ``ingested_at`` (rows without one form a
last batch). Applying the batches one after another to the state table has a
closed form, so several pending batches are applied in one Spark job:

* events: a keyed row is added by the earliest batch holding its key (lowest
  ``raw_event_id`` within it) unless the key is already stored; rows whose key
  has a NULL part are each added by their own batch;
* readings: a stored key keeps its agent and takes the amount and dates of the
  newest reading of the *last* batch holding it; a new key is inserted with the
  agent of its first batch's newest reading; every batch inserts its own rows
  for keys with a NULL part.

Durability: each job writes its result under a new folder (for events, one
sub-folder per batch holding the rows that batch added), then records its batches
in a batch log (one small file per job), each with the highest row id it applied.
The state is the base table plus the folders that are recorded, in recorded order,
so a job that died before recording leaves nothing visible. Rows that land later
on a day already applied have higher ids; they form a further batch of that day.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.operators.merge import all_present, any_null, first_per_key, new_keys_only, upsert
from weekwise.functions import dates as D
from weekwise.functions import text as T
from weekwise.plans.loads import BY_DAY_KEY, CLEAN_COLUMNS, LOC_COLUMNS, clean_event_rows
from weekwise.schemas import AGENT_EVENTS_CLEAN, AGENT_LOC, LOC_KEY
from weekwise.sources.tables import read_path

# Batch of rows without an ingestion time: after every dated batch.
UNDATED = date(9999, 12, 31)
DAYS_PER_JOB = 250  # ingestion days applied in one job, all that a stop can lose
_LOG_SCHEMA = "chunk string, batch date, seq int, last_id bigint"


def batch_of(ingested_at: Column) -> Column:
    """The batch (ingestion day) of a landed row; undated rows go last."""
    return F.coalesce(F.to_date(ingested_at), F.lit(UNDATED))


class BatchLog:
    """Which batches have been applied, recorded durably next to the state."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.path = f"{state_dir}/_batches"

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.path)
        except Exception as exc:  # an empty log has no folder yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], _LOG_SCHEMA)
            raise

    def chunks(self) -> list[str]:
        """The folders recorded so far, in the order they were applied (one per job)."""
        return [r.chunk for r in self.entries().groupBy("chunk").agg(F.min("seq").alias("seq")).orderBy("seq").collect()]

    def unapplied(self, raw: DataFrame, row_id: str) -> DataFrame:
        """The rows of ``raw`` that no recorded job has applied, with their ``batch``."""
        marks = self.entries().groupBy("batch").agg(F.max("last_id").alias("__applied"))
        rows = raw.withColumn("batch", batch_of(F.col("ingested_at"))).join(F.broadcast(marks), "batch", "left")
        return rows.where(F.col("__applied").isNull() | (F.col(row_id) > F.col("__applied"))).drop("__applied")

    def record(self, chunk: str, batches: list[tuple[date, int]], seq: int) -> None:
        rows = [(chunk, day, seq, last_id) for day, last_id in batches]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def _jobs(rows: DataFrame, row_id: str, size: int, first: int) -> Iterator[tuple[int, str, list[tuple[date, int]], DataFrame]]:
    """Group the batches of ``rows`` into jobs of ``size`` batches: number, folder name, batches with their highest id, rows."""
    batches = [(r.batch, r.last_id) for r in rows.groupBy("batch").agg(F.max(row_id).alias("last_id")).orderBy("batch").collect()]
    for seq, at in enumerate(range(0, len(batches), size), first):
        part = batches[at : at + size]
        name = f"{seq:06d}_{part[0][0].isoformat()}_{part[-1][0].isoformat()}"
        yield seq, name, part, rows.where(F.col("batch").isin([day for day, _ in part])).drop("batch")


def events_added(state: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows that applying the batches of ``raw`` in order adds to ``state`` (column ``batch`` kept)."""
    cleaned = clean_event_rows(raw).withColumn("batch", batch_of(F.col("ingested_at")))
    added = new_keys_only(  # leaves a job's rows side by side, so they compress well on their way to the batches' folders
        state, cleaned, BY_DAY_KEY, [F.col("batch"), F.col("raw_event_id")], row_id="raw_event_id", by_day="event_timestamp", prune=True
    )
    return added.select(*CLEAN_COLUMNS, "batch")


def load_events_incremental(
    existing: DataFrame, raw: DataFrame, state_dir: str, batches_per_job: int = DAYS_PER_JOB
) -> DataFrame:
    """Apply every pending ingestion-day batch of ``raw`` to ``existing``; return the resulting table."""
    log = BatchLog(raw.sparkSession, state_dir)
    done = log.chunks()
    for seq, name, batches, rows in _jobs(log.unapplied(raw, "raw_event_id"), "raw_event_id", batches_per_job, len(done)):
        added = events_added(_events_state(existing, state_dir, done), rows)
        delta = added.hint("rebalance", "batch").sortWithinPartitions("batch", "event_date", "job_id")
        delta.write.mode("overwrite").partitionBy("batch").parquet(f"{state_dir}/delta/chunk={name}")
        log.record(name, batches, seq)
        done.append(name)
    return _events_state(existing, state_dir, done)


def _events_state(existing: DataFrame, state_dir: str, chunks: list[str]) -> DataFrame:
    out = existing.select(*CLEAN_COLUMNS)
    if chunks:
        paths = [f"{state_dir}/delta/chunk={c}" for c in chunks]
        spark = existing.sparkSession
        reader = spark.read.schema(AGENT_EVENTS_CLEAN).option("basePath", f"{state_dir}/delta")
        deltas = reader.parquet(*paths).select(*CLEAN_COLUMNS)
        out = out.unionByName(deltas)
    return out


def loc_batches_applied(state: DataFrame, raw: DataFrame) -> DataFrame:
    """``state`` after applying the batches of ``raw`` in order, in one pass.

    Per key, the first batch's newest reading gives the agent of a new row and
    the last batch's newest reading gives amount and dates; the upsert keeps
    the stored agent of existing rows. Rows with a NULL key part are inserted
    once per batch.
    """
    winners = _batch_winners(raw.withColumn("batch", batch_of(F.col("ingested_at"))))
    key = list(LOC_KEY)
    merged = (
        winners.where(all_present(key))
        .groupBy(*key)
        .agg(
            F.min_by("agent_id", "batch").alias("agent_id"),
            F.max_by(F.struct("metered_amount", "event_date", "date_key"), "batch").alias("last"),
        )
        .select(*key, "agent_id", "last.metered_amount", "last.event_date", "last.date_key")
    )
    out = upsert(state.select(*LOC_COLUMNS), merged.select(*LOC_COLUMNS), key, ["metered_amount", "event_date", "date_key"])
    return out.unionByName(winners.where(any_null(key)).select(*LOC_COLUMNS))


def _batch_winners(readings: DataFrame) -> DataFrame:
    """Newest non-NULL reading per (batch, job, cleaned type), as latest-amount rows with ``batch``."""
    r = readings.where(F.col("metered_amount").isNotNull()).withColumn("agent_type", T.clean_agent_type("agent_type"))
    best = first_per_key(r, ["batch", *LOC_KEY], [F.col("event_timestamp").desc(), F.col("raw_loc_id").desc()])
    event_date = F.to_date("event_timestamp")
    return best.select(
        "batch",
        "job_id",
        "agent_id",
        "agent_type",
        "metered_amount",
        event_date.alias("event_date"),
        D.date_key(event_date).alias("date_key"),
    )


def load_loc_incremental(
    existing: DataFrame, raw: DataFrame, state_dir: str, batches_per_job: int = DAYS_PER_JOB
) -> DataFrame:
    """Upsert every pending ingestion-day batch of ``raw`` into ``existing``; return the resulting table."""
    log = BatchLog(raw.sparkSession, state_dir)
    done = log.chunks()
    state = _loc_state(existing, state_dir, done[-1] if done else None)
    for seq, name, batches, rows in _jobs(log.unapplied(raw, "raw_loc_id"), "raw_loc_id", batches_per_job, len(done)):
        loc_batches_applied(state, rows).write.mode("overwrite").parquet(f"{state_dir}/snapshot/chunk={name}")
        log.record(name, batches, seq)
        state = _loc_state(existing, state_dir, name)
    return state


def _loc_state(existing: DataFrame, state_dir: str, chunk: str | None) -> DataFrame:
    if chunk is None:
        return existing.select(*LOC_COLUMNS)
    return read_path(existing.sparkSession, f"{state_dir}/snapshot/chunk={chunk}", AGENT_LOC)
