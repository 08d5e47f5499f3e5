"""Physical layout of the cleaned event table for selective reads.

The table is written partitioned by ``event_date`` (a day range reads only its
folders) and, within each day, range-clustered and sorted by ``job_id`` so one
job's rows of a day sit together in one file and Parquet min/max statistics let
a single-job lookup skip the other files and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.schemas import AGENT_EVENTS_CLEAN
from weekwise.sources.tables import read_path

def write_layout(
    df: DataFrame, path: str, partition_by: str, bucket_by: str, sort_by: tuple[str, ...] = ()
) -> None:
    """Write ``df`` to a new table at ``path``, one folder per ``partition_by`` value.

    Rows are range-partitioned on (``partition_by``, ``bucket_by``): a busy
    folder is split over several tasks at ``bucket_by`` boundaries, so all rows
    of one (partition, bucket) value stay in one file, and each file is sorted
    by ``partition_by``, ``bucket_by`` and ``sort_by`` for min/max skipping.
    Rows without a ``bucket_by`` value needn't stay together and are spread by their content.
    """
    spread = F.when(F.col(bucket_by).isNull(), F.xxhash64(*df.columns))
    (
        df.repartitionByRange(partition_by, bucket_by, spread)
        .sortWithinPartitions(partition_by, bucket_by, *sort_by)
        .write.mode("errorifexists")
        .partitionBy(partition_by)
        .parquet(path)
    )


def write_event_layout(events: DataFrame, path: str) -> DataFrame:
    """Write the cleaned events to a new table at ``path`` and return it read back."""
    write_layout(events.select(*AGENT_EVENTS_CLEAN.fieldNames()), path, "event_date", "job_id", ("event_timestamp",))
    return read_path(events.sparkSession, path, AGENT_EVENTS_CLEAN)


def read_days(spark: SparkSession, path: str, first: str, last: str | None = None) -> DataFrame:
    """Rows of the event days ``first``..``last`` (partition pruning reads only those folders)."""
    last = last or first
    df = read_path(spark, path, AGENT_EVENTS_CLEAN)
    return df.where(F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def read_job(spark: SparkSession, path: str, job_id: str, first: str, last: str) -> DataFrame:
    """One job's rows within a day range: pruned folders, then a pushed-down ``job_id`` filter."""
    return read_days(spark, path, first, last).where(F.col("job_id") == job_id)
