"""Tables stored by job, so that joining and grouping them on the job moves no rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.functions.numbers import INT
from weekwise.plans.jobs import job_lifecycle
from weekwise.sources.tables import new_run_dir


def store_by_job(df: DataFrame, name: str, buckets: int | None = None) -> DataFrame:
    """Write all rows to a new table in ``buckets`` buckets of ``job_id`` and return the table.

    Tables with equal numbers of buckets join on ``job_id`` without a shuffle; the default is the session's number of shuffle partitions. Rows are dealt
    to the tasks the same way, so each bucket is one file. Rows without a job have one bucket too, but many tasks write it.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_by_job_{uuid.uuid4().hex[:12]}"
    dealt = F.coalesce("job_id", F.xxhash64(*[c for c in df.columns if c != "job_id"]).cast("string"))
    (
        df.repartition(buckets, dealt)
        .write.bucketBy(buckets, "job_id")
        .sortBy("job_id")
        .option("path", new_run_dir(spark, table))
        .saveAsTable(table)
    )
    return spark.table(table)


def job_ledger(events: DataFrame, loc: DataFrame) -> DataFrame:
    """Per job found in either table: account, number of events, final state, and metered lines, transformed and other.

    Meant for tables from ``store_by_job``: then neither is shuffled.
    """
    outcome = job_lifecycle(events).select("job_id", "account_id", "events", "final_state")
    amount, transformed = F.col("metered_amount").cast(INT), F.col("agent_type").eqNullSafe("transformation")
    lines = (
        loc.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.sum(F.when(transformed, amount)).alias("transformed"), F.sum(F.when(~transformed, amount)).alias("other"))
    )
    return outcome.join(lines, "job_id", "full_outer").select(
        "job_id",
        "account_id",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        "final_state",
        F.coalesce("transformed", F.lit(0)).cast(INT).alias("loc_transformed"),
        F.coalesce("other", F.lit(0)).cast(INT).alias("loc_other"),
    )
