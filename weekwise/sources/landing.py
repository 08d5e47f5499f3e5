"""Landing file drops into the raw tables.

Each drop row is one line of a delivered file, all fields as text. Landing:

1. skips every file whose ``source_file`` already occurs in the raw table, so a
   rerun or restart lands nothing twice;
2. keeps one copy of each (source_file, line_no);
3. validates the line and gives an invalid one exactly one reason, the first
   that applies: ``bad_timestamp``, ``bad_amount`` (meter lines), ``too_long``;
4. types the valid lines and gives them new serial ids above the table's maximum.

The caller appends the landed rows and writes the quarantined lines with file,
line number and reason.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TS = (
    r"^(\d{4})-(\d{2})-(\d{2})[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,6})?\z"
)
_INT64 = r"^-?\d+\z"

EVENT_TEXT_LIMITS = {
    "account_id": 20,
    "job_id": 50,
    "agent_id": 50,
    "job_status": 50,
    "agent_type": 50,
    "job_event_name": 100,
}
LOC_TEXT_LIMITS = {"job_id": 50, "agent_id": 50, "agent_type": 50}


def parse_timestamp(text: Column) -> Column:
    """A zone-less timestamp from ``YYYY-MM-DD HH:MM:SS[.f{1,6}]`` (``T`` allowed), else NULL.

    Leading and trailing spaces are ignored; dates that do not exist give NULL.
    """
    t = F.trim(text)
    ok = t.rlike(_TS)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _TS, i).cast("int")

    frac = F.regexp_extract(t, _TS, 7)
    seconds = F.concat(F.regexp_extract(t, _TS, 6), frac).cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), seconds)
    return F.when(ok, ts)


def parse_int64(text: Column) -> tuple[Column, Column]:
    """``(value, is_valid)`` for an optional-minus integer within 64 bits; NULL or blank is a valid NULL."""
    t = F.trim(text)
    blank = text.isNull() | (t == "")
    value = F.when(~blank & t.rlike(_INT64), t.try_cast("bigint"))
    return value, blank | value.isNotNull()


def _too_long(limits: Mapping[str, int]) -> Column:
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.length(c) > n, F.lit(False))
    return cond


def unlanded_lines(drops: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct (source_file, line_no) lines of files that have not landed yet."""
    files = landed.select("source_file").where(F.col("source_file").isNotNull()).distinct()
    return drops.join(files, "source_file", "left_anti").dropDuplicates(["source_file", "line_no"])


def classify_event_lines(drops: DataFrame, landed: DataFrame) -> DataFrame:
    """Unlanded event lines with ``ts`` parsed and ``reason`` NULL for valid lines."""
    lines = unlanded_lines(drops, landed).withColumn("ts", parse_timestamp(F.col("event_timestamp")))
    reason = F.when(F.col("ts").isNull(), "bad_timestamp").when(_too_long(EVENT_TEXT_LIMITS), "too_long")
    return lines.withColumn("reason", reason)


def classify_loc_lines(drops: DataFrame, landed: DataFrame) -> DataFrame:
    """Unlanded meter lines with ``ts`` and ``amount`` parsed and ``reason`` NULL for valid lines."""
    amount, amount_ok = parse_int64(F.col("metered_amount"))
    lines = unlanded_lines(drops, landed).select(
        "*", parse_timestamp(F.col("event_timestamp")).alias("ts"), amount.alias("amount"), amount_ok.alias("amount_ok")
    )
    reason = (
        F.when(F.col("ts").isNull(), "bad_timestamp")
        .when(~F.col("amount_ok"), "bad_amount")
        .when(_too_long(LOC_TEXT_LIMITS), "too_long")
    )
    return lines.withColumn("reason", reason)


def with_row_id(df: DataFrame, name: str, bucket: str, order: str, start: Column | int) -> DataFrame:
    """Dense unique ids ``start, start+1, ...`` in (bucket, order) order.

    Rows are numbered within each bucket (a file), and each bucket is offset by
    the running count of the buckets before it: a window over one row per
    bucket, never a global window over all rows.
    """
    sizes = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        bucket,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    rn = F.row_number().over(Window.partitionBy(bucket).orderBy(order))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        df.withColumn("__rn", rn)
        .join(offsets, bucket)
        .withColumn(name, (start_col + F.col("__off") + F.col("__rn") - 1).cast("bigint"))
        .drop("__rn", "__off")
    )


def next_id(landed: DataFrame, id_col: str) -> int:
    """One above the largest id of the table (1 for an empty table)."""
    top = landed.agg(F.max(id_col).alias("m")).first()["m"]
    return (top or 0) + 1


def land_event_lines(classified: DataFrame, start_id: int, ingested_at: datetime) -> DataFrame:
    """Valid event lines as raw event rows with new ids from ``start_id``."""
    valid = classified.where(F.col("reason").isNull())
    rows = with_row_id(valid, "raw_event_id", "source_file", "line_no", start_id)
    return rows.select(
        "raw_event_id",
        "account_id",
        "job_id",
        "agent_id",
        "job_status",
        "agent_type",
        F.col("ts").alias("event_timestamp"),
        "job_event_name",
        "error",
        _stamp(ingested_at).alias("ingested_at"),
        "source_file",
    )


def _stamp(moment: datetime) -> Column:
    """A zone-less timestamp literal with exactly this wall-clock time, whatever the session zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def land_loc_lines(classified: DataFrame, start_id: int, ingested_at: datetime) -> DataFrame:
    """Valid meter lines as raw reading rows with new ids from ``start_id``."""
    valid = classified.where(F.col("reason").isNull())
    rows = with_row_id(valid, "raw_loc_id", "source_file", "line_no", start_id)
    return rows.select(
        "raw_loc_id",
        "job_id",
        "agent_id",
        "agent_type",
        F.col("amount").alias("metered_amount"),
        F.col("ts").alias("event_timestamp"),
        _stamp(ingested_at).alias("ingested_at"),
        "source_file",
    )


def quarantine(classified: DataFrame, feed: str) -> DataFrame:
    """Invalid lines with their feed, file, line number and reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "source_file", "line_no", "reason"
    )


def quarantine_summary(*quarantined: DataFrame) -> DataFrame:
    """Distinct invalid lines per feed, file and reason."""
    out = quarantined[0]
    for q in quarantined[1:]:
        out = out.unionByName(q)
    return out.groupBy("feed", "source_file", "reason").agg(F.count(F.lit(1)).alias("lines"))
