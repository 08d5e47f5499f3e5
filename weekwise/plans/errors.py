"""Error analytics: weekly error and timeout rates, error signatures and error text clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.functions import text as T
from weekwise.plans.accounts import in_weeks

SIGNATURE_LENGTH = 120


def error_rate_weekly(cal: DataFrame, events: DataFrame) -> DataFrame:
    """Per week and stored agent type: events, error events, timeout events and the error rate."""
    msg = F.col("error_message")
    return (
        in_weeks(events, cal, "week_id")
        .groupBy("week_id", "agent_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(msg.isNotNull()).alias("error_events"),
            F.count_if(T.contains_timeout(msg)).alias("timeout_events"),
        )
        .withColumn("error_rate", F.col("error_events") / F.col("events"))
    )


def error_signature(msg: Column) -> Column:
    """First line, fully lower-cased, digit runs as ``#``, trimmed, at most 120 characters."""
    first_line = F.regexp_extract(msg, r"^([^\r\n]*)", 1)
    sig = F.regexp_replace(F.lower(first_line), "[0-9]+", "#")
    sig = F.regexp_replace(sig, r"^\s+|\s+$", "")
    return F.substring(sig, 1, SIGNATURE_LENGTH)


def error_signatures(events: DataFrame) -> DataFrame:
    """Error signatures with occurrences, distinct jobs, and first and last time seen."""
    sig = events.where(F.col("error_message").isNotNull()).withColumn("signature", error_signature(F.col("error_message")))
    return (
        sig.where(F.col("signature") != "")
        .groupBy("signature")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("job_id").alias("jobs"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )


# Token shapes that vary between otherwise identical failures, replaced by a placeholder.
_VARIABLE_TOKENS = [
    (r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", "<id>"),
    (r"(?:[a-z][a-z0-9+.-]*://|/)[^\s'\"]+", "<path>"),
    (r"'[^']*'|\"[^\"]*\"", "<str>"),
    (r"\b0x[0-9a-f]+\b", "<hex>"),
    (r"\b[\w.-]*[0-9][\w.-]*\b", "<num>"),
]


def error_template(msg: Column) -> Column:
    """A failure template: the whole message, in any script, with ids, paths, quoted values and
    numbers masked and everything but letters folded to spaces."""
    t = F.lower(msg)
    for pattern, mark in _VARIABLE_TOKENS:
        t = F.regexp_replace(t, pattern, mark)
    t = F.regexp_replace(t, r"[^\p{L}\p{M}<>]+", " ")
    return F.trim(t)


def error_text_clusters(events: DataFrame) -> DataFrame:
    """Group error messages into clusters of similar failures.

    Beyond the fixed signature rule, each message is reduced to a template that
    masks the parts that differ between occurrences of one failure (ids, paths,
    quoted values, numbers with or without units).
    Messages with equal templates form a cluster; each cluster reports its size,
    distinct signatures and jobs, time range and the most common raw first line.
    """
    msgs = events.where(F.col("error_message").isNotNull()).select(
        "job_id",
        "event_timestamp",
        error_template(F.col("error_message")).alias("template"),
        error_signature(F.col("error_message")).alias("signature"),
        F.regexp_extract("error_message", r"^([^\r\n]*)", 1).alias("first_line"),
    )
    msgs = msgs.withColumn("template", F.when(F.col("template") == "", F.lit("<blank>")).otherwise(F.col("template")))
    clusters = msgs.groupBy("template").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("signature").alias("signatures"),
        F.count_distinct("job_id").alias("jobs"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    example = (
        msgs.groupBy("template", "first_line")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("template")
        .agg(F.max_by("first_line", F.struct("n", F.col("first_line"))).alias("example"))
    )
    return clusters.join(example, "template").select(
        F.substring(F.sha2(F.col("template"), 256), 1, 16).alias("cluster_id"),
        "template",
        "messages",
        "signatures",
        "jobs",
        "first_seen",
        "last_seen",
        "example",
    )
