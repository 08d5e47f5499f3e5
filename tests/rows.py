"""Small hand-built tables for golden cases. Every id, name and value here is made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from weekwise.schemas import AGENT_EVENTS_CLEAN, AGENT_LOC, RAW_AGENT_EVENTS, RAW_AGENT_LOC

A, B = "000000000001", "000000000002"


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def raw_events(spark, rows):
    """Rows of (id, account, job, agent, status, type, timestamp, name, error)."""
    full = [(*r[:6], ts(r[6]), r[7], r[8], ts("2024-02-01 00:00:00"), "made-up/file.jsonl") for r in rows]
    return spark.createDataFrame(full, RAW_AGENT_EVENTS)


def raw_loc(spark, rows):
    """Rows of (id, job, agent, type, amount, timestamp)."""
    full = [(*r[:5], ts(r[5]), ts("2024-02-01 00:00:00"), "made-up/loc.jsonl") for r in rows]
    return spark.createDataFrame(full, RAW_AGENT_LOC)


def empty_clean(spark):
    return spark.createDataFrame([], AGENT_EVENTS_CLEAN)


def empty_loc(spark):
    return spark.createDataFrame([], AGENT_LOC)


# Event cleaning case: spellings, a repeat with another payload, a NULL-keyed row.
G1 = [
    (1, A, "j1", "a1", " Creating ", "Transfomration", "2024-01-08 09:00:00", "job created", None),
    (2, A, "j1", "a1", "START", "transformation", "2024-01-08 10:00:00", "JOB_STARTED", None),
    (3, A, "j1", "a1", "starting", "transformation", "2024-01-08 10:00:00", "job_started", "late copy"),
    (4, A, "j1", "a1", "stopping", "transformation", "2024-01-15 10:00:00", "completed", None),
    (5, B, "j2", "a2", "stop", "Analysis", "2024-01-09 08:00:00", " started ", "Timeout"),
    (6, None, "j3", None, None, None, "2024-01-13 23:59:59", None, ""),
]

# Meter readings: a NULL amount after the newest value, a typo spelling competing with the fix.
G2 = [
    (1, "j1", "a1", "transformation", 1000, "2024-01-08 10:00:00"),
    (2, "j1", "a2", "transformation", 2500, "2024-01-09 10:00:00"),
    (3, "j1", "a2", "transformation", None, "2024-01-10 10:00:00"),
    (4, "j2", "a2", "analysis", 700, "2024-01-09 08:00:00"),
    (5, "j4", "a4", "Transfomration", 10, "2024-01-09 08:00:00"),
    (6, "j4", "a5", "transformation", 20, "2024-01-09 08:00:00"),
]

D = date
