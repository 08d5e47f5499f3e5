"""Landing file lines: validity rules, one reason per bad line, skipped files, dense new ids."""

from __future__ import annotations

import tempfile
from datetime import datetime

from weekwise.plans import landing_jobs
from weekwise.schemas import EVENT_DROPS, LOC_DROPS, RAW_AGENT_EVENTS, RAW_AGENT_LOC
from weekwise.sources import landing

STAMP = datetime(2026, 2, 2, 3, 0, 0)


def test_event_lines(spark):
    # Made-up file lines covering each timestamp shape the feed may carry.
    lines = [
        ("f1", 1, "000000000001", "j1", "a1", "start", "analysis", "2026-01-05 10:00:00", "job_started", None),
        ("f1", 2, "000000000001", "j1", "a1", "start", "analysis", " 2026-01-05T10:00:00.123 ", "x", ""),
        ("f1", 2, "000000000001", "j1", "a1", "start", "analysis", " 2026-01-05T10:00:00.123 ", "x", ""),
        ("f1", 3, "000000000001", "j1", "a1", "start", "analysis", "2026-02-30 10:00:00", "x", None),
        ("f1", 4, "000000000001", "j1", "a1", "start", "analysis", "2026-01-05", "x", None),
        ("f1", 5, "000000000001", "j1", "a1", "start", "analysis", "2026-01-05 10:00:00Z", "x", None),
        ("f1", 6, "x" * 21, "j1", "a1", "start", "analysis", "2026-01-05 10:00:00.1234567", "x", None),
        ("f1", 7, "x" * 21, "j1", "a1", "start", "analysis", "2026-01-05 10:00:00", "x", None),
        ("f2", 1, "000000000002", None, None, None, None, "N/A", None, None),
        ("old", 1, "000000000003", "j9", "a9", "start", "analysis", "2026-01-05 10:00:00", "x", None),
    ]
    drops = spark.createDataFrame(lines, EVENT_DROPS)
    landed = spark.createDataFrame(
        [(41, None, None, None, None, None, datetime(2025, 1, 1), None, None, None, "old")], RAW_AGENT_EVENTS
    )
    out = tempfile.mkdtemp(prefix="landing-")
    rows = landing_jobs.ingest_events(drops, landed, out, STAMP).orderBy("raw_event_id").collect()
    assert [(r.raw_event_id, r.source_file, r.event_timestamp) for r in rows] == [
        (42, "f1", datetime(2026, 1, 5, 10, 0)),
        (43, "f1", datetime(2026, 1, 5, 10, 0, 0, 123000)),
    ]
    assert rows[1].error == "" and all(r.ingested_at == STAMP for r in rows)
    reasons = {
        (r.source_file, r.line_no): r.reason
        for r in landing.quarantine(landing.classify_event_lines(drops, landed), "event_drops").collect()
    }
    assert reasons == {
        ("f1", 3): "bad_timestamp",
        ("f1", 4): "bad_timestamp",
        ("f1", 5): "bad_timestamp",
        ("f1", 6): "bad_timestamp",
        ("f1", 7): "too_long",
        ("f2", 1): "bad_timestamp",
    }


def test_loc_amounts(spark):
    amounts = ["123", " -7 ", "", None, "1.2e+06", "12,345", "123.0", "99999999999999999999", "9223372036854775807"]
    lines = [("m1", i + 1, "j", "a", "transformation", a, "2026-01-05 10:00:00") for i, a in enumerate(amounts)]
    drops = spark.createDataFrame(lines, LOC_DROPS)
    landed = spark.createDataFrame([], RAW_AGENT_LOC)
    rows = landing_jobs.ingest_loc(drops, landed, tempfile.mkdtemp(prefix="landing-"), STAMP).orderBy("raw_loc_id").collect()
    assert [r.metered_amount for r in rows] == [123, -7, None, None, 9223372036854775807]
    assert [r.raw_loc_id for r in rows] == [1, 2, 3, 4, 5]


def test_a_final_line_break_is_not_part_of_a_valid_value(spark):
    from pyspark.sql import functions as F

    from weekwise.sources.landing import parse_int64, parse_timestamp

    df = spark.createDataFrame([("2026-01-05 10:00:00\r", "12\n")], "t string, n string")
    assert tuple(df.select(parse_timestamp(F.col("t")), parse_int64(F.col("n"))[1]).first()) == (None, False)


def test_a_second_run_into_the_same_folder_adds_nothing(spark, tmp_path):
    # Made-up lines: one valid and one invalid in the first file, only an invalid one in the second.
    lines = [("f1", 1, "1", "j1", "a1", "start", "analysis", "2026-01-05 10:00:00", "x", None), ("f1", 2, "1", "j1", "a1", "start", "analysis", "N/A", "x", None)]
    lines.append(("f2", 1, "1", "j1", "a1", "start", "analysis", "N/A", "x", None))
    later = ("f3", 1, "1", "j1", "a1", "start", "analysis", "2026-01-06 10:00:00", "x", None)
    landed = spark.createDataFrame([], RAW_AGENT_EVENTS)
    for given, ids in ((lines, [1]), (lines, [1]), ([*lines, later], [1, 2])):
        rows = landing_jobs.ingest_events(spark.createDataFrame(given, EVENT_DROPS), landed, str(tmp_path), STAMP)
        assert sorted(r.raw_event_id for r in rows.collect()) == ids
        assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 2
