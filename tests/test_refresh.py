"""Running the refresh twice changes the state only by rows whose key has a NULL part."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.oracle import rows_of
from weekwise.operators.merge import all_present
from weekwise.plans import refresh
from weekwise.plans.loads import load_events, load_events_by_day
from weekwise.schemas import EVENT_KEY, LOC_KEY
from weekwise.sources.tables import read_table


def test_second_refresh_adds_only_null_keyed_rows(spark, sf_small):
    raw, events = read_table(spark, sf_small, "raw_agent_events"), read_table(spark, sf_small, "agent_events_clean")
    rloc, loc = read_table(spark, sf_small, "raw_agent_loc"), read_table(spark, sf_small, "agent_loc")
    out1, out2 = tempfile.mkdtemp(prefix="refresh-a-"), tempfile.mkdtemp(prefix="refresh-b-")
    refresh.refresh(spark, raw, events, rloc, loc, out1, "2026-02-01")
    e1, l1 = spark.read.parquet(f"{out1}/agent_events_clean"), spark.read.parquet(f"{out1}/agent_loc")
    e1 = e1.select(*events.columns)
    l1 = l1.select(*loc.columns)
    refresh.refresh(spark, raw, e1, rloc, l1, out2, "2026-02-01")
    e2 = spark.read.parquet(f"{out2}/agent_events_clean").select(*events.columns)
    l2 = spark.read.parquet(f"{out2}/agent_loc").select(*loc.columns)
    keyed = all_present(list(EVENT_KEY))
    assert rows_of(tuple(r) for r in e2.where(keyed).collect()) == rows_of(tuple(r) for r in e1.where(keyed).collect())
    assert e2.where(~keyed).count() == 2 * e1.where(~keyed).count() - events.where(~keyed).count()
    lkeyed = all_present(list(LOC_KEY))
    assert rows_of(tuple(r) for r in l2.where(lkeyed).collect()) == rows_of(tuple(r) for r in l1.where(lkeyed).collect())
    assert spark.read.parquet(f"{out2}/wbr_report").count() == spark.read.parquet(f"{out1}/wbr_report").count()


def test_a_day_of_new_events_touches_only_its_days(spark, sf_small, tmp_path):
    raw, events = read_table(spark, sf_small, "raw_agent_events"), read_table(spark, sf_small, "agent_events_clean")
    path, cut = f"{tmp_path}/agent_events_clean", "2025-11-20"
    files = lambda: {f: f.stat().st_mtime_ns for f in tmp_path.glob("agent_events_clean/*/*.parquet")}
    load_events_by_day(events, raw.where(F.col("ingested_at") < cut), path)
    before = files()
    day = raw.where(F.to_date("ingested_at") == cut)
    table = load_events_by_day(events, day, path)
    new = files()
    assert {f: new[f] for f in before} == before
    arrived = {f"event_date={r[0]}" for r in day.select(F.to_date("event_timestamp")).distinct().collect()}
    assert {f.parent.name for f in new.keys() - before.keys()} <= arrived and len(new) > len(before)
    expected = load_events(load_events(events, raw.where(F.col("ingested_at") < cut)), day)
    assert rows_of(tuple(r) for r in table.collect()) == rows_of(tuple(r) for r in expected.collect())
