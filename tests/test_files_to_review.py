"""Event files traced through the tables, and weekly runs from files to the review that keep their state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tests.oracle import rows_of
from weekwise import tasks
from weekwise.plans import loads, sunday_runs
from weekwise.sources.tables import read_table

NAMES = ("event_drops", "loc_drops", "raw_agent_events", "raw_agent_loc", "agent_events_clean", "agent_loc")
DAYS = [date(2026, 1, 25), date(2026, 2, 1)]


def _rows(df):
    return rows_of(tuple(r) for r in df.collect())


def test_traced_rows_add_up(spark, sf_small):
    raw, clean = read_table(spark, sf_small, "raw_agent_events"), read_table(spark, sf_small, "agent_events_clean")
    trace = tasks.event_file_trace(spark, sf_small)
    total = trace.agg(F.sum("landed_rows"), F.sum("added_rows"), F.count("source_file"), F.count_distinct("source_file")).first()
    assert total[0] == raw.count() and total[2] == total[3]
    assert total[1] == loads.load_events(clean, raw).count() - clean.count()


def test_runs_keep_their_state_and_change_nothing_when_repeated(spark, sf_small, tmp_path):
    tables = {n: read_table(spark, sf_small, n) for n in NAMES}
    whole = _rows(sunday_runs.sunday_runs(spark, tables, f"{tmp_path}/whole", DAYS))
    # A stop after the first run, then both again.
    sunday_runs.sunday_runs(spark, tables, f"{tmp_path}/stopped", DAYS[:1])
    for _ in range(2):
        assert _rows(sunday_runs.sunday_runs(spark, tables, f"{tmp_path}/stopped", DAYS)) == whole
    landed = spark.read.parquet(*[f"{tmp_path}/stopped/as_of={d}/raw_agent_events" for d in DAYS])
    assert landed.count() == landed.select("raw_event_id").distinct().count() > 0
    assert landed.join(tables["raw_agent_events"], "source_file", "left_semi").count() == 0
