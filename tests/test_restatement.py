"""The closed-form restatement equals replaying load-then-report Sunday by Sunday."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from weekwise.plans import calendar as cal_plan
from weekwise.plans import loads, report, restatement
from weekwise.schemas import RESTATEMENT
from weekwise.sources.tables import read_table


def test_restatement_equals_sequential_replay(spark, sf_small):
    raw, clean = read_table(spark, sf_small, "raw_agent_events"), read_table(spark, sf_small, "agent_events_clean")
    rloc, loc = read_table(spark, sf_small, "raw_agent_loc"), read_table(spark, sf_small, "agent_loc")
    cal = cal_plan.build_calendar(spark)
    first, last = "2024-01-14", "2024-03-10"
    fast = restatement.restatement_history(cal, raw, clean, rloc, loc, first, last)

    state_e, state_l = clean, loc
    prev = None
    expected = []
    for sunday in restatement.sundays(first, last):
        cut = F.lit(sunday).cast("timestamp_ntz")
        window = F.col("ingested_at") < cut
        if prev is not None:
            window = window & (F.col("ingested_at") >= F.lit(prev).cast("timestamp_ntz"))
        state_e = loads.load_events(state_e, raw.where(window))
        state_l = loads.load_loc(state_l, rloc.where(window))
        state_e, state_l = state_e.checkpoint(), state_l.checkpoint()
        rep = report.wbr_report(cal, state_e, state_l, as_of=sunday.isoformat())
        expected += [(sunday, *r) for r in rep.collect()]
        prev = sunday
    assert rows_of(tuple(r) for r in fast.collect()) == rows_of(expected)


def test_restatement_run_resumes(spark, sf_small, monkeypatch):
    raw, clean = read_table(spark, sf_small, "raw_agent_events"), read_table(spark, sf_small, "agent_events_clean")
    rloc, loc = read_table(spark, sf_small, "raw_agent_loc"), read_table(spark, sf_small, "agent_loc")
    given = (cal_plan.build_calendar(spark), raw, clean, rloc, loc, "2024-01-14", "2024-04-07")
    one_go = restatement.restatement_history(*given)
    work = tempfile.mkdtemp(prefix="restate-")
    # The first run stops in its second job, after some of that job's files were written.
    reports, asked = restatement.reports_from_state, []

    def stopping(*args):
        asked.append(args[-1])
        if len(asked) == 2:
            reports(*args).limit(7).write.parquet(f"{work}/reports-half-written/reports")
            raise KeyboardInterrupt
        return reports(*args)

    monkeypatch.setattr(restatement, "reports_from_state", stopping)
    with pytest.raises(KeyboardInterrupt):
        restatement.restatement_run(*given, work, sundays_per_job=4)
    resumed = restatement.restatement_run(*given, work, sundays_per_job=4)
    assert asked == [[0, 1, 2, 3], [4, 5, 6, 7], [4, 5, 6, 7], [8, 9, 10, 11], [12]]
    assert rows_of(tuple(r) for r in resumed.collect()) == rows_of(tuple(r) for r in one_go.select(*RESTATEMENT.fieldNames()).collect())
    assert restatement.restatement_run(*given, work).count() == one_go.count() and len(asked) == 5


def test_changes_are_computed_once_for_all_reports(spark, sf_small, monkeypatch):
    tables = [read_table(spark, sf_small, t) for t in ("raw_agent_events", "agent_events_clean", "raw_agent_loc", "agent_loc")]
    deltas, calls = restatement._deltas, []
    monkeypatch.setattr(restatement, "_deltas", lambda *args: calls.append(1) or deltas(*args))
    work = tempfile.mkdtemp(prefix="restate-")
    restatement.restatement_run(cal_plan.build_calendar(spark), *tables, "2024-01-14", "2024-02-04", work, sundays_per_job=2)
    assert len(calls) == 1
