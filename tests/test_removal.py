"""Erasing an account and withdrawing deliveries take out what they must and nothing else."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import rows_of
from weekwise import tasks
from weekwise.plans import removal
from weekwise.plans.calendar import build_calendar
from weekwise.plans.loads import load_events, load_loc
from weekwise.plans.report import wbr_report
from weekwise.sources.tables import read_table

STATE = ("raw_agent_events", "raw_agent_loc", "agent_events_clean", "agent_loc")


def test_a_second_erasure_finds_nothing(spark, sf_small, tmp_path):
    names = (*STATE, "event_drops", "loc_drops")
    tables = {name: read_table(spark, sf_small, name) for name in names}
    account = tables["raw_agent_events"].where("account_id is not null").groupBy("account_id").count().orderBy(F.desc("count")).first().account_id
    first = removal.erase_account(tables, account, f"{tmp_path}/first").collect()
    assert all(r.rows_before == r.erased_rows + r.kept_rows for r in first) and all(r.erased_rows for r in first)
    left = {name: spark.read.schema(tables[name].schema).parquet(f"{tmp_path}/first/{name}") for name in names}
    other = ~removal.names_account("account_id", account) & F.col("account_id").isNotNull()
    for name in removal.JOB_OWNERS:
        assert rows_of(tuple(r) for r in left[name].where(other).collect()) == rows_of(tuple(r) for r in tables[name].where(other).collect())
        assert left[name].where(removal.names_account("account_id", account)).isEmpty()
    again = removal.erase_account(left, account, f"{tmp_path}/second").collect()
    assert [r.erased_rows for r in again] == [0] * 6


def test_withdrawal_shows_exactly_the_figures_that_change(spark, sf_small, tmp_path):
    tables, cal = {name: read_table(spark, sf_small, name) for name in STATE}, build_calendar(spark)
    changed = removal.withdraw_deliveries(cal, tables, "2025-11-09", "2025-11-15", f"{tmp_path}/out", tasks.REPORT_AS_OF, tasks.MIN_WEEK_ID)
    faulty = F.coalesce(F.substring_index(F.expr("substr(source_file, locate('dt=', source_file) + 3)"), "/", 1).between("2025-11-09", "2025-11-15"), F.lit(False))

    def figures(rows):
        events = load_events(tables["agent_events_clean"], tables["raw_agent_events"].where(rows))
        loc = load_loc(tables["agent_loc"], tables["raw_agent_loc"].where(rows))
        review = wbr_report(cal, events, loc, tasks.REPORT_AS_OF, tasks.MIN_WEEK_ID, year_basis="week")
        return {(r.week_id, r.metric_type): (r.t1w, r.ytd) for r in review.collect()}

    before, after = figures(F.lit(True)), figures(~faulty)
    expected = {key: (before[key][0], after[key][0], before[key][1], after[key][1]) for key in before if before[key] != after[key]}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in changed.collect()} == expected and expected
    for name in STATE[:2]:
        kept, gone = (spark.read.parquet(f"{tmp_path}/out/{folder}{name}").count() for folder in ("", "withdrawn_"))
        assert gone and kept + gone == tables[name].count()
    rebuilt = spark.read.schema(tables["agent_events_clean"].schema).parquet(f"{tmp_path}/out/agent_events_clean").select(*tables["agent_events_clean"].columns)
    expected_events = load_events(tables["agent_events_clean"], tables["raw_agent_events"].where(~faulty))
    assert rows_of(tuple(r) for r in rebuilt.collect()) == rows_of(tuple(r) for r in expected_events.collect())


def test_without_faulty_deliveries_nothing_changes(spark, sf_small, tmp_path):
    tables = {name: read_table(spark, sf_small, name) for name in STATE}
    changed = removal.withdraw_deliveries(build_calendar(spark), tables, "1990-01-01", "1990-01-02", f"{tmp_path}/out", tasks.REPORT_AS_OF, tasks.MIN_WEEK_ID)
    assert changed.count() == 0
