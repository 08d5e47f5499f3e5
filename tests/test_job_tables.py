"""Tables stored by job keep every row and join without moving any."""

from __future__ import annotations

from tests.oracle import rows_of
from weekwise.plans.job_tables import job_ledger, store_by_job
from weekwise.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_tables_join_without_a_shuffle(spark, sf_small):
    events, loc = read_table(spark, sf_small, "agent_events_clean"), read_table(spark, sf_small, "agent_loc")
    by_job = store_by_job(events, "agent_events"), store_by_job(loc, "agent_loc")
    for given, stored in zip((events, loc), by_job):
        assert stored.columns == given.columns
        assert rows_of(tuple(r) for r in stored.collect()) == rows_of(tuple(r) for r in given.collect())
    joined = by_job[0].hint("merge").join(by_job[1].select("job_id", "metered_amount"), "job_id")
    ledger = job_ledger(*by_job)
    for df in (joined, ledger):
        df.collect()
        assert "Exchange hashpartitioning" not in plan(df)
    assert "Exchange hashpartitioning" in plan(job_ledger(events, loc))
