"""Day-by-day loads equal their closed form, and a stop followed by a restart changes nothing."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from tests.oracle import rows_of
from tests.rows import empty_clean, empty_loc
from weekwise.plans import incremental
from weekwise.schemas import AGENT_EVENTS_CLEAN, RAW_AGENT_EVENTS, RAW_AGENT_LOC
from weekwise.sources.tables import read_table


def _rows(df):
    return rows_of(tuple(r) for r in df.collect())


def test_event_batches_resume_after_a_stop(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_agent_events")
    existing = read_table(spark, sf_small, "agent_events_clean")
    one_go = incremental.load_events_incremental(existing, raw, tempfile.mkdtemp(prefix="inc-a-"))
    state = tempfile.mkdtemp(prefix="inc-b-")
    # Stop after the batches ingested before 2024-06-01, then restart on everything.
    incremental.load_events_incremental(existing, raw.where(F.col("ingested_at") < "2024-06-01"), state, batches_per_job=40)
    resumed = incremental.load_events_incremental(existing, raw, state, batches_per_job=200)
    assert _rows(resumed) == _rows(one_go)
    # A rerun with nothing pending adds nothing.
    assert _rows(incremental.load_events_incremental(existing, raw, state)) == _rows(one_go)


def test_reading_batches_resume_after_a_stop(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_agent_loc")
    existing = read_table(spark, sf_small, "agent_loc")
    one_go = incremental.load_loc_incremental(existing, raw, tempfile.mkdtemp(prefix="inc-c-"))
    state = tempfile.mkdtemp(prefix="inc-d-")
    incremental.load_loc_incremental(existing, raw.where(F.col("ingested_at") < "2024-09-01"), state, batches_per_job=25)
    resumed = incremental.load_loc_incremental(existing, raw, state, batches_per_job=100)
    assert _rows(resumed) == _rows(one_go)


def test_one_batch_per_job_equals_all_at_once(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_agent_loc").where(F.col("ingested_at") < "2024-03-01")
    existing = read_table(spark, sf_small, "agent_loc")
    all_at_once = incremental.load_loc_incremental(existing, raw, tempfile.mkdtemp(prefix="inc-e-"))
    per_batch = incremental.load_loc_incremental(existing, raw, tempfile.mkdtemp(prefix="inc-f-"), batches_per_job=1)
    assert _rows(per_batch) == _rows(all_at_once)


def _reading(i, amount, at, landed):
    return (i, "j1", "a1", "transformation", amount, datetime.fromisoformat(at), landed and datetime.fromisoformat(landed), "made-up.jsonl")


def _event(i, job, at, landed):
    return (i, "1", job, "a1", "running", "analysis", datetime.fromisoformat(at), "step", None, landed and datetime.fromisoformat(landed), "made-up.jsonl")


def test_state_follows_the_order_of_the_runs(spark, tmp_path):
    rows = [_reading(1, 100, "2024-01-01 10:00", None)]
    for more in ([], [_reading(2, 300, "2024-01-02 10:00", "2024-01-02 11:00")], []):
        rows += more
        out = incremental.load_loc_incremental(empty_loc(spark), spark.createDataFrame(rows, RAW_AGENT_LOC), f"{tmp_path}/loc", batches_per_job=1)
        assert [r.metered_amount for r in out.collect()] == [rows[-1][4]]


def test_rows_that_land_later_on_an_applied_day_are_loaded(spark, tmp_path):
    rows = [_event(1, "j1", "2024-01-01 10:00", "2024-01-02 01:00"), _event(2, "j2", "2024-01-01 10:00", None)]
    for more in ([], [_event(3, "j3", "2024-01-01 10:00", "2024-01-02 23:00"), _event(4, "j4", "2024-01-01 10:00", None), _event(5, "j1", "2024-01-01 10:00", "2024-01-02 23:30")], []):
        rows += more
        out = incremental.load_events_incremental(empty_clean(spark), spark.createDataFrame(rows, RAW_AGENT_EVENTS), f"{tmp_path}/events")
        assert sorted(r.job_id for r in out.collect()) == sorted({r[2] for r in rows})


def test_a_stored_event_with_another_date_is_not_added_again(spark, tmp_path):
    at = datetime(2024, 1, 1, 10)
    stored = [("1", "j1", "a1", "running", "analysis", at, date(2024, 1, 5), "step", None, 20240105, False, False, None)]
    raw = spark.createDataFrame([_event(1, "j1", "2024-01-01 10:00", "2024-01-02 01:00")], RAW_AGENT_EVENTS)
    assert incremental.load_events_incremental(spark.createDataFrame(stored, AGENT_EVENTS_CLEAN), raw, f"{tmp_path}/dated").count() == 1
