"""Active accounts from daily summaries, links between damaged ids, and the as-of join."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.oracle import duck
from weekwise import tasks
from weekwise.operators.asof import attach_latest
from weekwise.plans.calendar import date_series
from weekwise.plans.sketches import active_accounts, daily_account_summaries
from weekwise.plans.sql import reference_sql
from weekwise.sources.tables import read_table


def test_active_accounts_of_any_span_are_within_five_percent(spark, sf_medium):
    exact = {r[0]: r[1:] for r in duck(sf_medium).execute(reference_sql("active_accounts_exact")).fetchall()}
    found = {r.day: tuple(r)[1:] for r in tasks.active_accounts_any_span(spark, sf_medium).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for day in exact for a, b in zip(found[day], exact[day]))


def test_a_late_day_is_added_by_its_own_summary(spark, sf_small):
    events = read_table(spark, sf_small, "agent_events_clean").where("event_date between '2024-12-20' and '2025-01-20'")
    late = F.crc32("account_id") % 3 == 0
    parts = daily_account_summaries(events.where(~late)).union(daily_account_summaries(events.where(late)))
    days = date_series(spark, "2024-12-25", "2025-01-25")
    rows = lambda summaries: sorted(tuple(r) for r in active_accounts(summaries, days).collect())
    assert rows(parts) == rows(daily_account_summaries(events))
    assert {tuple(r)[1:] for r in active_accounts(parts.limit(0), days).collect()} == {(0.0, 0.0, 0.0)}


def test_attach_latest_takes_the_newest_earlier_row(spark):
    rng = random.Random(8)
    start = datetime(2025, 1, 1)
    moment = lambda: start + timedelta(hours=rng.randrange(200))
    key = lambda: rng.choice(["busy", "busy", "busy", "b", "c", None])
    left = [(i, key(), moment()) for i in range(400)]
    right = [(i, key(), moment(), rng.choice([None, i])) for i in range(150)]
    found = attach_latest(
        spark.createDataFrame(left, "id int, k string, at timestamp_ntz"),
        spark.createDataFrame(right, "n int, k string, at timestamp_ntz, amount int"),
        "k", "at", "n", ["amount", "n"],
    )
    expected = []
    for i, k, at in left:
        earlier = [(r[2], r[0], r[3]) for r in right if k is not None and r[1] == k and r[2] <= at]
        _, n, amount = max(earlier, key=lambda r: r[:2]) if earlier else (None, None, None)
        expected.append((i, k, at, amount, n))
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == expected
