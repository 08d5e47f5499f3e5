"""Activity shifts and failure sequences agree with trying every possibility."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np

from weekwise import tasks
from weekwise.plans.failures import failure_sequences, job_items
from weekwise.plans.loads import load_events
from weekwise.plans.shifts import account_activity_shifts, stretch_starts
from weekwise.sources.tables import read_table


def test_stretches_have_the_lowest_cost():
    rng = random.Random(9)
    for _ in range(150):
        n, least = rng.randrange(4, 15), rng.choice([2, 4])
        x = np.array([rng.choice([0, 1, 5, 30]) for _ in range(rng.randrange(1, 4)) for _ in range(n)][:n])
        if rng.random() < 0.5:
            x[n // 2 :] += 40
        y, options = 2 * np.sqrt(x + 0.375), []
        for k in range(n // least):
            for inner in combinations(range(1, n), k):
                edges = [0, *inner, n]
                if all(b - a >= least for a, b in zip(edges, edges[1:])):
                    apart = sum(np.square(y[a:b] - y[a:b].mean()).sum() for a, b in zip(edges, edges[1:]))
                    options.append((apart + 14 * (k + 1), k, edges[:-1]))
        lowest = min(o[0] for o in options)
        assert stretch_starts(x, least) == min(o[1:] for o in options if o[0] < lowest + 1e-9)[1]


def test_planted_shifts_are_found_and_steady_accounts_are_not(spark):
    # Accounts made up for the test: jobs a week before and after week 10.
    levels = {"up": (2, 12), "down": (20, 5), "steady": (6, 6), "new": (0, 9)}
    rows = [(a, f"{a}{w}-{j}", date(2024, 1, 7) + timedelta(weeks=w, days=j % 7)) for a, (x, y) in levels.items() for w in range(20) for j in range(x if w < 10 else y)]
    rows += [(None, "job", date(2024, 1, 8)), ("up", None, date(2024, 1, 8)), ("up", "early", date(2024, 1, 6)), ("up", "late", date(2024, 5, 26))] + rows[:50]
    found = account_activity_shifts(spark.createDataFrame(rows, "account_id string, job_id string, event_date date"), "2024-01-07", 20)
    shift = date(2024, 3, 17)
    assert sorted(tuple(r) for r in found.collect()) == [("down", shift, 20.0, 5.0), ("new", shift, 0.0, 9.0), ("up", shift, 2.0, 12.0)]


def subsequences(items):
    return {tuple(items[i] for i in chosen) for k in range(1, len(items) + 1) for chosen in combinations(range(len(items)), k)}


def test_patterns_match_all_subsequences(spark, sf_small):
    events = load_events(read_table(spark, sf_small, "agent_events_clean"), read_table(spark, sf_small, "raw_agent_events"))
    jobs = job_items(events).collect()
    failed, completed = ([r["items"] for r in jobs if r.failed == f] for f in (True, False))
    counts = Counter(p for items in failed for p in subsequences(items))
    frequent = {p: n for p, n in counts.items() if n >= 10 and n * 20 >= len(failed)}
    others = Counter(p for items in completed for p in subsequences(items) & frequent.keys())
    found = {r.pattern: tuple(r)[1:] for r in tasks.failure_sequences(spark, sf_small).collect()}
    assert found == {">".join(p): (n, others[p], n / len(failed), others[p] / len(completed)) for p, n in frequent.items()}
    assert found


def test_items_before_the_end_of_a_job(spark):
    at = lambda minute: datetime(2025, 1, 1, 0, minute)
    # Events made up for the test: (job, minute, name, error, start, complete).
    rows = [("a", 1, "x>y", None, None, None), ("a", 1, "x>y", None, None, None), ("a", 1, "b", None, True, None), ("a", 2, "c", True, None, None),
            ("a", 3, "job_failed", None, None, None), ("a", 4, "job_failed", None, None, None), ("b", 1, None, None, None, None), ("b", 2, "done", None, None, True),
            ("c", 1, "open", None, None, None), (None, 1, "job_failed", None, None, None)]
    schema = "job_id string, event_timestamp timestamp_ntz, job_event_name string, is_error boolean, is_job_start boolean, is_job_complete boolean"
    events = spark.createDataFrame([(r[0], at(r[1]), *r[2:]) for r in rows], schema)
    assert sorted((r.failed, r["items"]) for r in job_items(events).collect()) == [(False, []), (True, ["start", "x-y", "error"])]
    assert failure_sequences(events).count() == 0
    assert failure_sequences(events.limit(0)).count() == 0
    one = {r.pattern: tuple(r)[1:] for r in failure_sequences(events, least_jobs=1).collect()}
    assert len(one) == 7 and one["start>error"] == (1, 0, 1.0, 0.0)
