"""Lasting shifts in how many jobs an account runs a week."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WEEKS, STRETCH_COST, SAME_COST = 4, 14.0, 1e-9


def stretch_starts(counts: np.ndarray, least: int = LEAST_WEEKS, cost: float = STRETCH_COST) -> list[int]:
    """Where the stretches of one level begin, 0 first, for the lowest squared distance from the stretches' means plus ``cost`` for each.

    Counts are compared as 2 * sqrt(x + 0.375), which varies alike for small and large ones. Every stretch has ``least`` weeks or more.
    Of equal costs fewer stretches win, then the earlier first differing start.
    """
    y = 2 * np.sqrt(counts + 0.375)
    n = len(y)
    if np.square(y - y.mean()).sum() <= cost:
        return [0]  # a second stretch would cost more than it can save
    sums, squares = np.concatenate(([0.0], np.cumsum(y))), np.concatenate(([0.0], np.cumsum(y * y)))
    costs, starts = np.full(n + 1, np.inf), [()] * (n + 1)
    costs[0] = 0.0
    for end in range(least, n + 1):
        begin = np.arange(end - least + 1)
        apart = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = costs[begin] + apart + cost
        costs[end] = total.min()
        equal = np.flatnonzero(total < costs[end] + SAME_COST).tolist()
        starts[end] = min(((*starts[i], i) for i in equal), key=lambda s: (len(s), s))
    return list(starts[n])


def account_activity_shifts(events: DataFrame, first_sunday: str, weeks: int) -> DataFrame:
    """Accounts whose weekly number of jobs moved to a lastingly higher or lower level, with the mean before and after, one row a shift.

    Spark counts each account's jobs a week; what remains is one short row of counts an account, and each is divided on its own.
    """
    sunday = date.fromisoformat(first_sunday)
    week = F.date_diff("event_date", F.lit(sunday))
    counted = (
        events.where(F.col("account_id").isNotNull() & F.col("job_id").isNotNull() & (week >= 0) & (week < 7 * weeks))
        .groupBy("account_id", F.floor(week / 7).cast("int").alias("week"))
        .agg(F.count_distinct("job_id").alias("jobs"))
        .groupBy("account_id")
        .agg(F.collect_list(F.struct("week", "jobs")).alias("active"))
    )

    def divide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for account, active in zip(batch.column("account_id").to_pylist(), batch.column("active").to_pylist()):
                x = np.zeros(weeks, np.int64)
                x[[a["week"] for a in active]] = [a["jobs"] for a in active]
                starts = stretch_starts(x)
                means = [float(part.mean()) for part in np.split(x, starts[1:])]
                found += [(account, sunday + timedelta(weeks=s), a, b) for s, a, b in zip(starts[1:], means, means[1:])]
            names = ["account_id", "shift_week_start", "jobs_before", "jobs_after"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, f)) for f in found], pa.schema(zip(names, [pa.string(), pa.date32(), pa.float64(), pa.float64()])))

    return counted.mapInArrow(divide, "account_id string, shift_week_start date, jobs_before double, jobs_after double")
