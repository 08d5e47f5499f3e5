"""Keyed merge operators for Parquet state tables.

Parquet has no unique keys, ``ON CONFLICT`` or ``MERGE``, so these operators
compute the merged table as a DataFrame; the caller writes it as a new snapshot.

Key semantics follow an ordinary unique index: a key with a NULL part never
conflicts with anything, so such rows are always inserted. ``null_safe=True``
compares NULL equal to NULL instead.

Scale notes: deduplication is ``row_number() == 1``, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle, so even a key holding a third
of all rows leaves each map task as a single row. Stored keys pass through the
same window as the batch, so finding the new rows takes one shuffle and no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MATCH_T = "__in_target"
_MATCH_B = "__in_batch"
_STORED = "__stored"
_ALONE = "__alone"
_DAY = "__day"
ROWS_PER_TASK = 500_000  # a few hundred MB to sort


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key (NULL groups with NULL): the first in ``order_by``.

    ``order_by`` must be a total order within a key for a deterministic result.
    This is ``DISTINCT ON (key) ... ORDER BY key, order_by``.
    """
    w = Window.partitionBy(*key).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_per_key(df: DataFrame, key: Sequence[str], ts: str, tiebreak: str) -> DataFrame:
    """Newest row per key by ``ts``, ties broken by the highest ``tiebreak``."""
    return first_per_key(df, key, [F.col(ts).desc(), F.col(tiebreak).desc()])


def _null_safe_on(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def insert_if_absent(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    null_safe: bool = False,
    row_id: str | None = None,
    by_day: str | None = None,
) -> DataFrame:
    """``INSERT ... ON CONFLICT (key) DO NOTHING`` as a DataFrame.

    Returns the target rows unchanged (repeats included) plus each batch row whose
    key is not in the target; among batch rows sharing a key the first in
    ``order_by`` wins. Without ``null_safe`` every batch row whose key has a NULL
    part is added. The batch must carry the target's columns (extra ones are dropped).
    ``by_day`` is as in :func:`new_keys_only`.
    """
    cols = target.columns
    new_rows = new_keys_only(target, batch, key, order_by, null_safe, row_id, by_day)
    return target.unionByName(new_rows.select(*cols))


def insert_if_absent_within(part: str, target: DataFrame, batch: DataFrame, key: Sequence[str], order_by: Sequence[Column], row_id: str) -> DataFrame:
    """The rows of :func:`insert_if_absent`, with all rows of one ``part`` in one task, sorted by ``part`` and ``key``.

    ``part`` is a column of both tables that follows from the key, such as the day of a timestamp. A table partitioned by it can be
    written from the result as it is, so loading and layout share one shuffle.
    """
    rows = _together(_with_stored(target, batch, key, row_id), part)
    w = Window.partitionBy(part, *key, _ALONE).orderBy(F.desc(_STORED), *order_by)
    return rows.withColumn("__rn", F.row_number().over(w)).where(F.col(_STORED) | (F.col("__rn") == 1)).select(*target.columns)


def insert_with_and_without(
    part: str, target: DataFrame, batch: DataFrame, key: Sequence[str], order_by: Sequence[Column], row_id: str, doubtful: str
) -> DataFrame:
    """Two results of :func:`insert_if_absent_within` from one shuffle: for the whole batch, and for the batch without its ``doubtful`` rows.

    ``doubtful`` names a boolean column of the batch, never NULL. The columns ``with_doubtful`` and ``without_doubtful`` tell which of the two results hold a row.
    """
    rows = _together(_with_stored(target, batch, key, row_id), part)
    w = Window.partitionBy(part, *key, _ALONE).orderBy(F.desc(_STORED), *order_by)
    sound = F.col(_STORED) | ~F.col(doubtful)
    so_far = F.count(F.when(sound, 1)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = rows.withColumn("__rn", F.row_number().over(w)).withColumn("__sound", so_far)
    return ranked.select(
        *target.columns,
        (F.col(_STORED) | (F.col("__rn") == 1)).alias("with_doubtful"),
        (F.col(_STORED) | (sound & (F.col("__sound") == 1))).alias("without_doubtful"),
    ).where("with_doubtful or without_doubtful")


def _with_stored(stored: DataFrame, batch: DataFrame, key: Sequence[str], row_id: str | None) -> DataFrame:
    """Stored and batch rows in one table. With ``row_id``, each batch row whose key has a NULL part is marked as alone."""
    alone = F.when(any_null(key), F.col(row_id)) if row_id else F.lit(None).cast("bigint")
    tagged = batch.withColumn(_ALONE, alone).withColumn(_STORED, F.lit(False))
    return tagged.unionByName(stored.withColumn(_STORED, F.lit(True)), allowMissingColumns=True)


def _together(rows: DataFrame, *part: str) -> DataFrame:
    """``rows`` with all of one ``part`` in one task, and enough tasks that each sorts its share in memory.

    The rows are counted first: with the session's number of shuffle partitions alone, tasks grow with the tables until their sorts spill to disk.
    """
    tasks = ceil(rows.count() / ROWS_PER_TASK)
    return rows.repartition(tasks, *part) if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows.repartition(*part)


def new_keys_only(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    null_safe: bool = False,
    row_id: str | None = None,
    by_day: str | None = None,
    prune: bool = False,
    within_day: str | None = None,
) -> DataFrame:
    """The batch rows that :func:`insert_if_absent` would add, with all batch columns.

    With ``row_id`` (a column unique per batch row), a row whose key has a NULL
    part forms a group of its own in the dedup window, so the batch is read once;
    otherwise such rows are split off and added separately.

    ``by_day`` names a timestamp of the key. All rows of a day then meet in one
    task, which suits rows spread over many days: long ids that a day's rows share
    compress well in the shuffle. With ``prune``, the stored keys are first cut to
    the days present in the batch with a broadcast semi-join, so a small batch
    against a long history shuffles only the stored rows of its own days.

    ``within_day`` names a column of the key, such as a job's id, whose equal
    values arrive close in time. Each day is then dealt to the tasks by it: however
    many jobs run at once, a task gets few of them, so a job's rows stay close
    enough to compress, and a busy day is no single task's work. Leave it out where
    the result is shuffled again by day.
    """
    stored = target.select(*key)
    if by_day and prune:
        day = F.col(by_day).cast("date").alias(_DAY)
        present = batch.select(day).distinct()
        stored = stored.withColumn(_DAY, day).join(F.broadcast(present), _DAY, "left_semi").select(*key)
    if null_safe:
        row_id = None
    else:
        stored = stored.where(all_present(key))
    split = not null_safe and row_id is None
    rows = _with_stored(stored, batch.where(all_present(key)) if split else batch, key, row_id)
    group = [*key, _ALONE]
    if by_day:
        parts = [_DAY, within_day] if within_day else [_DAY]
        rows, group = _together(rows.withColumn(_DAY, F.col(by_day).cast("date")), *parts), [_DAY, *group]
    first = first_per_key(rows, group, [F.desc(_STORED), *order_by])
    added = first.where(~F.col(_STORED)).select(*batch.columns)
    return added.unionByName(batch.where(any_null(key))) if split else added


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    update_cols: Sequence[str],
    newer_by: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """``INSERT ... ON CONFLICT (key) DO UPDATE SET update_cols = EXCLUDED...`` as a DataFrame.

    The batch must hold at most one row per key (use :func:`latest_per_key`).
    A batch row matching target rows overwrites only ``update_cols`` of each of
    them; other columns keep the target's values. Unmatched batch rows are
    inserted whole, unmatched target rows stay unchanged (repeats included).
    With ``newer_by``, a match is applied only when the batch value of that column
    is on or after the target's. Without ``null_safe``, rows whose key has a NULL
    part never match. One full outer join on the key does both update and insert.
    """
    cols = target.columns
    t = target.withColumn(_MATCH_T, F.lit(True))
    b = batch.select(*cols).withColumn(_MATCH_B, F.lit(True))
    if null_safe:
        bb = b
        unkeyed = None
    else:
        bb = b.where(all_present(key))
        unkeyed = b.where(any_null(key)).drop(_MATCH_B)
    tt = t.alias("t")
    ba = bb.alias("b")
    if null_safe:
        on = _null_safe_on(tt, ba, key)
    else:
        on = F.lit(True)
        for k in key:
            on = on & (tt[k] == ba[k])
    j = tt.join(ba, on, "full_outer")
    in_t = F.col(f"t.{_MATCH_T}").isNotNull()
    in_b = F.col(f"b.{_MATCH_B}").isNotNull()
    apply = in_t & in_b
    if newer_by is not None:
        apply = apply & (F.col(f"b.{newer_by}") >= F.col(f"t.{newer_by}"))
    out = []
    for c in cols:
        tc, bc = F.col(f"t.{c}"), F.col(f"b.{c}")
        if c in key:
            val = F.when(in_t, tc).otherwise(bc)
        elif c in update_cols:
            val = F.when(apply, bc).when(in_t, tc).otherwise(bc)
        else:
            val = F.when(in_t, tc).otherwise(bc)
        out.append(val.alias(c))
    merged = j.select(*out)
    return merged if unkeyed is None else merged.unionByName(unkeyed)
