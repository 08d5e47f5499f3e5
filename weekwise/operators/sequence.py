"""Ordered operators within a key that stay balanced when one key is huge.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts each key in one task, so
a key holding a large share of the rows becomes a straggler. Here each key's
rows are cut into time buckets (days by default); the lag is taken within each
(key, bucket), and the first row of a bucket takes the last value of the key's
previous non-empty bucket from a summary with one row per (key, bucket). The
only window over a whole key runs over that summary, bounded by the number of
buckets in the time span rather than by the key's row count.

NULL key parts are compared equal (NULL groups with NULL) through a
(value-or-empty, is-null) pair per key column, which keeps every join and
window on plain equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _norm_key(key: Sequence[str]) -> tuple[list[Column], list[str]]:
    cols, names = [], []
    for i, k in enumerate(key):
        cols += [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"__k{i}"), F.col(k).isNull().alias(f"__n{i}")]
        names += [f"__k{i}", f"__n{i}"]
    return cols, names


def lag_within_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``out``: the ``value`` of the previous row of the same key in ``order`` (NULL for the first).

    ``bucket`` must be non-decreasing in ``order`` within a key (default: the day
    of the first order column) and must not be NULL.
    """
    kcols, knames = _norm_key(key)
    b = bucket if bucket is not None else F.to_date(F.col(order[0]))
    rows = df.select("*", *kcols, b.alias("__bucket"))
    group = [*knames, "__bucket"]
    inner = Window.partitionBy(*group).orderBy(*order)
    rows = rows.withColumn("__lag", F.lag(value).over(inner)).withColumn("__first", F.row_number().over(inner) == 1)
    last = rows.groupBy(*group).agg(F.max_by(value, F.struct(*order)).alias("__last"))
    across = Window.partitionBy(*knames).orderBy("__bucket")
    carried = last.select(*group, F.lag("__last").over(across).alias("__carry"))
    joined = rows.join(carried, group, "left")
    prev = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag"))
    return joined.withColumn(out, prev).drop("__lag", "__first", "__carry", "__bucket", *knames)
