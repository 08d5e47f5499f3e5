"""The joins of the weekly review, each with the physical strategy it needs at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_week_start(df: DataFrame, spine: DataFrame, key: str = "week_id") -> DataFrame:
    """Inner join to the distinct (week_id, week_start) labels of the spine (broadcast)."""
    return df.join(F.broadcast(spine.select(key, "week_start").distinct()), key)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL, keeping one copy of each key column (the left's)."""
    lt, rt = left.alias("__l"), right.alias("__r")
    cond = None
    for k in keys:
        c = F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}"))
        cond = c if cond is None else cond & c
    others = [c for c in right.columns if c not in keys]
    return lt.join(rt, cond, how).select(*[F.col(f"__l.{c}") for c in left.columns], *[F.col(f"__r.{c}") for c in others])
