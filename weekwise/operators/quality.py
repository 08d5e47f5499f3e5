"""Constraint checks for landed tables, reported as counts instead of aborting a load.

Parquet tables accept NULLs in declared NOT NULL columns and have no primary
keys, so violations are counted per rule in one aggregation pass (plus one
grouped pass for key uniqueness) and the caller decides whether to stop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def violations(
    df: DataFrame,
    not_null: Sequence[str] = (),
    max_len: Mapping[str, int] | None = None,
    key: str | None = None,
) -> DataFrame:
    """One row per rule and column with the number of rows breaking it.

    Rules: ``not_null`` (NULL values), ``max_length`` (non-NULL strings longer
    than the limit, in characters) and ``primary_key`` (every row whose non-NULL
    key value occurs more than once). Every rule gives a row, even with count 0.
    """
    max_len = dict(max_len or {})
    checks = [("not_null", c, F.count_if(F.col(c).isNull())) for c in not_null]
    checks += [("max_length", c, F.count_if(F.length(c) > n)) for c, n in max_len.items()]
    out = None
    if checks:
        counts = df.agg(*[expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(checks)])
        rows = F.array(
            *[
                F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"v{i}").alias("violations"))
                for i, (rule, col, _) in enumerate(checks)
            ]
        )
        out = counts.select(F.inline(rows))
    if key is not None:
        dup = (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
            .select(F.lit("primary_key").alias("rule"), F.lit(key).alias("column_name"), "violations")
        )
        out = dup if out is None else out.unionByName(dup)
    return out.select("rule", "column_name", F.col("violations").cast("bigint"))
