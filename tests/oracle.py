"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

from weekwise.plans.sql import reference_sql


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(f"{data_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0) for v in row)


def rows_of(values) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple("" if v is None else repr(v) for v in r))


def assert_same(spark_df, data_dir: str, name: str) -> None:
    con = duck(data_dir)
    res = con.execute(reference_sql(name))
    cols = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    assert spark_df.columns == cols, f"{name}: columns {spark_df.columns} != {cols}"
    got = rows_of(tuple(r) for r in spark_df.collect())
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
