"""Operators on small built rows: skew-safe lag, merges and exact rounding."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from weekwise.functions.numbers import in_thousands, pct_change, rate_pct, round_div
from weekwise.operators import merge
from weekwise.operators.merge import insert_if_absent, insert_if_absent_within, insert_with_and_without, new_keys_only, upsert
from weekwise.operators.sequence import lag_within_key


def test_lag_within_key_matches_plain_window(spark):
    base = datetime(2024, 1, 1)
    rows = []
    # A made-up hot key spread over several days with gaps, a NULL key and a small key.
    for i in range(300):
        rows.append(("hot", base + timedelta(hours=7 * i), i, i * 3))
    for i in range(20):
        rows.append((None, base + timedelta(days=3 * i, minutes=i), 1000 + i, i))
    rows.append(("small", base, 5000, 1))
    rows.append(("small", base, 5001, 2))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id bigint, v bigint")
    got = lag_within_key(df, ["k"], ["ts", "id"], "v", "prev")
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("ts", "id")))
    assert sorted(got.select("id", "prev").collect()) == sorted(want.select("id", "prev").collect())


def test_insert_if_absent_paths_agree(spark):
    target = spark.createDataFrame([("a", 1, "x"), (None, 2, "y")], "k string, j int, p string")
    batch = spark.createDataFrame(
        [("a", 1, "dup", 1), ("b", 1, "new", 3), ("b", 1, "later", 4), (None, 2, "nullkey", 5), (None, 2, "nullkey2", 6)],
        "k string, j int, p string, rid bigint",
    )
    split = insert_if_absent(target, batch, ["k", "j"], [F.col("rid")])
    single = insert_if_absent(target, batch, ["k", "j"], [F.col("rid")], row_id="rid")
    safe = insert_if_absent(target, batch, ["k", "j"], [F.col("rid")], null_safe=True)

    def key(r):
        return (r.k or "", r.j, r.p)

    assert sorted(split.collect(), key=key) == sorted(single.collect(), key=key)
    assert sorted(r.p for r in split.collect()) == ["new", "nullkey", "nullkey2", "x", "y"]
    assert sorted(r.p for r in safe.collect()) == ["new", "x", "y"]


def test_upsert_keeps_other_columns_and_duplicates(spark):
    target = spark.createDataFrame([("j1", "t", "agent1", 10), ("j1", "t", "agent2", 11), ("j2", "t", "agent3", 5)], "job string, ty string, agent string, amt bigint")
    batch = spark.createDataFrame([("j1", "t", "agentX", 99), ("j3", "t", "agentY", 7), (None, "t", "agentZ", 1)], "job string, ty string, agent string, amt bigint")
    out = sorted(upsert(target, batch, ["job", "ty"], ["amt"]).collect(), key=lambda r: (r.job or "", r.agent))
    assert [(r.job, r.agent, r.amt) for r in out] == [
        (None, "agentZ", 1), ("j1", "agent1", 99), ("j1", "agent2", 99), ("j2", "agent3", 5), ("j3", "agentY", 7)
    ]


def test_exact_rounding(spark):
    pairs = [(1, 3), (2, 3), (-1, 3), (5, 10), (-5, 10), (1, 0), (10**20, 7)]
    df = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in pairs], "n decimal(38,0), d decimal(38,0)")
    got = [r[0] for r in df.select(round_div("n", "d")).collect()]
    assert got == [Decimal("0.3"), Decimal("0.7"), Decimal("-0.3"), Decimal("0.5"), Decimal("-0.5"), None,
                   Decimal("14285714285714285714.3")]
    one = spark.range(1)
    assert one.select(rate_pct(F.lit(0), F.lit(0))).first()[0] == Decimal("0.0")
    assert one.select(rate_pct(F.lit(2), F.lit(3))).first()[0] == Decimal("66.7")
    assert one.select(in_thousands(F.lit(2450))).first()[0] == Decimal("2.5")
    assert one.select(in_thousands(F.lit(-2450))).first()[0] == Decimal("-2.5")
    assert one.select(pct_change(F.lit(5), F.lit(0))).first()[0] is None


def test_time_arithmetic_ignores_the_session_time_zone(spark):
    from weekwise.functions import dates as D

    df = spark.sql("select timestamp_ntz'2025-03-09 02:30:00.000001' a, timestamp_ntz'2025-03-09 03:30:00.000001' b, timestamp_ntz'1969-12-31 23:59:59.5' c")
    found = []
    for zone in ("America/Los_Angeles", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = df.select(D.whole_seconds_between("a", "b"), D.epoch_micros("c"), D.hour_start("b").cast("string"), D.from_epoch_micros(D.epoch_micros("a")) == F.col("a"))
        found.append(tuple(row.first()))
    assert found == [(3600, -500_000, "2025-03-09 03:00:00", True)] * 2


def test_new_rows_are_found_in_one_shuffle(spark):
    stored = spark.createDataFrame([("2025-01-01 10:00:00", "a", 1), ("2025-01-01 10:00:00", None, 2)], "t string, k string, v int")
    batch = spark.createDataFrame(
        [("2025-01-01 10:00:00", "a", 3, 1), ("2025-01-01 10:00:00", None, 4, 2), ("2025-01-02 10:00:00", "a", 5, 4), ("2025-01-02 10:00:00", "a", 6, 3)],
        "t string, k string, v int, rid long",
    )
    dated = lambda df: df.withColumn("t", F.col("t").cast("timestamp_ntz")).withColumn("day", F.to_date("t"))
    given = (dated(stored), dated(batch), ["t", "k"], [F.col("rid")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for found, expected in (
            (new_keys_only(*given, row_id="rid", by_day="t"), [4, 6]),
            (new_keys_only(*given, null_safe=True, by_day="t"), [6]),
            (insert_if_absent_within("day", *given, row_id="rid"), [1, 2, 4, 6]),
        ):
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange") == 1 and "Join" not in plan
            assert sorted(r.v for r in found.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tasks_that_look_for_new_rows_do_not_grow_with_the_tables(spark, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 50, raising=False)
    dated = spark.range(2000).select(F.expr("timestamp_ntz'2025-01-01 10:00:00' + make_dt_interval(id % 500)").alias("t"), F.col("id").alias("rid"))
    batch = dated.withColumn("day", F.to_date("t"))
    given = (batch.where("rid < 100"), batch, ["t", "rid"], [F.col("rid")])
    for found, rows in (
        (new_keys_only(*given, row_id="rid", by_day="t"), 1900),
        (new_keys_only(*given, row_id="rid", by_day="t", prune=True), 1900),
        (insert_if_absent_within("day", *given, row_id="rid"), 2000),
    ):
        sizes = found.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in sizes) == rows
        assert max(r["count"] for r in sizes) < 200  # the session's 8 shuffle partitions would hold about 250 each


def test_inserting_with_and_without_doubtful_rows_takes_one_shuffle(spark):
    target = spark.createDataFrame([("d", "stored", 1), ("d", "stored", 2)], "day string, k string, v int")
    batch = spark.createDataFrame(
        [
            ("d", "stored", 3, 1, False), ("d", "both", 4, 2, False), ("d", "both", 5, 3, True), ("d", "repeated", 6, 4, True),
            ("d", "repeated", 7, 5, False), ("d", "gone", 8, 6, True), ("d", None, 9, 7, True), ("d", None, 10, 8, False),
        ],
        "day string, k string, v int, rid long, doubtful boolean",
    )
    order = [F.col("rid")]
    found = insert_with_and_without("day", target, batch, ["k"], order, "rid", "doubtful")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    values = lambda df: sorted(r.v for r in df.collect())
    assert values(found.where("with_doubtful")) == values(insert_if_absent_within("day", target, batch, ["k"], order, "rid")) == [1, 2, 4, 6, 8, 9, 10]
    sound = batch.where("not doubtful")
    assert values(found.where("without_doubtful")) == values(insert_if_absent_within("day", target, sound, ["k"], order, "rid")) == [1, 2, 4, 7, 10]
