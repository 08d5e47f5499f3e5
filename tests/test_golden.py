"""Hand-derived cases for the load, calendar, window and report semantics."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tests import rows as R
from weekwise.operators import compare as C
from weekwise.plans import calendar as cal_plan
from weekwise.plans import loads, report


def _dec(s):
    return None if s is None else Decimal(s)


def test_event_cleaning(spark):
    raw = R.raw_events(spark, R.G1)
    out = loads.load_events(R.empty_clean(spark), raw)
    got = [
        (r.job_status, r.agent_type, r.job_event_name, r.date_key, r.is_job_start, r.is_job_complete, r.is_error)
        for r in out.collect()
    ]
    expected = sorted(
        [
            ("created", "transformation", "job created", 20240108, False, False, None),
            ("started", "transformation", "job_started", 20240108, True, False, None),
            ("stopped", "transformation", "completed", 20240115, False, True, None),
            ("stop", "analysis", "started", 20240109, False, False, True),
            (None, None, None, 20240113, None, None, True),
        ],
        key=lambda t: tuple("" if v is None else str(v) for v in t),
    )
    assert sorted(got, key=lambda t: tuple("" if v is None else str(v) for v in t)) == expected
    # The surviving started row is the lowest id of the repeat: it has no error.
    started = [r for r in out.collect() if r.job_event_name == "job_started"]
    assert started[0].error_message is None


def test_reload_adds_only_null_keyed_rows(spark):
    raw = R.raw_events(spark, R.G1)
    once = loads.load_events(R.empty_clean(spark), raw)
    assert loads.load_events(once, raw).count() == 6
    strict_once = loads.load_events(R.empty_clean(spark), raw, strict=True)
    assert loads.load_events(strict_once, raw, strict=True).count() == strict_once.count() == 5


def test_latest_reading_and_upsert(spark):
    first = loads.load_loc(R.empty_loc(spark), R.raw_loc(spark, R.G2))
    got = sorted((r.job_id, r.agent_id, r.agent_type, r.metered_amount) for r in first.collect())
    assert got == [("j1", "a2", "transformation", 2500), ("j2", "a2", "analysis", 700), ("j4", "a5", "transformation", 20)]
    second = R.raw_loc(spark, [(7, "j1", "a9", "transformation", 900, "2024-01-01 00:00:00")])
    j1 = [r for r in loads.load_loc(first, second).collect() if r.job_id == "j1"]
    assert [(r.agent_id, r.metered_amount, r.event_date, r.date_key) for r in j1] == [("a2", 900, date(2024, 1, 1), 20240101)]
    kept = [r for r in loads.load_loc(first, second, newer_only=True).collect() if r.job_id == "j1"]
    assert [(r.agent_id, r.metered_amount) for r in kept] == [("a2", 2500)]


def test_calendar_rows(spark):
    cal = cal_plan.build_calendar(spark)
    assert cal.count() == 5844
    assert cal.select("week_id").distinct().count() == 836
    picks = {
        date(2020, 1, 1): ("Wednesday", 3, 201952, date(2019, 12, 29), None, None, None, date(2019, 12, 31)),
        date(2020, 1, 5): ("Sunday   ", 0, 202001, date(2020, 1, 5), 201952, None, None, date(2019, 12, 31)),
        date(2024, 1, 6): ("Saturday ", 6, 202353, date(2023, 12, 31), 202352, 202349, 202301, date(2023, 12, 31)),
        date(2024, 1, 7): ("Sunday   ", 0, 202401, date(2024, 1, 7), 202353, 202350, 202302, date(2023, 12, 31)),
        date(2024, 3, 31): ("Sunday   ", 0, 202413, date(2024, 3, 31), 202412, 202409, 202314, date(2024, 2, 29)),
        date(2025, 1, 1): ("Wednesday", 3, 202452, date(2024, 12, 29), 202451, 202448, 202353, date(2024, 12, 31)),
        date(2035, 12, 31): ("Monday   ", 1, 203552, date(2035, 12, 30), 203551, 203548, 203453, date(2035, 11, 30)),
    }
    rows = cal.where(F.col("full_date").isin(list(picks))).collect()
    for r in rows:
        assert (
            r.day_name,
            r.weekday,
            r.week_id,
            r.week_start_date,
            r.last_1_week_id,
            r.last_4_weeks_start_week_id,
            r.last_year_week_id,
            r.last_month_end_date,
        ) == picks[r.full_date]
    week53 = sorted(r.week_id for r in cal.where(F.col("week_id") % 100 == 53).select("week_id").distinct().collect())
    assert week53 == [202353, 202853, 203453]


def test_windows_across_new_year(spark):
    series = [(202449, 2024, 16), (202450, 2024, 17), (202451, 2024, 0), (202452, 2024, 3), (202452, 2025, 4),
              (202501, 2025, 10), (202502, 2025, 20), (202503, 2025, 15)]
    df = spark.createDataFrame(series, "week_id int, year int, v bigint")
    w = C.series_window()
    out = df.select(
        "week_id",
        "year",
        C.pct_vs_prior("v", w).alias("t1w_pct"),
        C.trailing_sum("v", w).alias("t4w"),
        C.trailing_pct("v", w).alias("t4w_pct"),
        C.to_date_sum("v", C.to_date_window()).alias("ytd"),
    ).orderBy("week_id", "year")
    expected = [
        (None, 16, None, 16), ("6.3", 33, None, 33), ("-100.0", 33, None, 33), (None, 36, None, 36),
        ("33.3", 24, "50.0", 4), ("150.0", 17, "-48.5", 14), ("100.0", 37, "12.1", 34), ("-25.0", 49, "36.1", 49),
    ]
    got = [(r.t1w_pct, r.t4w, r.t4w_pct, r.ytd) for r in out.collect()]
    assert got == [(_dec(a), b, _dec(c), d) for a, b, c, d in expected]


def test_rounding_edges(spark):
    df = spark.createDataFrame([(16, 15), (10_000_000_000, 10_004_999_999)], "prev bigint, cur bigint")
    from weekwise.functions.numbers import pct_change

    got = [r[0] for r in df.select(pct_change("cur", "prev")).collect()]
    assert got == [Decimal("-6.3"), Decimal("0.0")]


def test_whole_report(spark):
    events = loads.load_events(R.empty_clean(spark), R.raw_events(spark, R.G1))
    loc = loads.load_loc(R.empty_loc(spark), R.raw_loc(spark, R.G2))
    cal = cal_plan.build_calendar(spark)
    out = report.wbr_report(cal, events, loc, as_of="2024-01-28")
    got = {(r.week_id, r.metric_type): (r.t1w, r.t1w_pct, r.t4w, r.ytd) for r in out.collect()}
    expected = {
        (202403, "active_account"): ("0.0", "-100.0", None, "3.0"),
        (202403, "job_completed"): ("0.0", "-100.0", "1.0", "1.0"),
        (202403, "job_started"): ("0.0", None, "1.0", "1.0"),
        (202403, "loc"): ("0.0", "-100.0", "7.5", "7.5"),
        (202402, "active_account"): ("1.0", "-50.0", None, "3.0"),
        (202402, "job_completed"): ("1.0", None, "1.0", "1.0"),
        (202402, "job_started"): ("0.0", "-100.0", "1.0", "1.0"),
        (202402, "loc"): ("2.5", "-50.0", "7.5", "7.5"),
        (202401, "active_account"): ("2.0", None, None, "2.0"),
        (202401, "job_completed"): ("0.0", None, "0.0", "0.0"),
        (202401, "job_started"): ("1.0", None, "1.0", "1.0"),
        (202401, "loc"): ("5.0", None, "5.0", "5.0"),
    }
    assert got == {k: tuple(_dec(x) for x in v) for k, v in expected.items()}
    assert all(r.t4w_pct is None and r.ytd_pct is None for r in out.collect())
    assert {r.week_id for r in report.wbr_report(cal, events, loc, as_of="2024-01-27").collect()} == {202401, 202402}


def test_calendar_matches_reference_sql(spark):
    import duckdb

    from weekwise.plans.sql import reference_sql

    got = sorted(tuple(r) for r in cal_plan.build_calendar(spark).collect())
    want = sorted(tuple(r) for r in duckdb.connect().execute(reference_sql("dim_calendar")).fetchall())
    assert got == want


def test_lookbacks_by_window_equal_arithmetic(spark):
    cal = cal_plan.build_calendar(spark)
    days = cal.select("week_id", "week_start_date", "week_end_date")
    lagged = cal_plan.week_lookbacks(days)
    arith = cal.select(*lagged.columns).distinct()
    assert sorted(tuple(r) for r in lagged.collect()) == sorted(tuple(r) for r in arith.collect())
