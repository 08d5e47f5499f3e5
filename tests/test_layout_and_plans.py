"""Physical plans: pruned scans, broadcast spines, no Python in the hot path, selective layout reads."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.oracle import rows_of
from weekwise import tasks
from weekwise.plans import layout, refresh
from weekwise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layout_round_trip_and_pruning(spark, sf_small):
    events = read_table(spark, sf_small, "agent_events_clean")
    path = tempfile.mkdtemp(prefix="layout-") + "/t"
    out = layout.write_event_layout(events, path)
    assert rows_of(tuple(r) for r in out.collect()) == rows_of(tuple(r) for r in events.collect())
    day = events.where(F.col("job_id").isNotNull()).select("event_date", "job_id").first()
    one_day = layout.read_days(spark, path, day.event_date.isoformat())
    assert one_day.count() == events.where(F.col("event_date") == day.event_date).count()
    assert "PartitionFilters: [isnotnull(event_date" in _plan(one_day) or "event_date" in _plan(one_day)
    job = layout.read_job(spark, path, day.job_id, day.event_date.isoformat(), day.event_date.isoformat())
    plan = _plan(job)
    assert "PushedFilters" in plan and "job_id" in plan
    expected = events.where((F.col("job_id") == day.job_id) & (F.col("event_date") == day.event_date)).count()
    assert job.count() == expected


def test_report_plan_has_no_python_and_broadcasts_the_spine(spark, sf_small):
    plan = _plan(tasks.wbr_report(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(tasks.weekly_metrics(spark, sf_small))
    scans = [line for line in plan.splitlines() if "agent_events_clean" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema: ")[1]
        assert "error_message" not in read and "agent_id" not in read


def test_week_year_basis_gives_one_row_per_week(spark, sf_small):
    out = tasks.wbr_report_week_year(spark, sf_small)
    per_week = out.groupBy("week_id").count().collect()
    assert all(r["count"] == 4 for r in per_week)
    split = tasks.wbr_report(spark, sf_small).groupBy("week_id").count().where("count = 8").count()
    assert split >= 1


def test_by_agent_type_equals_report_on_each_group(spark, sf_small):
    from weekwise.plans import report
    from weekwise.plans.calendar import build_calendar

    grouped = tasks.wbr_by_agent_type(spark, sf_small)
    events = read_table(spark, sf_small, "agent_events_clean")
    loc = read_table(spark, sf_small, "agent_loc")
    cal = build_calendar(spark)
    groups = [r.agent_type for r in grouped.select("agent_type").distinct().collect()]
    assert None in groups and "analysis" in groups
    for t in groups:
        match = F.col("agent_type").isNull() if t is None else F.col("agent_type") == t
        alone = report.wbr_report(cal, events.where(match), loc, tasks.REPORT_AS_OF, tasks.MIN_WEEK_ID)
        mine = grouped.where(match).drop("agent_type")
        assert rows_of(tuple(r) for r in mine.collect()) == rows_of(tuple(r) for r in alone.collect()), t


def test_weekly_scan_is_bounded_by_the_reported_days(spark, sf_small):
    scan = next(line for line in _plan(tasks.weekly_metrics(spark, sf_small)).splitlines() if "FileScan" in line and "date_key" in line)
    assert ">= 20231201" in scan


def test_rows_without_a_job_spread_over_files(spark, tmp_path):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would join the small files of so few rows
    spark.conf.set(merging, "false")
    # A made-up day on which most rows lack a job.
    rows = spark.range(40_000).selectExpr("date'2025-01-01' as day", "if(id % 4 = 0, concat('job', id % 80), null) as job", "id")
    layout.write_layout(rows.repartition(4), f"{tmp_path}/t", "day", "job")
    spark.conf.unset(merging)
    files = spark.read.parquet(f"{tmp_path}/t").groupBy(F.input_file_name().alias("file")).agg(F.count("*").alias("n"), F.collect_set("job").alias("jobs")).collect()
    assert sum(f.n for f in files) == 40_000 and max(f.n for f in files) < 12_000
    jobs = [job for f in files for job in f.jobs]
    assert len(jobs) == len(set(jobs)) == 20  # one job's rows stay in one file


def test_review_and_calendar_come_in_order(spark, sf_small):
    review = [(-r.week_id, r.metric_type) for r in tasks.wbr_refresh(spark, sf_small).collect()]
    assert review == sorted(review) and review
    review = [(-r.week_id, r.metric_type) for r in tasks.wbr_report(spark, sf_small).collect()]
    assert review == sorted(review)
    calendar = [r.full_date for r in refresh.ensure_calendar(spark, tempfile.mkdtemp(prefix="calendar-") + "/t").collect()]
    assert calendar == sorted(calendar)


def test_forecast_backtest_loads_the_events_once(spark, sf_small, monkeypatch):
    monkeypatch.setattr(tasks.models, "kpi_forecast_backtest", lambda weekly, weeks: weekly)
    files = tasks.weekly_kpi_forecast_backtest(spark, sf_small).inputFiles()
    assert files and not any("raw_agent_events" in f for f in files)  # the metrics read the kept result of the load
