"""Runnable tasks: each reads the tables of a data folder and returns its result.

Every task has the signature ``task(spark, data_dir) -> DataFrame``. Tasks that
maintain state (loads, layout rewrites, landing) write new snapshot folders below
the session's ``spark.checkpoint.dir`` and return the written table read back.
Run one from the command line with ``python -m weekwise TASK DATA_DIR``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from weekwise.plans import calendar as cal_plan
from weekwise.plans import account_ids, accounts, audits, error_clusters, errors, failures, incidents, job_tables, jobs, layout, loads, meters, report, sketches
from weekwise.plans import incremental, landing_jobs, models, refresh, removal, restatement, shifts, sunday_runs
from weekwise.sources import landing
from weekwise.schemas import AGENT_LOC
from weekwise.sources.tables import new_run_dir, read_table, write_snapshot

# Reporting cut-off and first reporting week of the bundled tables' reviews.
REPORT_AS_OF = "2026-02-01"
MIN_WEEK_ID = 202401


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _calendar(spark: SparkSession) -> DataFrame:
    return cal_plan.build_calendar(spark)


# --- loads -----------------------------------------------------------------


def clean_events(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load landed events into the cleaned event table, a new one or the one that an earlier run keeps in ``state_dir``."""
    raw, existing = _tables(spark, data_dir, "raw_agent_events", "agent_events_clean")
    return loads.load_events_by_day(existing, raw, f"{state_dir or new_run_dir(spark, 'clean_events')}/agent_events_clean")


def clean_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event load with trimmed flags, a never-NULL error flag and NULL-safe keys."""
    raw, existing = _tables(spark, data_dir, "raw_agent_events", "agent_events_clean")
    return loads.load_events(existing, raw, strict=True)


def latest_loc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newest reading per job and type into the latest-amount table, as a new snapshot."""
    raw, existing = _tables(spark, data_dir, "raw_agent_loc", "agent_loc")
    out = loads.load_loc(existing, raw)
    return write_snapshot(out, new_run_dir(spark, "agent_loc"), AGENT_LOC, cluster_by=("job_id",))


def upsert_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The meter upsert with the recency check: older readings never overwrite."""
    raw, existing = _tables(spark, data_dir, "raw_agent_loc", "agent_loc")
    return loads.load_loc(existing, raw, newer_only=True)


def latest_reading_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reading per job and cleaned agent type, straight from the landed readings."""
    (raw,) = _tables(spark, data_dir, "raw_agent_loc")
    return loads.latest_readings(raw).select(
        "raw_loc_id", "job_id", "agent_id", "agent_type", "metered_amount", "event_timestamp"
    )


# --- weekly review -----------------------------------------------------------


def weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    events, loc = _tables(spark, data_dir, "agent_events_clean", "agent_loc")
    return report.weekly_metrics(_calendar(spark), events, loc, REPORT_AS_OF, MIN_WEEK_ID)


def weekly_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.weekly_comparisons(weekly_metrics(spark, data_dir))


def wbr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly business review in long form."""
    events, loc = _tables(spark, data_dir, "agent_events_clean", "agent_loc")
    return report.wbr_report(_calendar(spark), events, loc, REPORT_AS_OF, MIN_WEEK_ID)


def wbr_report_week_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review with series years taken from each week's Sunday."""
    events, loc = _tables(spark, data_dir, "agent_events_clean", "agent_loc")
    return report.wbr_report(_calendar(spark), events, loc, REPORT_AS_OF, MIN_WEEK_ID, year_basis="week")


def wbr_by_agent_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review computed separately for each stored agent type of the events."""
    events, loc = _tables(spark, data_dir, "agent_events_clean", "agent_loc")
    return report.wbr_report(_calendar(spark), events, loc, REPORT_AS_OF, MIN_WEEK_ID, by=["agent_type"])


def weekly_jobs_started(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs started per completed week and the change against the previous week."""
    from weekwise.operators.compare import pct_vs_prior, series_window

    weekly = weekly_metrics(spark, data_dir)
    return weekly.select(
        "week_id",
        "year",
        "jobs_started",
        pct_vs_prior("jobs_started", series_window()).alias("jobs_started_pct"),
    )


def loc_by_reading_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformed lines of code counted once per latest-amount row, in the week of its own date."""
    (loc,) = _tables(spark, data_dir, "agent_loc")
    return report.loc_by_reading_week(_calendar(spark), loc, REPORT_AS_OF, MIN_WEEK_ID)


def calendar_table(spark: SparkSession) -> DataFrame:
    """The default 2020-2035 reporting calendar."""
    return _calendar(spark)


# --- audits of the landed tables ---------------------------------------------


def status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = _tables(spark, data_dir, "raw_agent_events")
    return audits.status_spellings(raw)


def agent_type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, rloc = _tables(spark, data_dir, "raw_agent_events", "raw_agent_loc")
    return audits.agent_type_spellings(raw, rloc)


def event_name_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = _tables(spark, data_dir, "raw_agent_events")
    return audits.event_name_flags(raw)


def error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = _tables(spark, data_dir, "raw_agent_events")
    return audits.error_classes(raw)


def raw_event_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = _tables(spark, data_dir, "raw_agent_events")
    return audits.raw_event_violations(raw)


def raw_loc_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = _tables(spark, data_dir, "raw_agent_loc")
    return audits.raw_loc_violations(raw)


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = _tables(spark, data_dir, "raw_agent_events")
    return audits.duplicate_delivery_audit(raw)


def late_arrival_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = _tables(spark, data_dir, "raw_agent_events")
    return audits.late_arrival_weekly(_calendar(spark), raw)


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    rloc, raw, clean = _tables(spark, data_dir, "raw_agent_loc", "raw_agent_events", "agent_events_clean")
    return audits.orphan_readings(rloc, raw, clean)


# --- accounts and activity ---------------------------------------------------


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_events_clean")


def account_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_weekly_activity(_calendar(spark), _events(spark, data_dir))


def account_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_concentration(_calendar(spark), _events(spark, data_dir))


def new_accounts_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.new_accounts_weekly(_calendar(spark), _events(spark, data_dir), REPORT_AS_OF, MIN_WEEK_ID)


def account_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_retention_cohorts(_calendar(spark), _events(spark, data_dir), REPORT_AS_OF, MIN_WEEK_ID)


def account_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_streaks(_calendar(spark), _events(spark, data_dir), REPORT_AS_OF)


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.daily_event_counts(_calendar(spark), _events(spark, data_dir), "2024-01-01", "2026-01-31")


def weekend_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.weekend_share_weekly(_calendar(spark), _events(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.monthly_kpis(_events(spark, data_dir), "2024-01-01", "2026-01-01")


def wbr_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.wbr_year_over_year(_calendar(spark), _events(spark, data_dir), REPORT_AS_OF, MIN_WEEK_ID)


def last_4_weeks_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.last_4_weeks_kpis(_calendar(spark), _events(spark, data_dir), REPORT_AS_OF, MIN_WEEK_ID)


def top_accounts_by_loc(spark: SparkSession, data_dir: str) -> DataFrame:
    events, loc = _tables(spark, data_dir, "agent_events_clean", "agent_loc")
    return accounts.top_accounts_by_loc(events, loc)


# --- jobs and agents ---------------------------------------------------------


def job_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.job_lifecycle(_events(spark, data_dir))


def job_duration_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.job_duration_weekly(_calendar(spark), _events(spark, data_dir))


def job_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.job_duration_quantiles_approx(_calendar(spark), _events(spark, data_dir))


def stuck_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stuck_jobs(_events(spark, data_dir), REPORT_AS_OF)


def agent_type_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.agent_type_paths(_events(spark, data_dir))


def agent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.agent_sessions(_events(spark, data_dir))


def agent_utilization_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.agent_utilization_weekly(_calendar(spark), _events(spark, data_dir))


def events_with_loc(spark: SparkSession, data_dir: str) -> DataFrame:
    events, loc = _tables(spark, data_dir, "agent_events_clean", "agent_loc")
    return jobs.events_with_loc(events, loc)


# --- errors ----------------------------------------------------------------


def error_rate_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.error_rate_weekly(_calendar(spark), _events(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.error_signatures(_events(spark, data_dir))


def error_text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.error_text_clusters(_events(spark, data_dir))


# --- meters ----------------------------------------------------------------


def meter_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = _tables(spark, data_dir, "raw_agent_loc")
    return meters.meter_increments(raw)


def meter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = _tables(spark, data_dir, "raw_agent_loc")
    return meters.meter_regressions(raw)


def loc_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = _tables(spark, data_dir, "raw_agent_loc")
    return meters.loc_quantiles_approx(raw)


# --- approximate dashboards ----------------------------------------------------


def weekly_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.weekly_distinct_approx(_calendar(spark), _events(spark, data_dir), REPORT_AS_OF, MIN_WEEK_ID)


def heavy_hitter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    (raw,) = _tables(spark, data_dir, "raw_agent_events")
    return sketches.heavy_hitter_accounts(raw)


# --- landing file drops ----------------------------------------------------------


def ingest_event_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Land the event file drops; write landed rows and quarantined lines; return the landed rows."""
    drops, raw = _tables(spark, data_dir, "event_drops", "raw_agent_events")
    return landing_jobs.ingest_events(drops, raw, state_dir or new_run_dir(spark, "ingest_event_files"))


def ingest_loc_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Land the meter file drops; write landed rows and quarantined lines; return the landed rows."""
    drops, raw = _tables(spark, data_dir, "loc_drops", "raw_agent_loc")
    return landing_jobs.ingest_loc(drops, raw, state_dir or new_run_dir(spark, "ingest_loc_files"))


def drop_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    edrops, eraw, ldrops, lraw = _tables(spark, data_dir, "event_drops", "raw_agent_events", "loc_drops", "raw_agent_loc")
    return landing.quarantine_summary(
        landing.quarantine(landing.classify_event_lines(edrops, eraw), "event_drops"),
        landing.quarantine(landing.classify_loc_lines(ldrops, lraw), "loc_drops"),
    )


def events_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the cleaned events partitioned by day and clustered by job; return the table read back."""
    return layout.write_event_layout(_events(spark, data_dir), new_run_dir(spark, "events_layout"))


# --- incremental loads and refresh -------------------------------------------------


def clean_events_incremental(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load landed events one ingestion day at a time into a resumable state folder."""
    raw, existing = _tables(spark, data_dir, "raw_agent_events", "agent_events_clean")
    return incremental.load_events_incremental(existing, raw, state_dir or new_run_dir(spark, "clean_events_incremental"))


def latest_loc_incremental(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Upsert meter readings one ingestion day at a time into a resumable state folder."""
    raw, existing = _tables(spark, data_dir, "raw_agent_loc", "agent_loc")
    return incremental.load_loc_incremental(existing, raw, state_dir or new_run_dir(spark, "latest_loc_incremental"))


def wbr_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly refresh: load both state tables, ensure the calendar, write and return the review."""
    raw, events, rloc, loc = _tables(spark, data_dir, "raw_agent_events", "agent_events_clean", "raw_agent_loc", "agent_loc")
    return refresh.refresh(spark, raw, events, rloc, loc, new_run_dir(spark, "wbr_refresh"), REPORT_AS_OF, MIN_WEEK_ID)


# --- models and forecasts ----------------------------------------------------------


def job_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion probability of jobs starting July-November 2025, trained on earlier jobs."""
    (raw,) = _tables(spark, data_dir, "raw_agent_events")
    return models.job_completion_model(raw)


def account_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that held-out accounts are active in the four weeks after 2025-11-30."""
    (raw,) = _tables(spark, data_dir, "raw_agent_events")
    return models.account_churn_model(raw)


def weekly_kpi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-week-ahead forecasts of the weekly KPIs."""
    from weekwise.plans.accounts import day_weeks

    weeks = day_weeks(_calendar(spark)).select("week_id", "week_idx", "week_start_date").distinct()
    events, loc = _tables(spark, data_dir, "agent_events_clean", "agent_loc")
    weekly = report.weekly_metrics(_calendar(spark), events, loc, REPORT_AS_OF, MIN_WEEK_ID, year_basis="week")
    return models.kpi_forecast(weekly, weeks)


def restatement_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The review as published each Sunday from 2024-01-14 to the reporting cut-off, with late data restating weeks."""
    raw, clean, rloc, loc = _tables(spark, data_dir, "raw_agent_events", "agent_events_clean", "raw_agent_loc", "agent_loc")
    work = state_dir or new_run_dir(spark, "restatement_history")
    return restatement.restatement_run(_calendar(spark), raw, clean, rloc, loc, "2024-01-14", REPORT_AS_OF, work, MIN_WEEK_ID)


def loc_basis_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly LOC on the review's event basis beside the once-per-reading basis."""
    return report.loc_basis_gap(weekly_metrics(spark, data_dir), loc_by_reading_week(spark, data_dir))


def job_funnel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly job funnel: jobs by week of first event, created, started, completed, failed."""
    return jobs.job_funnel_weekly(_calendar(spark), _events(spark, data_dir))


def meter_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs with meter readings before their first or after their last cleaned event."""
    rloc, events = _tables(spark, data_dir, "raw_agent_loc", "agent_events_clean")
    return meters.meter_event_reconciliation(rloc, events)


def account_usage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage statement: lines of code that the meters counted for each account and agent type."""
    rloc, raw = _tables(spark, data_dir, "raw_agent_loc", "raw_agent_events")
    return accounts.account_usage_monthly(meters.meter_increments(rloc), raw)


def daily_job_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many jobs ran at once at most and for how long all jobs ran."""
    return jobs.daily_job_concurrency(cal_plan.date_series(spark, "2024-01-07", "2026-01-31"), _events(spark, data_dir))


def event_file_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event file from delivery through landing to the cleaned table."""
    return audits.event_file_trace(*_tables(spark, data_dir, "event_drops", "raw_agent_events", "agent_events_clean"))


def wbr_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts behind every week-over-week change of the review."""
    events, loc = _tables(spark, data_dir, "agent_events_clean", "agent_loc")
    return accounts.wbr_change_drivers(report.report_spine(_calendar(spark), REPORT_AS_OF, MIN_WEEK_ID, "week"), events, loc)


def weekly_kpi_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI forecast of the last eight completed weeks, held out from it, with its errors."""
    raw, clean, rloc, loc = _tables(spark, data_dir, "raw_agent_events", "agent_events_clean", "raw_agent_loc", "agent_loc")
    weeks = accounts.day_weeks(_calendar(spark)).select("week_id", "week_idx", "week_start_date").distinct()
    # The weekly metrics read the events twice, so what they need of the loaded ones is kept.
    events = loads.load_events(clean, raw).select("date_key", "job_id", "account_id", "is_job_start", "is_job_complete")
    events = write_snapshot(events, new_run_dir(spark, "weekly_kpi_forecast_backtest"), events.schema)
    weekly = report.weekly_metrics(_calendar(spark), events, loads.load_loc(loc, rloc), REPORT_AS_OF, MIN_WEEK_ID, year_basis="week")
    return models.kpi_forecast_backtest(weekly, weeks)


def sunday_runs_from_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The whole refresh from delivered files to the review on the four Sundays to the reporting cut-off."""
    names = ("event_drops", "loc_drops", "raw_agent_events", "raw_agent_loc", "agent_events_clean", "agent_loc")
    last = date.fromisoformat(REPORT_AS_OF)
    days = [last - timedelta(weeks=k) for k in (3, 2, 1, 0)]
    tables = dict(zip(names, _tables(spark, data_dir, *names)))
    return sunday_runs.sunday_runs(spark, tables, state_dir or new_run_dir(spark, "sunday_runs_from_files"), days, MIN_WEEK_ID)


def error_text_clusters_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """All error texts in clusters by kind of failure, scored against hand-sorted messages."""
    events, triage = _tables(spark, data_dir, "agent_events_clean", "error_triage")
    return error_clusters.error_text_clusters_scored(events, triage)


def job_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job's outcome beside its metered lines, from tables stored by job."""
    events, loc = _tables(spark, data_dir, "agent_events_clean", "agent_loc")
    return job_tables.job_ledger(job_tables.store_by_job(events, "agent_events"), job_tables.store_by_job(loc, "agent_loc"))


def active_accounts_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active accounts in the last 7 and 28 days and in the year so far, per day, from stored daily summaries."""
    summaries = sketches.daily_account_summaries(_events(spark, data_dir))
    path = new_run_dir(spark, "daily_account_summaries")
    summaries.write.parquet(path)
    return sketches.active_accounts(spark.read.schema(summaries.schema).parquet(path), cal_plan.date_series(spark, "2024-01-07", "2026-01-31"))


def event_loc_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed event with the transformed lines its job had metered by then."""
    return meters.event_loc_in_force(*_tables(spark, data_dir, "raw_agent_events", "raw_agent_loc"))


def _loaded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned events after loading what has landed."""
    raw, existing = _tables(spark, data_dir, "raw_agent_events", "agent_events_clean")
    return loads.load_events(existing, raw)


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which errors pile up, and the jobs that ran through them."""
    events = _loaded_events(spark, data_dir).select("job_id", "event_timestamp", "is_error", "is_job_start", "is_job_complete")
    return incidents.incident_impact(events.checkpoint(), "2024-01-07", REPORT_AS_OF)


def job_completion_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of job start, the share of jobs completed after each day, fair to jobs that are still open."""
    events = _loaded_events(spark, data_dir).select("job_id", "event_timestamp", "is_job_start", "is_job_complete")
    return jobs.job_completion_curves(_calendar(spark), events.checkpoint(), REPORT_AS_OF, MIN_WEEK_ID)


def account_id_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account id, damaged ones included, with the account it belongs to."""
    return account_ids.account_id_links(*_tables(spark, data_dir, "raw_agent_events"))


def account_activity_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose weekly number of jobs moved to a lastingly higher or lower level."""
    return shifts.account_activity_shifts(_loaded_events(spark, data_dir), "2024-01-07", 108)


def failure_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of events that often precede a failure, and how often completed jobs have them."""
    columns = ("job_id", "event_timestamp", "job_event_name", "is_error", "is_job_start", "is_job_complete")
    return failures.failure_sequences(_loaded_events(spark, data_dir).select(*columns).checkpoint())


def account_erasure(spark: SparkSession, data_dir: str, account: str = "000318264507") -> DataFrame:
    """Write all tables without one customer account, and report what was erased from each."""
    names = ("raw_agent_events", "raw_agent_loc", "agent_events_clean", "agent_loc", "event_drops", "loc_drops")
    tables = dict(zip(names, _tables(spark, data_dir, *names)))
    return removal.erase_account(tables, account, new_run_dir(spark, "account_erasure"))


def faulty_delivery_withdrawal(spark: SparkSession, data_dir: str, first: str = "2025-11-09", last: str = "2025-11-15") -> DataFrame:
    """Take the deliveries of some days out of all tables, and return the figures of the weekly review that change."""
    names = ("raw_agent_events", "raw_agent_loc", "agent_events_clean", "agent_loc")
    tables, out = dict(zip(names, _tables(spark, data_dir, *names))), new_run_dir(spark, "faulty_delivery_withdrawal")
    return removal.withdraw_deliveries(_calendar(spark), tables, first, last, out, REPORT_AS_OF, MIN_WEEK_ID)
