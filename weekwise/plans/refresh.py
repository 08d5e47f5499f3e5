"""The nightly end-to-end refresh of the weekly business review.

Loads landed events and readings into new snapshots of the two state tables,
creates the calendar table if it is missing, and writes the review computed on
the new snapshots. Each output is a new folder under the run folder; the
inputs are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.plans import calendar as cal_plan
from weekwise.plans import loads, report
from weekwise.schemas import AGENT_LOC, DIM_CALENDAR, WBR_REPORT
from weekwise.sources.tables import read_path, table_exists, write_snapshot


def ensure_calendar(spark: SparkSession, path: str) -> DataFrame:
    """The calendar table at ``path``, written first if it does not exist yet."""
    if table_exists(spark, path):
        return read_path(spark, path, DIM_CALENDAR)
    return write_snapshot(cal_plan.build_calendar(spark).orderBy("full_date").coalesce(1), path, DIM_CALENDAR)


def refresh(
    spark: SparkSession,
    raw_events: DataFrame,
    events: DataFrame,
    raw_loc: DataFrame,
    loc: DataFrame,
    out_dir: str,
    as_of: str | None = None,
    min_week_id: int = 202401,
    calendar_path: str | None = None,
    events_path: str | None = None,
) -> DataFrame:
    """Run the refresh into ``out_dir`` and return the written review.

    With the ``events_path`` of an earlier refresh, that table grows by the new rows instead of being written anew.
    """
    new_events = loads.load_events_by_day(events, raw_events, events_path or f"{out_dir}/agent_events_clean")
    new_loc = write_snapshot(loads.load_loc(loc, raw_loc), f"{out_dir}/agent_loc", AGENT_LOC, cluster_by=("job_id",))
    cal = ensure_calendar(spark, calendar_path or f"{out_dir}/dim_calendar")
    review = report.wbr_report(cal, new_events, new_loc, as_of, min_week_id)
    return write_snapshot(review.coalesce(1), f"{out_dir}/wbr_report", WBR_REPORT).orderBy(
        F.desc("week_id"), "metric_type"
    )
