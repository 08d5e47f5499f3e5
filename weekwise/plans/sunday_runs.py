"""The weekly run from delivered files to the review, each run starting from the tables that the last one left.

A run lands the files delivered before its Sunday, applies the rows that no earlier run applied to both state tables, and computes the
review. It writes only to folders of its own and is recorded once all of them are complete; a stopped run starts over and replaces them, and a recorded
run isn't repeated. The tables are the given ones together with the folders of the recorded runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwise.operators.merge import new_keys_only
from weekwise.plans import refresh, report
from weekwise.plans.loads import CLEAN_COLUMNS, clean_event_rows, load_loc
from weekwise.schemas import AGENT_EVENTS_CLEAN, AGENT_LOC, EVENT_KEY, QUARANTINE, RAW_AGENT_EVENTS, RAW_AGENT_LOC, RESTATEMENT, columns
from weekwise.sources import landing
from weekwise.sources.tables import append, ensure_table, read_path

RUNS = columns("as_of date, last_event_id bigint, last_loc_id bigint")


def delivered_before(source_file: Column, day: date) -> Column:
    """Whether a file's name has a date (``dt=YYYY-MM-DD``) before ``day``, or none that exists."""
    dated = F.regexp_extract(source_file, r"dt=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    return F.coalesce(dated < F.lit(day), F.lit(True))


def _written(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def sunday_run(spark: SparkSession, tables: dict[str, DataFrame], state_dir: str, day: date, min_week_id: int) -> None:
    """Do the run of one Sunday unless it is recorded. ``tables`` are the given tables by name."""
    runs = ensure_table(spark, f"{state_dir}/runs", RUNS)
    done = sorted(runs.collect(), key=lambda r: r.as_of)
    if any(r.as_of == day for r in done):
        return
    own = f"{state_dir}/as_of={day}"

    def with_earlier(given: DataFrame, name: str, schema) -> DataFrame:
        for r in done:
            given = given.unionByName(read_path(spark, f"{state_dir}/as_of={r.as_of}/{name}", schema))
        return given

    quarantined = with_earlier(spark.createDataFrame([], QUARANTINE), "quarantine", QUARANTINE)
    stamp, top, landed, bad = datetime(day.year, day.month, day.day), {}, {}, []
    feeds = (
        ("event_drops", "raw_agent_events", RAW_AGENT_EVENTS, "raw_event_id", landing.classify_event_lines, landing.land_event_lines),
        ("loc_drops", "raw_agent_loc", RAW_AGENT_LOC, "raw_loc_id", landing.classify_loc_lines, landing.land_loc_lines),
    )
    for drops, name, schema, row_id, classify, land in feeds:
        before = with_earlier(tables[name].select(*schema.fieldNames()), name, schema)
        known = before.select("source_file").union(quarantined.where(F.col("feed") == drops).select("source_file"))
        lines = classify(tables[drops].where(delivered_before(F.col("source_file"), day)), known)
        bad.append(landing.quarantine(lines, drops))
        _written(land(lines, landing.next_id(before, row_id), stamp), f"{own}/{name}")
        landed[name] = before.unionByName(read_path(spark, f"{own}/{name}", schema))
        top[name] = landing.next_id(landed[name], row_id) - 1
    _written(bad[0].unionByName(bad[1]), f"{own}/quarantine")

    new_events = landed["raw_agent_events"].where(F.col("raw_event_id") > (done[-1].last_event_id if done else -1))
    new_loc = landed["raw_agent_loc"].where(F.col("raw_loc_id") > (done[-1].last_loc_id if done else -1))
    events = with_earlier(tables["agent_events_clean"].select(*CLEAN_COLUMNS), "agent_events_clean", AGENT_EVENTS_CLEAN)
    added = new_keys_only(
        events, clean_event_rows(new_events), list(EVENT_KEY), [F.col("raw_event_id")], row_id="raw_event_id", by_day="event_timestamp", prune=bool(done)
    )
    _written(added.select(*CLEAN_COLUMNS), f"{own}/agent_events_clean")
    amounts = read_path(spark, f"{state_dir}/as_of={done[-1].as_of}/agent_loc", AGENT_LOC) if done else tables["agent_loc"]
    _written(load_loc(amounts, new_loc), f"{own}/agent_loc")

    cal = refresh.ensure_calendar(spark, f"{state_dir}/dim_calendar")
    events = events.unionByName(read_path(spark, f"{own}/agent_events_clean", AGENT_EVENTS_CLEAN))
    review = report.wbr_report(cal, events, read_path(spark, f"{own}/agent_loc", AGENT_LOC), str(day), min_week_id)
    _written(review.select(F.lit(day).alias("as_of"), "*").coalesce(1), f"{own}/wbr_report")
    append(spark.createDataFrame([(day, top["raw_agent_events"], top["raw_agent_loc"])], RUNS), f"{state_dir}/runs", RUNS)


def sunday_runs(spark: SparkSession, tables: dict[str, DataFrame], state_dir: str, days: Sequence[date], min_week_id: int = 202401) -> DataFrame:
    """Do the runs of ``days`` in order and return all their reports."""
    for day in days:
        sunday_run(spark, tables, state_dir, day, min_week_id)
    reports = [read_path(spark, f"{state_dir}/as_of={day}/wbr_report", RESTATEMENT) for day in days]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
