"""Taking rows out of every table: one customer's, on request, or those of faulty deliveries."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.plans import loads, report
from weekwise.schemas import AGENT_LOC
from weekwise.sources.tables import read_path, write_snapshot

JOB_OWNERS = ("raw_agent_events", "agent_events_clean", "event_drops")  # tables that name a job's account


def names_account(account_id: Column | str, account: str) -> Column:
    """Whether an id's first run of digits is ``account``, leading zeros aside; FALSE for NULL."""
    return F.coalesce(F.ltrim(F.regexp_extract(account_id, "[0-9]+", 0), F.lit("0")) == account.lstrip("0"), F.lit(False))


def job_key(job_id: Column | str) -> Column:
    """A job id with ASCII letters in lower case."""
    return F.translate(job_id, string.ascii_uppercase, string.ascii_lowercase)


def account_jobs(tables: dict[str, DataFrame], account: str) -> DataFrame:
    """The ``job_key`` of each job of which more than half of the rows with an account name ``account``."""
    rows = [tables[t].where("job_id is not null and account_id is not null").select(job_key("job_id").alias("job"), "account_id") for t in JOB_OWNERS]
    named = F.count_if(names_account("account_id", account))
    return rows[0].union(rows[1]).union(rows[2]).groupBy("job").agg((named * 2 > F.count(F.lit(1))).alias("own")).where("own").select("job")


def erase_account(tables: dict[str, DataFrame], account: str, out_dir: str) -> DataFrame:
    """Write every table anew below ``out_dir`` without the rows of ``account``, and report what went from each.

    A row goes if it names the account, or if it names none and its job is the account's. Other rows stay as they are, repeats included.
    """
    spark = next(iter(tables.values())).sparkSession
    jobs = account_jobs(tables, account).checkpoint()
    counts = []
    for name, df in tables.items():
        given = F.col("account_id") if "account_id" in df.columns else F.lit(None).cast("string")
        # Rows that name an account, or no job, needn't meet the jobs; so none of these pile up in one task.
        unnamed = given.isNull() & F.col("job_id").isNotNull()
        kept = df.where(~unnamed & ~names_account(given, account))
        nameless = df.where(unnamed).withColumn("job_key_", job_key("job_id"))
        kept = kept.unionByName(nameless.join(jobs, F.col("job_key_") == F.col("job"), "left_anti").drop("job_key_"))
        written = write_snapshot(kept, f"{out_dir}/{name}", df.schema)
        counts.append((name, df.count(), written.count()))
    report_rows = spark.createDataFrame(counts, "table_name string, rows_before long, kept_rows long")
    return report_rows.select("table_name", "rows_before", (F.col("rows_before") - F.col("kept_rows")).alias("erased_rows"), "kept_rows")


def delivered_between(source_file: Column | str, first: str, last: str) -> Column:
    """Whether a file's path has a day from ``first`` to ``last`` right after its first ``dt=``; FALSE for NULL."""
    day = F.regexp_extract(source_file, r"^(?:(?!dt=)[\s\S])*dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.coalesce(day.between(first, last), F.lit(False))


def withdraw_deliveries(
    cal: DataFrame, tables: dict[str, DataFrame], first: str, last: str, out_dir: str, as_of: str, min_week_id: int
) -> DataFrame:
    """Take the deliveries of some days out of the landed tables, rebuild what used them, and return the figures of the review that change.

    Below ``out_dir`` are then the landed tables without these rows, the rows themselves in ``withdrawn_`` tables, and the rebuilt state tables.
    An event that a sound delivery repeats still counts, and a meter goes back to its newest sound reading.
    """
    spark = cal.sparkSession
    faulty, sound = delivered_between("source_file", first, last), {}
    for name in ("raw_agent_events", "raw_agent_loc"):
        raw = tables[name]
        write_snapshot(raw.where(faulty), f"{out_dir}/withdrawn_{name}", raw.schema)
        sound[name] = write_snapshot(raw.where(~faulty), f"{out_dir}/{name}", raw.schema)

    all_events, sound_events = loads.load_events_without(
        tables["agent_events_clean"], tables["raw_agent_events"], faulty, f"{out_dir}/before/events_before_and_after", f"{out_dir}/agent_events_clean"
    )
    all_loc = loads.load_loc(tables["agent_loc"], tables["raw_agent_loc"])
    sound_loc = write_snapshot(loads.load_loc(tables["agent_loc"], sound["raw_agent_loc"]), f"{out_dir}/agent_loc", AGENT_LOC, cluster_by=("job_id",))

    def review(events: DataFrame, loc: DataFrame, folder: str) -> DataFrame:
        found = report.wbr_report(cal, events, loc, as_of, min_week_id, year_basis="week").select("week_id", "metric_type", "t1w", "ytd")
        found.write.parquet(f"{folder}/wbr_report")
        return read_path(spark, f"{folder}/wbr_report", found.schema)

    before = review(all_events, all_loc, f"{out_dir}/before")
    after = review(sound_events, sound_loc, out_dir)
    named = lambda df, when: df.select("week_id", "metric_type", F.col("t1w").alias(f"t1w_{when}"), F.col("ytd").alias(f"ytd_{when}"))
    both = named(before, "before").join(named(after, "after"), ["week_id", "metric_type"], "full_outer")
    same = F.col("t1w_before").eqNullSafe(F.col("t1w_after")) & F.col("ytd_before").eqNullSafe(F.col("ytd_after"))
    return both.where(~same).select("week_id", "metric_type", "t1w_before", "t1w_after", "ytd_before", "ytd_after")
