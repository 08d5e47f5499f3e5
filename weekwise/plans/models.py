"""Predictive models on Spark ML: job completion, account activity, and KPI forecasts.

Features are built with DataFrame aggregations (never per-row Python) and the
classifiers are Spark ML pipelines (gradient-boosted trees for jobs, a
regularised logistic regression on log-scaled counts for accounts), trained and
scored as distributed jobs. Every feature uses only what was known at
prediction time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekwise.functions import dates as D
from weekwise.functions import text as T
from weekwise.functions.numbers import INT
from weekwise.plans.accounts import job_accounts
from weekwise.plans.loads import clean_event_rows

FAILED_NAME = "job_failed"


def _gbt(features: list[str], seed: int = 7, iters: int = 15, depth: int = 3) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=iters, maxDepth=depth, seed=seed, stepSize=0.1),
        ]
    )


def _log_linear(features: list[str], reg: float = 1.0) -> Pipeline:
    """Standardised logistic regression; counts are expected log-scaled already."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", regParam=reg),
        ]
    )


def _probability() -> Column:
    return vector_to_array("probability")[1].cast("double")


def _nz(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("double")


def account_history_before(events: DataFrame, points: DataFrame, account: str, day: str) -> DataFrame:
    """Per row of ``points`` (with ``account`` and a cut-off date ``day``), the account's activity on earlier days.

    Account events are first reduced to one row per (account, day) and the
    points to their distinct (account, day) pairs; running sums over the union
    give, for each such pair, the totals of all days strictly before it. The
    window per account therefore holds at most two rows per calendar day,
    however many events or jobs the account has, and the totals are joined back
    to the points on (account, day).
    """
    daily = (
        events.where(F.col(account).isNotNull())
        .groupBy(account, F.to_date("event_timestamp").alias(day))
        .agg(
            F.count(F.lit(1)).alias("d_events"),
            F.count_if(F.col("is_job_start")).alias("d_starts"),
            F.count_if(F.col("is_job_complete")).alias("d_completes"),
            F.count_if(F.col("is_error")).alias("d_errors"),
        )
        .withColumn("kind", F.lit(1))
    )
    marks = points.select(account, day).distinct().withColumn("kind", F.lit(0))
    rows = daily.unionByName(marks, allowMissingColumns=True)
    w = Window.partitionBy(account).orderBy(day, "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = rows.select(
        account,
        "kind",
        day,
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"acct_{c[2:]}") for c in ("d_events", "d_starts", "d_completes", "d_errors")],
        F.count(F.when(F.col("kind") == 1, 1)).over(w).alias("acct_days"),
        F.min(F.when(F.col("kind") == 1, F.col(day))).over(w).alias("acct_first_day"),
    ).where(F.col("kind") == 0).drop("kind")
    return points.select("job_id", account, day).join(totals, [account, day])


def job_completion_features(raw_events: DataFrame, horizon_minutes: int = 60) -> DataFrame:
    """One row per started job: label, first start, and features from its first hour and account history."""
    ev = clean_event_rows(raw_events)
    jobs = (
        ev.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.min(F.when(F.col("is_job_start"), F.col("event_timestamp"))).alias("first_start_at"),
            F.max(F.coalesce(F.col("is_job_complete"), F.lit(False))).alias("any_complete"),
        )
        .where(F.col("first_start_at").isNotNull())
    )
    end = F.col("first_start_at") + F.expr(f"INTERVAL {horizon_minutes} MINUTES")
    known = ev.join(jobs.select("job_id", "first_start_at"), "job_id").where(F.col("event_timestamp") <= end)
    acct = job_accounts(known)
    early = (
        known.where(
            (F.col("event_timestamp") >= F.col("first_start_at"))
            & ~F.coalesce(F.col("is_job_complete"), F.lit(False))
            & (F.coalesce(F.col("job_event_name"), F.lit("")) != FAILED_NAME)
        )
    )
    name = F.coalesce(F.col("job_event_name"), F.lit(""))
    mins = D.whole_seconds_between("first_start_at", "event_timestamp") / 60.0
    first_hour = early.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("h_events"),
        F.count_distinct("job_event_name").alias("h_names"),
        F.count_distinct("agent_type").alias("h_types"),
        F.count_distinct("agent_id").alias("h_agents"),
        F.count_if(F.col("is_error")).alias("h_errors"),
        F.count_if(T.contains_timeout(F.col("error_message"))).alias("h_timeouts"),
        F.count_if(name.contains("progress")).alias("h_progress"),
        F.count_if(name.contains("heartbeat")).alias("h_heartbeats"),
        F.count_if(name.contains("finished")).alias("h_finished_steps"),
        F.count_if(name.contains("started")).alias("h_started_steps"),
        F.count_if(F.col("job_status") == "running").alias("h_running"),
        F.count_if(F.col("job_status") == "stopped").alias("h_stopped"),
        F.count_if(F.col("job_status") == "stop").alias("h_stop"),
        F.count_if(F.col("is_job_start")).alias("h_starts"),
        F.max(mins).alias("h_last_min"),
        F.max(F.when(F.col("agent_type") == "transformation", 1).otherwise(0)).alias("h_transformation"),
        F.max(F.when(F.col("agent_type") == "analysis", 1).otherwise(0)).alias("h_analysis"),
        F.max(F.when(F.col("agent_type") == "documentation", 1).otherwise(0)).alias("h_documentation"),
    )
    base = jobs.join(acct, "job_id", "left").join(first_hour, "job_id", "left")
    points = base.select("job_id", "account_id", F.to_date("first_start_at").alias("day"))
    hist = account_history_before(ev, points.where(F.col("account_id").isNotNull()), "account_id", "day")
    out = base.join(hist.drop("day", "account_id"), "job_id", "left").select(
        "job_id",
        "first_start_at",
        F.col("any_complete").cast("double").alias("label"),
        F.hour("first_start_at").cast("double").alias("start_hour"),
        F.dayofweek("first_start_at").cast("double").alias("start_dow"),
        *[_nz(c).alias(c) for c in first_hour.columns if c != "job_id"],
        *[_nz(c).alias(c) for c in ("acct_events", "acct_starts", "acct_completes", "acct_errors", "acct_days")],
        F.coalesce(F.datediff(F.to_date("first_start_at"), F.col("acct_first_day")), F.lit(-1)).cast("double").alias("acct_age_days"),
        (F.col("acct_completes") / F.greatest(F.col("acct_starts"), F.lit(1))).cast("double").alias("acct_completion_ratio"),
    )
    return out.fillna(0.0, subset=["acct_completion_ratio"])


def job_completion_model(
    raw_events: DataFrame, train_before: str = "2025-07-01", test_from: str = "2025-07-01", test_until: str = "2025-12-01"
) -> DataFrame:
    """Probability that each test job completes, from its first hour and its account's history.

    Jobs whose first start is before ``train_before`` train a gradient-boosted
    tree classifier; jobs starting in [``test_from``, ``test_until``) are scored.
    The feature table is checkpointed to the shared folder once, so training
    passes and scoring reuse it instead of recomputing the joins.
    """
    feats = job_completion_features(raw_events).checkpoint()
    cols = [c for c in feats.columns if c not in ("job_id", "first_start_at", "label")]
    start = F.col("first_start_at")
    train = feats.where(start < F.lit(train_before).cast("timestamp_ntz"))
    test = feats.where((start >= F.lit(test_from).cast("timestamp_ntz")) & (start < F.lit(test_until).cast("timestamp_ntz")))
    model = _gbt(cols).fit(train)
    return model.transform(test).select("job_id", _probability().alias("p_complete"))


def account_activity_features(raw_events: DataFrame, cutoff: str, horizon_days: int = 28) -> DataFrame:
    """Per account active before ``cutoff``: label (active in the next ``horizon_days``) and history features."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    ev = raw_events.where(F.col("account_id").isNotNull())
    before = ev.where(F.col("event_timestamp") < cut)
    age = F.datediff(F.to_date(cut), F.to_date("event_timestamp"))
    name = F.lower(F.coalesce(F.col("job_event_name"), F.lit("")))
    feats = before.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min(age).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        F.count_if(age <= 7).alias("events_7d"),
        F.count_if(age <= 28).alias("events_28d"),
        F.count_if(age <= 91).alias("events_91d"),
        F.count_distinct(F.when(age <= 28, F.col("job_id"))).alias("jobs_28d"),
        F.count_distinct(F.when(age <= 91, F.col("job_id"))).alias("jobs_91d"),
        F.count_distinct(F.when(age <= 84, F.floor(age / 7))).alias("active_weeks_12"),
        F.count_distinct(F.when(age <= 28, F.to_date("event_timestamp"))).alias("active_days_28d"),
        F.count_distinct("job_id").alias("jobs"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.count_if(name.contains("complete") | name.contains("finished")).alias("completions"),
        F.count_distinct("agent_id").alias("agents"),
    )
    future = (
        ev.where((F.col("event_timestamp") >= cut) & (F.col("event_timestamp") < cut + F.expr(f"INTERVAL {horizon_days} DAYS")))
        .select("account_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    out = feats.join(future, "account_id", "left").fillna(0.0, subset=["label"])
    return out.select(
        "account_id",
        "label",
        *[F.col(c).cast("double").alias(c) for c in feats.columns if c != "account_id"],
        (F.col("events_28d") / F.greatest(F.col("events"), F.lit(1))).cast("double").alias("share_28d"),
        (F.col("errors") / F.greatest(F.col("events"), F.lit(1))).cast("double").alias("error_share"),
    )


def is_test_account(account: Column) -> Column:
    """Accounts whose id ends in an odd digit are held out for testing."""
    return F.substring(account, -1, 1).isin("1", "3", "5", "7", "9")


def account_churn_model(raw_events: DataFrame, cutoff: str = "2025-11-30", horizon_days: int = 28) -> DataFrame:
    """Probability that each held-out account is active in the ``horizon_days`` after ``cutoff``.

    Activity counts are heavy-tailed (one account sends a tenth of all rows), so
    they enter a regularised logistic regression on a log scale.
    """
    feats = account_activity_features(raw_events, cutoff, horizon_days).checkpoint()
    cols = [c for c in feats.columns if c not in ("account_id", "label")]
    logged = feats.select("account_id", "label", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(c) for c in cols])
    test = is_test_account(F.col("account_id"))
    model = _log_linear(cols).fit(logged.where(~test))
    scored = model.transform(logged.where(test))
    return scored.select("account_id", _probability().alias("p_active"))


def kpi_forecast(weekly: DataFrame, weeks: DataFrame, horizon: int = 4, half_life: float = 4.0, last: int | None = None) -> DataFrame:
    """Forecast each weekly KPI ``horizon`` weeks ahead with a trend line that recent weeks count most for.

    The series (``weekly``, one row per week) ends with week index ``last`` (default: the last week that has any
    activity) and is reshaped to one row per (metric, week). Per metric, least squares
    over all weeks, a week's weight halving every ``half_life`` weeks, is solved from
    aggregate sums, and the weighted residual deviation gives an approximate 80% band. ``weeks`` maps week
    indexes to ids and start dates so forecasts carry real future week ids.
    """
    by_week = weekly.groupBy("week_id").agg(
        F.sum("jobs_started").alias("job_started"),
        F.sum("jobs_completed").alias("job_completed"),
        F.sum("active_accounts_weekly").alias("active_account"),
        (F.sum("loc_transformed") / F.lit(1000)).alias("loc"),
    )
    long = by_week.join(F.broadcast(weeks.select("week_id", "week_idx")), "week_id").select(
        "week_idx",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric_type"), F.col(m).cast("double").alias("y"))
                    for m in ("job_started", "job_completed", "active_account", "loc")
                ]
            )
        ),
    )
    if last is None:
        last = long.where("y > 0").agg(F.coalesce(F.max("week_idx"), F.lit(0)).alias("last")).first()["last"]
    fit = long.where(F.col("week_idx") <= last).withColumn("x", (F.col("week_idx") - F.lit(last)).cast("double"))
    fit = fit.withColumn("w", F.pow(F.lit(2.0), F.col("x") / half_life))
    stats = fit.groupBy("metric_type").agg(
        F.sum("w").alias("n"),
        F.sum(F.col("w") * F.col("x")).alias("sx"),
        F.sum(F.col("w") * F.col("y")).alias("sy"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("w") * F.col("x") * F.col("y")).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    coef = stats.select("metric_type", slope.alias("b"), ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("a"))
    resid = (
        fit.join(coef, "metric_type")
        .groupBy("metric_type")
        .agg(F.sqrt(F.sum(F.col("w") * F.pow(F.col("y") - (F.col("a") + F.col("b") * F.col("x")), 2)) / F.sum("w")).alias("sd"))
    )
    ahead = coef.join(resid, "metric_type").withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    point = F.greatest(F.col("a") + F.col("b") * F.col("horizon"), F.lit(0.0))
    band = F.lit(1.2816) * F.col("sd") * F.sqrt(F.lit(1.0) + F.col("horizon") / F.lit(2 * half_life))
    out = ahead.withColumn("week_idx", F.lit(last) + F.col("horizon")).join(
        F.broadcast(weeks.select("week_idx", "week_id", "week_start_date")), "week_idx"
    )
    return out.select(
        "metric_type",
        "week_id",
        F.col("week_start_date").alias("week_start"),
        F.col("horizon").cast("int").alias("horizon"),
        point.alias("forecast"),
        F.greatest(point - band, F.lit(0.0)).alias("lower"),
        (point + band).alias("upper"),
    )


def kpi_forecast_backtest(weekly: DataFrame, weeks: DataFrame, held_out: int = 8) -> DataFrame:
    """Forecast the last ``held_out`` weeks of the series from the weeks before them, beside repeating the last known value."""
    names = {"job_started": "jobs_started", "job_completed": "jobs_completed", "active_account": "active_accounts_weekly", "loc": "loc_transformed"}
    indexed = weekly.join(F.broadcast(weeks.select("week_id", "week_idx")), "week_id").checkpoint()
    last = (indexed.agg(F.max("week_idx").alias("last")).first()["last"] or 0) - held_out
    values = indexed.where(F.col("week_idx") >= last).select(
        "week_id", "week_idx", F.inline(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast(INT).alias("actual")) for k in names.values()]))
    )
    known = values.where(F.col("week_idx") == last).select("kpi", F.col("actual").alias("last_value"))
    ahead = kpi_forecast(indexed.where(F.col("week_idx") <= last).drop("week_idx"), weeks, held_out, last=last)
    kpi = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("metric_type")]
    ahead = ahead.select("week_id", kpi.alias("kpi"), F.when(F.col("metric_type") == "loc", F.col("forecast") * 1000).otherwise(F.col("forecast")).alias("forecast"))

    def error(guess: str) -> Column:
        actual = F.col("actual").cast("double")
        return F.when(actual != 0, 100 * F.abs(F.col(guess).cast("double") - actual) / F.abs(actual))

    each = Window.partitionBy("kpi")
    return values.where(F.col("week_idx") > last).join(known, "kpi").join(ahead, ["week_id", "kpi"]).select(
        "week_id",
        "kpi",
        "actual",
        "forecast",
        "last_value",
        error("forecast").alias("abs_pct_error"),
        F.avg(error("forecast")).over(each).alias("mape"),
        F.avg(error("last_value")).over(each).alias("last_value_mape"),
    )
