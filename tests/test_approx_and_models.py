"""Approximate queries stay within their stated error; models beat their quality bars."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from weekwise import tasks
from weekwise.plans import models
from weekwise.sources.tables import read_table


def test_weekly_distinct_approx_within_tolerance(spark, sf_medium):
    exact = {(r.week_id, r.year): r for r in tasks.weekly_metrics(spark, sf_medium).collect()}
    for r in tasks.weekly_distinct_approx(spark, sf_medium).collect():
        e = exact[(r.week_id, r.year)]
        for est, true in (
            (r.approx_jobs_started, e.jobs_started),
            (r.approx_jobs_completed, e.jobs_completed),
            (r.approx_active_accounts, e.active_accounts_weekly),
        ):
            if true == 0:
                assert est == 0
            elif true < 20:
                assert abs(est - true) <= 1
            else:
                assert abs(est - true) <= 0.05 * true


def _within_rank(values, got, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    slack = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(pos - target) <= slack for pos in positions)


def test_heavy_hitters_cover_every_large_account(spark, sf_medium):
    raw = read_table(spark, sf_medium, "raw_agent_events").where(F.col("account_id").isNotNull())
    counts = {r.account_id: r["count"] for r in raw.groupBy("account_id").count().collect()}
    n = sum(counts.values())
    got = {r.account_id: r.approx_events for r in tasks.heavy_hitter_accounts(spark, sf_medium).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[a] >= 0.005 * n for a in got)
    assert all(abs(got[a] - counts[a]) <= 0.001 * n for a in got)


def test_job_completion_model_beats_chance(spark, sf_medium):
    raw = read_table(spark, sf_medium, "raw_agent_events")
    pred = models.job_completion_model(raw)
    labels = models.job_completion_features(raw).select("job_id", "label")
    scored = pred.join(labels, "job_id")
    assert scored.where((F.col("p_complete") < 0) | (F.col("p_complete") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_complete", labelCol="label").evaluate(scored)
    assert auc >= 0.58


def test_account_model_scores_only_held_out_accounts(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_agent_events")
    pred = models.account_churn_model(raw).collect()
    assert pred and all(r.account_id[-1] in "13579" for r in pred)
    assert all(0.0 <= r.p_active <= 1.0 for r in pred)


def test_forecast_covers_next_weeks(spark, sf_small):
    out = tasks.weekly_kpi_forecast(spark, sf_small).collect()
    assert {r.metric_type for r in out} == {"job_started", "job_completed", "active_account", "loc"}
    assert {r.horizon for r in out} == {1, 2, 3, 4}
    assert all(r.lower <= r.forecast <= r.upper for r in out)
    assert all(any(r.forecast > 0 for r in out if r.metric_type == m) for m in ("job_started", "active_account"))


def test_error_clusters_partition_all_messages(spark, sf_small):
    out = tasks.error_text_clusters(spark, sf_small)
    messages = read_table(spark, sf_small, "agent_events_clean").where(F.col("error_message").isNotNull()).count()
    assert out.agg(F.sum("messages")).first()[0] == messages
    assert out.select("cluster_id").distinct().count() == out.count()


def test_error_clusters_use_whole_messages_in_any_script(spark):
    from weekwise.plans.errors import error_template

    # Messages made up for the test.
    texts = ["Нет доступа", "Нет памяти", "接続が切れました", "a b c d e f g h i j k l m timeout", "a b c d e f g h i j k l m denied", "trace\nat x\nrefused", "trace\nat x\nlost"]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    assert df.select(error_template(F.col("m"))).distinct().count() == len(texts)
