"""Error texts cluster by kind of failure, whatever people call the kinds."""

from __future__ import annotations

from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from weekwise.plans import error_clusters
from weekwise.plans.error_clusters import error_text_clusters_scored
from weekwise.schemas import ERROR_TRIAGE
from weekwise.sources.tables import read_table


def clusters(df):
    return {r.message: r.cluster_id for r in df.collect()}


def test_clusters_agree_with_people(spark, sf_medium):
    events, triage = read_table(spark, sf_medium, "agent_events_clean"), read_table(spark, sf_medium, "error_triage")
    found = error_text_clusters_scored(events, triage).cache()
    written = F.col("message").rlike(r"[^ \t\r\n]")
    texts = events.select(F.col("error_message").alias("message")).union(triage.select("message")).where(written).distinct()
    assert found.count() == found.select("message").distinct().count() == texts.count() == texts.join(found, "message").count()
    assert found.agg(F.sum("events")).first()[0] == events.where(F.col("error_message").rlike(r"[^ \t\r\n]")).count()
    scored = triage.where("failure_class is not null").join(found, "message")
    total, right, used = scored.agg(F.count("*"), F.count_if(F.col("failure_class") == F.col("cluster_class")), F.count_distinct("cluster_id")).first()
    assert total >= 300 and right >= 0.75 * total and used <= 60
    # The classes only score: with others in their place, the same texts share a cluster.
    other = error_text_clusters_scored(events, triage.withColumn("failure_class", F.lit("any")))
    assert clusters(other) == clusters(found)
    assert {r.cluster_class for r in other.select("cluster_class").distinct().collect()} <= {"any", None}


def test_case_and_digits_make_no_difference(spark):
    # Messages made up for the test.
    texts = ["Disk full at block 17", "disk FULL at block 230", "timeout after 5 s", "TIMEOUT after 66 s", "モデルの回答が空です 7", "モデルの回答が空です 81", "12 / 7", "###", "", " \n", None]
    triage = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], ERROR_TRIAGE)
    events = spark.createDataFrame([(t,) for t in texts[:2] * 2], "error_message string")
    rows = {r.message: r for r in error_text_clusters_scored(events, triage, clusters=3).collect()}
    assert set(rows) == set(texts[:8])
    for a, b in (texts[0:2], texts[2:4], texts[4:6], texts[6:8]):
        assert rows[a].cluster_id == rows[b].cluster_id
    assert len({rows[texts[i]].cluster_id for i in (0, 2, 4, 6)}) == 4
    assert rows[texts[0]].events == 2 and rows[texts[2]].events == 0 and rows[texts[0]].cluster_class is None
    assert error_text_clusters_scored(events.limit(0), triage.limit(0)).count() == 0


def test_words_are_weighed_once(spark, monkeypatch):
    plans = []

    class Watched(IDF):
        def fit(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().fit(df)

    monkeypatch.setattr(error_clusters, "IDF", Watched)
    texts = spark.createDataFrame([("disk full",), ("timeout while reading",), ("no access",)], "message string")
    assert error_clusters.cluster_texts(texts, clusters=2).count() == 3
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]
