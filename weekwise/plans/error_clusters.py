"""Clusters of error texts by kind of failure, scored against messages that people sorted by hand.

The clusters come from the texts alone; the hand-sorted classes only score them.
"""

from __future__ import annotations

import string

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekwise.sources.tables import new_run_dir

CLUSTERS = 59  # besides the one of texts without words
WORD_SLOTS = 4096
NAMES = 1000  # words of paths that don't count as words of a message
FADING = 0.9  # weight of a word against the one after it

# Paths, host names, ids and numbers: they say where a failure happened, not what it was.
LOCATION = r"\S*(?:[0-9/\\_]|\.\w)\S*"
# Scripts that write no spaces are taken two characters at a time.
UNSPACED = r"぀-ヿ一-鿿"
WORD = rf"[{UNSPACED}]{{1,2}}|[\p{{L}}\p{{M}}&&[^{UNSPACED}]]+"


def failure_words(message: Column) -> Column:
    """The words of a message in order, ASCII letters in lower case, without paths, hosts, ids and numbers."""
    lower = F.translate(message, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(F.regexp_replace(lower, LOCATION, " "), F.lit(WORD), 0)


def path_words(message: Column) -> Column:
    """The distinct words in a message's paths."""
    lower = F.translate(message, string.ascii_uppercase, string.ascii_lowercase)
    paths = F.array_join(F.regexp_extract_all(lower, F.lit(r"\S*/\S*"), 0), " ")
    return F.array_distinct(F.regexp_extract_all(paths, F.lit(r"\p{L}+"), 0))


def cluster_texts(texts: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Add ``cluster_id`` to distinct messages: 0 without words, else 1 to ``clusters``.

    Messages are compared by their words, rare ones more than common ones. Long preambles and traces come before the cause, so a word weighs less
    the more words follow it. Words that also name files and modules don't count.
    """
    spark = texts.sparkSession
    path = new_run_dir(spark, "error_texts")
    worded = texts.select("message", failure_words(F.col("message")).alias("words"), path_words(F.col("message")).alias("names"))
    # Sorted files make the start of the clustering, which draws rows at random, the same in each run.
    worded.repartition("message").sortWithinPartitions("message").write.parquet(path)
    stored = spark.read.schema(worded.schema).parquet(path)
    names = stored.select(F.explode("names").alias("name")).groupBy("name").count().where("count > 1").orderBy(F.desc("count"), "name").limit(NAMES)
    named = [r.name for r in names.collect()]
    words = F.filter("words", lambda w: ~w.isin(named))
    after = lambda i: F.size("kept") - 1 - i
    times = lambda i: F.greatest(F.lit(1), F.round(10 * F.pow(F.lit(FADING), after(i))).cast("int"))
    weighted = stored.select("message", words.alias("kept")).select(
        "message", F.flatten(F.transform("kept", lambda w, i: F.array_repeat(w, times(i)))).alias("weighted")
    )
    # Words are costly to weigh, so each message's are weighed and counted once, before anything filters or repeats.
    counts = HashingTF(inputCol="weighted", outputCol="counts", numFeatures=WORD_SLOTS).transform(weighted)
    counts = counts.select("message", "counts", (F.size("weighted") > 0).alias("worded")).persist()
    counted = counts.where("worded").select("message", "counts")
    wordless = counts.where("not worded").select("message", F.lit(0).cast("bigint").alias("cluster_id"))
    if counted.isEmpty():
        return wordless
    rare = IDF(inputCol="counts", outputCol="rare").fit(counted).transform(counted)
    # Words that all messages have weigh nothing; a message of such words alone has no direction to compare.
    vectors = Normalizer(inputCol="rare", outputCol="features").transform(rare).select("message", "features")
    model = KMeans(k=clusters, seed=7, maxIter=40, initSteps=5).fit(vectors)
    found = model.transform(vectors).select("message", (F.col("prediction") + 1).cast("bigint").alias("cluster_id")).unionByName(wordless)
    out = new_run_dir(spark, "error_text_clusters")
    found.write.parquet(out)
    counts.unpersist()
    return spark.read.schema(found.schema).parquet(out)


def error_text_clusters_scored(events: DataFrame, triage: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Every distinct error text with its number of events and its cluster.

    ``cluster_class`` is the class that people gave most of the cluster's hand-sorted messages (ties to the smallest), and
    ``cluster_purity`` its share of those with a class; both are NULL for clusters without any.
    """
    written = F.col("message").rlike(r"[^ \t\r\n]")
    counted = events.select(F.col("error_message").alias("message")).where(written).groupBy("message").agg(F.count(F.lit(1)).alias("events"))
    sorted_by_hand = triage.where(written).select("message", F.lit(0).cast("bigint").alias("events"))
    texts = counted.unionByName(sorted_by_hand).groupBy("message").agg(F.sum("events").alias("events"))
    clustered = cluster_texts(texts.select("message"), clusters)
    votes = (
        triage.where(F.col("failure_class").isNotNull()).join(clustered, "message").groupBy("cluster_id", "failure_class").agg(F.count(F.lit(1)).alias("n"))
    )
    first = F.row_number().over(Window.partitionBy("cluster_id").orderBy(F.desc("n"), "failure_class"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("cluster_id"))
    best = votes.select("cluster_id", F.col("failure_class").alias("cluster_class"), share.alias("cluster_purity"), first.alias("place")).where("place = 1")
    return (
        texts.join(clustered, "message")
        .join(F.broadcast(best), "cluster_id", "left")  # one row a cluster
        .select("message", "events", "cluster_id", "cluster_class", "cluster_purity")
    )
