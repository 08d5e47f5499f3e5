"""Held-out accuracy on texts made up for the test, and what each kind of evidence decides."""

import random

from pyspark.sql import functions as F

from weekwise.llm import languages

WORDS = {
    "en": "the of and that house water with from which their would there been through night".split(),
    "de": "der die und nicht haus wasser mit von welche ihre würde durch nacht straße über".split(),
    "fr": "le les et pas maison eau avec de laquelle leur serait été travers nuit où".split(),
}


def table(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(list(WORDS))
        rows.append((i, " ".join(rng.choices(WORDS[lang], k=rng.randrange(4, 30))), lang, f"{lang}.org" if i % 3 else None, "old"))
    return rows


SCHEMA = "doc_id long, text string, lang string, host string, language string"


def identify(spark, rows, model):
    df = spark.createDataFrame(rows, SCHEMA)
    found = languages.identify(df, model, lambda df, _: df.checkpoint(), F.col("text"), F.col("lang"), F.col("host"), F.substring_index("host", ".", -1))
    assert found.columns == ["doc_id", "text", "lang", "host", "language", "confidence"]
    return {r["doc_id"]: r for r in found.collect()}


def test_languages(spark):
    model = languages.fit(spark.createDataFrame(table(spark, 300, 1) + [(-1, None, "en", "", ""), (-2, "x", None, "", "")], SCHEMA), "doc_id")
    rows = table(spark, 300, 2)
    unlabelled = [(i, t, None, None, None) for i, t, *_ in rows]
    found = identify(spark, unlabelled, model)
    assert sum(found[r[0]]["language"] == r[2] for r in rows) >= 290
    odd = [(1000, None, "en", "en.org", ""), (1001, "", "en", "en.org", ""), (1002, "12 ... 34", None, None, ""), (1003, "a", "de", "de.org", ""), (1004, "a", "fr", "fr.org", "")]
    found = identify(spark, rows + odd + odd[:1] + [(1005, " ".join(WORDS["fr"] * 500), "en", "en.org", "")], model)
    assert [found[i]["language"] for i in range(1000, 1006)] == [None, None, None, "de", "fr", "fr"]
    assert identify(spark, [], model) == {}
    empty = languages.fit(spark.createDataFrame([], SCHEMA), "doc_id")
    assert identify(spark, rows[:3], empty)[0]["language"] == "und"
