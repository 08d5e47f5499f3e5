"""Fingerprints of small texts, and their likeness."""

from pyspark.sql import functions as F

from weekwise.llm.spot_signatures import likeness, with_fingerprint


def fingerprints(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "signatures long, text string")
    return [r["f"] for r in with_fingerprint(df, "text", "f").orderBy("signatures").collect()]


def test_signatures_follow_anchors(spark):
    one, same, part, plain, *none = fingerprints(
        spark, ["The red fox of old, and a dog", "the RED fox -- of\told and a dog.", "the red fox old", "red fox old", None, "", " \n", "the of"]
    )
    assert one == same and len(one) == 3  # chains after the, of and and
    assert len(part) == 1 and part[0] in one
    assert len(plain) == 3 and part[0] in plain  # no anchor: every word starts a chain
    assert none[:3] == [[], [], []]


def test_one_common_word_changes_only_the_signatures_near_it(spark):
    words = [f"w{i}" for i in range(80)]
    plain, *edited = fingerprints(spark, [" ".join(words), *(" ".join([*words[:at], "the", *words[at:]]) for at in (0, 40, 80))])
    assert len(plain) == 80
    for own in edited:
        assert len(set(plain) & set(own)) / len(set(plain) | set(own)) > 0.8


def test_likeness(spark):
    pairs = [([1, 2, 3], [2, 3, 4], 0.5), ([], [], 1.0), ([1], [], 0.0), ([7, 8], [7, 8], 1.0), ([1], [2], 0.0), ([1], list(range(1, 5)), 0.25), ([1], list(range(1, 401)), 0.0025)]
    df = spark.createDataFrame(pairs, "a array<long>, b array<long>, expected double")
    assert df.where(likeness(F.col("a"), F.col("b")) != F.col("expected")).count() == 0
    assert df.where(likeness(F.col("a"), F.col("b"), 0.3) != F.when(F.col("expected") > 0.3, F.col("expected")).otherwise(0)).count() == 0
