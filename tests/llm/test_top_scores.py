"""Exact search agrees with scoring every pair, ties, odd vectors and small tables included."""

import math
import random

from weekwise.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<float>, note string"


def brute_force(rows, queries, k, scale):
    whole = {i: [math.floor(scale * x) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in whole:
            scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def check(spark, rows, k=5):
    df = spark.createDataFrame(rows, SCHEMA)
    found = top_scores(df, df.where("vec_id % 3 = 0"), k, "vec_id", "embedding", scale=8)
    expected = brute_force(rows, sorted({r[0] for r in rows if r[0] % 3 == 0}), k, 8)
    assert sorted(map(tuple, found.collect())) == expected


def test_matches_scoring_every_pair(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)], "x") for i in range(90)]
    rows += [(i, [1.0, 0.5, -1.0, 0.0, 2.0, 0.25], None) for i in range(100, 130)]  # ties
    rows += [(200, None, ""), (201, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (204, [math.nan] * 6, ""), (207, [math.inf] * 6, "")]
    rows += [(210, [], ""), (213, [1.0, 2.0], ""), (214, [3.0, -1.0], ""), (216, [0.0] * 6, "")]
    check(spark, rows)
    check(spark, rows[:4], 20)


def test_repeated_rows_count_once_and_empty_tables_give_nothing(spark):
    rows = [(0, [1.0, 2.0], "a"), (1, [2.0, 1.0], "a"), (1, [2.0, 1.0], "b")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [r["id"] for r in top_scores(df, df.where("vec_id = 0"), 5, "vec_id", "embedding").collect()] == [1]
    assert top_scores(df.limit(0), df.limit(0), 5, "vec_id", "embedding").count() == 0
