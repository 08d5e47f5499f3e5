"""Targets, permutations, shard draws and the words that a mix takes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekwise.llm import mixing


def fill(sizes, weights, share, most):
    """Targets by sharing the excess again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, budget = {}, share * sum(sizes.values())
    while len(target) < len(names):
        open_ = [s for s in names if s not in target]
        level = (budget - sum(target.values())) / sum(weight[s] for s in open_)
        over = [s for s in open_ if weight[s] * level >= most * sizes[s]]
        target |= {s: most * sizes[s] for s in over} if over else {s: weight[s] * level for s in open_}
    return target


@pytest.mark.parametrize(
    "sizes",
    [{"b": 1000, "a": 10, "é": 300, "z": 0, None: 50}, {"a": 5}, {"a": 0, None: 0}, {"a": 100, "b": 100, "c": 100, "B": 1}],
)
def test_targets_share_the_excess(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(df, (3, 1, 2), 1.5, 2).collect()}
    assert got == pytest.approx(fill(sizes, (3, 1, 2), 1.5, 2))


def test_permutation_reaches_every_place(spark):
    for n in (1, 2, 7, 1000):
        place = mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5).cast("long"))
        places = [r[0] for r in spark.range(n).select(place).collect()]
        assert sorted(places) == list(range(n))
    assert places != sorted(places)


def test_shards_are_full_and_meet_the_quotas():
    quotas = np.array([50, 0, 7, 400])
    drawn = mixing.draw_shards(quotas, 64, 1)
    assert [sum(d[3] for d in drawn if d[1] == s) for s in range(4)] == quotas.tolist()
    assert {sum(d[3] for d in drawn if d[0] == k) for k in range(7)} == {64}


def test_each_source_gives_its_target(spark):
    rows = [(i, ("a", "b", None)[i % 3 % 2 if i % 7 else 2], i % 50 * 9) for i in range(600)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), (3, 1, 2), 1.5, 2)
    mix = mixing.mix_sources(sized, targets, 2, block_words=16, shard_slots=500)
    taken = {r[0]: r[1] for r in mix.groupBy("doc_id").agg(F.sum("words")).collect()}
    assert all(taken.get(i, 0) <= 2 * size for i, _, size in rows)
    for t in targets.collect():
        total = sum(taken.get(i, 0) for i, source, _ in rows if source == t["source"])
        assert total == pytest.approx(t["target"], rel=0.01, abs=16)
    assert sorted(mix.collect()) == sorted(mixing.mix_sources(sized, targets, 2, block_words=16, shard_slots=500).collect())
    empty = mixing.mix_sources(sized.limit(0), targets.limit(0), 2)
    assert empty.count() == 0
