"""The baseline agrees with plain counting; the model is a distribution and knows what follows what."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekwise.llm import suffix_tree_model
from weekwise.llm.text_scores import score_texts

SCHEMA = "doc_id long, text string, score string"


def texts(n):
    rng = random.Random(4)
    part = lambda: rng.choice(["tion", "er", "the", "an", "ou", "é"])
    return [" ".join("".join(part() for _ in range(rng.randrange(2, 7))) for _ in range(rng.randrange(1, 60))) for _ in range(n)]


def test_scores(spark):
    rows = [(i, t, "") for i, t in enumerate([None, "", " \n", "New NEW new\u0000", "É é", *texts(400)])]
    held = F.col("doc_id") % 4 == 0
    found = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, SCHEMA), held).collect()}
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t, _ in rows}
    counts = Counter(itertools.chain(*[t for i, t in tokens.items() if i % 4]))
    n, v = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (i % 4 == 0, len(own), n)
        assert r["n_known"] == sum(counts[t] > 0 for t in own)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))


def test_different_texts_share_a_probability_of_one(spark):
    rows = [(0, "ab ba", ""), *[(i, f"w{i}", "") for i in range(1, 2000)]]
    scored = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") > 0).collect()
    assert 0 < sum(10 ** r["score"] for r in scored) <= 1


def test_held_out_texts_score_higher_if_their_words_follow_the_learned_order(spark):
    words = "ab cd ef gh".split()
    ordered = [(i, " ".join(words[(i + k) % 4] for k in range(12)), "") for i in range(200)]
    mixed = [(i, " ".join(words[i * k * k % 4] for k in range(12)), "") for i in range(201, 240, 2)]
    scored = score_texts(spark.createDataFrame(ordered + mixed, SCHEMA), (F.col("doc_id") % 5 == 0) | (F.col("doc_id") > 200))
    unseen = [r for r in scored.collect() if r["held_out"]]
    assert all((r["score"] > r["base_score"]) == (r["doc_id"] < 200) for r in unseen)


def learned(spark, known, asked, gain=20.0):
    """The tree of the known texts, as far as the others need it."""
    table, near = suffix_tree_model.fit(spark.createDataFrame([(t,) for t in known], "text string"))
    grams, counts = suffix_tree_model.count_grams([t.encode() for t in known], asked, table)
    plain = suffix_tree_model.SuffixTree(table, grams, np.log10(near.mean(axis=0))[grams & np.uint64(suffix_tree_model.SYMBOLS - 1)])
    return suffix_tree_model.SuffixTree(table, grams, suffix_tree_model.probabilities(grams, counts, near, gain)), plain, near, counts


def test_next_symbols_sum_to_one_and_the_longest_context_counts(spark):
    asked = [*(t.encode() for t in texts(260)[200:]), b"the an", b"the", b"", b"THE\tan"]
    model, plain, near, counts = learned(spark, texts(200), asked, gain=2.0)
    assert near.sum(axis=1) == pytest.approx(1, abs=1e-9)
    symbols = np.arange(suffix_tree_model.SYMBOLS, dtype=np.uint64)
    contexts = np.unique(model.grams >> np.uint64(suffix_tree_model.BITS))
    every = ((contexts << np.uint64(suffix_tree_model.BITS))[:, None] | symbols).ravel()
    n = np.zeros(len(every), np.int64)
    n[np.searchsorted(every, model.grams)] = counts
    table = suffix_tree_model.probabilities(every, n, near, 2.0).reshape(-1, len(symbols))
    assert len(table) > 20 and np.power(10.0, table).sum(axis=1) == pytest.approx(1, abs=1e-3)
    assert table.ravel()[np.searchsorted(every, model.grams)] == pytest.approx(model.scores)
    assert model.log10(asked[:60]).sum() > 0.8 * plain.log10(asked[:60]).sum()
    the, end = model.log10([b"the"])
    assert model.log10([b"the an", b"", b"THE\tan"]) == pytest.approx([the, *(rest := model.log10([b"the an"])[1:]), *model.log10([b""]), the, *rest])
    assert max(the, end) < 0


def test_a_rare_spelling_is_learned_however_much_other_text_there_is(spark):
    common = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('the an ', 1500)").alias("text"))
    rare = spark.range(5000, 5021).select(F.col("id").alias("doc_id"), F.lit("qzxv jkwq").alias("text"))
    scored = score_texts(common.union(rare), F.col("doc_id") == 5000)
    (row,) = scored.where("held_out").collect()
    assert row["score"] > -10


def test_every_byte_of_every_script_has_its_own_probability(spark):
    counts = np.zeros(256, np.int64)
    counts[list("заяц θάλασσα さくら house".encode())] = 1
    codes = suffix_tree_model.symbol_table(counts)
    assert len({tuple(c) for c in codes.tolist()}) == 256
    # Sentences made up for the test; each script is a small part of the whole.
    sentences = ["съешь ещё этих мягких булок", "η γάτα κοιμάται στον ήλιο", "桜の花が川に流れている", "the quick brown fox jumps"]
    rows = [(i, sentences[i % 4] if i < 400 else "a small house by the sea " * 20, "") for i in range(2000)]
    shuffled = ["".join(random.Random(1).sample(s, len(s))) for s in sentences[:3]]
    asked = [(5000 + i, s, "") for i, s in enumerate([*sentences[:3], *shuffled])]
    scored = score_texts(spark.createDataFrame(rows + asked, SCHEMA), F.col("doc_id") >= 5000).where("held_out").orderBy("doc_id").collect()
    for right, wrong in zip(scored[:3], scored[3:]):
        assert right["score"] > 0.2 * wrong["score"]


def test_tables_without_training_rows(spark):
    df = spark.createDataFrame([(1, "a b", "")], SCHEMA)
    (row,) = score_texts(df, F.lit(True)).collect()
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0.0)
    assert score_texts(df.limit(0), F.lit(True)).count() == 0
