"""Periodic runs agree with a search over all periods. All texts are made up for the tests."""

import random

import pytest

from weekwise.llm.periodic_runs import find_runs, lyndon_array


def every_run(words, least_length, least_repeats):
    """Runs found by comparing the words with themselves, moved by each possible period."""
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start : start + length]
            smallest = not any(part[p:] == part[:-p] for p in range(1, period))
            if end > start and smallest and length >= max(least_length, least_repeats * period):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def check(spark, texts, least_length=6, least_repeats=4):
    df = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, id string")
    rows = find_runs(df, least_length=least_length, least_repeats=least_repeats).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = every_run(words, least_length, least_repeats)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs, texts[row.doc_id]
        assert row.n_words == len(words)
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_lyndon_array_holds_the_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(500):
        drawn = [rng.randrange(4) for _ in range(rng.randrange(1, 20))]
        ranks = {s: i for i, s in enumerate(sorted(set(drawn)))}
        s = [ranks[x] for x in drawn]
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        longest = [max(j - i for j in range(i + 1, len(s) + 1) if lyndon(s[i:j])) for i in range(len(s))]
        assert lyndon_array(s) == longest


def test_matches_a_search_over_all_periods(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(200)]
    for _ in range(100):  # nested and neighbouring runs in longer texts
        part = rng.choices(["one", "two", "é", "x y"], k=rng.randrange(1, 6)) * rng.randrange(1, 8)
        texts.append(" ".join(["start"] + part * rng.randrange(1, 5) + rng.choices("abc", k=5) + part + ["end"]))
    check(spark, texts)
    check(spark, texts[:100], least_length=3, least_repeats=3)
    check(spark, texts[:100], least_length=12, least_repeats=5)


def test_odd_texts(spark):
    long_run = "again and again " * 30_000
    texts = [None, "", " \n\t", "word", "a a a a a", "a a a a a a", "\ta  a\na\x0ba\fa\ra b", "b " + "c d " * 4, "b " + "c d " * 4]
    check(spark, texts)
    df = spark.createDataFrame([(1, long_run), (None, "a " * 7)], "doc_id long, text string")
    rows = {r.doc_id: r for r in find_runs(df).collect()}
    assert [tuple(r) for r in rows[1].runs] == [(0, 90_000, 3)] and rows[1].collapsed == "again and again"
    assert [tuple(r) for r in rows[None].runs] == [(0, 7, 1)]
    assert find_runs(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(df, least_repeats=2)
