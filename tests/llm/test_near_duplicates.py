"""Near-duplicate classes and link counts agree with comparing all pairs."""

import random

import pytest

from weekwise.llm import near_duplicates as nd
from weekwise.llm.components import components


def brute_force(rows, n=5, threshold=0.8):
    def ngrams(t):
        w = (t or "").encode().split()
        return {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()

    texts = {}
    for i, t in rows:
        texts.setdefault(t or "", []).append(i)
    sets = {t: ngrams(t) for t in texts}
    near = {t: [u for u in texts if u != t and sets[t] and len(sets[t] & sets[u]) >= threshold * len(sets[t] | sets[u])] for t in texts}
    out = {}
    for t in texts:
        seen, todo = {t}, [t]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        for i in texts[t]:
            out[i] = (min(min(texts[u]) for u in seen), min(texts[t]), len(texts[t]), len(near[t]))
    return out


def rows():
    rng = random.Random(3)
    word = lambda: "w%d" % rng.randrange(500)
    out = [None, "", "", " ", "one", "one", "one\n", "a b c d", "a b c d e", "a b c d e f"]
    for size in (12, 40, 200):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for changes in (0, 0, 1, 1, 2, size // 40):
                text = list(base)
                for _ in range(changes):
                    text[rng.randrange(size)] = word()
                out.append(" ".join(text))
    chain = [word() for _ in range(120)]
    out += [" ".join(chain[i * 5 : i * 5 + 60]) for i in range(12)]  # each like the next, the ends unlike
    return [(i * 7 % 211, t) for i, t in enumerate(out)]


@pytest.mark.parametrize("block, common", [(nd.BLOCK_NGRAMS, nd.COMMON), (100, 40)])
def test_matches_comparing_all_pairs(spark, monkeypatch, block, common):
    monkeypatch.setattr(nd, "BLOCK_NGRAMS", block)
    monkeypatch.setattr(nd, "COMMON", common)
    given = spark.createDataFrame([(i, t, 0) for i, t in rows()], "doc_id long, text string, copies int")
    found = nd.near_duplicates(given, lambda df, _: df.checkpoint())
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == brute_force(rows())


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), lambda df, _: df.checkpoint()).count() == 0


def test_prefixes_are_shortened_for_recall():
    assert nd.prefix_length(0.8, 0.5) > nd.prefix_length(0.8, 0.99) > nd.prefix_length(0.8, 0.999999)


def test_components(spark):
    links = [(i, i + 1) for i in range(50)] + [(60, 61), (61, 61), (None, 3), (70, 60)] + [(100, i) for i in range(101, 140)]
    found = components(spark.createDataFrame(links, "a long, b long"), lambda df: df.checkpoint())
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 51)} | {(61, 60), (70, 60)} | {(i, 100) for i in range(101, 140)}
