"""Repeated passages go, all of them and nothing else, as a direct count of windows shows."""

import random
from collections import Counter

from weekwise.llm.repeated_passages import remove_repeats


def brute_force(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def check(spark, texts, window):
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in remove_repeats(df, window=window).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, window)


def test_matches_counting_every_window(spark):
    rng = random.Random(2)
    words = ["a", "b", "é", "word", "x\u00a0y", "the"]  # a no-break space doesn't part words
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(60)]
    for window in (1, 4, 5, 7):
        check(spark, texts, window)


def test_passages_shared_in_part(spark):
    passage = [f"p{i}" for i in range(90)]
    texts = [
        "one " + " ".join(passage),
        "\n".join(passage[:50]) + "  two",
        "three\t" + " ".join(passage[20:]),
        " ".join(passage[30:64]),  # a word short of a window
        None, "", " \n ", "alone", "copied " * 80, " ".join(passage[5:45]), " ".join(passage[5:45]),
    ]
    check(spark, texts, 35)


def test_an_untouched_text_can_keep_its_spacing(spark):
    df = spark.createDataFrame([(1, "a  b\n"), (2, None), (3, "r r r r")], "doc_id long, text string")
    rows = remove_repeats(df, window=2, keep_spacing=True).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["a  b\n", None, ""]
    assert remove_repeats(df.limit(0)).count() == 0
