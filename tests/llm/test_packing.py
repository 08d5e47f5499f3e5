"""Packed sequences hold every token once, in order, and are cut as cheaply as any cut can be. All texts are made up for the tests."""

import os
import random
from pathlib import Path

import numpy as np
import pytest

from weekwise.llm.packing import Tokenizer, choose_cuts, pack

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder")


def definition():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


def library():
    from tokenizers import Tokenizer as Library

    found = Library.from_str(definition())
    found.encode_special_tokens = True
    return found


def padding(length, most):
    return 0 if length & (length - 1) == 0 else most - length


def test_ids_are_those_of_the_library():
    rng = random.Random(4)
    parts = ["the", "ing", " ", "  ", "   ", "\n", " \n", "\t", "'ll", "12", "é", "日本", " ", ".", "<|endoftext|>", "\U0001f600", "x"]
    texts = ["", " ", "a ", " a", "word " * 700_000, "x" * 5000] + ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(5000)]
    ours, theirs = Tokenizer(definition()), library()
    for text in texts:
        assert ours.encode(text).tolist() == theirs.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_cuts_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(300):
        length = rng.choice([5, 8, 12])
        at = np.cumsum([0] + [rng.randrange(1, length + 1) for _ in range(rng.randrange(1, 12))])
        cost = np.array([0.0] + [rng.choice([0.0, 2.0, 5.0]) for _ in at[1:]])
        least = [0.0]
        for i in range(1, len(at)):
            earlier = [j for j in range(i) if at[i] - at[j] <= length]
            least.append(cost[i] + min(least[j] + padding(int(at[i] - at[j]), length) for j in earlier))
        cuts = choose_cuts(at, cost, length)
        assert cuts[0] == 0 and cuts[-1] == at[-1]
        paid = sum(cost[np.searchsorted(at, cuts[1:])]) + sum(padding(int(n), length) for n in np.diff(cuts))
        assert paid == least[-1] and max(np.diff(cuts)) <= length


def test_every_token_is_packed_once_with_little_padding(spark):
    rng = random.Random(6)
    words = ["alpha", "beta", "gamma.", "delta\n", "é!", "and"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(200))) for _ in range(300)]
    texts += [None, "", "", " \n ", "endless " * 4000, texts[0], texts[0]]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, start int, id string").repartition(3)
    rows = pack(df, definition(), length=256).collect()
    theirs, pieces, sequences = library(), {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    assert len(pieces) == len(texts)
    for i, own in pieces.items():
        ids = theirs.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        own.sort(key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == np.cumsum([0] + [len(r.ids) // 4 for r in own[:-1]]).tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    lengths = []
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        sizes = [len(r.ids) // 4 for r in own]
        assert [r.offset for r in own] == np.cumsum([0] + sizes[:-1]).tolist()
        lengths.append(sum(sizes))
    assert max(lengths) <= 256
    assert sum(padding(n, 256) for n in lengths) < 0.02 * sum(lengths)
    assert pack(df.limit(0), definition()).count() == 0
