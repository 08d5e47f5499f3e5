"""The pipeline on rows made up for the test: what each stage keeps and changes."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline as cp
from weekwise.llm.mixing import stretches_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("word%d" % rng.randrange(3000) for _ in range(n))
    passage, base = text(60), text(200)
    texts = [text(rng.randrange(20, 150)) for _ in range(60)]
    texts += [base, base, base + " end", text(50) + " " + passage, passage + "  " + text(40), None, "", "12 34", "short"]
    return spark.createDataFrame([(i, t, "en" if i % 5 else None, f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder")
def test_stages(spark, tmp_path):
    docs = documents(spark)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    kept, left = [], docs
    for _, stage in cp.STAGES[:3]:
        left = stage(spark, left, "").checkpoint()
        assert left.schema.names == docs.schema.names
        kept.append({r["doc_id"]: r["text"] for r in left.collect()})
    assert set(kept[0]) == set(range(69)) - {65, 66, 67}
    assert set(kept[1]) == set(kept[0]) - {61, 62}
    changed = {i for i in kept[1] if kept[2][i] != texts[i]}
    assert changed == {63, 64} and len(kept[2][63].split()) == 50 and len(kept[2][64].split()) == 40
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = cp.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "pieces"] and {r[0] for r in result.collect()} <= set(kept[2])
    assert cp.run.__name__ == "run" and [s[1](spark, docs.limit(0), "").count() for s in cp.STAGES] == [0] * 5


def test_stretches_keep_their_spacing(spark):
    docs = spark.createDataFrame([(1, " a  b\nc d e ", "x"), (2, "f", "y"), (3, "g", "z")], "doc_id long, text string, words string")
    mix = spark.createDataFrame([(1, 0, 2), (1, 2, 1), (1, 4, 1), (1, 4, 1), (2, 0, 1)], "doc_id long, first_word long, words long")
    found = Counter((r["doc_id"], r["text"], r["words"]) for r in stretches_of(docs, mix).collect())
    assert found == {(1, "a  b\nc ", "x"): 1, (1, "e ", "x"): 2, (2, "f", "y"): 1}
