"""Ids agree with the sentencepiece library, and decoding gives the text back."""

import os
import random

import pytest

from weekwise.llm import pieces as sp

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder")


def test_ids_agree_with_the_library_and_texts_come_back(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(5)
    parts = ["tion", "the", "an", "é", " ", "  ", "\n", "7", "42", "日本", "x", "ing", "Th", ".", "\U0001f600", "\u0000", "ß", "\t", "aaaa"]
    texts = ["", " ", "   ", " a", "a ", "The theory of everything", "a" * 5000, "internationalization " * 30]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(2000)]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(-1, None, None)], "doc_id long, text string, pieces string")
    pieces = sp.load(path)
    found = {r["doc_id"]: r for r in sp.decode(sp.encode(df, pieces), pieces).collect()}
    library = SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        assert found[i]["pieces"] == library.encode(text), repr(text)
        assert found[i]["decoded"] == text
    assert found[-1]["pieces"] == [] and found[-1]["decoded"] == ""
    assert sp.encode(df.limit(0), pieces).count() == 0


def test_bytes_that_are_not_a_character_are_replaced():
    import pyarrow as pa

    pieces = sp.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    lists = pa.array([pieces.encode(["ok"])[0].as_py() + [pieces.bytes[0xFF]], None, []], pa.list_(pa.int32()))
    assert pieces.decode(lists).to_pylist() == ["ok\ufffd", "", ""]
