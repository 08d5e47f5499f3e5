"""Scoring texts by a language model learned from part of them, beside a word-frequency baseline.

The score of a text is its probability in the suffix tree: that of each character after those before it, and of the end. The probabilities of all
conceivable texts sum to 1. The baseline's don't: it gives each new word all that it has for unseen words, so it can score
texts with many new words higher than any true distribution does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.llm import suffix_tree_model
from weekwise.llm.words import cut, mix, pack, texts_of, unpack, word_hashes

SHARD_BYTES = 8 << 20  # text that one step of a task works on at once
BUCKET_BYTES = 64 << 20  # text whose words one task counts
TREE_BYTES = 16 << 20  # text for which the tree gets one more part


def score_texts(docs: DataFrame, held_out: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a suffix tree learned from the rows that aren't held out.

    Returns the id, held_out, n_tokens, n_known, train_tokens, base_score and score; both scores are log10 probabilities. Tokens
    are the words in lower case (A-Z only) and one end a text. The baseline gives a token (c + 1) / (N + V + 1), with c its count, N all
    and V the distinct tokens in training; known tokens have c > 0. Null texts count as empty: one end. A null ``held_out`` counts as false.

    Texts are dealt to shards. Each shard sends its distinct words and its distinct characters in context, dealt by value, and gets
    back the counts of those words and the tree's probabilities of those characters.
    """
    given = docs.select(F.col(id).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    symbols, near = suffix_tree_model.fit(given.where("not held_out"))
    near = docs.sparkSession.sparkContext.broadcast(near)
    total, ends = given.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(~F.col("held_out"))).first()
    bits = int(total // BUCKET_BYTES).bit_length()
    dealt_by = suffix_tree_model.NEAR + 1  # symbols of context; more, and a part would lack the shorter contexts it needs
    tree_part = mix(np.arange(suffix_tree_model.SYMBOLS**dealt_by, dtype=np.uint64)) % np.uint64(total // TREE_BYTES + 1)
    dealt = given.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(max(total // SHARD_BYTES, 1))))

    def send(table: pa.Table) -> pa.Table:
        """The shard's distinct words and grams with their counts in its training texts. Every bucket of words gets a row, so that all shards learn its totals."""
        texts, held = texts_of(table, "text"), table.column("held_out").to_pylist()
        hashes, counts = word_hashes([t.lower() for t in texts])
        taught = np.sort(hashes[np.repeat(~np.array(held, bool), counts)])
        words = np.sort(hashes)
        words = words[np.concatenate((np.ones(min(1, len(words)), bool), words[1:] != words[:-1]))]
        n = np.searchsorted(taught, words, "right") - np.searchsorted(taught, words)
        parts = dict(cut(words, bits))
        rows = [(False, k, words[p], n[p]) for k in range(1 << bits) for p in [parts.get(k, slice(0))]]
        grams, n = suffix_tree_model.count_grams([t for t, h in zip(texts, held) if not h], [t for t, h in zip(texts, held) if h], symbols)
        part = tree_part[suffix_tree_model.latest(grams, dealt_by)]
        order = np.argsort(part, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            rows.append((True, int(part[own[0]]), grams[own], n[own]))
        return pa.table(
            {
                "tree": pa.array([r[0] for r in rows], pa.bool_()),
                "bucket": pa.array([r[1] for r in rows], pa.int32()),
                "shard": pa.array([table.column("shard")[0].as_py()] * len(rows), pa.int64()),
                "keys": pa.array([pack(r[2]) for r in rows], pa.binary()),
                "counts": pa.array([r[3].astype(np.int32).tobytes() for r in rows], pa.binary()),
            }
        )

    def add_up(table: pa.Table) -> pa.Table:
        """For each shard its words with their counts in all shards, or its grams with their log10 probabilities."""
        tree = table.column("tree")[0].as_py()
        sent = [unpack(x) for x in table.column("keys").to_pylist()]
        every = np.concatenate(sent)
        order = np.argsort(every)
        new = np.flatnonzero(np.concatenate((np.ones(min(1, len(every)), bool), np.diff(every[order]) != 0)))
        keys = every[order][new]
        n = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32)[order].astype(np.int64)
        n = np.add.reduceat(n, new) if len(new) else n
        values = suffix_tree_model.probabilities(keys, n, near.value) if tree else n
        return pa.table(
            {
                "tree": table.column("tree"),
                "shard": table.column("shard"),
                "keys": table.column("keys"),
                "found": pa.array([values[np.searchsorted(keys, own)].tobytes() for own in sent], pa.binary()),
                "distinct": pa.array([0 if tree else int((n > 0).sum())] * len(sent), pa.int64()),
                "tokens": pa.array([0 if tree else int(n.sum())] * len(sent), pa.int64()),
            }
        )

    def looked_up(answers: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([np.zeros(0, np.uint64), *map(unpack, answers.column("keys").to_pylist())])
        order = np.argsort(keys)
        return keys[order], np.frombuffer(b"".join(answers.column("found").to_pylist()), kind)[order]

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts_of(table, "text")
        hashes, lengths = word_hashes([t.lower() for t in texts])
        tree = answers.column("tree")
        words, n = looked_up(answers.filter(pc.invert(tree)), np.int64)
        model = suffix_tree_model.SuffixTree(symbols, *looked_up(answers.filter(tree), np.float32))
        tokens = sum(answers.column("tokens").to_pylist()) + ends
        distinct = sum(answers.column("distinct").to_pylist()) + (ends > 0)
        seen = n[np.searchsorted(words, hashes)]
        stops = np.cumsum(lengths + 1) - 1  # after each text's words comes its end
        seen = np.insert(seen, np.cumsum(lengths), ends)
        sums = lambda x: np.add.reduceat(x, np.concatenate(([0], stops[:-1] + 1)))
        return pa.table(
            {
                "id": table.column("id"),
                "held_out": table.column("held_out"),
                "n_tokens": pa.array(lengths + 1, pa.int64()),
                "n_known": pa.array(sums((seen > 0).astype(np.int64)), pa.int64()),
                "train_tokens": pa.array(np.full(len(texts), tokens), pa.int64()),
                "base_score": sums(np.log10((seen + 1) / (tokens + distinct + 1))),
                "score": sums(model.log10(texts)),
            }
        )

    sent = dealt.groupBy("shard").applyInArrow(send, "tree boolean, bucket int, shard long, keys binary, counts binary")
    answers = sent.groupBy("tree", "bucket").applyInArrow(add_up, "tree boolean, shard long, keys binary, found binary, distinct long, tokens long")
    schema = f"id {given.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = dealt.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(score, schema)
    return scored.withColumnRenamed("id", id)
