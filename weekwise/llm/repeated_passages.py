"""Removing passages that recur anywhere in a collection of texts.

A window is a run of consecutive words of one document; a word goes if any window that covers it occurs a second time.

1. Documents are dealt to shards of a few megabytes. Each shard sends the hashes of its distinct windows,
   so a passage costs one record a shard however many documents hold it.
2. Hashes are dealt by value, and those that occur twice are confirmed to the shards that sent them.
3. Each shard cuts its confirmed passages into phrases short enough that every window holds a whole one, compiles
   the phrases into an Aho-Corasick automaton, and streams all its documents through it. Each hit names a few windows,
   and those that are confirmed are removed.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.llm.words import among, cut, pack, sequence_hashes, texts_of, unpack, within_texts, word_hashes

WINDOW = 35  # words
SHARD_BYTES = 4 << 20  # text that one step of a task works on at once
BUCKET_BYTES = 32 << 20  # text whose windows one task compares


def _recurring(ordered: np.ndarray) -> np.ndarray:
    """The distinct values that a sorted array holds at least twice."""
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return again[np.concatenate(([True], again[1:] != again[:-1]))] if len(again) else again


def _phrase_hits(words: list[bytes], counts: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Where the phrases of the passages that begin at ``starts`` occur among the words of all texts.

    ``starts`` are the sorted first words of the windows. Consecutive windows form one passage, and each passage is cut into
    phrases of half a window, so that every window holds a whole phrase.
    """
    size = (window + 1) // 2
    new = np.flatnonzero(np.concatenate(([True], np.diff(starts) != 1)))
    last = np.append(new[1:], len(starts)) - 1
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for first, end in zip(starts[new].tolist(), (starts[last] + window).tolist()):
        for at in range(first, end - size + 1, size):
            automaton.add_word((b" " + b" ".join(words[at : at + size]) + b" ").decode("latin-1"))
    automaton.make_automaton()
    hits, at = [], 0
    for count in counts.tolist():
        line = b" " + b" ".join(words[at : at + count]) + b" "
        ends = np.fromiter((end for end, _ in automaton.iter(line.decode("latin-1"))), np.int64)
        if len(ends):  # the number of spaces before a phrase's last one is the number of the word after it
            spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
            hits.append(at + np.searchsorted(spaces, ends) - size)
        at += count
    return np.concatenate(hits) if hits else np.zeros(0, np.int64)


def recurring_words(texts: list[bytes], confirmed: np.ndarray, window: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words of the texts, the number of words of each, and which words a confirmed window covers."""
    hashes, counts = word_hashes(texts)
    words = [w for t in texts for w in t.split()]
    covered = np.zeros(len(words), bool)
    if len(confirmed):
        digests = sequence_hashes(hashes, window)
        inside = within_texts(counts, window)
        seen = np.flatnonzero(inside & among(digests, confirmed))
        order = np.argsort(digests[seen], kind="stable")
        first = np.concatenate(([True], np.diff(digests[seen][order]) != 0))[: len(order)]
        hits = _phrase_hits(words, counts, np.sort(seen[order[first]]), window)
        named = np.zeros(len(words) + 1, np.int32)
        np.add.at(named, np.maximum(hits - (window + 1) // 2 + 1, 0), 1)
        np.add.at(named, hits + 1, -1)
        windows = np.flatnonzero(np.cumsum(named)[: len(digests)] > 0)
        windows = windows[inside[windows] & among(digests[windows], confirmed)]
        edges = np.zeros(len(words) + 1, np.int32)
        edges[: len(digests)][windows] += 1
        np.subtract.at(edges, windows + window, 1)
        covered = np.cumsum(edges)[:-1] > 0
    return words, counts, covered


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW, keep_spacing: bool = False) -> DataFrame:
    """Every row with its ``text`` cut to the words that no recurring window covers, joined by one space.

    Adds n_words and n_removed, both long. Null and empty texts have no words and become empty. Texts under ``window`` words
    are kept. All occurrences of a passage go, within one document too, so repeated rows lose all windows.
    With ``keep_spacing`` a text that loses nothing is returned as it was, null included.
    """
    docs = docs.drop(*({"n_words", "n_removed"} & set(docs.columns)))
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    shards = max(total // SHARD_BYTES, 1)
    bits = int(total // BUCKET_BYTES).bit_length()
    shard = "shard_"
    while shard in docs.columns:
        shard += "_"
    dealt = docs.withColumn(shard, F.pmod(F.xxhash64(id), F.lit(shards)))

    def send(table: pa.Table) -> pa.Table:
        hashes, counts = word_hashes(texts_of(table, text))
        found = np.sort(sequence_hashes(hashes, window)[within_texts(counts, window)])
        found = found[np.concatenate((np.ones(min(2, len(found)), bool), found[2:] != found[:-2]))]  # at most twice
        parts = [(k, pack(found[part])) for k, part in cut(found, bits)]
        own = table.column(shard)[0].as_py()
        return pa.table(
            {"bucket": pa.array([k for k, _ in parts], pa.int32()), shard: pa.array([own] * len(parts), pa.int64()), "hashes": pa.array([p for _, p in parts], pa.binary())}
        )

    def confirm(table: pa.Table) -> pa.Table:
        sent = [unpack(x) for x in table.column("hashes").to_pylist()]
        twice = _recurring(np.sort(np.concatenate(sent)))
        out = [pack(twice[among(twice, own)]) for own in sent]
        return pa.table({shard: table.column(shard), "hashes": pa.array(out, pa.binary())})

    columns = [c for c in dealt.columns if c != shard]
    schema = dealt.drop(shard).schema.add("n_words", "long").add("n_removed", "long")

    def remove(table: pa.Table, confirmations: pa.Table) -> pa.Table:
        texts = texts_of(table, text)
        confirmed = np.sort(np.concatenate([np.zeros(0, np.uint64), *map(unpack, confirmations.column("hashes").to_pylist())]))
        words, counts, covered = recurring_words(texts, confirmed, window)
        removed, kept, at = [], [], 0
        originals = table.column(text).to_pylist() if keep_spacing else None
        for i, count in enumerate(counts.tolist()):
            gone = covered[at : at + count]
            removed.append(int(gone.sum()))
            if keep_spacing and not removed[-1]:
                kept.append(originals[i])
            else:
                own = words[at : at + count]
                kept.append(b" ".join([w for w, g in zip(own, gone.tolist()) if not g] if removed[-1] else own).decode())
            at += count
        out = {c: table.column(c) for c in columns} | {text: pa.array(kept, pa.string())}
        return pa.table(out | {"n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    asked = dealt.groupBy(shard).applyInArrow(send, f"bucket int, {shard} long, hashes binary")
    confirmed = asked.groupBy("bucket").applyInArrow(confirm, f"{shard} long, hashes binary")
    return dealt.groupBy(shard).cogroup(confirmed.groupBy(shard)).applyInArrow(remove, schema)
