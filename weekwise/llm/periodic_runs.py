"""Periodic runs: stretches of a text in which the same few words come again and again.

A run is a stretch of consecutive words with smallest period p that no neighbouring word extends. Under one of the two orders of the
words (any order and its reverse), the longest Lyndon word at some place of every run is one period long. So:

1. A place is left out if the few words that begin there occur nowhere else in the text, which can't be in a run.
2. In each remaining stretch, places are grouped by the longest Lyndon word that begins there. Groups are worked off from the highest
   down, and each extends the words that end where its own begin: the first phase of Baier's suffix sorting. The length
   of a group's word is the Lyndon array; no suffixes are sorted.
3. Places where a Lyndon word begins twice in a row are extended to both sides as far as the words agree one period apart.

Words are compared as they are, not by hashes. Hashes only choose the places of step 1, and a chance hit there costs time alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.llm.words import chunks, mix, sequence_hashes, within_texts, word_hashes


def lyndon_array(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word that begins at each place, for symbols 0, 1, 2 and so on."""
    n = len(symbols)
    size = [1] * (max(symbols, default=-1) + 1)  # the length of each group's word
    members: list[list[int]] = [[] for _ in size]
    of = list(symbols)  # each place's group
    for i, s in enumerate(symbols):
        members[s].append(i)
    below, above = list(range(-1, len(size) - 1)), [*range(1, len(size)), -1]
    left = list(range(n))  # leads to the nearest place at or before this one whose group is still waiting
    out, group = [0] * n, len(size) - 1
    while group >= 0:
        own = [i for i in members[group] if of[i] == group]
        members[group] = []
        for i in own:
            out[i], left[i] = size[group], i - 1
        times: dict[int, int] = {}  # how often this group's word follows the word of a waiting place
        for i in own:
            at = i - 1
            while at >= 0 and left[at] != at:
                up = left[at]
                if up >= 0:
                    left[at] = left[up]
                at = up
            if at >= 0:
                times[at] = times.get(at, 0) + 1
        longer: dict[tuple[int, int], int] = {}
        for at, n_times in sorted(times.items(), key=lambda t: -t[1]) if len(times) > 1 else times.items():
            old = of[at]
            new = longer.get((old, n_times))
            if new is None:  # directly above the old group, and so below those that the word follows more often
                new = longer[old, n_times] = len(size)
                size.append(size[old] + n_times * size[group])
                members.append([])
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
            members[new].append(at)
            of[at] = new
        group = below[group]
    return out


def _agree(x: np.ndarray, a: int, b: int) -> int:
    """How many symbols from place ``a`` on equal those from the later place ``b`` on."""
    done, step, most = 0, 16, len(x) - b
    while done < most:
        step = min(step, most - done)
        differ = np.flatnonzero(x[a + done : a + done + step] != x[b + done : b + done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return most


def runs_of(words: list[bytes], least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """All runs among some words as (start, length, period), in ascending order."""
    rank = {w: i for i, w in enumerate(sorted(set(words)))}
    x = np.fromiter((rank[w] for w in words), np.int64, len(words))
    n, back, found = len(x), x[::-1], set()
    for order in (x, len(rank) - 1 - x):
        lyndon = np.array(lyndon_array(order.tolist()), np.int64)
        follows = np.arange(n) + lyndon
        ahead = np.minimum(follows, n - 1)
        twice = np.flatnonzero((follows < n) & (lyndon[ahead] == lyndon) & (x[ahead] == x))
        last: dict[int, int] = {}  # where the latest stretch of each period ends
        for i, p in zip(twice.tolist(), lyndon[twice].tolist()):
            if i + p < last.get(p, 0):
                continue
            end = i + p + _agree(x, i, i + p)
            start = i - _agree(back, n - i - p, n - i) if i else 0
            last[p] = end
            if end - start >= max(least_length, least_repeats * p):
                found.add((start, end - start, p))
    return sorted(found)


def _stretches(texts: list[bytes], gram: int) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """The number of words of each text, and the stretches of each in which every ``gram`` words occur twice in the text."""
    hashes, counts = word_hashes(texts)
    own = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    keys = sequence_hashes(hashes, gram)
    inside = np.flatnonzero(within_texts(counts, gram))
    keys = keys[inside] ^ mix(own[inside] + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = inside[again]
    breaks = np.flatnonzero(np.diff(at) != 1) + 1
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    begin = np.cumsum(counts) - counts
    if len(at):
        for first, last in zip(at[np.append(0, breaks)].tolist(), at[np.append(breaks - 1, len(at) - 1)].tolist()):
            text = int(own[first])
            out[text].append((first - int(begin[text]), last + gram - int(begin[text])))
    return counts, out


def find_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """All runs of each text, and the text without their repeats.

    Returns the id, n_words (long), runs (array of start, length, period, in ascending order, words counted from 0) and collapsed: the
    words joined by one space, without those that any run contains after its first period. A run is at least ``least_length`` words long
    and ``least_repeats`` periods, which must be 3 or more: only then does a whole Lyndon word occur twice in a row. Null and empty texts have no words, no runs and an empty ``collapsed``. Rows are
    worked on one by one, so repeated rows and ids stay as they are, and other columns don't matter.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")
    gram = min(max(least_length, least_repeats * p) - 2 * p + 1 for p in range(1, least_length + 1))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            counts, stretches = _stretches(texts, gram)
            ends, flat, collapsed = [0], [], []
            for own, parts in zip(texts, stretches):
                words = own.split()
                runs = [
                    (first + start, length, period)
                    for first, last in parts
                    if last - first >= least_length
                    for start, length, period in runs_of(words[first:last], least_length, least_repeats)
                ]
                if runs:
                    edges = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in runs:
                        edges[start + period] += 1
                        edges[start + length] -= 1
                    words = [w for w, inside in zip(words, np.cumsum(edges).tolist()) if not inside]
                flat += sorted(runs)
                ends.append(len(flat))
                collapsed.append(b" ".join(words).decode())
            columns = np.array(flat, np.int64).reshape(-1, 3).T
            parts = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), listed, pa.array(collapsed, pa.string())], ["id", "n_words", "runs", "collapsed"]
            )

    given = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return given.mapInArrow(find, schema).withColumnRenamed("id", id)
