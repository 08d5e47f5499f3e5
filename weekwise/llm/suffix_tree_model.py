"""A language model of texts: a probabilistic suffix tree over characters.

A text is taken as its words in lower case (A-Z only), each followed by a space, and an end symbol. The tree holds contexts of
up to five symbols. A context stays if it was seen at least LEAST times and if its next symbols differ enough from those of
the context one symbol shorter; contexts it ends in stay with it, and so do all of up to NEAR symbols. Each context's distribution
is smoothed with that of the shorter one and sums to 1. A symbol is scored by the longest context in the tree that the text before it ends in.

The commonest bytes have a symbol each. All others are written as two, of which the first tells that a second follows, so every byte of every
script has a probability of its own.

The tree grows with the corpus, so it is never held whole. Contexts of up to NEAR symbols are few, whatever the size of the corpus,
and go to every task. Longer ones are dealt by their latest NEAR + 1 symbols, so that each part of the tree is built on its own,
and a shard of texts gets the probabilities of just those symbols after contexts that it holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.llm.words import chunks

DEPTH, NEAR = 5, 2  # symbols in the longest contexts; in those that every task has
LEAST = 2  # times that a context must have been seen
GAIN = 20.0  # least improvement in log probability of what follows a context over the shorter context
BITS, SYMBOLS = 6, 64
PAD, END, SPACE = 0, 1, 2  # before the text, after it, after a word
FIRST, FIRSTS = 3, 4  # the symbols that begin a pair
NONE = 255  # stands where a byte has no second symbol
AT_ONCE = 1 << 20  # bytes of text that are scored together
COUNT_BITS = 64 - BITS * (DEPTH + 1)


def normal(text: bytes) -> bytes:
    return b" ".join([*text.lower().split(), b""])


def symbol_table(byte_counts: np.ndarray) -> np.ndarray:
    """The one or two symbols of each byte value: one for the commonest; END is the line break, PAD the vertical tab."""
    table = np.full((256, 2), NONE, np.uint8)
    special = {10: END, 11: PAD, 32: SPACE}
    order = [b for b in np.argsort(-byte_counts, kind="stable").tolist() if b not in special]
    single = SYMBOLS - FIRST - FIRSTS
    table[order[:single], 0] = np.arange(FIRST + FIRSTS, SYMBOLS)
    pair = np.arange(len(order) - single)
    table[order[single:]] = np.stack([FIRST + pair // (SYMBOLS - FIRST), FIRST + pair % (SYMBOLS - FIRST)], axis=1)
    table[list(special), 0] = list(special.values())
    return table


def _grams(texts: list[bytes], table: np.ndarray) -> np.ndarray:
    """For each symbol of all texts, its context's symbols and itself as one number, the symbol lowest, then the latest before it."""
    pad = b"\x0b" * DEPTH
    symbols = table[np.frombuffer(pad + (b"\n" + pad).join(map(normal, texts)) + b"\n", np.uint8)].ravel()
    symbols = symbols[symbols != NONE]
    grams = np.zeros(len(symbols), np.uint64)
    for back in range(DEPTH, -1, -1):
        grams <<= np.uint64(BITS)
        grams[back:] |= symbols[: len(symbols) - back]
    return grams[symbols != PAD]


def latest(grams: np.ndarray, n: int = NEAR) -> np.ndarray:
    """The latest ``n`` symbols of each gram's context."""
    return (grams >> np.uint64(BITS)) & np.uint64(SYMBOLS**n - 1)


def _parts(texts: list[bytes]) -> Iterator[list[bytes]]:
    sizes = np.cumsum([len(t) for t in texts]) // AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    return (texts[a:b] for a, b in zip(edges[:-1], edges[1:]) if a < b)


def _summed(packed: np.ndarray) -> np.ndarray:
    """Add up counts, held in the low bits, of equal values in the high bits."""
    if not len(packed):
        return packed
    packed = np.sort(packed)
    new = np.flatnonzero(np.concatenate(([True], packed[1:] >> np.uint64(COUNT_BITS) != packed[:-1] >> np.uint64(COUNT_BITS))))
    counts = np.add.reduceat(packed & np.uint64((1 << COUNT_BITS) - 1), new)
    return (packed[new] >> np.uint64(COUNT_BITS) << np.uint64(COUNT_BITS)) | counts


def count_grams(training: list[bytes], others: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of all texts in ascending order, and how often each occurs in the training texts."""
    found = [np.zeros(0, np.uint64)]
    for texts, one in ((training, 1), (others, 0)):
        found += [_summed((_grams(part, table) << np.uint64(COUNT_BITS)) | np.uint64(one)) for part in _parts(texts)]
    total = _summed(np.concatenate(found))
    return total >> np.uint64(COUNT_BITS), (total & np.uint64((1 << COUNT_BITS) - 1)).astype(np.int64)


def near_contexts(counts: np.ndarray) -> np.ndarray:
    """The distribution of the next symbol after each NEAR symbols, from the counts of all runs of NEAR + 1 symbols."""
    root = counts.reshape(-1, SYMBOLS).sum(axis=0) + 1.0
    root[PAD] = 1e-9
    near = (root / root.sum()).reshape(1, SYMBOLS)
    for depth in range(1, NEAR + 1):
        own = counts.reshape(-1, SYMBOLS**depth, SYMBOLS).sum(axis=0)
        up = np.tile(near, (SYMBOLS, 1))
        n, kinds = own.sum(axis=1, keepdims=True), (own > 0).sum(axis=1, keepdims=True)
        near = np.where(n >= LEAST, (own + kinds * up) / np.maximum(n + kinds, 1), up)
    return near


def probabilities(grams: np.ndarray, counts: np.ndarray, near: np.ndarray, gain: float = GAIN) -> np.ndarray:
    """The log10 probability of each gram's last symbol by the longest context in the tree.

    ``grams`` are distinct and hold all that were counted with the same latest NEAR + 1 symbols of context; counts may be 0.
    """
    best = p = near[latest(grams), grams & np.uint64(SYMBOLS - 1)]
    levels = []
    for depth in range(NEAR + 1, DEPTH + 1):
        ends, first, end = np.unique(grams & np.uint64((1 << BITS * (depth + 1)) - 1), return_index=True, return_inverse=True)
        contexts, context = np.unique(ends >> np.uint64(BITS), return_inverse=True)
        own, up = np.bincount(end, counts, len(ends)), p[first]
        n, kinds = np.bincount(context, own, len(contexts)), np.bincount(context, own > 0, len(contexts))
        better = own * np.log(np.maximum(own, 1) / np.maximum(n, 1)[context] / up)
        stays = (n >= LEAST) & (np.bincount(context, better, len(contexts)) >= gain)
        p = np.where(n[context] >= LEAST, (own + kinds[context] * up) / np.maximum(n + kinds, 1)[context], up)[end]
        levels.append((p, stays, context[end]))
    kept = np.zeros(len(grams), bool)
    for longer, stays, context in reversed(levels):
        now = (stays | (np.bincount(context, kept, len(stays)) > 0))[context]  # also if a longer context that stays ends in it
        best = np.where(now & ~kept, longer, best)
        kept = now
    return np.log10(best).astype(np.float32)


class SuffixTree:
    """The part of the tree that some texts need: their distinct grams in ascending order with log10 probabilities."""

    def __init__(self, table: np.ndarray, grams: np.ndarray, scores: np.ndarray):
        self.table, self.grams, self.scores = table, grams, scores

    def log10(self, texts: list[bytes]) -> np.ndarray:
        """The log10 probability of each word of each text and of the text's end, given what stands before."""
        return np.concatenate([np.zeros(0), *map(self._log10, _parts(texts))])

    def _log10(self, texts: list[bytes]) -> np.ndarray:
        grams = _grams(texts, self.table)
        symbols = grams & np.uint64(SYMBOLS - 1)
        scores = self.scores[np.searchsorted(self.grams, grams)].astype(np.float64)
        ends = np.flatnonzero((symbols == SPACE) | (symbols == END))
        return np.add.reduceat(scores, np.concatenate(([0], ends[:-1] + 1)))


def fit(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Learn from all rows the symbol of each byte value and the distributions after NEAR symbols. Null texts count as empty."""

    def summed(count: DataFrame, size: int) -> np.ndarray:
        found = count.groupBy("key").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(size, np.int64)
        total[found.column("key").to_numpy()] = found.column("n").to_numpy()
        return total

    def count_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for _, texts in chunks(batches, text):
            total += np.bincount(np.frombuffer(b"\n".join(map(normal, texts)) + b"\n", np.uint8), minlength=256)
        yield pa.RecordBatch.from_pydict({"key": pa.array(range(256), pa.int32()), "n": total})

    table = symbol_table(summed(docs.select(text).mapInArrow(count_bytes, "key int, n long"), 256))
    runs = SYMBOLS ** (NEAR + 1)

    def count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(runs, np.int64)
        for _, texts in chunks(batches, text):
            total += np.bincount((_grams(texts, table) & np.uint64(runs - 1)).astype(np.int64), minlength=runs)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"key": pa.array(seen, pa.int32()), "n": total[seen]})

    return table, near_contexts(summed(docs.select(text).mapInArrow(count_runs, "key int, n long"), runs))
