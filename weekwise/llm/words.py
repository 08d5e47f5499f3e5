"""Words of texts as 64-bit hashes, computed over whole byte arrays at once.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``; this is the
same in UTF-8 bytes as in characters. Equal words have equal hashes on every
machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20  # text that one step of a task works on at once
SEGMENT_BYTES = 1 << 19  # text hashed at once, so that the tables of powers stay small
BASE = 0x9E3779B97F4A7C15 | 1
WORD_SPACE = np.zeros(256, bool)
WORD_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2**64 to the powers 0 to n - 1."""

    def table(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return table(BASE), table(pow(BASE, -1, 1 << 64))


def chunks(
    batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches into parts of about ``limit`` bytes of text, each with its texts as UTF-8 (null: empty)."""
    for batch in batches:
        column = batch.column(text).cast(pa.binary()).fill_null(b"")
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at), column.slice(at, to - at).to_pylist()
            at = to


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts, one text after the other, and the number of words of each text."""
    raw = np.frombuffer(b"\n".join(texts), np.uint8)
    space = np.concatenate(([True], WORD_SPACE[raw], [True]))
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_starts))
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        left = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, left + SEGMENT_BYTES, "right")))
        size = int(ends[to - 1] - left)
        up, down = _powers(1 << max(size, SEGMENT_BYTES).bit_length())
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[raw[left : left + size]] * up[:size], out=sums[1:])
        first, last = starts[at:to] - left, ends[at:to] - left
        out[at:to] = (sums[last] - sums[first]) * down[first]
        at = to
    return mix(out), counts


def sequence_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` consecutive items, by doubling the hashed span."""
    if len(items) < length:
        return np.zeros(0, np.uint64)
    block, span, out, done = items, 1, None, 0
    while True:
        if length & span:
            n = len(items) - done - span + 1
            part = block[done : done + n]
            out = part if out is None else out[:n] * np.uint64(pow(BASE, span, 1 << 64)) + part
            done += span
        if span * 2 > length:
            return mix(out)
        block = block[:-span] * np.uint64(pow(BASE, span, 1 << 64)) + block[span:]
        span *= 2


def within_texts(counts: np.ndarray, length: int) -> np.ndarray:
    """Of all positions where ``length`` consecutive words can start, those that stay within one text."""
    total = int(counts.sum())
    ends = np.repeat(np.cumsum(counts), counts)[: max(total - length + 1, 0)]
    return np.arange(len(ends)) + length <= ends


def pack(values: np.ndarray) -> bytes:
    """64-bit values byte plane by byte plane: the high bytes of sorted values repeat, so shuffle compression removes them."""
    return values.astype(np.uint64, copy=False).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def texts_of(table: pa.Table, text: str) -> list[bytes]:
    """A text column as UTF-8, null as empty."""
    return table.column(text).cast(pa.binary()).fill_null(b"").to_pylist()


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values a sorted array holds."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def cut(ordered: np.ndarray, bits: int) -> list[tuple[int, slice]]:
    """The parts of sorted 64-bit values that agree in their first ``bits`` bits: those bits, and where the part lies."""
    edges = np.searchsorted(ordered, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist() if bits else []
    return [(k, slice(a, b)) for k, (a, b) in enumerate(zip([0, *edges], [*edges, len(ordered)])) if a < b]
