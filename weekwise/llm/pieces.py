"""Encoding texts into SentencePiece ids, and decoding them.

A text's distinct words, each with the mark of the space before it, are sorted so that words with a common beginning
follow each other, as on a walk through their trie. The forward pass over a word then goes on from where it leaves the word before.
For each beginning of a word, it keeps the last piece of that beginning's encoding. A BPE encoding is the one path through a word on which
all neighbouring pieces are stable, that is, encode to themselves when joined; so each step looks for the one
piece that is stable beside the piece before it. The ids are those of the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from weekwise.llm.words import chunks

MARK = "▁"  # stands for a space
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
CACHED_WORDS = 300_000


class Pieces:
    """A BPE model with byte fallback: pieces by id, and the encodings of the words met last."""

    def __init__(self, pieces: list[str], scores: list[float], special: list[bool]):
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("a piece spans two words")
        self.scores = scores
        byte = [re.fullmatch("<0x([0-9A-F]{2})>", p) for p in pieces]
        self.bytes = {int(m[1], 16): i for i, m in enumerate(byte) if m}
        self.raw = [bytes([int(m[1], 16)]) if m else b"" if s else p.replace(MARK, " ").encode() for p, m, s in zip(pieces, byte, special)]
        self.endings = {p[k:] for p in self.ids for k in range(len(p))}
        self.stable: dict[tuple[str, str], bool] = {}
        self.words: dict[str, list[int]] = {}

    def merge(self, text: str) -> list[str]:
        """Encode a short text by its definition: join the neighbours that form the best piece, the first of equals, until none do."""
        parts = list(text)
        while True:
            joined = [(-self.scores[i], k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not joined:
                return parts
            k = min(joined)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _fits(self, before: str, piece: str) -> bool:
        found = self.stable.get((before, piece))
        if found is None:
            if len(self.stable) > 5 * CACHED_WORDS:
                self.stable.clear()
            found = self.stable[before, piece] = self.merge(before + piece) == ([before, piece] if before else [piece])
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that aren't known yet, in sorted order; each keeps the forward steps it shares with the one before."""
        previous, last = "", [""]
        for word in sorted(words):
            same = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                same += 1
            del last[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                first = end - 1
                while first and word[first - 1 : end] in self.endings:
                    first -= 1
                for start in range(first, end):
                    piece = word[start:end]
                    if (piece in self.ids or start == end - 1) and self._fits(last[start], piece):
                        last.append(piece)
                        break
            out, end = [], len(word)
            while end:
                piece = last[end]
                out += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in reversed(piece.encode())]
                end -= len(piece)
            self.words[word] = out[::-1]
            previous = word

    def encode(self, texts: list[str]) -> pa.Array:
        """The ids of each text."""
        split = [WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        distinct = {w for words in split for w in words}
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        self.learn(distinct - self.words.keys())
        number = {w: i for i, w in enumerate(distinct)}
        ids = [self.words[w] for w in distinct]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for own in ids for i in own), np.int32, int(length.sum()))
        used = np.fromiter((number[w] for words in split for w in words), np.int64, sum(map(len, split)))
        ends = np.cumsum(length[used])
        first = (np.cumsum(length) - length)[used] - (ends - length[used])
        values = flat[np.repeat(first, length[used]) + np.arange(ends[-1] if len(ends) else 0)]
        stops = np.concatenate(([0], ends))[np.cumsum([0, *map(len, split)])]
        return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(values, pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that aren't UTF-8 become replacement characters."""
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False))
        raw = pa.array(self.raw, pa.binary()).take(ids.flatten())
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), raw), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(texts, 1)


def load(path: str) -> Pieces:
    """Read a SentencePiece BPE model from a local file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
    every = range(model.vocab_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in every]
    return Pieces([model.id_to_piece(i) for i in every], [model.get_score(i) for i in every], special)


def _adding(df: DataFrame, column: str, kind: DataType, make) -> DataFrame:
    """Add a column that ``make`` computes from batches; a column that has its name is replaced."""
    df = df.drop(column)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in make(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, column])

    return df.mapInArrow(add, StructType([*df.schema, StructField(column, kind)]))


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", column: str = "pieces") -> DataFrame:
    """Add the ids of each row's text. Null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def make(batches):
        for batch, texts in chunks(batches, text):
            yield batch, shared.value.encode([t.decode() for t in texts])

    return _adding(docs, column, ArrayType(IntegerType()), make)


def decode(encoded: DataFrame, pieces: Pieces, column: str = "pieces", text: str = "decoded") -> DataFrame:
    """Add the text of each row's ids. Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def make(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield part, shared.value.decode(part.column(column))

    return _adding(encoded, text, StringType(), make)
