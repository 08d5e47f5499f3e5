"""Packing tokenized texts into sequences of one length, in their order, cut where it hurts least.

The texts of a partition follow each other as one stream of tokens, cut into sequences of at most ``length`` tokens. A cut costs nothing
between texts, ``SENTENCE_COST`` between sentences, and ``WORD_COST`` inside a sentence, which is only done where a sentence
is longer than a sequence. Each token of padding costs 1. Sequences whose length is a power of two need no padding.

The cheapest cuts come from dynamic programming: the least cost up to a place is the least over all earlier places within ``length`` tokens.
Padding falls by one with each token, so cost plus position orders the earlier places the same way for all later ones, and a monotone
queue holds the few that can still win. Lengths that are powers of two are looked up beside it.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.llm.words import chunks

SENTENCE_COST, WORD_COST = 2.0, 64.0  # of a cut, in tokens of padding
TOKENS_AT_ONCE = 1 << 20  # tokens for which cuts are chosen together
TEXT_AT_ONCE = 1 << 21  # characters of a text that are split into words together
CACHED_WORDS = 2_000_000
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
AMID_SPACE = re.compile(r" (?=\s)(?<=\s )")  # a space with white space on both sides
LETTERS, MARKS = "[A-Za-zÀ-ÖØ-öø-ɏ]", "[.,:;!?]"
SIMPLE_WORD = re.compile(f"({LETTERS}+)({MARKS}*\\n(?={LETTERS})|{MARKS}*)((?<=\\n).*)?", re.DOTALL)  # a tokenizer always splits these parts, and no letters or marks
BYTE_SYMBOLS = [*range(33, 127), *range(161, 173), *range(174, 256)]  # byte values that stand for themselves in a tokenizer's file
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in BYTE_SYMBOLS)}  # the others
SENTENCE_END = re.compile(r"""[.!?…。！？]["')\]»“”’]*$""")


class Tokenizer:
    """A byte-level BPE tokenizer of the tokenizers library that encodes each distinct word once.

    Such a tokenizer splits a text before every space, unless that space has white space on both sides. So a word with the space before it
    gets the same ids in any text.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer as Library

        self.definition = definition
        self.library = Library.from_str(definition)
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        tokens = self.library.decode_batch([[i] for i in range(self.library.get_vocab_size())], skip_special_tokens=False)
        self.begins_with_space = np.array([t[:1].isspace() for t in tokens])
        self.ends_sentence = np.array([bool(SENTENCE_END.search(t)) for t in tokens])
        self.ends_line = np.array(["\n" in t for t in tokens])
        self.marks: dict[str, array] = {}
        self._forget()

    def __reduce__(self):
        return Tokenizer, (self.definition,)

    def _forget(self) -> None:
        """Words by number, in the order they were met; the ids of word i are ids[begins[i] : begins[i + 1]]."""
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.begins, self.ids = array("q", [0]), array("I")

    def _ids(self, word: str) -> array:
        """The ids of a word with the space before it, or of one marked as having none."""
        spaced = word[:1] != " "
        simple = SIMPLE_WORD.fullmatch(word, 0 if spaced else 1)
        if not simple:
            return array("I", self.library.encode(" " + word if spaced else word[1:], add_special_tokens=False).ids)
        letters, marks, line = simple.groups()
        known = self.numbers.get(letters, len(self.begins)) if spaced and marks else len(self.begins)
        if known < len(self.begins) - 1:
            ids = self.ids[self.begins[known] : self.begins[known + 1]]
        else:
            symbols = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = array("I", [t.id for t in self.library.model.tokenize("Ġ" + symbols if spaced else symbols)])
        if marks:
            if marks not in self.marks:
                self.marks[marks] = array("I", self.library.encode(marks, add_special_tokens=False).ids)
            ids = ids + self.marks[marks]
        return ids + self._ids(" " + line) if line else ids

    def _encode_part(self, text: str) -> np.ndarray:
        if AMID_SPACE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        words = text.split(" ")
        words[0] = " " + words[0]  # no space stands before it; no other word holds one, so this marks it
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        used = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = len(self.numbers) - len(self.begins) + 1
        for word in reversed([*islice(reversed(self.numbers), new)]):
            self.ids.extend(self._ids(word))
            self.begins.append(len(self.ids))
        every = np.frombuffer(self.begins, np.int64)
        begins = every[used]
        lengths = every[used + 1] - begins
        ends = np.cumsum(lengths)
        return np.frombuffer(self.ids or b"", np.uint32)[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1])]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        parts, at = [np.zeros(0, np.uint32)], 0
        while at < len(text):
            cut = BETWEEN_WORDS.search(text, at + TEXT_AT_ONCE) if len(text) - at > TEXT_AT_ONCE else None
            to = cut.start() if cut else len(text)
            parts.append(self._encode_part(text[at:to]))
            at = to
        return np.concatenate(parts)


def places_to_cut(tokens: np.ndarray, ends: np.ndarray, tokenizer: Tokenizer, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream of tokens may be cut, in ascending order with 0 and its end, and what each cut costs.

    ``ends`` are the places after each text's last token. Where no sentence ends for more than ``length`` tokens, multiples of
    ``length`` from both sides are added.
    """
    before, after = tokens[:-1], tokens[1:]
    cost = np.full(len(tokens) + 1, np.inf)
    cost[1:-1][tokenizer.ends_line[before] | (tokenizer.ends_sentence[before] & tokenizer.begins_with_space[after])] = SENTENCE_COST
    cost[0] = 0
    cost[ends] = 0
    at = np.flatnonzero(cost < np.inf)
    for gap in np.flatnonzero(np.diff(at) > length).tolist():
        cost[at[gap] + length : at[gap + 1] : length] = WORD_COST
        cost[at[gap + 1] - length : at[gap] : -length] = WORD_COST
    at = np.flatnonzero(cost < np.inf)
    return at, cost[at]


def choose_cuts(at: np.ndarray, cost: np.ndarray, length: int) -> np.ndarray:
    """The places to cut at, first and last included, for the least padding and cost of cuts; of equals the longest last sequence."""
    exact = []  # pairs of places that lie a power of two apart, the later one first
    for power in [1 << k for k in reversed(range(length.bit_length())) if 1 << k <= length]:
        earlier = np.minimum(np.searchsorted(at, at - power), len(at) - 1)
        later = np.flatnonzero(at[earlier] == at - power)
        exact.append(np.stack([later, earlier[later]]))
    exact = np.concatenate(exact, axis=1)
    exact = exact[:, np.argsort(exact[0], kind="stable")]
    pairs = iter([*zip(*exact.tolist()), (len(at), 0)])
    later, earlier = next(pairs)
    position, costs = at.tolist(), cost.tolist()
    least, came = [0.0] * len(at), [0] * len(at)
    waiting = deque([(0.0, 0)])  # cost plus position of earlier places, rising, and their numbers
    for i in range(1, len(at)):
        here = position[i]
        while position[waiting[0][1]] < here - length:
            waiting.popleft()
        total, start = waiting[0]
        total += length - here
        while later == i:
            if least[earlier] < total:
                total, start = least[earlier], earlier
            later, earlier = next(pairs)
        total += costs[i]
        least[i], came[i] = total, start
        total += here
        while waiting and waiting[-1][0] > total:
            waiting.pop()
        waiting.append((total, i))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return at[cuts[::-1]]


def pack(docs: DataFrame, definition: str, id: str = "doc_id", text: str = "text", length: int = 2048, end: int = 1) -> DataFrame:
    """Cut all texts into the pieces that fill sequences of at most ``length`` tokens.

    ``definition`` is the content of a byte-level BPE tokenizer's file. Each text becomes its ids and the id ``end``; null texts count as empty.
    Returns one row a piece: the id, start (tokens of the text before the piece), ids (unsigned 32-bit little-endian numbers),
    doc_tokens (of the whole text, with its end), sequence_id, and offset (tokens of the sequence before the piece). All but ids
    are long. Rows are packed in the order of their partition, about a million tokens at a time, so a sequence never spans two partitions.
    Repeated rows are packed as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Tokenizer(definition))

    def cut(ids: list[pa.Array], texts: list[np.ndarray], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        tokens, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
        cuts = choose_cuts(*places_to_cut(tokens, ends, shared.value, length), length)
        edges = np.union1d(cuts, ends)
        begin, stop = (edges[:-1], edges[1:]) if edges[0] == 0 else (np.append(0, edges[:-1]), edges)
        doc, sequence = np.searchsorted(ends, begin, "right"), np.searchsorted(cuts, begin, "right") - 1
        sizes = np.diff(ends, prepend=0)
        values = pa.Array.from_buffers(
            pa.large_binary(), len(begin), [None, pa.py_buffer((np.append(begin, stop[-1]) * 4).astype(np.int64)), pa.py_buffer(tokens.astype("<u4"))]
        )
        columns = {
            "id": pa.concat_arrays(ids).take(pa.array(doc)),
            "start": begin - (ends - sizes)[doc],
            "ids": values.cast(pa.binary()),
            "doc_tokens": sizes[doc],
            "sequence_id": first_sequence + sequence,
            "offset": begin - cuts[sequence],
        }
        return pa.RecordBatch.from_pydict(columns), first_sequence + len(cuts) - 1

    def cut_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        ids, texts, size = [], [], 0
        for batch, raw in chunks(batches, "text"):
            ids.append(batch.column("id"))
            texts += [np.append(shared.value.encode(t.decode()), np.uint32(end)) for t in raw]
            size += sum(len(t) for t in texts[-len(raw) :])
            if size >= TOKENS_AT_ONCE:
                packed, sequence = cut(ids, texts, sequence)
                yield packed
                ids, texts, size = [], [], 0
        if texts:
            yield cut(ids, texts, sequence)[0]

    given = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    packed = given.mapInArrow(cut_all, f"id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id)
