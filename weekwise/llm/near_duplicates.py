"""Near-duplicate documents: n-gram Jaccard join through a MinHash forest.

Documents are compared as sets of word n-grams. Each document gets a label in each of several prefix tries: a
string of MinHash values, one byte each. Two documents meet if their labels share a prefix in some trie. Prefixes start
at full length and are shortened until a pair at the threshold meets with the wanted recall.

Documents that meet form candidate groups, found by linking each to the smallest of its trie node, never to all. Inside
a group, the n-gram sets are compared exactly, all with all; large groups are cut into blocks, and tasks
compare two blocks each. Only counts of links and a class for each document leave a task, so groups of any size
return one row a document and block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwise.llm.components import components
from weekwise.llm.words import BASE, chunks, mix, sequence_hashes, word_hashes

TRIES, LABEL, RINGS = 40, 12, 8
BLOCK_NGRAMS = 1 << 19  # n-grams in a block of a large group
BINS = 1024  # small groups are compared together in so many bins
COMMON = 1000  # a text that more than one in so many rows has is common; there are fewer of these
FILTER_BITS = 1 << 25  # of the filter that keeps texts without candidates out of the shuffle


def prefix_length(threshold: float, recall: float, tries: int = TRIES, label: int = LABEL) -> int:
    """The longest prefix that pairs at the threshold share in at least one trie with probability ``recall``."""
    length = label
    while length > 1 and 1 - (1 - threshold**length) ** tries < recall:
        length -= 1
    return length


def ngram_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams as sorted hashes; a text with fewer words is one n-gram, one without words none."""
    hashes, counts = word_hashes(texts)
    at = 0
    for count in counts.tolist():
        own = np.sort(sequence_hashes(hashes[at : at + count], min(n, max(count, 1))))
        yield own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own
        at += count


#: Random points on each ring; a set's value at a point is its next member, the same for two sets with probability of their Jaccard likeness.
POINTS = mix(np.arange(TRIES * LABEL, dtype=np.uint64) + np.uint64(BASE)).reshape(RINGS, -1)


def labels(ngrams: np.ndarray) -> bytes:
    """The labels of a set in all tries, one after the other."""
    out = np.empty(POINTS.shape, np.uint8)
    for ring, points in enumerate(POINTS):
        members = np.sort(mix(ngrams + np.uint64(ring + 1)))
        out[ring] = (mix(members[np.searchsorted(members, points) % len(members)]) & np.uint64(255)).astype(np.uint8)
    return out.tobytes()


def compare(sizes: np.ndarray, ngrams: np.ndarray, side: np.ndarray, across: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare sets exactly: each set's number of links, and the smallest position in its class of linked sets.

    The sets lie one after the other in ``ngrams``. With ``across`` only sets on different sides are compared.
    """
    order = np.argsort(sizes, kind="stable")
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(ngrams, return_inverse=True)[1]
    codes = np.concatenate([codes[starts[i] : starts[i] + sizes[i]] for i in order])
    size, side = sizes[order], side[order]
    starts = np.cumsum(size) - size
    links, classes = np.zeros(len(size), np.int64), np.arange(len(size))
    held = np.zeros(codes.max() + 1, bool)
    for i in range(len(size) - 1):
        to = int(np.searchsorted(size, size[i] / threshold + 1e-9, "right"))  # larger sets can't be alike enough
        if to <= i + 1:
            continue
        own = codes[starts[i] : starts[i] + size[i]]
        held[own] = True
        shared = np.add.reduceat(held[codes[starts[i + 1] : starts[to - 1] + size[to - 1]]], starts[i + 1 : to] - starts[i + 1], dtype=np.int64)
        held[own] = False
        alike = shared >= threshold * (size[i] + size[i + 1 : to] - shared) - 1e-9
        if across:
            alike &= side[i + 1 : to] != side[i]
        linked = i + 1 + np.flatnonzero(alike)
        if len(linked):
            links[i] += len(linked)
            links[linked] += 1
            merged = np.unique(np.append(classes[linked], classes[i]))
            if len(merged) > 1:
                classes[np.isin(classes, merged)] = merged[0]
    by_position = np.empty(len(size), np.int64)
    by_position[order] = order[classes]
    out = np.empty_like(links)
    out[order] = links
    return out, by_position


def likely_among(rows: DataFrame, wanted: DataFrame, id: str) -> DataFrame:
    """The rows whose id is in ``wanted``, and a few others: a cheap cut before an exact join.

    Hashed ids set bits in a bitmap of FILTER_BITS, held as whole numbers of 64 bits. So what is broadcast has at most
    FILTER_BITS / 64 rows, however many ids there are; a full bitmap lets every row through.
    """
    bit = F.pmod(F.xxhash64(id), F.lit(FILTER_BITS))
    mask = F.expr("shiftleft(1L, int(bit_ % 64))")
    bitmap = wanted.select(bit.alias("bit_")).groupBy(F.expr("bit_ div 64").alias("cell_")).agg(F.bit_or(mask).alias("bits_"))
    held = (F.expr("bit_ div 64") == F.col("cell_")) & (F.col("bits_").bitwiseAND(mask) != 0)
    return rows.withColumn("bit_", bit).join(F.broadcast(bitmap), held, "left_semi").drop("bit_")


def near_duplicates(
    docs: DataFrame,
    save: Callable[[DataFrame, str], DataFrame],
    id: str = "doc_id",
    text: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """One row for each document: its id, class_id, copy_of, copies and links.

    ``class_id`` is the smallest id of all documents it is linked to, directly or through others; ``copy_of`` the smallest
    id with the same text, ``copies`` how many documents have that text, and ``links`` how many other texts have a Jaccard
    likeness of ``threshold`` or more. Null texts count as empty; texts without words are copies of each other if equal and have no links. Rows
    that repeat an id are returned each. ``save(df, name)`` writes a table to shared storage and returns it read back.
    """
    length = prefix_length(threshold, recall)
    given = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            sets = list(ngram_sets(texts, n))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "same": batch.column("same"),
                    "size": pa.array([len(s) for s in sets], pa.int64()),
                    "labels": pa.array([labels(s) if len(s) else None for s in sets], pa.binary()),
                }
            )

    schema = f"id {given.schema['id'].dataType.simpleString()}, same string, size long, labels binary"
    signed = save(given.withColumn("same", F.md5("text")).mapInArrow(sign, schema), "signed_texts")
    texts = signed.groupBy("same").agg(F.min("id").alias("copy_of"), F.count("*").alias("copies"))
    first = signed.join(texts.select("same", F.col("copy_of").alias("id")), ["id", "same"]).dropDuplicates(["id"])

    nodes = first.where("labels is not null").select(
        "id",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(TRIES - 1)), lambda t: F.xxhash64(t, F.substr("labels", t * LABEL + 1, F.lit(length))))).alias("node"),
    )
    shared = nodes.groupBy("node").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    met = nodes.join(shared, "node").select(F.col("id").alias("a"), F.col("first").alias("b")).where("a != b")
    groups = components(met, lambda df: save(df, "candidate_links"))
    groups = groups.union(groups.select("root", "root").distinct())
    members = save(groups.join(first.select(F.col("id").alias("node"), "size"), "node"), "candidates")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "root").select(F.col("node").alias("id"), F.col("root").alias("group"), "blocks").withColumn("block", block)

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            ngrams = pa.array([s.tobytes() for s in ngram_sets(texts, n)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("id", "group", "blocks", "block")] + [ngrams], ["id", "group", "blocks", "block", "ngrams"])

    kind = given.schema["id"].dataType.simpleString()
    held = likely_among(given, members.select(F.col("node").alias("id")), "id").join(placed, "id").dropDuplicates(["id"]).select("id", "group", "blocks", "block", "text")
    held = held.mapInArrow(sets, f"id {kind}, group {kind}, blocks int, block int, ngrams binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = held.withColumn("other", other).select(
        "id",
        "group",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(BINS))).otherwise(F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))).alias("bin"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
        "ngrams",
    )

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("low", "ascending"), ("high", "ascending"), ("id", "ascending")])
        ids, side = table.column("id").to_numpy(), table.column("side").to_numpy()
        keys = np.stack([table.column(c).to_numpy() for c in ("group", "low", "high")])
        edges = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True])))
        packed = table.column("ngrams").to_pylist()
        links, classes = np.zeros(len(ids), np.int64), ids.copy()
        for at, to in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if to - at > 1:
                sizes = np.array([len(x) // 8 for x in packed[at:to]])
                links[at:to], first = compare(sizes, np.frombuffer(b"".join(packed[at:to]), np.uint64), side[at:to], keys[1, at] != keys[2, at], threshold)
                classes[at:to] = ids[at:to][first]
        return pa.table({"id": table.column("id"), "class": pa.array(classes), "links": pa.array(links)})

    linked = save(dealt.groupBy("bin").applyInArrow(link, f"id {kind}, class {kind}, links long"), "links")
    roots = components(linked.select(F.col("id").alias("a"), F.col("class").alias("b")), lambda df: save(df, "class_links"))
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    classes = texts.join(roots, F.col("copy_of") == F.col("node"), "left").join(counts, F.col("copy_of") == F.col("id"), "left")
    classes = save(classes.select("same", F.coalesce("root", "copy_of").alias("class_id"), "copy_of", "copies", F.coalesce("links", F.lit(0)).alias("links")), "classes")
    # A text may be that of a third of all rows. Common texts are few, so they are broadcast and their rows stay where they are.
    common = F.col("copies") > signed.count() // COMMON
    rows, often = signed.select(F.col("id").alias(id), "same"), F.broadcast(classes.where(common))
    rare = rows.join(often, "same", "left_anti").join(classes.where(~common), "same")
    return rows.join(often, "same").unionByName(rare).drop("same")
