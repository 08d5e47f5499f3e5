"""Mixing sources to target weights.

Each source's words form one stream, cut into blocks of a fixed number of words. The mix consists of output shards with
a fixed number of slots, and each shard draws how many of its slots each source gets from a multinomial distribution over what
the sources still have to give. Slot j of a source takes the block at place j of a pseudorandom permutation of the
source's blocks, a new permutation for each pass over them, so no block is taken twice before all are taken
once. Which words a block holds is then found by joining on the block's index.

A source may hold any share of the documents: streams are laid out from sums over small groups of documents, and
blocks are joined by index, so no task handles a source as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS, SHARD_SLOTS = 128, 1 << 16
GROUPS = 1024  # groups of documents by id in each source, for running totals
ROUNDS = 12  # of the permutation
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that each source shall give: source, source_number, source_size, target.

    ``sizes`` has one row a source (source, source_size). In the order of their names, null last, sources get the
    repeating ``weights`` and share ``share`` times all words. No target exceeds ``most`` times its source's size; the
    rest is shared by the others, again by weight. In the order of limit / weight the limited sources come first,
    so running totals show which they are.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    numbered = sizes.withColumn("source_number", F.row_number().over(by_name) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_number") % len(weights))
    whole = Window.partitionBy()
    before = Window.orderBy("ratio", "source_number").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("budget") - F.sum(F.when(F.col("limited"), F.col("limit")).otherwise(0.0)).over(whole)) / F.sum(
        F.when(~F.col("limited"), F.col("weight"))
    ).over(whole)
    return (
        numbered.withColumns({"weight": weight, "limit": F.col("source_size") * float(most)})
        .withColumns({"ratio": F.col("limit") / F.col("weight"), "budget": F.sum("source_size").over(whole) * float(share)})
        .withColumns(
            {
                "limits_before": F.coalesce(F.sum("limit").over(before), F.lit(0.0)),
                "weights_left": F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
            }
        )
        .withColumn("limited", F.col("limits_before") + F.col("ratio") * F.col("weights_left") <= F.col("budget"))
        .withColumn("target", F.when(F.col("limited"), F.col("limit")).otherwise(F.col("weight") * level))
        .select("source", "source_number", "source_size", "target")
    )


def permuted(index: Column, n: Column, seed: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to n - 1 (swap-or-not shuffle)."""

    def swap_or_not(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, seed), n) - x, n)
        return F.when(F.xxhash64(F.greatest(x, partner), turn, seed) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap_or_not)


def draw_shards(quotas: np.ndarray, slots: int, seed: int) -> list[tuple[int, int, int, int]]:
    """For each shard and source: shard, source number, slots of the source drawn before, slots drawn.

    Each shard's counts are multinomial draws with the sources' remaining quotas as weights; what a draw takes
    beyond a quota is drawn again. So all quotas are met when the last shard is full.
    """
    rng, left, out = np.random.default_rng(seed), quotas.astype(np.int64), []
    for shard in range(-(-int(quotas.sum()) // slots)):
        had, need = left.copy(), min(slots, int(left.sum()))
        while need:
            drawn = np.minimum(rng.multinomial(need, left / left.sum()), left)
            left, need = left - drawn, need - int(drawn.sum())
        out += [(shard, int(s), int(quotas[s] - had[s]), int(had[s] - left[s])) for s in np.flatnonzero(had - left)]
    return out


def mix_sources(
    sized: DataFrame,
    targets: DataFrame,
    most: float,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 0,
) -> DataFrame:
    """The mix: one row for each stretch of words of a document in a slot, as shard, slot, doc_id, first_word, words.

    ``sized`` has doc_id, source and size (words); it is read more than once, so pass a written table. ``targets`` comes
    from ``source_targets``; its one row a source is what the driver draws shards from. Documents without words
    aren't in the mix. Reruns agree.
    """
    spark = sized.sparkSession
    known = (
        sized.where("size > 0")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)))
        .join(targets.select(F.col("source").alias("of"), "source_number"), F.col("source").eqNullSafe(F.col("of")))
        .select("source_number", "part", "doc_id", "size")
    )
    earlier = Window.partitionBy("source_number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = known.groupBy("source_number", "part").agg(F.sum("size").alias("total"))
    parts = parts.select("source_number", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))
    so_far = Window.partitionBy("source_number", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        known.withColumn("end", F.sum("size").over(so_far))
        .join(parts, ["source_number", "part"])
        .select("source_number", "doc_id", (F.col("part_start") + F.col("end") - F.col("size")).alias("start"), (F.col("part_start") + F.col("end")).alias("end"))
    )
    stretches = placed.withColumn(
        "block", F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(end - 1) div {block_words}")))
    ).select(
        "source_number",
        "block",
        "doc_id",
        (F.greatest("start", F.col("block") * block_words) - F.col("start")).alias("first_word"),
        (F.least("end", (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)).alias("words"),
    )
    sources = targets.orderBy("source_number").toPandas()
    blocks = -(-sources["source_size"].to_numpy(np.int64) // block_words)
    size = np.maximum(sources["source_size"].to_numpy(float), 1)
    quotas = np.minimum(np.rint(sources["target"].to_numpy(float) * blocks / size), np.floor(most * blocks)).astype(np.int64)
    drawn = [(*row, int(blocks[row[1]])) for row in draw_shards(quotas, shard_slots, seed)]
    slots = (
        spark.createDataFrame(drawn, "shard int, source_number int, before long, drawn long, blocks long")
        .withColumn("turn", F.explode(F.expr("sequence(before, before + drawn - 1)")))
        .select(
            "shard",
            "source_number",
            F.col("turn").alias("slot"),
            permuted(F.col("turn") % F.col("blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "source_number", F.expr("turn div blocks"))).alias("block"),
        )
    )
    return slots.join(stretches, ["source_number", "block"]).select("shard", "source_number", "slot", "doc_id", "first_word", "words")


def stretches_of(docs: DataFrame, mix: DataFrame, text: str = "text") -> DataFrame:
    """The documents' rows as the mix takes them: each drawn run of consecutive words is a row, with its own white space.

    Stretches that follow each other in a document and were drawn equally often become one, and are then repeated as
    often as they were drawn. Documents that the mix doesn't take aren't returned.
    """
    drawn = mix.groupBy("doc_id", "first_word", "words").agg(F.count("*").alias("times"))
    by_document = drawn.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "words", "times"))).alias("drawn_"))

    def joined(runs: Column, x: Column) -> Column:
        last = F.element_at(runs, -1)
        follows = (F.size(runs) > 0) & (last["first_word"] + last["words"] == x["first_word"]) & (last["times"] == x["times"])
        longer = F.struct(last["first_word"].alias("first_word"), (last["words"] + x["words"]).alias("words"), last["times"].alias("times"))
        return F.when(follows, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(x)))

    runs = F.aggregate("drawn_", F.expr("cast(array() as array<struct<first_word:bigint,words:bigint,times:bigint>>)"), joined)
    words = F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"), 1)
    cut = docs.join(by_document.select("doc_id", runs.alias("drawn_")), "doc_id").withColumn("words_", words)
    texts = F.transform(
        "drawn_",
        lambda r: F.struct(F.array_join(F.slice("words_", (r["first_word"] + 1).cast("int"), r["words"].cast("int")), "").alias("text"), r["times"].alias("times")),
    )
    rows = cut.withColumn("drawn_", F.explode(texts)).withColumn("words_", F.explode(F.expr("sequence(1L, drawn_.times)")))
    return rows.withColumn(text, F.col("drawn_.text")).select(docs.columns)
