"""Exact search for the highest inner products, in three phases with one uniform threshold.

The dimensions are cut into slices. For a query, each slice ranks all vectors by their partial score, and the
full score is the sum over the slices.

1. Each task gathers its best entries of each slice's list and scores them in full. The k-th best of all these full
   scores is a cutoff that the k-th best vector can't be below.
2. A vector that reaches the cutoff must reach cutoff / slices in at least one slice. The cutoff goes to all tasks,
   and each collects only the entries that pass this uniform threshold.
3. Collected entries are scored in full, and the best k of those at or above the cutoff are the result.

Vectors and queries meet in blocks of fixed sizes, so memory per task doesn't depend on the table, and each block
returns at most k entries a query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK, QUERY_BLOCK, ROWS_AT_ONCE = 8192, 4096, 512


def whole_components(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """Replace each component x by floor(scale * x); drop vectors that are null, empty or hold null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))).withColumn(
        vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("id").to_numpy()
    return ids, table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)


def _partial_scores(queries: pa.Table, vectors: pa.Table, slices: int):
    """For some queries at a time: their rows, the vectors' ids, and each slice's exact partial scores, own ids left out."""
    query_ids, q = _matrix(queries)
    ids, v = _matrix(vectors)
    largest = float(max(np.abs(q).max(), 1)) * float(max(np.abs(v).max(), 1)) * q.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    q, v = q.astype(kind), v.astype(kind)
    cuts = [c for c in np.array_split(np.arange(q.shape[1]), slices) if len(c)]
    for at in range(0, len(q), ROWS_AT_ONCE):
        rows = slice(at, at + ROWS_AT_ONCE)
        partial = [q[rows, c[0] : c[-1] + 1] @ v[:, c[0] : c[-1] + 1].T for c in cuts]
        yield rows, query_ids[rows], ids, partial, query_ids[rows, None] != ids[None, :]


def top_scores(
    vectors: DataFrame, queries: DataFrame, k: int, id: str = "id", vector: str = "vector", scale: int = 1, slices: int = 2
) -> DataFrame:
    """For each query the k vectors with the highest inner product: query_id, rank, id, score.

    Components are taken as floor(scale * x), so scores are exact whole numbers. A query's own id is left out; ties go
    to the smaller id; with fewer than k candidates all are returned. Vectors that are null, empty or hold null or
    non-finite components take no part; only vectors of equal length are compared. Identical repeated rows count once.
    """
    base = lambda df: whole_components(df.select(F.col(id).alias("id"), F.col(vector).alias("vector")), "vector", scale).distinct()
    all_vectors, all_queries = base(vectors), base(queries)
    vector_blocks = -(-vectors.count() // VECTOR_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    dims = F.size("vector").alias("dims")
    dealt = all_vectors.select(
        "id",
        "vector",
        dims,
        F.pmod(F.xxhash64("id"), F.lit(vector_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
    )

    def ask(queries: DataFrame) -> DataFrame:
        return queries.select(
            "*",
            dims,
            F.explode(F.expr(f"sequence(0L, {vector_blocks - 1}L)")).alias("block"),
            F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"),
        )

    def meet(asked: DataFrame, found, schema: str) -> DataFrame:
        keys = ("dims", "block", "query_block")
        return asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(found, schema)

    def gather(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out_ids, out = [], []
        if queries.num_rows and vectors.num_rows:
            for _, query_ids, ids, partial, other in _partial_scores(queries, vectors, slices):
                full, listed = sum(partial), np.zeros(other.shape, bool)
                for scores in partial:
                    best = np.argpartition(scores, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids)) :]
                    np.put_along_axis(listed, best, True, axis=1)
                listed &= other
                out_ids += query_ids.tolist()
                out += [np.sort(row[mark])[::-1][:k].astype(np.int64) for row, mark in zip(full, listed)]
        return pa.table({"id": pa.array(out_ids, pa.int64()), "scores": pa.array(out, pa.list_(pa.int64()))})

    def resolve(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        parts = [np.zeros((3, 0), np.int64)]
        if queries.num_rows and vectors.num_rows:
            cutoffs = queries.column("cutoff").to_numpy()
            for rows, query_ids, ids, partial, other in _partial_scores(queries, vectors, slices):
                cutoff = cutoffs[rows, None]
                enough = np.zeros(other.shape, bool)
                for scores in partial:
                    enough |= scores >= cutoff / len(partial)
                row, column = np.nonzero(enough & other)
                score = sum(scores[row, column] for scores in partial).astype(np.int64)
                kept = score >= cutoffs[rows][row]
                row, column, score = row[kept], column[kept], score[kept]
                order = np.lexsort((ids[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                parts.append(np.stack([query_ids[row[best]], ids[column[best]], score[best]]))
        query_ids, ids, score = np.concatenate(parts, axis=1)
        return pa.table({"query_id": query_ids, "id": ids, "score": score})

    lists = meet(ask(all_queries), gather, "id long, scores array<long>")
    nth = F.get(F.sort_array(F.flatten(F.collect_list("scores")), asc=False), k - 1)
    cutoffs = lists.groupBy("id").agg(F.coalesce(nth, F.lit(-(2**62))).alias("cutoff"))
    collected = meet(ask(all_queries.join(cutoffs, "id")), resolve, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = collected.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
