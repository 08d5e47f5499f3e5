"""Whitening vectors with the leading eigenvectors of their covariance, found by the Jacobi-Davidson method.

The covariance matrix is never built. All that the method needs is its product with a few directions at a time, a sum over all
vectors that Spark computes in one pass: each vector is centred, multiplied, and multiplied back.

1. The best approximations of eigenvectors within a subspace are found (Rayleigh-Ritz). Those whose residual has reached double precision are locked.
2. For each of the others a correction is sought at right angles to all approximations, from the covariance shifted by the
   eigenvalue: a few steps of MINRES, which take one pass each for all corrections together.
3. The corrections widen the subspace. When it gets too wide, it shrinks to the best approximations.

Spark's driver holds a few matrices as high as a vector is long, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

PARTIAL_SUMS = 256  # that the driver adds up; tasks' sums are added in so many groups first
INNER_STEPS = 6  # MINRES steps for each correction
ROWS_AT_ONCE = 8192
ITERATIONS = 300


@dataclass
class Whitening:
    """The mean and covariance of ``n`` vectors of whole numbers: their exact sums, the unit eigenvectors (columns) with eigenvalues, the trace."""

    n: int
    sums: list[int]
    directions: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def _summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], like: np.ndarray) -> np.ndarray:
    """The sum of ``partial`` over all vectors, given some rows at a time; an array with the shape and type of ``like``."""
    shape, kind = like.shape, like.dtype

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            rows = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            for at in range(0, len(rows), ROWS_AT_ONCE):
                total += partial(rows[at : at + ROWS_AT_ONCE])
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId() % PARTIAL_SUMS], "total": [total.tobytes()]})

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(t.as_buffer(), kind) for t in table.column("total"))
        return pa.table({"total": pa.array([total.tobytes()], pa.binary())})

    sums = vectors.select("vector").mapInArrow(add, "part long, total binary").groupBy("part").applyInArrow(merge, "total binary")
    return sum((np.frombuffer(r.total, kind) for r in sums.collect()), np.zeros(like.size, kind)).reshape(shape)


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Directions that add to ``basis`` what ``new`` spans beyond it."""
    length = np.linalg.norm(new, axis=0)
    new = new[:, length > 0] / length[length > 0]
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        length = np.linalg.norm(new, axis=0)
        new = new[:, length > 1e-10] / length[length > 1e-10]
    q, r = np.linalg.qr(new)
    q = q[:, np.abs(np.diag(r)) > 1e-10]
    q -= basis @ (basis.T @ q)
    return np.linalg.qr(q)[0]


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of a symmetric system, one a column of ``right``, after some steps that all columns take together."""
    quotient = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    beta = np.linalg.norm(right, axis=0)
    v_old, v = np.zeros_like(right), quotient(right, np.broadcast_to(beta, right.shape))
    w_old, w, solution = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos_old, cos, sin_old, sin = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    left, beta = beta, np.zeros_like(beta)
    for _ in range(steps):
        u = product(v)
        alpha = (v * u).sum(axis=0)
        u = u - alpha * v - beta * v_old
        beta_new = np.linalg.norm(u, axis=0)
        diagonal = cos * alpha - cos_old * sin * beta
        size = np.hypot(diagonal, beta_new)
        w_old, w = w, quotient(v - (sin * alpha + cos_old * cos * beta) * w - sin_old * beta * w_old, np.broadcast_to(size, v.shape))
        cos_old, sin_old, cos, sin = cos, sin, quotient(diagonal, size), quotient(beta_new, size)
        solution += cos * left * w
        left = -sin * left
        v_old, v, beta = v, quotient(u, np.broadcast_to(beta_new, u.shape)), beta_new
    return solution


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest eigenvalues of a symmetric matrix without negative ones, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix, ``size`` wide, with the columns of an array.
    """
    wanted = min(wanted, size)
    widest = min(size, 4 * wanted + 16)
    basis = _orthonormal(np.random.default_rng(1).standard_normal((size, min(size, wanted + 8))), np.zeros((size, 0)))
    image = product(basis)
    for _ in range(ITERATIONS):
        small = basis.T @ image
        values, mix = np.linalg.eigh((small + small.T) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        found, found_image = basis @ mix[:, :wanted], image @ mix[:, :wanted]
        residual = found_image - found * values[:wanted]
        open_ = np.linalg.norm(residual, axis=0) > size * np.finfo(float).eps * max(values[0], 0)
        if not open_.any() or basis.shape[1] == size:
            return values[:wanted], found
        if basis.shape[1] + open_.sum() > widest:
            keep = mix[:, : wanted + 8]
            basis, image = basis @ keep, image @ keep
        beside = lambda x: x - found @ (found.T @ x)
        shifted = lambda x: beside(product(beside(x)) - values[:wanted][open_] * beside(x))
        new = _orthonormal(minres(shifted, -beside(residual[:, open_]), INNER_STEPS), basis)
        if not new.shape[1]:
            return values[:wanted], found
        basis, image = np.hstack((basis, new)), np.hstack((image, product(new)))
    raise RuntimeError("the eigenvectors didn't reach double precision")


def of_one_length(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows whose vector has the commonest length above 0 (of equals the greatest), without null vectors and null components."""
    whole = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull()))
    length = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == (length.length if length else 0))


def fit(vectors: DataFrame, components: int, vector: str = "vector") -> Whitening:
    """Learn the mean and up to ``components`` leading eigenvectors of vectors of whole numbers (array of long) as ``of_one_length`` gives them.

    Every row counts, repeated ones too. The table is read about ten times, more for long vectors, so it should be stored or
    cheap to compute. Directions in which the vectors don't vary, to double precision, are left out: there may be fewer components, or none.
    """
    given = vectors.select(F.col(vector).alias("vector"))
    first = given.select(F.size("vector").alias("size"), "vector").first()
    if first is None or not first.size:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    # Sums of the differences from one vector stay small and exact, however large the numbers are.
    size, origin = first.size, np.array(first.vector, np.int64)
    counted = _summed(given, lambda x: np.append((x - origin).sum(axis=0), len(x)), np.zeros(size + 1, np.int64))
    n, moved = int(counted[-1]), counted[:-1]
    centred = lambda x: ((x - origin) * n - moved) / n
    product = lambda q: _summed(given, lambda x: (lambda c: c.T @ (c @ q))(centred(x)), np.zeros(q.shape)) / n
    trace = float(_summed(given, lambda x: np.square(centred(x)).sum(axis=0), np.zeros(size)).sum() / n)
    values, directions = leading_eigenvectors(product, size, components)
    varying = values > size * np.finfo(float).eps * trace
    sums = [int(s) + n * int(o) for s, o in zip(moved, origin)]
    return Whitening(n, sums, directions[:, varying], values[varying], trace)


def whiten(vectors: DataFrame, model: Whitening, vector: str = "vector", column: str = "whitened") -> DataFrame:
    """Add to each row its centred vector's coordinates along the model's directions, each divided by its standard deviation."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        whole = np.array([s // max(model.n, 1) for s in model.sums], np.int64)
        part = np.array([s % max(model.n, 1) for s in model.sums], float) / max(model.n, 1)
        scaled = model.directions / np.sqrt(model.eigenvalues)
        for batch in batches:
            rows = batch.column(vector).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            found = ((rows - whole) - part) @ scaled if len(batch) else np.zeros((0, 0))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * scaled.shape[1]
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, listed], [*batch.schema.names, column])

    vectors = vectors.drop(column)
    return vectors.mapInArrow(project, StructType([*vectors.schema, StructField(column, ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame, components: int, column: str = "whitened") -> float:
    """The largest difference between an entry of the whitened vectors' covariance and of the identity."""
    given = whitened.select(F.col(column).alias("vector"))
    with_one = lambda x: np.hstack((x, np.ones((len(x), 1))))
    sums = _summed(given, lambda x: with_one(x).T @ with_one(x), np.zeros((components + 1, components + 1)))
    n = sums[-1, -1]
    mean = sums[-1, :-1] / n if n else sums[-1, :-1]
    return float(np.abs(sums[:-1, :-1] / n - np.outer(mean, mean) - np.eye(components)).max()) if n and components else 0.0
