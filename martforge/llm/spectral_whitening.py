"""Whitening of embeddings along their leading principal components.

The components come from subspace iteration with a Chebyshev filter.  The
covariance matrix is never formed: each step is one pass over the vectors that
multiplies it with a thin block of directions.  A polynomial recurrence over
such passes damps the directions of small variance, QR keeps the block
well-conditioned, and a Rayleigh-Ritz step reads components and variances from
it.  Iteration ends when the residual of every component certifies it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.tables import read_table
from martforge.workspace import files_path

#: Entries become whole multiples of 1/SCALE.
SCALE = 256
#: Directions iterated besides the components sought, passes of one filter, and passes that bound the spectrum from below.
SPARE, DEGREE, BOUNDING = 28, 8, 12
#: Logarithm of the most that one filter may magnify a direction.
GROWTH = 23
#: A component is certified when its residual is at most this part of the largest variance.
CERTIFIED, ROUNDS = 1e-13, 200


class Whitening(NamedTuple):
    """What ``fit`` learns from ``n`` distinct vectors; ``components`` has one unit column for each of ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``x``, the entries as whole numbers; unusable rows are left out.

    Those are rows whose vector is NULL or empty, holds a NULL or non-finite
    entry, or has another length than most.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    usable = vectors.where(F.coalesce(finite & (F.size(column) > 0), F.lit(False)))
    most = usable.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size(column) == (most["size"] if most else 0)).withColumn(
        "x", F.transform(column, lambda c: F.floor(c.cast("double") * SCALE)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


class _Vectors:
    """Distinct vectors kept as blocks in the shared folder, and sums over them."""

    def __init__(self, whole: DataFrame):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64()), pa.array([_matrix(batch).tobytes()])], ["n", "block"])

        path = files_path(whole.sparkSession, "vectors", uuid.uuid4().hex)
        whole.select("x").distinct().mapInArrow(pack, "n long, block binary").write.parquet(path)
        self.blocks = whole.sparkSession.read.parquet(path)
        self.n = self.blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        self.sums = self.total(lambda x: x.sum(axis=0), "long") if self.n else np.zeros(0, np.int64)

    def total(self, function: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """``function`` of each block of vectors, added up, as a flat array."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                for n, block in zip(batch.column("n").to_pylist(), batch.column("block").to_pylist()):
                    part = function(np.frombuffer(block, np.int64).reshape(n, -1)).ravel()
                    found = part if found is None else found + part
            if found is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found), dtype=np.int32)), pa.array(found)], ["at", "value"])

        values = self.blocks.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value")).collect()
        return np.array([v for _, v in sorted(values)])

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance matrix times a block of directions, in one pass."""
        mean, n = self.sums / self.n, self.n
        return self.total(lambda x: (x - mean).T @ ((x - mean) @ block)).reshape(block.shape) / n


def _least(vectors: _Vectors, start: np.ndarray) -> float:
    """A lower bound for most of the spectrum, from a few Lanczos steps."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(BOUNDING, len(start))):
        new = vectors.times(basis[-1][:, None])[:, 0]
        diagonal.append(float(new @ basis[-1]))
        for _ in range(2):
            new = new - np.array(basis).T @ (np.array(basis) @ new)
        beside.append(float(np.linalg.norm(new)))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(new / beside[-1])
    values, own = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(own[-1, 0])))


def _damped(vectors: _Vectors, block: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance matrix times ``block``; it is small between ``low`` and ``high``."""
    half, middle = max((high - low) / 2, 1e-12 * top), (high + low) / 2
    first = ratio = half / (top - middle)
    # More passes would drown the other directions in rounding errors of the strongest one.
    degree = int(np.clip(GROWTH / np.arccosh((top - middle) / half), 1, DEGREE))
    before, now = block, (vectors.times(block) - middle * block) * (ratio / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - ratio)
        before, now = now, 2 * (following / half) * (vectors.times(now) - middle * now) - ratio * following * before
        ratio = following
    return now


def fit(whole: DataFrame, components: int = 4) -> Whitening | None:
    """Leading components of the distinct vectors ``x`` of ``whole``; nothing when there are no vectors.

    Directions without variance give no component, so there can be fewer.
    """
    vectors = _Vectors(whole)
    return fit_components(vectors, components) if vectors.n else None


def fit_components(vectors: _Vectors, components: int) -> Whitening:
    n, size, mean = vectors.n, len(vectors.sums), vectors.sums / vectors.n
    total = float(vectors.total(lambda x: ((x - mean) ** 2).sum(axis=0)).sum()) / n
    random = np.random.default_rng(0).normal(size=(size, min(size, components + SPARE)))
    block, low = np.linalg.qr(random)[0], None
    for _ in range(ROUNDS):
        moved = vectors.times(block)
        values, turn = np.linalg.eigh(block.T @ moved)
        values, turn = values[::-1], turn[:, ::-1]
        block, moved = block @ turn, moved @ turn
        kept = int((values[:components] > 1e-12 * max(total, 1e-300)).sum())
        residuals = np.linalg.norm(moved - block * values, axis=0)[:kept]
        if (residuals <= CERTIFIED * values[0]).all():
            break
        low = _least(vectors, random[:, 0]) if low is None else low
        block = np.linalg.qr(_damped(vectors, block, min(low, values[-1]), values[-1], values[0]))[0]
    else:
        raise RuntimeError(f"components not certified after {ROUNDS} rounds: residuals {residuals}")
    own, values = block[:, :kept], values[:kept]
    spread = vectors.total(lambda x: _products((x - mean) @ own / np.sqrt(values))).reshape(kept + 1, kept) / n if kept else np.zeros((1, 0))
    error = np.abs(spread[:-1] - np.outer(spread[-1], spread[-1]) - np.eye(kept)).max(initial=0.0)
    return Whitening(n, vectors.sums, own, values, total, float(error))


def _products(x: np.ndarray) -> np.ndarray:
    return np.vstack([x.T @ x, x.sum(axis=0)])


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Squared distance from the mean, times n squared, exactly; NULL where it exceeds 64 bits."""
    widest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if widest**2 * len(sums) < 1 << 63:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [v if v < 1 << 63 else None for v in exact.tolist()]


def whiten(whole: DataFrame, model: Whitening | None) -> DataFrame:
    """``whole`` with ``whitened`` (one double for each component) and ``deviation``; existing columns of these names are replaced."""
    whole = whole.drop("whitened", "deviation")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch) if batch.num_rows else np.zeros((0, len(model.sums)), np.int64)
            values = (x - model.sums / model.n) @ model.components / np.sqrt(model.variances)
            offsets = pa.array(np.arange(len(x) + 1) * len(model.variances), pa.int32())
            columns = pa.ListArray.from_arrays(offsets, pa.array(values.ravel())), pa.array(_deviation(x, model.n, model.sums), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "whitened", "deviation"])

    schema = whole.withColumns({"whitened": F.array(F.lit(0.0)), "deviation": F.lit(0).cast("long")}).schema
    return whole.mapInArrow(run, schema) if model else whole.sparkSession.createDataFrame([], schema)


def whitened_components(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row for each usable vector and component, with the vector's whitened coordinate and the fit's figures."""
    whole = whole_vectors(vectors.select("vec_id", "embedding")).select("vec_id", "x")
    model = fit(whole, components)
    explained = [float(v / model.total_variance) for v in model.variances] if model else []
    rows = whiten(whole, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), "at").alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of all ``embeddings`` in ``folder``."""
    return whitened_components(read_table(spark, folder, "embeddings"))
