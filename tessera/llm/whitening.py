"""Whitened principal components by Chebyshev-filtered subspace iteration.

The covariance matrix V is never formed. A pass over the vectors multiplies it with
a thin block Q: each task centres its vectors X and returns X'(XQ), and Spark adds
these up. A polynomial of V, built by the Chebyshev recurrence from such passes,
damps the unwanted part of the spectrum; QR and a Rayleigh-Ritz step then give
estimates of the components. That repeats until the residuals certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import stored
from tessera.llm.top_matches import whole_numbers
from tessera.session import run_folder

#: Components of the iterated block beyond the wanted ones, and the degree of the filter.
SPARE, DEGREE = 28, 10
#: Certified once the error of each direction is below this, or when rounding lets it fall no further.
PRECISION = 1e-12
#: Shares of the largest eigenvalue below which one counts as 0.
ZERO = 1e-12


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class Fitted:
    """Mean, components (columns of length 1) and eigenvalues of the fit list."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    total: float

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components / np.sqrt(self.values)


class Covariance:
    """Products with the covariance matrix of a stored list of vectors, each one pass over it."""

    def __init__(self, fit: DataFrame):
        self.fit = fit
        sums = fit.select(F.posexplode("vector")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("s")).orderBy("pos").collect()
        self.n, self.sums = (sums[0].n if sums else 0), np.array([r.s for r in sums], dtype=np.int64)

    def added_up(self, part, *shape: int) -> np.ndarray:
        """``part(centred vectors)``, an array of this shape, summed over all batches."""
        mean = self.sums / self.n

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum((part(_matrix(b.column(0)) - mean) for b in batches if b.num_rows), np.zeros(shape))
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "x"])

        rows = self.fit.mapInArrow(run, "at bigint, x double").groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").toArrow()
        return rows["x"].to_numpy().reshape(shape)

    def __matmul__(self, block: np.ndarray) -> np.ndarray:
        return self.added_up(lambda x: x.T @ (x @ block), *block.shape) / self.n


def _filtered(v: Covariance, block: np.ndarray, low: float, high: float) -> np.ndarray:
    """A Chebyshev polynomial of ``v`` times ``block``: small on eigenvalues from 0 to ``low``, growing fast above.

    ``high`` is the largest eigenvalue; it only scales the result, against overflow.
    """
    half = low / 2
    scale = half / (high - half)
    ratio, first = scale, scale
    before, now = block, (v @ block - half * block) * (scale / half)
    for _ in range(DEGREE - 1):
        ratio_next = 1 / (2 / first - ratio)
        before, now = now, (v @ now - half * now) * (2 * ratio_next / half) - ratio * ratio_next * before
        ratio = ratio_next
    return now


def leading_components(v: Covariance, k: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues above 0 and their components, certified by their residuals.

    A block that gets no nearer, since more eigenvalues than it has columns lie
    close together, is doubled; one as wide as the vectors gives them at once.
    """
    size, rng = len(v.sums), np.random.default_rng(seed)
    block, _ = np.linalg.qr(rng.normal(size=(size, min(size, k + SPARE))))
    best = np.inf
    while True:
        product = v @ block
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        if values[0] <= 0:
            return values[:0], block[:, :0]
        wanted = min(k, int((values > ZERO * values[0]).sum()))
        residuals = np.linalg.norm(product - block * values, axis=0)[:wanted]
        gaps = np.array([np.min(np.abs(np.delete(values, j) - values[j]), initial=values[0]) for j in range(wanted)])
        error = float(np.max(residuals / np.maximum(gaps, ZERO * values[0])))
        stuck = error > best / 2
        if block.shape[1] == size or error <= PRECISION or (stuck and residuals.max() < 1e-12 * values[0]):
            return values[:wanted], block[:, :wanted]
        best = min(best, error)
        block = _filtered(v, block, max(values[-1], ZERO * values[0]), values[0])
        if stuck:
            block = np.hstack((block, rng.normal(size=(size, min(size - block.shape[1], block.shape[1])))))
        block, _ = np.linalg.qr(block)


def _deviation(vectors: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of ``(n * x - S)^2`` over the dimensions, exact; null where it does not fit into 64 bits."""
    bound = float(np.abs(vectors).max(initial=0)) * n + float(np.abs(sums).max(initial=0))
    if bound * bound * max(1, len(sums)) < 2.0 ** 62:
        return pa.array(((n * vectors - sums) ** 2).sum(axis=1))
    exact = ((n * vectors.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([int(x) if x < 1 << 63 else None for x in exact], pa.int64())


def fit_components(spark: SparkSession, vectors: DataFrame, k: int) -> tuple[Fitted, float] | None:
    """Fit ``k`` components to the distinct values of ``vector``, with the error of the whitened covariance.

    The error is the largest absolute entry of the covariance of the whitened
    vectors less the identity. None if there are no vectors or all are equal.
    """
    # Equal vectors meet as partial results of each task, so a very common one costs a row a task.
    v = Covariance(stored(vectors.select("vector").distinct(), run_folder(spark, "distinct-vectors")))
    if not v.n:
        return None
    values, components = leading_components(v, k)
    if not len(values):
        return None
    total = float(v.added_up(lambda x: np.array([(x * x).sum()]), 1)[0]) / v.n
    fitted = Fitted(v.n, v.sums, components, values, total)
    scaled = components / np.sqrt(values)
    covariance = v.added_up(lambda x: (x @ scaled).T @ (x @ scaled), len(values), len(values)) / v.n
    return fitted, float(np.abs(covariance - np.eye(len(values))).max())


def whitened_embeddings(spark: SparkSession, embeddings: DataFrame, k: int = 4) -> DataFrame:
    """Coordinates of every embedding on the first ``k`` whitened principal components.

    ``embeddings`` has ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. Components x become ``floor(256 * x)``. Vectors that are
    null, empty or hold null or non-finite entries are dropped, as are those of
    another length than most. The components are fitted to the distinct vectors, so
    copies do not pull them. Returns for each row and component: vec_id, component
    (from 1), n (distinct vectors), deviation (sum over the dimensions of ``(n * x - S)^2``, S being
    the sum of the distinct vectors; null beyond 64 bits), whitened, explained (share
    of the variance) and identity_error. Repeated rows each get theirs. Where the
    vectors span fewer than ``k`` dimensions there are as many components.
    """
    vectors = embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")).where("size(vector) > 0")
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, component int, n bigint, deviation bigint, " \
             "whitened double, explained double, identity_error double"
    vectors = vectors.where(F.size("vector") == (lengths["length"] if lengths else 0))
    found = fit_components(spark, vectors, k)
    if found is None:
        return spark.createDataFrame([], schema)
    fitted, error = found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(fitted.values)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _matrix(batch.column(1))
            each = pa.array(np.repeat(np.arange(len(rows)), width))
            size = len(each)
            yield pa.record_batch([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(size, fitted.n)), _deviation(rows, fitted.n, fitted.sums).take(each),
                pa.array(fitted.whitened(rows).ravel()), pa.array(np.tile(fitted.values / fitted.total, len(rows))),
                pa.array(np.full(size, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, schema)
