"""Exact highest inner products, block by block under upper bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_ROWS, QUERY_ROWS, BLOCK_ROWS = 16_384, 4_096, 256
_LOWEST = -(1 << 62)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null where one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def search_segment(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (id, score) of one segment for each query, ties to the smaller id.

    Every block of neighbouring ids has the largest and smallest value of each
    component, and these sum up to a bound on any score in it. A query visits
    the blocks by falling bounds and stops when none can reach its k-th score.
    """
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    highest, lowest = (f.reduceat(vectors, starts, axis=0) for f in (np.maximum, np.minimum))
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    turns = np.argsort(-bounds, axis=1)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), _LOWEST)
    for turn in turns.T:
        rows = np.flatnonzero(bounds[np.arange(len(queries)), turn] >= best[:, -1])
        for block in np.unique(turn[rows]):
            own = rows[turn[rows] == block]
            part = slice(starts[block], starts[block] + BLOCK_ROWS)
            scores = (queries[own] @ vectors[part].T).astype(np.int64)
            scores[ids[part] == query_ids[own][:, None]] = _LOWEST
            found = np.broadcast_to(ids[part], scores.shape)
            best_ids[own], best[own] = _best(np.hstack((best_ids[own], found)), np.hstack((best[own], scores)), k)
    return best_ids, best


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors of the highest inner product, without itself.

    Both frames have ``vec_id`` (a distinct integer) and ``vector`` (an array of
    whole numbers; null vectors take no part). Returns ``query_id, rank, vec_id,
    score`` with ranks from 1 and ties to the smaller ``vec_id``; a query meets
    only vectors of its own length, and has fewer rows if there are fewer. Sums
    up to 2^53 are exact.

    Vectors and queries are dealt into segments of bounded size; each task holds
    one of each, and only its best ``k`` rows a query travel on.
    """
    def dealt(df: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
        df = df.where("size(vector) > 0 and vec_id is not null").withColumn("length", F.size("vector"))
        parts = df.count() // rows + 1
        return df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(parts))), parts

    def each(parts: int) -> Column:
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda x: x.cast("bigint")))

    own, segments = dealt(vectors, SEGMENT_ROWS, "segment")
    asked, packs = dealt(queries, QUERY_ROWS, "pack")
    own = own.withColumn("pack", each(packs))
    asked = asked.withColumn("segment", each(segments))
    keys = ["length", "segment", "pack"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found, scores, names = (np.zeros(0, np.int64) for _ in range(3))
        if left.num_rows and right.num_rows:
            names = left["vec_id"].to_numpy().astype(np.int64)
            found, scores = search_segment(
                names, _matrix(left["vector"]), right["vec_id"].to_numpy().astype(np.int64), _matrix(right["vector"]), k)
            real = scores != _LOWEST
            names, found, scores = np.repeat(names, k)[real.ravel()], found[real], scores[real]
        return pa.table({"query_id": names, "vec_id": found, "score": scores})

    best = asked.groupBy(*keys).cogroup(own.groupBy(*keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
