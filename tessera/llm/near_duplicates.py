"""Near-duplicate documents by similarity sketches of their word shingles.

1. A task hashes the distinct five-word shingles of each whole text and fills a
   sketch of ``bands * rows`` coordinates in rounds: every round throws each
   shingle into one bin, a bin keeps the smallest value of the first round that
   reached it, and after as many rounds as there are bins the remaining ones are
   filled one by one, so no coordinate ever stays empty.
2. Documents with equal shingle sets collapse to their smallest id.
3. The others meet in buckets of equal sketch bands. Each first meets only the
   smallest id it shares a bucket with; links are confirmed on the full sets.
   Afterwards only documents of one bucket that are still in different
   components meet, first by their sketches inside the task that holds the
   bucket, so a large group of near copies costs a star of comparisons and the
   few pairs near the threshold, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, stored
from tessera.llm.words import mix, sequence_hashes, starts_of_sequences, text_column, text_slices, words_of
from tessera.session import run_folder

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 64, 12
TILE_ROWS, TASK_ROWS = 1000, 20_000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of up to 1024 texts: sorted hashes, and where each text's begin.

    A text of fewer than ``size`` words has one shingle, its whole sequence.
    The low 54 bits hold the hash and the high 10 the text, which lets one sort
    of plain integers find the distinct ones.
    """
    words = words_of(texts, lower=True)
    at = starts_of_sequences(words, size)
    hashes, owner = [sequence_hashes(words.hash, size)[at]], [words.text[at]]
    count = np.diff(words.first)
    for k in range(1, size):
        short = np.flatnonzero(count == k)
        if len(short):
            rows = words.hash[words.first[short][:, None] + np.arange(k)]
            whole = np.full(len(short), k, dtype=np.uint64)
            for column in rows.T:
                whole = mix(whole + column)
            hashes.append(whole)
            owner.append(short)
    keyed = (np.concatenate(owner).astype(np.uint64) << np.uint64(54)) | (np.concatenate(hashes) >> np.uint64(10))
    keyed.sort()
    if len(keyed):
        keyed = keyed[np.concatenate(([True], keyed[1:] != keyed[:-1]))]
    bounds = np.searchsorted(keyed, np.arange(len(texts), dtype=np.uint64) << np.uint64(54))
    return keyed & np.uint64((1 << 54) - 1), np.append(bounds, len(keyed))


def sketch(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` filled coordinates for each text; texts without shingles stay empty."""
    texts = len(bounds) - 1
    out = np.full((texts, size), _EMPTY, dtype=np.uint64)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    active, done, step = shingles, 0, 1
    while len(active) and done < size:
        step = max(1, min(step, size - done, (1 << 20) // len(active)))
        rounds = np.arange(done, done + step, dtype=np.uint64)
        value = mix(active[:, None] + rounds * np.uint64(0xD6E8FEB86659FD93))
        place = owner[:, None] * size + ((value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(flat, place.ravel(), ((rounds << np.uint64(32)) | (value & np.uint64(0xFFFFFFFF))).ravel())
        done, step = done + step, step * 2
        open_rows = (out == _EMPTY).any(axis=1)[owner]
        active, owner = active[open_rows], owner[open_rows]
    for text in np.unique(owner):
        own = active[owner == text]
        open_bins = np.flatnonzero(out[text] == _EMPTY)
        rounds = open_bins.astype(np.uint64) + np.uint64(size)
        value = mix(own[:, None] + rounds * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF)
        out[text, open_bins] = (rounds << np.uint64(32)) | value.min(axis=0)
    return out


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    parts = sketches.reshape(len(sketches), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _sketch_tasks(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), text_column(batch.column(1))
            for first, part in text_slices(texts):
                shingles, bounds = shingle_sets(part)
                counts = np.diff(bounds)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(s)))))
                        for s in (1, 2)]
                keys = band_keys(sketch(shingles, bounds, bands * rows), bands)
                filled = np.concatenate(([0], np.cumsum(np.where(counts > 0, bands, 0))))
                yield pa.record_batch([
                    ids.slice(first, len(part)), pa.array(counts.astype(np.int64)),
                    *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                    _lists(keys[counts > 0].ravel(), filled)], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _set_tasks(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), text_column(batch.column(1))
            for first, part in text_slices(texts):
                shingles, bounds = shingle_sets(part)
                short = (mix(sketch(shingles, bounds, size)) & np.uint64(255)).astype(np.uint8)
                yield pa.record_batch(
                    [ids.slice(first, len(part)), _lists(shingles, bounds), pa.array([x.tobytes() for x in short])],
                    names=["id", "shingles", "short"])

    return run


def _meetings(least: float):
    """Pairs of one bucket whose shortened sketches agree in a share of at least ``least`` coordinates."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("band", "ascending"), ("tiles", "ascending")])
        ids, component = table["id"].to_numpy(), table["component"].to_numpy()
        side = table["tile"].to_numpy()
        short = np.frombuffer(b"".join(table["short"].to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        key = np.stack([table["band"].to_numpy(), table["tiles"].to_numpy()])
        edges = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        found = []
        for first, last in zip(np.append(0, edges), np.append(edges, len(ids))):
            crossed = side[first:last].min() != side[first:last].max()
            for i in range(first, last - 1):
                others = np.arange(i + 1, last)
                others = others[component[others] != component[i]]
                if crossed:
                    others = others[side[others] != side[i]]
                alike = others[(short[others] == short[i]).mean(axis=1) >= least] if len(others) else others
                found.append(np.stack([np.minimum(ids[alike], ids[i]), np.maximum(ids[alike], ids[i])]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return run


def _unlinked_meetings(placed: DataFrame, sets: DataFrame, percent: int, size: int) -> DataFrame:
    """Pairs that share a bucket but no component yet and may reach the similarity.

    Large buckets are dealt into tiles, and each two tiles meet in a task of
    their own. Sketches rule out a pair only when it lies five standard errors
    below the similarity; the others are for the full sets to judge.
    """
    open_buckets = placed.groupBy("band").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("members")).where("x < y")
    tile_count = F.ceil(F.col("members") / TILE_ROWS)
    rows = placed.join(open_buckets.select("band", tile_count.alias("n")), "band").withColumn(
        "tile", F.pmod(F.xxhash64("id"), F.col("n"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)))
    rows = rows.withColumn("tiles", F.least("tile", "other") * F.col("n") + F.greatest("tile", "other"))
    rows = rows.join(sets.select("id", "short"), "id")
    share = percent / 100
    least = share - 5 * (share * (1 - share) / size) ** 0.5
    tasks = placed.count() // TASK_ROWS + 1
    groups = F.pmod(F.xxhash64("band", "tiles"), F.lit(tasks)).alias("task")
    return rows.groupBy(groups).applyInArrow(_meetings(least), "a bigint, b bigint").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.withColumn("shared", shared).where(
        F.col("shared") * 100 >= (F.size("x") + F.size("y") - F.col("shared")) * percent).select("a", "b")


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 85,
                    bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """The component of near copies that each document belongs to.

    Returns ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``
    (``doc_id``, ``text``; other columns are ignored). Two documents are linked
    when their sets of five-word shingles, A-Z folded, share at least
    ``percent`` hundredths of their union; ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document with that id. Empty
    and null texts have no shingles and are linked with nothing. Rows without
    an id have no component and are kept. An id that occurs twice with
    different texts stands for all of them.

    With the default bands a pair exactly at 85 % misses every shared bucket
    with a probability of 0.00006, and less above it.
    """
    run = run_folder(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(
        _sketch_tasks(bands, rows), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"),
        f"{run}/sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    firsts = stored(filled.groupBy(*same_set).agg(F.min("doc_id").alias("first_id")), f"{run}/firsts")

    banded = filled.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    buckets = stored(banded.join(shared.select("band", "least"), "band"), f"{run}/buckets")

    met = buckets.select("id").distinct()
    sets = stored(texts.withColumnRenamed("doc_id", "id").join(met, "id", "left_semi").mapInArrow(
        _set_tasks(bands * rows), "id bigint, shingles array<bigint>, short binary"), f"{run}/sets")
    stars = buckets.where("least < id").groupBy(F.col("id").alias("a")).agg(F.min("least").alias("b"))
    links = stored(_linked(stars, sets, percent), f"{run}/star-links")
    component = connected_components(spark, links)

    placed = stored(buckets.select("band", "id").join(component, "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")), f"{run}/placed")
    pairs = _unlinked_meetings(placed, sets, percent, bands * rows)
    more = _linked(pairs, sets, percent)
    component = connected_components(spark, links.union(more))

    reached = firsts.join(component, F.col("first_id") == F.col("id"), "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id"))
    placed_rows = sketches.drop("bands").join(reached, same_set, "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return placed_rows.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component_id).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
