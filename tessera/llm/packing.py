"""Documents packed into token sequences of one length, with as few sequences as possible.

Only the number of documents of each length decides how they fit together, so the
packing is worked out for lengths: at most as many as a sequence has tokens, however
large the corpus is. First, small sets that provably dominate all alternatives are
fixed for good: whatever else could stand beside a document, an optimal packing can
be rearranged to hold the set. What is left goes, longest first, where it leaves the
least room. Spark then numbers the documents of each length and gives each its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import stored
from tessera.llm.pieces import SLICE_BYTES, encode_texts, piece_encoder
from tessera.llm.words import text_column, text_slices
from tessera.session import run_folder

#: So many equal sequences, each with these documents: (length, how often), ...
Bundle = tuple[int, tuple[tuple[int, int], ...]]


def _present(counts: list[int]) -> int:
    """A number with bit x set where there are documents of length x."""
    return int("".join("1" if n else "0" for n in reversed(counts)), 2)


def _largest(present: int, most: int) -> int:
    """The largest length up to ``most``, or 0."""
    return max(0, (present & ((1 << (most + 1)) - 1)).bit_length() - 1)


def _sums(present: int, capacity: int) -> int:
    """Bits of all totals up to ``capacity`` that documents of these lengths may have, each used any number of times."""
    sums, all_bits = 1, (1 << (capacity + 1)) - 1
    for size in range(1, capacity + 1):
        if present >> size & 1 and not sums >> size & 1:
            step = size
            while step <= capacity:
                sums |= sums << step & all_bits
                step *= 2
    return sums


def _dominating(size: int, counts: list[int], present: int, sums: int, capacity: int) -> tuple[int, ...] | None:
    """Lengths that can stand beside a document of ``size`` without loss in an optimal packing, or None.

    * None fits: it stays alone.
    * One document fills the rest of the sequence, or at least as much as any set of
      others could: such a set fits into its place, so they can be exchanged.
    * At most two others fit, and each of the best two takes the place of one of them.
    """
    rest = capacity - size
    if counts[size] == 1:
        present &= ~(1 << size)
    first = _largest(present, rest)
    if not first:
        return ()
    if not (sums >> (first + 1)) & ((1 << (rest - first)) - 1):
        return (first,)
    if counts[first] <= 1 + (first == size):
        present &= ~(1 << first)
    second = _largest(present, rest - first)
    smallest = (present & -present).bit_length() - 1
    if second and 3 * min(smallest, second) > rest and _largest(present, rest // 2) <= second:
        return (first, second)
    return None


def reduce_by_dominance(counts: list[int], capacity: int) -> list[Bundle]:
    """Take sequences out of ``counts`` (documents of each length) that an optimal packing may contain."""
    fixed: list[Bundle] = []
    changed = True
    while changed:
        changed, present = False, _present(counts)
        sums = _sums(present, capacity)
        for size in range(capacity, 0, -1):
            while counts[size]:
                beside = _dominating(size, counts, present, sums, capacity)
                if beside is None:
                    break
                need = {x: (size, *beside).count(x) for x in (size, *beside)}
                times = min(counts[x] // n for x, n in need.items())
                for x, n in need.items():
                    counts[x] -= n * times
                    if not counts[x]:
                        present &= ~(1 << x)
                fixed.append((times, tuple(need.items())))
                changed = True
    return fixed


def best_fit(counts: list[int], capacity: int) -> list[Bundle]:
    """Pack documents of each length, longest first, each where it leaves the least room."""
    open_bundles: dict[int, list[Bundle]] = {}
    room = 0
    for size in range(capacity, 0, -1):
        left = counts[size]
        while left:
            fitting = room >> size
            if fitting:
                space = size + (fitting & -fitting).bit_length() - 1
                number, items = open_bundles[space].pop()
                if not open_bundles[space]:
                    room &= ~(1 << space)
            else:
                space, number, items = capacity, left, ()
            each = min(space // size, left)
            used = min(number, left // each)
            left -= each * used
            for n, held, free in ((number - used if items else 0, items, space), (used, (*items, (size, each)), space - each * size)):
                if n:
                    open_bundles.setdefault(free, []).append((n, held))
                    room |= 1 << free
    return [x for bundles in open_bundles.values() for x in bundles]


class Places:
    """Where the documents of each length go, by their number among those of that length."""

    def __init__(self, bundles: list[Bundle]):
        rows, first = [], 0
        for number, items in bundles:
            offset = 0
            for size, each in items:
                rows.append((size, number * each, first, number, offset))
                offset += size * each
            first += number
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
        self.size, count, self.first, self.number, self.offset = table.T
        before = np.cumsum(count) - count
        heads = np.searchsorted(self.size, self.size)
        self.rank = before - before[heads]
        self.sequences = first

    def of(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the document with number ``rank`` among those of its length."""
        at = np.searchsorted((self.size << 44) + self.rank, (size << 44) + rank, "right") - 1
        rank = rank - self.rank[at]
        return self.first[at] + rank % self.number[at], self.offset[at] + rank // self.number[at] * size


def _piece_tasks(path: str, end_id: int, capacity: int):
    """Encoded documents, cut where they are too long, and numbered by length within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = piece_encoder(path), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for first, texts in text_slices(text_column(batch.column(1)), SLICE_BYTES, 1 << 14):
                ids, bounds = encode_texts(texts, encoder)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                size = np.diff(bounds)
                pieces = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = size[row] - (pieces[row] - 1 - piece) * capacity
                start = np.maximum(end - capacity, 0)
                length, low = end - start, bounds[row] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(low.tolist(), (low + length).tolist())]
                order = np.argsort(length, kind="stable")
                place = np.empty(len(row), np.int64)
                place[order] = np.arange(len(row)) - np.searchsorted(length[order], length[order])
                place += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.record_batch([
                    batch.column(0).take(pa.array(row + first)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                    pa.array(sums, pa.int64()), pa.array(np.full(len(row), task)), pa.array(place)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"])

    return run


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity`` ids.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); other columns are ignored,
    and each of several equal rows is packed. ``end_id`` follows each document. Only
    documents longer than a sequence are cut, into full ones behind a first piece of
    what is over. Returns for each piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of the ids as little-endian unsigned
    32-bit integers), sequence_id and offset, its place there. Sequences are filled
    from 0 without gaps.
    """
    run, kind = run_folder(spark, "packing"), docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = stored(docs.selectExpr("doc_id", "string(text) AS text").mapInArrow(
        _piece_tasks(tokenizer_path, end_id, capacity), f"{schema}, task bigint, place bigint"), f"{run}/pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = stored(by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), f"{run}/lengths")
    counts = [0] * (capacity + 1)
    for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r["length"]] = r["n"]
    places = Places([*reduce_by_dominance(counts, capacity), *best_fit(counts, capacity)])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = places.of(length, rank)
            yield pa.record_batch([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                  names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = pieces.join(by_task.drop("n"), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
    return numbered.mapInArrow(placed, f"{schema}, sequence_id bigint, offset bigint")
