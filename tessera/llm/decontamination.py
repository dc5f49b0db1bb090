"""Documents that contain passages of a benchmark, up to a few edits.

Texts are reduced to their letters and digits in lower case. A passage of L
characters with at most k edits keeps L - q + 1 - kq of its q-grams, and all of
them lie on neighbouring diagonals (position in the document less position in
the item). Shared q-grams are therefore gathered in overlapping bands of
diagonals; passages that hold this number of them are aligned, and one counts if
its alignment stays within the edits.

A passage may start at any letter of an item. Moving it by a letter changes its
edits by one at most, so every ninth start is aligned first, and the starts
between them only where that comes close without a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import text_bytes, text_column, text_slices

GRAM, PASSAGE_CHARS, EDITS = 10, 120, 0.08
#: Aligned first is every start of ``2 * NEAR + 1``, so none is further than ``NEAR`` letters from one of them.
NEAR, ALIGNED_ROWS = 4, 4096
PART_BYTES = 4 << 20
_FILTER_BITS = 24

_LETTER = np.zeros(256, dtype=bool)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _LETTER[_first:_last + 1] = True


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits of all texts, and where each text's begin."""
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())).cast(pa.large_binary()))
    kept = _LETTER[data]
    return data[kept], np.concatenate(([0], np.cumsum(kept)))[offsets]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    count = max(0, len(data) - GRAM + 1)
    out = np.zeros(count, dtype=np.uint32)
    for k in range(GRAM):
        out *= np.uint32(0x01000193)
        out ^= data[k:k + count]
    return out * np.uint32(0x9E3779B1)


class Passages:
    """Items of a benchmark, with their q-grams in hash order; each stretch of 120 letters is a passage."""

    def __init__(self, items: np.ndarray, texts: pa.Array, edits: float = EDITS):
        self.data, self.bounds = letters(texts)
        self.item = np.asarray(items, np.int64)
        self.size = np.minimum(np.diff(self.bounds), PASSAGE_CHARS)
        self.edits = (self.size * edits).astype(np.int64)
        self.least = np.maximum(1, self.size - GRAM + 1 - self.edits * GRAM)
        self.band = 2 * int(self.edits.max(initial=0)) + 2
        hashes = gram_hashes(self.data)
        place = np.arange(len(hashes))
        inside = place + GRAM <= self.bounds[self._owner(place) + 1]
        hashes, place = hashes[inside], place[inside]
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.place = hashes[order], place[order]

    def _owner(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, place, "right") - 1

    def seen(self) -> np.ndarray:
        """A fixed-size table of the hashes that occur."""
        out = np.zeros(1 << _FILTER_BITS, dtype=bool)
        out[self.hashes >> np.uint32(32 - _FILTER_BITS)] = True
        return out

    def find(self, texts: pa.Array, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts and items that share a passage, and the edits between them."""
        data, bounds = letters(texts)
        hashes = gram_hashes(data)
        at = np.flatnonzero(seen[hashes >> np.uint32(32 - _FILTER_BITS)])
        first, last = (np.searchsorted(self.hashes, hashes[at], x) for x in ("left", "right"))
        sizes = last - first
        rows = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        at = np.repeat(at, sizes)
        text = np.searchsorted(bounds, at, "right") - 1
        inside = at + GRAM <= bounds[text + 1]
        rows, at, text = rows[inside], at[inside], text[inside]
        place = self.place[rows]
        band = (at - place) // self.band
        text, own, band, start = self._starts(
            np.tile(text, 2), np.tile(self._owner(place), 2), np.concatenate((band, band - 1)), np.tile(place, 2))
        distance = self._align(data, bounds, text, own, band * self.band, start)
        close = distance <= self.edits[own]
        pair = text * len(self.item) + own
        missed = np.flatnonzero((distance <= self.edits[own] + NEAR) & ~np.isin(pair, pair[close]))
        moves = np.tile([x for x in range(-NEAR, NEAR + 1) if x], len(missed))
        missed = np.repeat(missed, 2 * NEAR)
        moved = np.clip(start[missed] + moves, self.bounds[own[missed]], self.bounds[own[missed] + 1] - self.size[own[missed]])
        more = self._align(data, bounds, text[missed], own[missed], band[missed] * self.band, moved)
        matched = more <= self.edits[own[missed]]
        rows = np.concatenate((np.flatnonzero(close), missed[matched]))
        return text[rows], self.item[own[rows]], np.concatenate((distance[close], more[matched]))

    def _starts(self, text, own, band, place) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every ninth start, or the nearest to it, of the passages that hold enough q-grams of one band."""
        order = np.lexsort((place, band, own, text))
        text, own, band, place = text[order], own[order], band[order], place[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (own[1:] != own[:-1]) | (band[1:] != band[:-1])
        group = np.cumsum(new) - 1
        first = np.arange(len(order))
        last = first + self.least[own] - 1
        first, last = first[last < len(order)], last[last < len(order)]
        size = self.size[own[first]]
        enough = (group[last] == group[first]) & (place[last] + GRAM - place[first] <= size)
        first, last, size = first[enough], last[enough], size[enough]
        begin, end = self.bounds[own[first]], self.bounds[own[first] + 1] - size
        step = 2 * NEAR + 1
        low = (np.maximum(place[last] + GRAM - size, begin) - begin + NEAR) // step
        high = (np.minimum(place[first], end) - begin + NEAR) // step
        counts = high - low + 1
        row = np.repeat(np.arange(len(first)), counts)
        number = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = np.minimum(begin[row] + number * step, end[row])
        _, once = np.unique(group[first[row]] * (len(self.data) + 1) + start, return_index=True)
        row, start = first[row[once]], start[once]
        return text[row], own[row], band[row], start

    def _align(self, data, bounds, text, own, diagonal, start) -> np.ndarray:
        """Fewest edits between each passage and the text, on the diagonals of two bands and the edits around them."""
        out = np.zeros(len(text), dtype=np.int64)
        for k in range(0, len(text), ALIGNED_ROWS):
            part = slice(k, k + ALIGNED_ROWS)
            out[part] = self._align_rows(data, bounds, text[part], self.size[own[part]], diagonal[part], start[part])
        return out

    def _align_rows(self, data, bounds, text, size, diagonal, start) -> np.ndarray:
        margin = self.band // 2
        width = 2 * self.band + 2 * margin
        columns = np.arange(width, dtype=np.int16)
        place = (diagonal + start)[:, None] - margin + np.arange(width + int(size.max()))
        inside = (place >= bounds[text][:, None]) & (place < bounds[text + 1][:, None])
        chars = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0)
        cost = np.zeros((len(text), width), dtype=np.int16)
        out = np.zeros(len(text), dtype=np.int64)
        for i in range(int(size.max())):
            letter = self.data[np.minimum(start + i, len(self.data) - 1)][:, None]
            step = cost + (chars[:, i:i + width] != letter)
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - columns, axis=1) + columns
            ended = size == i + 1
            out[ended] = cost[ended].min(axis=1)
        return out


def benchmark_matches(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    ``docs`` has ``doc_id, text`` and ``benchmark`` an integer ``item_id`` and
    ``text``; other columns are ignored. Any 120 letters and digits in a row of
    an item are a passage, shorter items are one as they are, and one matches
    with edits of at most ``edits`` of its length. Returns ``doc_id, item_id,
    edits`` for each pair that matches, with the fewest edits of the passages
    that were aligned. Null and empty texts match nothing, and neither do items of fewer
    than ten letters.

    The benchmark travels in parts of at most a few megabytes, each of which
    passes over all documents once; a usual one is a single part.
    """
    items = benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.selectExpr("doc_id", "string(text) AS text")

    def matches(part: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        shared = spark.sparkContext.broadcast(
            Passages(own["item_id"].fill_null(-1).to_numpy(), text_column(own["text"]), edits))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = shared.value
            seen = passages.seen()
            for batch in batches:
                ids, column = batch.column(0), text_column(batch.column(1))
                for first, slice_ in text_slices(column):
                    text, item, distance = passages.find(slice_, seen)
                    yield pa.record_batch(
                        [ids.take(pa.array(text + first)), pa.array(item), pa.array(distance)], names=["doc_id", "item_id", "edits"])

        return texts.mapInArrow(run, f"doc_id {kind}, item_id bigint, edits bigint")

    found = reduce(DataFrame.union, [matches(k) for k in range(parts)])
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))
