"""Passages that occur more than once in a corpus, by factoring texts relative to other texts.

Documents are dealt into blocks of a few megabytes. Every document is parsed
greedily against reference passages from other blocks: from the first word where
``window`` words of a passage begin, the factor grows word by word for as long as
both texts agree. Where it ends, the next one may begin inside its last words.
What the factors cover is removed.

Comparing each block with all others would be quadratic, so hashes tell which
passages a block needs:

1. Each stretch of words is represented by the smallest hash of the shorter
   word sequences in it (its anchor). Equal stretches have equal anchors, and
   neighbouring stretches mostly share one. Anchors found once rule out every
   stretch they stand for.
2. The remaining stretches are compared by hashes of all their words.
3. A stretch found in several blocks is sent to each of them by the one before
   it in order (to the first by the second), so no block serves more than two
   others with it. A block whose stretch occurs nowhere else serves itself, once
   it has compared two places.

A block sends a hash at most twice, however often it occurs there, so a passage
that a third of all documents hold is no hot key. Hashes only choose what to
compare: words are removed when the texts themselves agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import BLANK, Words, joined_spans, sequence_hashes, text_column, text_slices, words_of

WINDOW_WORDS = 35
BLOCK_BYTES = 8 << 20


def _sliding(values: np.ndarray, size: int, keep) -> np.ndarray:
    """``keep`` (minimum or maximum) over each ``size`` neighbouring values."""
    width, out = 1, values
    while width * 2 <= size:
        out, width = keep(out[:-width], out[width:]), width * 2
    rest = size - width
    return keep(out[:len(out) - rest], out[rest:]) if rest else out


def _stretches(words: Words, window: int) -> np.ndarray:
    """Which positions start ``window`` words of one text."""
    count = max(0, len(words.text) - window + 1)
    return words.text[:count] == words.text[window - 1:window - 1 + count]


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the short sequences, and the smallest of them in each stretch."""
    short = sequence_hashes(words.hash, window // 2 + 1)
    return short, _sliding(short, window - window // 2, np.minimum)


def anchor_hashes(words: Words, window: int) -> np.ndarray:
    """The hash of each short sequence that is the smallest of some stretch."""
    whole = _stretches(words, window)
    if not whole.any():
        return np.zeros(0, np.uint64)
    short, least = _anchors(words, window)
    reach = window - window // 2
    edge = np.zeros(reach - 1, np.uint64)
    largest = _sliding(np.concatenate((edge, np.where(whole, least, np.uint64(0)), edge)), reach, np.maximum)
    return short[largest == short]


def _known(values: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted index."""
    if not len(index):
        return np.zeros(len(values), dtype=bool)
    return index[np.minimum(np.searchsorted(index, values), len(index) - 1)] == values


def stretch_hashes(words: Words, window: int, anchors: np.ndarray) -> np.ndarray:
    """Hashes of the stretches whose anchor occurs in ``anchors``."""
    whole = _stretches(words, window)
    if not whole.any() or not len(anchors):
        return np.zeros(0, np.uint64)
    least = _anchors(words, window)[1]
    runs = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    known = np.repeat(_known(least[runs], anchors), np.diff(np.append(runs, len(least))))
    return sequence_hashes(words.hash, window)[whole & known]


class Letters:
    """The letters of words without the blanks between them, to compare word sequences."""

    def __init__(self, words: Words):
        self.data = words.data[~BLANK[words.data]]
        self.bounds = np.concatenate(([0], np.cumsum(words.end - words.start)))

    def agree(self, at: int, other: Letters, place: int, most: int) -> int:
        """How many words from ``at`` on equal those of ``other`` from ``place`` on, up to ``most``."""
        done, step = 0, 64
        while done < most:
            step = min(step, most - done)
            own, theirs = self.bounds[at + done:at + done + step + 1], other.bounds[place + done:place + done + step + 1]
            sizes = own - own[0]
            longer = np.flatnonzero(sizes != theirs - theirs[0])
            equal = int(longer[0]) - 1 if len(longer) else step
            size = int(sizes[equal])
            differ = np.flatnonzero(self.data[own[0]:own[0] + size] != other.data[theirs[0]:theirs[0] + size])
            if len(differ):
                equal = int(np.searchsorted(sizes, differ[0], "right")) - 1
            done += equal
            if equal < step:
                break
            step *= 4
        return done


class Reference:
    """Passages to parse texts against, indexed by the hashes of their stretches."""

    def __init__(self, passages: pa.Array, window: int):
        words = words_of(passages)
        self.window, self.letters = window, Letters(words)
        places = np.flatnonzero(_stretches(words, window))
        self.hashes, firsts = np.unique(sequence_hashes(words.hash, window)[places], return_index=True)
        self.places = places[firsts]
        self.ends = words.first[words.text[self.places] + 1]

    def factors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of each greedy factor of at least ``window`` words."""
        begin, end = [], []
        whole = _stretches(words, self.window)
        if whole.any() and len(self.hashes):
            hashes = sequence_hashes(words.hash, self.window)
            starts = np.flatnonzero(whole & _known(hashes, self.hashes))
            source = np.searchsorted(self.hashes, hashes[starts])
            letters = Letters(words) if len(starts) else None
            most = np.minimum(words.first[words.text[starts] + 1] - starts, self.ends[source] - self.places[source])
            k = 0
            while k < len(starts):
                size = letters.agree(starts[k], self.letters, self.places[source[k]], most[k])
                if size < self.window:
                    k += 1
                    continue
                begin.append(starts[k])
                end.append(starts[k] + size)
                k = int(np.searchsorted(starts, end[-1] - self.window + 1))
        return np.array(begin, dtype=np.int64), np.array(end, dtype=np.int64)


def kept_texts(words: Words, removed: np.ndarray) -> pa.Array:
    """Each text without the removed words, the others joined by one space."""
    start, end = words.start[~removed], words.end[~removed]
    text = words.text[~removed]
    data = words.data.copy()
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[start] += 1
    edges[end] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    gaps = end[:-1][text[:-1] == text[1:]]
    data[gaps] = 0x20
    inside[gaps] = True
    sizes = np.concatenate(([0], np.cumsum(inside)))[words.offset]
    return pa.LargeStringArray.from_buffers(
        len(words.offset) - 1, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[inside]))


def _dealt(block: int, hashes: np.ndarray, parts: int) -> pa.Table:
    """A block's hashes, each at most twice, one row for each part of the index."""
    hashes = np.sort(hashes)
    keep = np.ones(len(hashes), dtype=bool)
    keep[2:] = hashes[2:] != hashes[:-2]
    hashes = hashes[keep]
    part = ((hashes >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return _rows("part", *np.unique(part[order], return_index=True), hashes[order], block)


def _rows(name: str, keys: np.ndarray, firsts: np.ndarray, hashes: np.ndarray, block: int | None = None) -> pa.Table:
    bounds = pa.py_buffer(np.append(firsts, len(hashes)).astype(np.int64) * 8)
    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(keys), [None, bounds, pa.py_buffer(hashes)])
    columns = {name: pa.array(keys.astype(np.int64)), "hashes": packed.cast(pa.binary())}
    if block is not None:
        columns["block"] = pa.array(np.full(len(keys), block, dtype=np.int64))
    return pa.table(columns)


def _unpacked(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of a column of packed ones, and how many each row has."""
    rows = column.to_pylist()
    joined = np.frombuffer(b"".join(rows), dtype=np.uint64)
    return joined, np.array([len(x) // 8 for x in rows], dtype=np.int64)


def _repeated(table: pa.Table) -> pa.Table:
    """From one part of the index: for each block, its hashes that occur twice or more."""
    hashes, sizes = _unpacked(table["hashes"])
    blocks = table["block"].to_numpy()
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    twice = np.zeros(len(hashes), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    chosen = np.flatnonzero(twice)
    owner = np.repeat(np.arange(len(blocks)), sizes)[chosen]
    hashes = hashes[chosen]
    if len(hashes):
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))
        hashes, owner = hashes[new], owner[new]
    rows, firsts = np.unique(owner, return_index=True)
    return _rows("block", blocks[rows], firsts, hashes)


def _sources(table: pa.Table) -> pa.Table:
    """From one part of the index: which block sends which repeated stretches to which block."""
    hashes, sizes = _unpacked(table["hashes"])
    block = np.repeat(table["block"].to_numpy(), sizes)
    order = np.lexsort((block, hashes))
    hashes, block = hashes[order], block[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (block[1:] != block[:-1])
    twice = np.diff(np.append(np.flatnonzero(new), len(new))) > 1
    hashes, block = hashes[new], block[new]
    follows = np.zeros(len(hashes) + 1, dtype=bool)
    follows[1:-1] = hashes[1:] == hashes[:-1]
    follows, leads = follows[:-1], follows[1:]
    source = np.where(follows, np.roll(block, 1), np.where(leads, np.roll(block, -1), block))
    needed = np.flatnonzero(follows | leads | twice)
    needed = needed[np.lexsort((block[needed], source[needed]))]
    hashes, block, source = hashes[needed], block[needed], source[needed]
    sources, firsts = np.unique(source, return_index=True)
    return _rows("block", sources, firsts, hashes).append_column("readers", _rows("block", sources, firsts, block)["hashes"])


def _agreeing(words: Words, first: np.ndarray, second: np.ndarray, window: int) -> np.ndarray:
    """Which pairs of places start the same ``window`` words."""
    order = np.argsort(first)
    a, b = first[order], second[order]
    heads = np.flatnonzero(np.concatenate(([True], (np.diff(a) != 1) | (np.diff(b) != 1))))
    letters, same = Letters(words), np.zeros(len(first), dtype=bool)
    for head, tail in zip(heads, np.append(heads[1:], len(a))):
        k = head
        while k < tail:
            size = letters.agree(a[k], letters, b[k], tail - k + window - 1)
            good = max(0, size - window + 1)
            same[order[k:k + good]] = True
            k += good + 1
    return same


def passages_for_readers(words: Words, window: int, block: int, reader: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """The passages of a block that each reader asked for by the hashes of their stretches."""
    places = np.flatnonzero(_stretches(words, window))
    found = sequence_hashes(words.hash, window)[places]
    asked = _known(found, np.unique(hashes))
    places, found = places[asked], found[asked]
    order = np.argsort(found, kind="stable")
    places, found = places[order], found[order]
    at = np.searchsorted(found, hashes)
    keep = np.ones(len(hashes), dtype=bool)
    own = np.flatnonzero(reader == block)
    if len(own):
        keep[own] = _agreeing(words, places[at[own]], places[at[own] + 1], window)
    reader, place = reader[keep], places[at[keep]]
    order = np.lexsort((place, reader))
    reader, place = reader[order], place[order]
    breaks = (np.diff(reader) != 0) | (np.diff(place) != 1) | (np.diff(words.text[place]) != 0)
    heads = np.flatnonzero(np.concatenate((np.ones(min(1, len(place)), bool), breaks)))
    tails = np.append(heads[1:], len(place))[:len(heads)] - 1
    data, bounds = joined_spans(words.data, words.start[place[heads]], words.end[place[tails] + window - 1])
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(heads), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    return pa.table({"block": pa.array(reader[heads]), "passage": texts.cast(pa.binary())})


def _block_words(table: pa.Table):
    """Words of a block's texts, slice by slice, with the rows of the slice."""
    texts = text_column(table["text"])
    for first, part in text_slices(texts):
        yield first, len(part), words_of(part)


def _index(found: pa.Table) -> np.ndarray:
    return np.sort(_unpacked(found["hashes"])[0])


def repeated_passages(spark: SparkSession, docs: DataFrame, window: int = WINDOW_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove every stretch of ``window`` words that also starts anywhere else in the corpus.

    Returns ``doc_id, text, n_words, n_removed, passages`` for each row of
    ``docs`` (``doc_id``, ``text``; other columns are ignored). ``text`` holds
    the remaining words joined by one space and ``passages`` the removed
    stretches as (first word, word after the last), which may overlap. Repeats within one document
    count, as do documents that occur twice: all their copies go. Stretches are
    judged on the input, not on what is left. Null and empty texts, and texts
    shorter than the window, lose nothing.
    """
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).groupBy("block")

    def anchors(table: pa.Table) -> pa.Table:
        own = [anchor_hashes(words, window) for _, _, words in _block_words(table)]
        return _dealt(table["block"][0].as_py(), np.concatenate(own), blocks)

    def stretches(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows or not found.num_rows:
            return _rows("part", np.zeros(0), np.zeros(0), np.zeros(0, np.uint64), 0)
        index = _index(found)
        own = [stretch_hashes(words, window, index) for _, _, words in _block_words(table)]
        return _dealt(table["block"][0].as_py(), np.concatenate(own), blocks)

    def passages(table: pa.Table, asked: pa.Table) -> pa.Table:
        if not table.num_rows or not asked.num_rows:
            return pa.table({"block": pa.array([], pa.int64()), "passage": pa.array([], pa.binary())})
        return passages_for_readers(words_of(text_column(table["text"])), window, table["block"][0].as_py(),
                                    _unpacked(asked["readers"])[0].view(np.int64), _unpacked(asked["hashes"])[0])

    def parse(table: pa.Table, found: pa.Table) -> pa.Table:
        reference, out = Reference(text_column(found["passage"]), window), []
        for first, rows, words in _block_words(table):
            begin, end = reference.factors(words)
            edges = np.zeros(len(words.text) + 1, dtype=np.int64)
            np.add.at(edges, begin, 1)
            np.add.at(edges, end, -1)
            removed = np.cumsum(edges[:-1]) > 0
            lost = np.concatenate(([0], np.cumsum(removed)))[words.first]
            owner = words.text[begin] if len(begin) else begin
            origin = words.first[owner]
            spans = pa.StructArray.from_arrays([pa.array(begin - origin), pa.array(end - origin)], ["start", "end"])
            bounds = np.searchsorted(owner, np.arange(rows + 1))
            out.append(pa.table({
                "doc_id": table["doc_id"].slice(first, rows),
                "text": kept_texts(words, removed).cast(pa.string()),
                "n_words": pa.array(np.diff(words.first).astype(np.int64)),
                "n_removed": pa.array(np.diff(lost).astype(np.int64)),
                "passages": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)}))
        return pa.concat_tables(out)

    packed = "part bigint, hashes binary, block bigint"
    found = "block bigint, hashes binary"
    known = dealt.applyInArrow(anchors, packed).groupBy("part").applyInArrow(_repeated, found)
    asked = dealt.cogroup(known.groupBy("block")).applyInArrow(stretches, packed).groupBy("part").applyInArrow(
        _sources, "block bigint, hashes binary, readers binary")
    known = dealt.cogroup(asked.groupBy("block")).applyInArrow(passages, "block bigint, passage binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.cogroup(known.groupBy("block")).applyInArrow(
        parse, f"doc_id {kind}, text string, n_words bigint, n_removed bigint, passages array<struct<start:bigint,end:bigint>>")
