"""Words of many texts at once, held as arrays.

The functions here work inside Arrow tasks on the bytes of a whole slice of
texts. A word is a run of bytes without the ASCII blanks 0x20 and 0x09-0x0D;
every word gets a 64-bit hash, so longer word sequences can be compared by
combining hashes instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BLOCK = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_slices(texts: pa.Array, max_bytes: int = 2 << 20, max_rows: int = 1024) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into slices of about ``max_bytes``, each with its first row.

    A text longer than the limit forms a slice of its own; it is never cut.
    """
    offsets = _offsets(texts)
    first, rows = 0, len(texts)
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), first + max_rows, rows)
        yield first, texts.slice(first, last - first)
        first = last


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column as one array of large binaries, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column.cast(pa.large_binary()).fill_null(b"")


def _offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offset at which each text starts (and the end)."""
    offsets = _offsets(texts)
    buffer = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    data: np.ndarray      #: bytes of all texts
    offset: np.ndarray    #: first byte of each text, and the total
    start: np.ndarray     #: first byte of each word
    end: np.ndarray       #: byte after each word
    text: np.ndarray      #: text that each word belongs to
    first: np.ndarray     #: number of the first word of each text, and the total
    hash: np.ndarray      #: 64-bit hash of each word


def words_of(texts: pa.Array, lower: bool = False, blank: np.ndarray = BLANK) -> Words:
    """Find and hash the words of ``texts``; ``lower`` folds A-Z to a-z first, ``blank`` marks the bytes between words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~blank[data]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[heads] = inside[heads]
    ends[tails] = inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, offsets, start, end, text, first, span_hashes(data, start, end))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers_of(_STEP, _BLOCK), _powers_of(pow(_STEP, -1, 1 << 64), _BLOCK)


def _powers_of(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans that follow one another without overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    power, inverse = _powers()
    i = 0
    while i < len(start):
        origin = start[i]
        j = max(i + 1, int(np.searchsorted(end, origin + _BLOCK, "right")))
        size = int(end[j - 1] - origin)
        p = power if size <= _BLOCK else _powers_of(_STEP, size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[origin:origin + size]] * p[:size], out=sums[1:])
        a, b = start[i:j] - origin, end[i:j] - origin
        out[i:j] = (sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64)
        i = j
    return mix(out)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; sequences may run across texts."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(_STEP)
        out += words[k:k + count]
    return mix(out)


def starts_of_sequences(words: Words, size: int) -> np.ndarray:
    """Positions from which ``size`` words of the same text follow."""
    count = max(0, len(words.text) - size + 1)
    return np.flatnonzero(words.text[:count] == words.text[size - 1:size - 1 + count]) if count else np.zeros(0, np.int64)


def joined_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all spans one after the other, and the bounds of each."""
    bounds = np.concatenate(([0], np.cumsum(end - start)))
    return values[np.repeat(start - bounds[:-1], end - start) + np.arange(bounds[-1])], bounds
