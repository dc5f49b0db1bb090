"""Byte-level BPE encoding that reuses chunks shared by documents, and its decoding.

A rolling hash over the text bytes sets the chunk ends, so equal passages give
equal chunks wherever they stand. Each chunk is encoded as it stands, once while
a worker process keeps it. A chunk may end inside a word, whose ids are then
wrong on both sides of the join. Every join is therefore encoded again, over a
window that widens until its ids and those of the chunks agree on where a token
ends at both edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.pieces import gather, load_tokenizer, piece_encoder, safe_cuts, tiles
from tessera.llm.words import joined_spans, text_bytes, text_column, text_slices

HASHED_BYTES = 16
CHUNK_BYTES = 512
STORE_BYTES = 24 << 20
MAX_PIECES = 200_000


def chunk_ends(data: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Content-defined chunk ends, about one in ``chunk_bytes``, at the start of the character there."""
    count = max(0, len(data) - HASHED_BYTES)
    rolling = np.zeros(count, dtype=np.uint32)
    for k in range(HASHED_BYTES):
        rolling *= np.uint32(0x01000193)
        rolling += data[k:k + count]
    rolling ^= rolling >> np.uint32(15)
    ends = np.flatnonzero(rolling % np.uint32(chunk_bytes) == 0) + HASHED_BYTES
    for _ in range(3):  # A character has at most three bytes after its first.
        ends -= (data[ends] & 0xC0) == 0x80
    return ends


def _valid(texts: pa.Array) -> pa.Array:
    """The same texts; bytes that are no UTF-8 become U+FFFD."""
    try:
        texts.cast(pa.large_string())
        return texts
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "replace").encode() for x in texts.to_pylist()], pa.large_binary())


class ChunkEncoder:
    """Encodes texts chunk by chunk and keeps recent chunks' ids, up to ``store_bytes``."""

    def __init__(self, path: str, store_bytes: int = STORE_BYTES, chunk_bytes: int = CHUNK_BYTES):
        self.pieces = piece_encoder(path, MAX_PIECES)
        self.token_bytes = np.diff(_token_bytes(path)[1])
        self.store_bytes, self.chunk_bytes, self.held = store_bytes, chunk_bytes, 0
        self.ids: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, and where each text's ids begin."""
        data, offsets = text_bytes(_valid(texts))
        bounds = np.unique(np.concatenate((offsets, chunk_ends(data, self.chunk_bytes))))
        coded = tiles(data, bounds).dictionary_encode()
        ids, ends, origin = self._chunk_ids(coded.dictionary.to_pylist())
        shift = np.append(origin[coded.indices.to_numpy()] - bounds[:-1], 0)

        def token_at(place: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The first token of a chunk from a place in the texts on, and whether one starts right there."""
            token = np.searchsorted(ends, place + shift[chunk])
            return token, ends[token] == place + shift[chunk]

        left, right = self._windows(data, offsets, bounds, token_at)
        again, again_bounds = self._encode_parts(*joined_spans(data, left, right))

        # Windows take the place of all chunk ids between their edges.
        points = np.unique(np.concatenate((bounds, left, right)))
        window = np.searchsorted(left, points[:-1], "right") - 1
        inside = (window >= 0) & (points[:-1] < np.append(right, 0)[window])
        opens = inside & np.isin(points[:-1], left)
        chunk = np.searchsorted(bounds, points[:-1], "right") - 1
        first, last = token_at(points[:-1], chunk)[0], token_at(points[1:], chunk)[0]
        first[inside] = last[inside] = 0
        first[opens] = len(ids) + again_bounds[:-1]
        last[opens] = len(ids) + again_bounds[1:]
        joined, starts = joined_spans(np.concatenate((ids, again)), first, last)
        return joined, starts[np.searchsorted(points, offsets)]

    @staticmethod
    def _windows(data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray, token_at) -> tuple[np.ndarray, np.ndarray]:
        """Around each join, the stretch to encode again; stretches that overlap become one."""
        cuts = safe_cuts(data, offsets)
        joins = np.setdiff1d(bounds, cuts)
        left, right = np.searchsorted(cuts, joins) - 1, np.searchsorted(cuts, joins)
        while len(joins):
            before, after = cuts[left], cuts[right]
            apart = ~token_at(before, np.searchsorted(bounds, before, "right") - 1)[1]
            beyond = ~token_at(after, np.searchsorted(bounds, after) - 1)[1]
            if not (apart.any() or beyond.any()):
                break
            left, right = left - apart, right + beyond
        new = np.ones(len(joins), dtype=bool)
        new[1:] = left[1:] >= np.maximum.accumulate(right)[:-1]
        groups = np.flatnonzero(new)
        if not len(groups):
            return joins, joins
        return cuts[np.minimum.reduceat(left, groups)], cuts[np.maximum.reduceat(right, groups)]

    def _encode_parts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts that follow one another, and the bounds of each part's ids."""
        cuts = safe_cuts(data, offsets)
        ids, bounds = self.pieces.encode(data, cuts)
        return ids, bounds[np.searchsorted(cuts, offsets)]

    def _chunk_ids(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct chunks, the byte at which each token starts (and the total), and the first byte of each chunk."""
        own = {x: self.ids[x] for x in chunks if x in self.ids}
        fresh = self._encode_new([x for x in chunks if x not in own])
        own.update(fresh)
        self._keep(fresh)
        ids = np.frombuffer(b"".join([own[x] for x in chunks]), dtype=np.uint32)
        origin = np.concatenate(([0], np.cumsum([len(x) for x in chunks], dtype=np.int64)))
        return ids, np.concatenate(([0], np.cumsum(self.token_bytes[ids]))), origin[:-1]

    def _encode_new(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        data = np.frombuffer(b"".join(chunks), dtype=np.uint8)
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in chunks], dtype=np.int64)))
        ids, bounds = self._encode_parts(data, offsets)
        return {x: ids[a:b].tobytes() for x, a, b in zip(chunks, bounds[:-1], bounds[1:])}

    def _keep(self, fresh: dict[bytes, bytes]) -> None:
        size = sum(len(x) + len(y) + 150 for x, y in fresh.items())
        if self.held + size > self.store_bytes:
            self.ids, self.held = {}, 0
        self.ids.update(fresh)
        self.held += size


@lru_cache(maxsize=2)
def _chunk_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [x for x in range(256) if x not in set(plain)]
    return {chr(x): x for x in plain} | {chr(0x100 + k): x for k, x in enumerate(other)}


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every token of the vocabulary by id, and their bounds."""
    tokenizer, alphabet = load_tokenizer(path), _byte_alphabet()
    added = {k: x.content.encode() for k, x in tokenizer.get_added_tokens_decoder().items()}
    names = {k: name for name, k in tokenizer.get_vocab(with_added_tokens=True).items()}
    rows = [added[k] if k in added else bytes(alphabet[c] for c in names.get(k, "")) for k in range(max(names) + 1)]
    return np.frombuffer(b"".join(rows), np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in rows])))


def decode_ids(ids: np.ndarray, bounds: np.ndarray, path: str) -> pa.Array:
    """The text of each run of ids; bytes that are no UTF-8 become U+FFFD."""
    data, ends = gather(*_token_bytes(path), ids)
    texts = tiles(data, ends[bounds])
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.large_string())


def _encode_tasks(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _chunk_encoder(path)
        for batch in batches:
            doc_ids, texts = batch.column(0), text_column(batch.column(1))
            for first, part in text_slices(texts):
                ids, bounds = encoder.encode(part)
                yield pa.record_batch([
                    doc_ids.slice(first, len(part)), pa.array(np.diff(bounds)),
                    tiles(ids.view(np.uint8), bounds * 4).cast(pa.binary()),
                    decode_ids(ids, bounds, path).cast(pa.string())], names=["doc_id", "n_tokens", "ids", "text"])

    return run


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of each whole text, and the text that they decode to.

    Returns ``doc_id, n_tokens, ids, text`` for each row of ``docs``
    (``doc_id``, ``text``; other columns are ignored). ``ids`` packs the ids as
    little-endian unsigned 32-bit integers. Begin and end tokens are not added;
    special tokens written out in a text become their ids. A null text counts as
    empty. ``tokenizer_path`` names the JSON file of a byte-level BPE tokenizer
    that every executor can read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "string(text) AS text").mapInArrow(
        _encode_tasks(tokenizer_path), f"doc_id {kind}, n_tokens bigint, ids binary, text string")
