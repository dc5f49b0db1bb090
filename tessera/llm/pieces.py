"""Texts cut at places that no token crosses, each distinct piece encoded once.

Subword vocabularies such as byte-level BPE never join a printable character
with a blank that follows it, so a text may be cut before a blank and the token
ids of its parts put together again. Most pieces of a corpus occur many times;
a task therefore encodes only the distinct ones.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tessera.llm.words import text_bytes

#: Last bytes but one of the UTF-8 forms of blanks beyond ASCII (U+0085, U+00A0, U+1680, U+2000-205F, U+3000).
_WIDE_BLANK = np.zeros(256, dtype=bool)
_WIDE_BLANK[[0xC2, 0x80, 0x81, 0x9A]] = True


FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[0x0A] = 0x20


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a JSON file, loaded once in each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def safe_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions that start a piece: text starts, and spaces or line ends after a printable character."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        blank = (data[1:] == 0x20) | (data[1:] == 0x0A)
        before = data[:-1]
        wide = np.zeros(len(before), dtype=bool)
        wide[1:] = (before[1:] >= 0x80) & _WIDE_BLANK[before[:-1]]
        cut[1:-1] = blank & (before > 0x20) & (before != 0x7F) & ~wide
    cut[offsets] = True
    return np.flatnonzero(cut)


def tiles(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The stretches between neighbouring cuts, without copying the bytes."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), max(0, len(cuts) - 1), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])


def gather(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put together the variable-length ``rows`` of ``values``; also returns where each one begins."""
    sizes = np.diff(bounds)[rows]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.repeat(bounds[rows] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class PieceEncoder:
    """Token ids of pieces; keeps those of recent pieces, at most twice ``max_pieces``."""

    def __init__(self, path: str, max_pieces: int = 350_000):
        self.tokenizer = load_tokenizer(path)
        self.max_pieces = max_pieces
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.special = [x.content.encode().lower() for x in self.tokenizer.get_added_tokens_decoder().values()]
        #: Whether case and blanks never reach the vocabulary, so pieces that differ in them only are one.
        self.folds = self.tokenizer.encode("\nA bC", add_special_tokens=False).ids == \
            self.tokenizer.encode("a Bc", add_special_tokens=False).ids

    def distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each of the distinct ``pieces``, one after the other, and their bounds."""
        keys = pieces.to_pylist()
        if len(self.recent) > self.max_pieces:
            self.recent, self.older = {}, self.recent
        known, older = self.recent, self.older
        new = []
        for x in keys:
            if x not in known:
                if x in older:
                    known[x] = older[x]
                else:
                    new.append(x)
        if new:
            coded = self.tokenizer.encode_batch_fast([x.decode("utf-8", "replace") for x in new], add_special_tokens=False)
            known.update((x, array("I", e.ids).tobytes()) for x, e in zip(new, coded))
        rows = [known[x] for x in keys]
        bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in rows], dtype=np.int64)))
        return np.frombuffer(b"".join(rows), dtype=np.uint32), bounds

    def _folded(self, data: np.ndarray) -> np.ndarray:
        """The same bytes with A-Z as a-z and line ends as spaces, unless a special token could arise from that."""
        folded = FOLD[data]
        whole = folded.tobytes()
        return data if any(x in whole for x in self.special) else folded

    def encode(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces between ``cuts`` in order, and the bounds of each piece's ids."""
        if self.folds:
            data = self._folded(data)
        coded = tiles(data, cuts).dictionary_encode()
        ids, bounds = self.distinct(coded.dictionary)
        return gather(ids, bounds, coded.indices.to_numpy())


@lru_cache(maxsize=2)
def piece_encoder(path: str, max_pieces: int = 350_000) -> PieceEncoder:
    """The encoder of a tokenizer file, kept by the worker process."""
    return PieceEncoder(path, max_pieces)


SLICE_BYTES = 4 << 20


def encode_texts(texts: pa.Array, encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a slice of whole texts, and where each text's ids begin."""
    data, offsets = text_bytes(texts)
    cuts = safe_cuts(data, offsets)
    ids, bounds = encoder.encode(data, cuts)
    return ids, bounds[np.searchsorted(cuts, offsets)]
