"""Token counts of whole texts with a piece model, without moving token ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.words import text_bytes, text_column, text_slices

BATCH_BYTES = 1 << 20
PART_CHARS = 1 << 14


@lru_cache(maxsize=2)
def _load_model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def split_long(text: str, size: int = PART_CHARS) -> list[str]:
    """Cut a text into parts of about ``size`` characters whose tokens add up to its own.

    Pieces of the vocabulary hold a blank only at their start, so a space after
    a printable character always begins a new piece. The space itself is left
    out, since the model puts one before every part.
    """
    parts, first, at = [], 0, size
    while len(text) - at > 1:
        at = text.find(" ", at)
        if at < 0 or at + 1 >= len(text):
            break
        if text[at - 1] in " ▁":
            at += 1
            continue
        parts.append(text[first:at])
        first, at = at + 1, at + 1 + size
    return [*parts, text[first:]]


def _count_tasks(model_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load_model(model_path)
        for batch in batches:
            ids, texts = batch.column(0), text_column(batch.column(1))
            for first, part in text_slices(texts, BATCH_BYTES):
                parts = [split_long(x) for x in part.cast(pa.large_string()).to_pylist()]
                sizes = [len(x) for x in model.encode([y for x in parts for y in x], num_threads=1)]
                ends = np.cumsum([0, *(len(x) for x in parts)])
                counts = np.diff(np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))[ends])
                yield pa.record_batch(
                    [ids.slice(first, len(part)), pa.array(np.diff(text_bytes(part)[1])), pa.array(counts)],
                    names=["doc_id", "n_bytes", "n_tokens"])

    return run


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Number of tokens of each whole text, without begin and end tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``
    (``doc_id``, ``text``; other columns are ignored); a null text counts as
    empty. Texts are encoded in batches of about a megabyte, whatever their
    number, and long ones in parts. ``model_path`` must be readable on every
    executor.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.selectExpr("doc_id", "string(text) AS text").mapInArrow(
        _count_tasks(model_path), f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", counted.n_tokens > limit)
