"""Token ids in binary shard files, with a minimal perfect hash index over document keys.

A store is a folder with

* ``shards/*.ids``: raw little-endian ids, 2 bytes each where the vocabulary
  allows it and else 4, document after document in ascending key order;
* ``entries``: for each key its shard, the position of its ids in there, and
  their number;
* ``index``: the same behind a minimal perfect hash, one row for each part of
  the key space. A lookup hashes the key to its slot, compares the fingerprint
  stored there and reads the ids at the stored position.

Tasks name their files by attempt, and only the files that the written entries
name belong to the store, so a task that runs again leaves no double.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import stored
from tessera.llm.pieces import SLICE_BYTES, encode_texts, load_tokenizer, piece_encoder
from tessera.llm.words import mix, text_column, text_slices

SHARD_BYTES = 32 << 20
PART_KEYS = 50_000


def _open_folder(folder: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(folder)


def _write_tasks(tokenizer_path: str, folder: str, end_id: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written, out = piece_encoder(tokenizer_path), 0, None
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            keys, texts = batch.column(0), text_column(batch.column(1))
            for first, part in text_slices(texts, SLICE_BYTES, 1 << 14):
                if out is None:
                    files, path = _open_folder(folder)
                    files.create_dir(path, recursive=True)
                    out = files.open_output_stream(f"{path}/{name}")
                ids, bounds = encode_texts(part, encoder)
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                out.write(ids.astype(f"<u{width}").tobytes())
                rows = len(part)
                yield pa.record_batch([
                    keys.slice(first, rows), pa.array(np.full(rows, shard)), pa.array([name] * rows),
                    pa.array(bounds[:-1] + written), pa.array(np.diff(bounds))],
                    names=["doc_id", "shard", "file", "position", "n_tokens"])
                written += len(ids)
        if out is not None:
            out.close()

    return run


def _level_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0xA24BAED4963EE407 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Bit levels that give each of the distinct 64-bit keys a number of its own.

    At each level the keys that hit a slot alone set its bit, and the others go
    on to the next one; a key's number is the count of bits before its own.
    """
    sizes, bits, level = [], [], 0
    while len(keys):
        size = max(8, 2 * len(keys))
        slots = _level_slots(keys, level, size)
        alone = np.bincount(slots, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        keys, level = keys[~alone[slots]], level + 1
    return sizes, np.concatenate(bits) if bits else np.zeros(0, dtype=bool)


def hash_slots(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The number of each key; any number or -1 for keys that are not in the index."""
    ranks = np.cumsum(bits) - 1
    out, open_keys, base = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = base + _level_slots(keys[open_keys], level, size)
        hit = bits[at]
        out[open_keys[hit]] = ranks[at[hit]]
        open_keys, base = open_keys[~hit], base + size
    return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


_INDEX = "part bigint, sizes array<bigint>, bits binary, fingerprints binary, shards binary, positions binary, counts binary"


def _index_part(table: pa.Table) -> pa.Table:
    keys = table["doc_id"].to_numpy().astype(np.int64).view(np.uint64)
    sizes, bits = perfect_hash(keys)
    order = np.argsort(hash_slots(keys, sizes, bits))
    packed = [_fingerprints(keys)[order], *(table[x].to_numpy()[order].astype(np.int64) for x in ("shard", "position", "n_tokens"))]
    return pa.table({
        "part": [table["part"][0].as_py()], "sizes": [sizes], "bits": [np.packbits(bits).tobytes()],
        **{name: [x.tobytes()] for name, x in zip(("fingerprints", "shards", "positions", "counts"), packed)}})


def write_token_store(spark: SparkSession, docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> None:
    """Encode whole texts and store their ids in ascending ``doc_id`` order under ``folder``.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    ``end_id`` follows each document, also a null or empty text. Rows that share
    a ``doc_id`` are stored one after the other and found together. Rows without
    one stand at the start of the store and are not in the index.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = 2 if max(load_tokenizer(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    ordered = texts.repartitionByRange(size // SHARD_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")
    entries = stored(ordered.mapInArrow(
        _write_tasks(tokenizer_path, f"{folder}/shards", end_id, width),
        "doc_id bigint, shard bigint, file string, position bigint, n_tokens bigint"), f"{folder}/entries")
    shards = entries.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n_tokens"))
    shards = shards.withColumn("start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens"))
    shards.withColumn("width", F.lit(width)).write.parquet(f"{folder}/files")
    parts = entries.count() // PART_KEYS + 1
    keyed = entries.where("doc_id is not null").groupBy("doc_id", "shard").agg(
        F.min("position").alias("position"), F.sum("n_tokens").alias("n_tokens"))
    keyed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).groupBy("part").applyInArrow(
        _index_part, _INDEX).write.parquet(f"{folder}/index")


def _look_up(keys: pa.Table, index: pa.Table) -> pa.Table:
    wanted = keys["doc_id"].to_numpy().astype(np.int64)
    if not index.num_rows:
        return pa.table({x: pa.array([], pa.int64()) for x in ("doc_id", "shard", "position", "n_tokens")})
    row = index.to_pylist()[0]
    sizes = row["sizes"]
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(sizes)).astype(bool)
    slots = hash_slots(wanted.view(np.uint64), sizes, bits)
    prints = np.frombuffer(row["fingerprints"], np.uint32)
    known = (slots >= 0) & (prints[slots] == _fingerprints(wanted.view(np.uint64)))
    slots = slots[known]
    return pa.table({"doc_id": wanted[known], **{
        name: np.frombuffer(row[column], np.int64)[slots]
        for name, column in (("shard", "shards"), ("position", "positions"), ("n_tokens", "counts"))}})


def _read_tasks(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open_folder(folder)
        name, source = None, None
        for batch in batches:
            rows = batch.select(["file", "position", "n_tokens", "width"]).to_pydict()
            sums = []
            for file, position, count, width in zip(*rows.values()):
                if file != name:
                    name, source = file, files.open_input_file(f"{path}/{file}")
                ids = np.frombuffer(source.read_at(count * width, position * width), f"<u{width}")
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def stored_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Look up documents of a store by key and read their ids back.

    Returns ``doc_id, start, n_tokens, ids_crc32`` for each distinct key of
    ``keys`` (``doc_id``) that the store holds: the number of ids before the
    document in the whole store, its own number with the end id, and the CRC-32
    of these as little-endian unsigned 32-bit integers.
    """
    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    parts = spark.read.parquet(f"{folder}/entries").count() // PART_KEYS + 1
    wanted = keys.selectExpr("bigint(doc_id) AS doc_id").where("doc_id is not null").distinct()
    wanted = wanted.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    found = wanted.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(
        _look_up, "doc_id bigint, shard bigint, position bigint, n_tokens bigint")
    files = spark.read.parquet(f"{folder}/files").select("shard", "file", "width", F.col("start").alias("before"))
    placed = found.join(files, "shard").withColumn("start", F.col("before") + F.col("position")).drop("before")
    # Ranges of the store, so that a task reads neighbouring documents of few files.
    return placed.repartitionByRange("start").sortWithinPartitions("start").mapInArrow(
        _read_tasks(f"{folder}/shards"), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
