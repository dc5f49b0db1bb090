"""Phrases whose words occur together more often than apart, by prefix-free parsing.

Texts are cut into chunks where the content says so: a word whose hash ends in
zeros begins a new one. Each chunk also holds the next four words, so every phrase
of up to five words that begins in a chunk ends in it, and belongs to that chunk
only. Equal passages give equal chunks whatever stands around them; the dictionary
keeps each chunk once with its frequency, and phrases are counted inside the
distinct chunks, weighted by it.

A phrase can only be frequent if its parts are. Counting goes from words to pairs
to longer phrases, and a table of bits, of one size for any corpus, tells the tasks
which parts were frequent. A bit set by chance costs a count in vain, never a phrase.

Phrases are counted by 64-bit hashes. Each frequent one is then written out by one
part of the dictionary that holds it, not by all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import stored
from tessera.llm.words import mix, text_column, text_slices, words_of
from tessera.session import run_folder

LONGEST = 5
#: A chunk begins at one word in so many, by its hash.
CHUNK_WORDS = 32
SLICE_BYTES, MOST_COUNTS = 4 << 20, 1 << 21

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[0x20, 0x09]] = True

#: Bits that mark frequent phrases, in rows of as many as one bitmap of Spark's holds.
TABLE_BITS, ROW_BITS = 1 << 27, 1 << 15
#: Bits that mark a phrase together with the part of the dictionary that writes it out.
WRITER_BITS = 4


def _chunk_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of whole texts: lang, chunk, and the number of words that begin phrases in it."""
    for batch in batches:
        for first, texts in text_slices(text_column(batch.column(1)), SLICE_BYTES, 1 << 14):
            words = words_of(texts, lower=True, blank=_BETWEEN)
            if not len(words.start):
                continue
            begins = words.hash % np.uint64(CHUNK_WORDS) == 0
            begins[words.first[:-1][np.diff(words.first) > 0]] = True
            begin = np.flatnonzero(begins)
            end = np.append(begin[1:], len(words.start))
            text = words.text[begin]
            last = np.minimum(end + LONGEST - 1, words.first[text + 1]) - 1
            low, size = words.start[begin], words.end[last] - words.start[begin]
            bounds = np.concatenate(([0], np.cumsum(size)))
            data = words.data[np.repeat(low - bounds[:-1], size) + np.arange(bounds[-1])]
            chunks = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(bounds), pa.py_buffer(data))
            yield pa.record_batch([batch.column(0).take(pa.array(text + first)), chunks.cast(pa.string()), pa.array(end - begin)],
                                  names=["lang", "chunk", "starts"])


class Phrases:
    """The phrases of a slice of the dictionary, found by the position of their first word."""

    def __init__(self, table: pa.Table):
        self.words = words = words_of(text_column(table["chunk"]), blank=_BETWEEN)
        langs = table["lang"].combine_chunks().dictionary_encode()
        codes = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()]
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[words.text]
        self.salt = np.array(codes, np.uint64)[self.lang]
        count = len(words.start)
        place = np.arange(count)
        self.own = place - words.first[words.text] < table["starts"].to_numpy()[words.text]
        self.weight, self.part = table["n"].to_numpy()[words.text], table["part"].to_numpy()[words.text]
        piece = np.cumsum(_BREAK[words.data])[words.start]
        last = np.ones(count, dtype=bool)
        last[:-1] = (words.text[1:] != words.text[:-1]) | (piece[1:] != piece[:-1])
        ends = np.flatnonzero(last)
        #: Words from each one to the end of its piece.
        self.room = ends[np.searchsorted(ends, place)] + 1 - place

    def hashes(self, size: int) -> np.ndarray:
        """Keys of the phrases of ``size`` words from each position on, by language."""
        out = self.salt + np.uint64(size)
        for k in range(size):
            out = out * np.uint64(0x9E3779B97F4A7C15)
            out[:len(out) - k] += self.words.hash[k:]
        return mix(out)

    def likely(self, size: int, bits: np.ndarray) -> np.ndarray:
        """Whether the table marks the phrase of ``size`` words at each position."""
        return (self.room >= size) & _is_set(bits, self.hashes(size))


def _is_set(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys % np.uint64(TABLE_BITS)
    return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def _turns(keys: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Order of the parts that hold a phrase; the first writes it out. It differs by phrase, so the parts share the work."""
    return part ^ (keys >> np.uint64(56)).astype(np.int64)


def _writer_keys(keys: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """A row of keys for each phrase and turn, whose bits mark the two together."""
    pairs = mix(keys + (turns.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return mix(pairs[:, None] + np.arange(WRITER_BITS, dtype=np.uint64))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size > SLICE_BYTES:
            yield Phrases(pa.Table.from_batches(held))
            held, size = [], 0
    if held:
        yield Phrases(pa.Table.from_batches(held))


def _runs(marks: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` marks follow one another from each position on."""
    out = marks.copy()
    for k in range(1, length):
        out[:-k] &= marks[k:]
        out[-k:] = False
    return out


def _added(keys: np.ndarray, counts: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts and one of its parts."""
    keys, at = np.unique(keys, return_inverse=True)
    total, part = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    np.add.at(total, at, counts)
    part[at] = parts
    return keys, total, part


def _hash_counts(sizes: tuple[int, ...], part: int, bits: np.ndarray | None):
    """Counts by hash of the phrases of ``sizes`` words whose parts of ``part`` words are all marked."""
    def rows(keys, counts, parts):
        return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts), pa.array(_turns(keys, parts))], names=["key", "n", "turn"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        held = none
        for phrases in _slices(batches):
            marks = phrases.likely(part, bits) if part else None
            found = [held]
            for size in sizes:
                at = phrases.own & (phrases.room >= size)
                at = np.flatnonzero(at & _runs(marks, size - part + 1) if part else at)
                found.append((phrases.hashes(size)[at], phrases.weight[at], phrases.part[at]))
            held = _added(*(np.concatenate(x) for x in zip(*found)))
            if len(held[0]) > MOST_COUNTS:
                yield rows(*held)
                held = none
        yield rows(*held)

    return run


def _table(keys: DataFrame) -> np.ndarray:
    """The table of bits that marks the column ``key``."""
    place = F.pmod("key", F.lit(TABLE_BITS))
    rows = keys.groupBy(F.floor(place / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(F.pmod(place, F.lit(ROW_BITS))).alias("bits"))
    table = np.zeros((TABLE_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    found = rows.toArrow()
    for row, marks in zip(found["row"].to_pylist(), found["bits"].to_pylist()):
        table[row] = np.frombuffer(marks, np.uint8)
    return table.ravel()


def frequent_keys(chunks: DataFrame, least: int, path: str) -> tuple[DataFrame, np.ndarray]:
    """Phrases that occur ``least`` times, by hash (key, f, and the turn of the part that writes them out), and their table of bits."""
    found, bits = None, None
    for sizes, part in (((1,), 0), ((2,), 1), (tuple(range(3, LONGEST + 1)), 2)):
        shared = chunks.sparkSession.sparkContext.broadcast(bits)

        def run(batches, sizes=sizes, part=part, shared=shared):
            return _hash_counts(sizes, part, shared.value)(batches)

        counts = chunks.mapInArrow(run, "key bigint, n bigint, turn bigint").groupBy("key").agg(
            F.sum("n").alias("f"), F.min("turn").alias("turn"))
        counts = stored(counts.where(F.col("f") >= least), f"{path}-{sizes[0]}")
        found = found.union(counts) if found else counts
        bits = _table(counts) if bits is None else bits | _table(counts)
    return found, bits


def _writer_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _writer_keys(batch["key"].to_numpy().view(np.uint64), batch["turn"].to_numpy())
        yield pa.record_batch([pa.array(keys.ravel().view(np.int64))], names=["key"])


def _text_tasks(bits: np.ndarray, writers: np.ndarray):
    """The marked phrases whose turn it is, written out once in a task: key, lang, phrase, words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, np.uint64)
        for phrases in _slices(batches):
            words, data = phrases.words, phrases.words.data.tobytes()
            for size in range(1, LONGEST + 1):
                hashes = phrases.hashes(size)
                at = np.flatnonzero(phrases.own & (phrases.room >= size) & _is_set(bits, hashes))
                at = at[_is_set(writers, _writer_keys(hashes[at], _turns(hashes[at], phrases.part[at]))).all(axis=1)]
                keys, first = np.unique(hashes[at], return_index=True)
                new = ~np.isin(keys, done)
                keys, at = keys[new], at[first[new]]
                done = np.concatenate((done, keys))
                texts = [b" ".join(data[words.start[k]:words.end[k]] for k in range(x, x + size)) for x in at.tolist()]
                yield pa.record_batch([
                    pa.array(keys.view(np.int64)), phrases.langs.take(pa.array(phrases.lang[at])),
                    pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.full(len(at), size, np.int32))],
                    names=["key", "lang", "phrase", "words"])

    return run


def written_out(chunks: DataFrame, found: DataFrame, bits: np.ndarray) -> DataFrame:
    """Texts of the phrases in ``found`` (key, lang, phrase, words), about one row for each; a few others may be among them."""
    context = chunks.sparkSession.sparkContext
    shared = context.broadcast((bits, _table(found.select("key", "turn").mapInArrow(_writer_tasks, "key bigint"))))

    def phrase_texts(batches):
        return _text_tasks(*shared.value)(batches)

    return chunks.mapInArrow(phrase_texts, "key bigint, lang string, phrase string, words int")


def frequent_phrases(spark: SparkSession, docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words that occur ``least`` times (lang, phrase, words, f), and the words of each lang (lang, n)."""
    run = run_folder(spark, "collocations")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    chunks = texts.mapInArrow(_chunk_tasks, "lang string, chunk string, starts bigint")
    chunks = chunks.groupBy("lang", "chunk", "starts").agg(F.count("*").alias("n"))
    # Stored with the number of the task that wrote it, which stays the same in every later pass.
    chunks = stored(chunks.withColumn("part", F.spark_partition_id().cast("bigint")), f"{run}/chunks")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("starts") * F.col("n")).alias("n"))
    found, bits = frequent_keys(chunks, least, f"{run}/found")
    phrases = written_out(chunks, found, bits).dropDuplicates(["key"]).join(found, "key").select("lang", "phrase", "words", "f")
    return stored(phrases, f"{run}/phrases"), stored(totals, f"{run}/totals")


def _parts(least_words: int):
    """Word ranges (from, length) inside a phrase of ``words`` words, shorter than it."""
    lengths = F.sequence(F.lit(least_words), F.col("words") - 1)
    return F.flatten(F.transform(lengths, lambda m: F.transform(
        F.sequence(F.lit(1), F.col("words") - m + 1), lambda at: F.struct(at.alias("at"), m.alias("size")))))


def collocations(spark: SparkSession, docs: DataFrame, least: int = 100, top: int = 2000, covered: int = 100) -> DataFrame:
    """The ``top`` strongest phrases of two to five words of each language.

    ``docs`` has ``text`` (null: empty) and ``lang`` (null: ``und``); other columns
    are ignored, and repeated rows count each time. A-Z count as a-z. A phrase does not reach over
    punctuation or line ends. One that occurs a >= ``least`` times is scored
    ``1000 * a * n / (l * r)``, rounded down, with n words in all and l and r
    occurrences of the two parts it is cut into, at its weakest cut (the first of
    equal ones). A phrase inside a longer one that occurs at least ``covered`` percent
    as often is dropped. Returns lang, rank, phrase, a, l, r, n, score; equal scores
    go by a, then by the phrase in byte order.
    """
    phrases, totals = frequent_phrases(spark, docs, least)
    found = phrases.where("words > 1").withColumnRenamed("f", "a")
    words = F.split("phrase", " ", -1)

    def part(at, size):
        return F.array_join(F.slice(words, at, size), " ")

    cuts = found.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": part(F.lit(1), F.col("k")), "rest": part(F.col("k") + 1, F.col("words") - F.col("k"))})
    for name, side in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(side)), ["lang", name])
    cuts = cuts.join(F.broadcast(totals), "lang") if totals.count() < 10_000 else cuts.join(totals, "lang")
    # Products of counts pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr("(1000 * cast(a AS decimal(18,0)) * cast(n AS decimal(16,0))) div (cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = found.where("words > 2").select("lang", "a", "phrase", F.explode(_parts(2)).alias("x"))
    inner = inner.select("lang", "a", part(F.col("x.at"), F.col("x.size")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (100 * F.col("_longer") < covered * F.col("a")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # Cut down in parts first, since one language may hold most phrases.
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for key in (["lang", "_part"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return rows.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
