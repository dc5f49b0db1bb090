"""Token counts, ids and stored ids against the tokenizers' own results on whole texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.chunked_encoding import ChunkEncoder, encode_and_decode
from tessera.llm.token_counts import split_long, token_counts
from tessera.llm.token_store import hash_slots, perfect_hash, stored_documents, write_token_store


def _docs(spark, odd_docs):
    """The odd rows, and random strings of characters that tokenizers treat specially."""
    rng = random.Random(3)
    signs = ["a", "É", " ", "  ", "\n", "\t", "<|endoftext|>", "<|StartOfText|>", "'s", "12", "!!", "́", "Σ", "İ", "漢", "　", "▁", "😀"]
    rows = [(1000 + k, "".join(rng.choices(signs, k=rng.randint(0, 30)))) for k in range(1500)]
    return odd_docs.select("doc_id", "text", "id", "score").unionByName(
        spark.createDataFrame(rows, "doc_id bigint, text string"), allowMissingColumns=True)


def _texts(df):
    return {r.doc_id: r.text or "" for r in df.collect()}


def test_token_counts(spark, odd_docs, no_docs, vocabulary):
    path, docs = vocabulary("piece_bpe_32k.model"), _docs(spark, odd_docs)
    model, texts = SentencePieceProcessor(model_file=path), _texts(docs)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, path).collect()}
    want = {k: (len(x.encode()), n := len(model.encode(x)), n > 4096) for k, x in texts.items()}
    assert got == want
    assert token_counts(no_docs, path).count() == 0
    for text in texts.values():
        assert sum(map(len, model.encode(split_long(text, 7)))) == len(model.encode(text))


def test_round_trip(spark, odd_docs, no_docs, vocabulary):
    path, docs = vocabulary("byte_bpe_50k.json"), _docs(spark, odd_docs)
    tokenizer, texts = Tokenizer.from_file(path), _texts(docs)
    for row in encode_and_decode(docs, path).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False) == texts[row.doc_id]
    assert encode_and_decode(no_docs, path).count() == 0


@pytest.mark.parametrize("chunk_bytes", [1, 3, 40])
def test_chunks_may_end_inside_words(spark, odd_docs, vocabulary, chunk_bytes):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(path), ChunkEncoder(path, chunk_bytes=chunk_bytes)
    texts = [*_texts(_docs(spark, odd_docs)).values(), "unblanked" * 300, "incomprehensibilities don't " * 50]
    for part in (texts[:700], texts[700:]):
        ids, bounds = encoder.encode(pa.array([x.encode() for x in part], pa.large_binary()))
        for text, a, b in zip(part, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_store_gives_ids_back_by_key(spark, odd_docs, no_docs, vocabulary, scratch):
    path, docs = vocabulary("word_bpe_49k.json"), _docs(spark, odd_docs)
    tokenizer = Tokenizer.from_file(path)
    write_token_store(spark, docs, path, f"file:{scratch}/store", end_id=2)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in stored_documents(
        spark, f"file:{scratch}/store", docs.unionByName(spark.createDataFrame([(-5,)], "doc_id bigint"), True)).collect()}
    want, start = {}, 0
    for key, text in sorted(_texts(docs).items(), key=lambda x: (x[0] is not None, x[0])):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want[key] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    del want[None]
    assert got == want
    write_token_store(spark, no_docs, path, f"file:{scratch}/empty", end_id=2)
    assert stored_documents(spark, f"file:{scratch}/empty", docs).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 1 << 60, 5000, dtype=np.uint64)
    assert sorted(hash_slots(keys, *perfect_hash(keys))) == list(range(5000))
