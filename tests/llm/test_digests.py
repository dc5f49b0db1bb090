"""The digests that the corpus jobs return, against those of plain versions."""

import hashlib

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import jobs


def _sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_digests_of_ids_and_kept_words(spark, odd_docs, vocabulary, scratch):
    # A made-up passage of 40 words that two documents share.
    passage = " ".join(f"shared{k}" for k in range(40))
    docs = odd_docs.where("doc_id < 99").select("doc_id", "text").unionByName(
        spark.createDataFrame([(200, f"before {passage}\nafter it"), (201, passage)], "doc_id bigint, text string"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}

    tokenizer, want = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), {}
    for key, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        want[key] = (len(ids), _sha256(np.array(ids, "<u4").tobytes()), _sha256(text.encode()))
    assert {r[0]: tuple(r[1:]) for r in jobs.encoded_documents(spark, scratch).collect()} == want

    got = {r[0]: tuple(r[1:]) for r in jobs.documents_without_repeats(spark, scratch).collect()}
    assert got.keys() == texts.keys()
    assert got[200] == (43, 40, _sha256(b"before after it")) and got[201] == (40, 40, _sha256(b""))
    assert got[0] == got[1] == (0, 0, _sha256(b"")) and got[3] == (1, 0, _sha256(b"one"))
