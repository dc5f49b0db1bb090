"""Packing: exact pieces, no gaps, and an optimal number of sequences after each fixed set."""

import random
import zlib
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from tessera.llm.packing import Places, best_fit, packed_documents, reduce_by_dominance


def _least(sizes, capacity):
    """The least number of sequences, by trying every set beside the longest document."""
    @lru_cache(maxsize=None)
    def solve(left):
        if not left:
            return 0
        best = len(left)

        def fill(room, rest, at):
            nonlocal best
            fits = [k for k in range(at, len(rest)) if rest[k] <= room and (k == at or rest[k] != rest[k - 1])]
            for k in fits:
                fill(room - rest[k], rest[:k] + rest[k + 1:], k)
            if not any(x <= room for x in rest):
                best = min(best, 1 + solve(rest))

        fill(capacity - left[0], left[1:], 0)
        return best

    return solve(tuple(sorted(sizes, reverse=True)))


def _flat(bundles):
    return [[x for x, each in items for _ in range(each)] for n, items in bundles for _ in range(n)]


def test_fixed_sets_keep_the_optimum():
    rng, taken = random.Random(14), 0
    for turn in range(400):
        capacity = rng.choice([10, 20, 31])
        sizes = [rng.randint(rng.choice([1, capacity // 4]), capacity) for _ in range(rng.randint(1, 9))]
        counts = [sizes.count(x) for x in range(capacity + 1)]
        fixed = _flat(reduce_by_dominance(counts, capacity))
        rest = [x for x, n in enumerate(counts) for _ in range(n)]
        assert all(sum(x) <= capacity for x in fixed)
        assert sorted([*rest, *(x for s in fixed for x in s)]) == sorted(sizes)
        assert _least(sizes, capacity) == len(fixed) + _least(rest, capacity)
        taken += len(fixed)
    assert taken > 1000


def test_large_counts_fill_sequences():
    rng = np.random.default_rng(6)
    lengths = np.minimum(rng.lognormal(6, 1, 400_000).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049).tolist()
    places = Places([*reduce_by_dominance(counts, 2048), *best_fit(counts, 2048)])
    assert places.sequences <= 1.001 * lengths.sum() / 2048 + 1
    order = np.argsort(lengths, kind="stable")
    rank = np.arange(len(order)) - np.searchsorted(lengths[order], lengths[order])
    _check_places(lengths[order], *places.of(lengths[order], rank), 2048)


def _check_places(length, sequence, offset, capacity):
    order = np.lexsort((offset, sequence))
    length, sequence, offset = length[order], sequence[order], offset[order]
    new = np.append(True, sequence[1:] != sequence[:-1])
    assert (offset[new] == 0).all() and (offset[~new] == (offset + length)[:-1][~new[1:]]).all()
    assert (offset + length).max() <= capacity


def test_packed_documents(spark, odd_docs, no_docs, vocabulary):
    path, capacity = vocabulary("byte_bpe_50k.json"), 100
    tokenizer, rng = Tokenizer.from_file(path), random.Random(15)
    more = [(1000 + k, "".join(rng.choice(["word ", "and, ", "\n"]) for _ in range(rng.randint(0, 250)))) for k in range(500)]
    docs = odd_docs.unionByName(spark.createDataFrame([*more, more[0]], "doc_id bigint, text string"), allowMissingColumns=True).repartition(7)
    got = packed_documents(spark, docs.withColumn("length", docs["id"]), path, 0, capacity).toPandas()
    want = []
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        want += [(-1 if r.doc_id is None else r.doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    rows = got[["doc_id", "piece", "start", "length", "ids_crc32"]].fillna(-1).astype(int)
    assert sorted(rows.itertuples(index=False, name=None)) == sorted(want)
    _check_places(*(got[x].to_numpy() for x in ("length", "sequence_id", "offset")), capacity)
    assert got.sequence_id.nunique() <= 1.02 * got.length.sum() / capacity + 1
    assert packed_documents(spark, no_docs, path, 0).count() == 0
