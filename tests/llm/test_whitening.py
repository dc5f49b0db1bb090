"""Whitened components against a full decomposition."""

import numpy as np

from tessera.llm.whitening import whitened_embeddings


def _expected(rows, k):
    """Exact deviations and the components of the distinct vectors, by a dense eigendecomposition."""
    whole = {key: tuple(int(x) for x in np.floor(256 * np.array(v, np.float32).astype(float))) for key, v in rows}
    fit = np.array(sorted(set(whole.values())))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    share = values / (centred ** 2).sum() * n
    return {key: (n, sum((n * a - int(s)) ** 2 for a, s in zip(x, sums)), (np.array(x) - sums / n) @ vectors / np.sqrt(values), share)
            for key, x in whole.items()}


def _check(spark, rows, odd=(), k=4):
    df = spark.createDataFrame([(*x, 1, 2) for x in [*rows, *odd]], "vec_id bigint, embedding array<float>, vector int, n int")
    got = whitened_embeddings(spark, df, k).collect()
    want = _expected(rows, k)
    assert len(got) == k * len(rows)
    signs = {}
    for r in got:
        n, deviation, whitened, share = want[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation) and abs(r.explained / share[r.component - 1] - 1) < 1e-9
        assert r.identity_error < 1e-9
        expected = whitened[r.component - 1]
        sign = signs.setdefault(r.component, np.sign(expected * r.whitened) if abs(expected) > 1e-3 else None) or np.sign(expected * r.whitened)
        assert abs(r.whitened - sign * expected) < 1e-7


def test_components_of_a_nearly_flat_spectrum(spark):
    rng = np.random.default_rng(4)
    rows = [(k, x.tolist()) for k, x in enumerate(rng.normal(size=(1500, 40)))]
    rows += [(2000 + k, rows[7][1]) for k in range(300)]
    odd = [(5000, None), (5001, [None] * 40), (5002, [float("nan")] * 40), (5003, [float("inf")] * 40), (5004, []), (5005, [1.0, 2.0])]
    _check(spark, rows, odd)


def test_components_of_uneven_data(spark):
    rng = np.random.default_rng(5)
    _check(spark, [(k, (x * np.geomspace(3, 0.01, 30) + 2).tolist()) for k, x in enumerate(rng.normal(size=(400, 30)))])


def test_degenerate_vectors(spark):
    df = spark.createDataFrame([(k, [1.0, 2.0, 3.0]) for k in range(5)], "vec_id bigint, embedding array<double>")
    assert whitened_embeddings(spark, df).count() == 0 == whitened_embeddings(spark, df.where("false")).count()
    line = spark.createDataFrame([(k, [float(k)] * 20) for k in range(9)], "vec_id bigint, embedding array<double>")
    got = whitened_embeddings(spark, line).collect()
    assert len(got) == 9 and all(r.component == 1 and abs(r.explained - 1) < 1e-9 for r in got)
    large = spark.createDataFrame([(k, [1e7 * k, 1.0 * k * k]) for k in range(40)], "vec_id bigint, embedding array<double>")
    exact = {k: sum((40 * a - b) ** 2 for a, b in zip((2560000000 * k, 256 * k * k), (2560000000 * 780, 256 * 20540))) for k in range(40)}
    assert {r.vec_id: r.deviation for r in whitened_embeddings(spark, large).collect()} == {
        k: x if x < 1 << 63 else None for k, x in exact.items()}


def test_equal_eigenvalues_end_the_iteration(spark):
    # Plus and minus each axis: every direction has the same variance.
    rows = [(2 * k + sign, [float((1 - 2 * sign) * (j == k)) for j in range(24)]) for k in range(24) for sign in (0, 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = whitened_embeddings(spark, df).collect()
    assert len(got) == 4 * 48 and all(r.identity_error < 1e-9 and abs(r.explained - 1 / 24) < 1e-9 for r in got)
