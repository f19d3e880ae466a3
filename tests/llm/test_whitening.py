"""Whitened embeddings against numpy on small made-up vectors."""

import math

import numpy as np

from ridestats.llm import queries, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, n string"


def _expected(vectors):
    x = np.floor(1024 * np.array(vectors, dtype=np.float64)) + 100_000
    centred = x - x.mean(axis=0)
    variances, components = np.linalg.eigh(centred.T @ centred / len(x))
    variances, components = variances[::-1][:8], components[:, ::-1][:, :8]
    n, sums = len(x), x.sum(axis=0)
    deviations = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    trace = (centred**2).mean(axis=0).sum()
    return centred @ components / np.sqrt(variances), variances / trace, deviations


def test_whitened_values_equal_numpy(spark, scratch):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(200, 12)) @ rng.normal(size=(12, 12)) / 8).astype(np.float32).tolist()
    vectors.append(vectors[0])
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [math.nan], [-math.inf] + [1.0] * 11, [0.5] * 11]
    rows = [(k, v, 0, "x") for k, v in enumerate([*vectors, *odd])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, scratch).collect()
    whitened, explained, deviations = _expected(vectors)
    assert len(found) == 201 * 8
    signs = {}
    for r in found:
        k = r.component - 1
        sign = signs.setdefault(k, np.sign(r.whitened * whitened[r.vec_id, k]))
        assert math.isclose(r.whitened, sign * whitened[r.vec_id, k], abs_tol=1e-8)
        assert math.isclose(r.explained, explained[k], rel_tol=1e-9)
        assert (r.n, r.deviation) == (201, deviations[r.vec_id])
        assert r.identity_error < 1e-9


def test_sums_are_exact_for_large_entries():
    values = np.array([[(1 << 30) - 1, 3], [-(1 << 30), 5], [7, -11]], dtype=np.int64)
    assert whitening._exact_sum(values, True).tolist() == [sum(int(v) ** 2 for v in c) for c in values.T]


def test_vectors_that_do_not_differ_and_no_vectors(spark, scratch):
    same = spark.createDataFrame([(k, [0.25, 0.5], 0, "x") for k in range(3)], SCHEMA)
    same.write.parquet(f"{scratch}/same/embeddings.parquet")
    found = queries.whitened_embeddings(spark, f"{scratch}/same").collect()
    assert len(found) == 6
    assert {(r.deviation, r.whitened, r.explained, r.identity_error) for r in found} == {(0, None, 0.0, 0.0)}
    same.where("embedding is null").write.parquet(f"{scratch}/none/embeddings.parquet")
    assert queries.whitened_embeddings(spark, f"{scratch}/none").collect() == []
