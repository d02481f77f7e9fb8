"""Hard negatives and whitening against brute-force versions, on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygate.llm.hard_negatives import bit_planes, hard_negatives, scores
from tallygate.llm.spectra import Spectrum
from tallygate.llm.whitening import fit_whitening

SCHEMA = "vec_id long, label int, embedding array<float>, x string, whitened int, rank string"
NAN, INF = float("nan"), float("inf")


def rows(n: int = 300, dims: int = 11) -> list[tuple]:
    """Clustered vectors with ties and copies, and some that cannot take part."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, dims))
    out = [(i, i % 4, [float(np.float32(c)) for c in centres[i % 4] * 0.4 + draw.normal(size=dims) * 0.3]) for i in range(n)]
    out[20] = (20, 0, out[0][2])
    out[21] = (21, 3, out[0][2])
    odd = [(None, 1, out[1][2]), (n, None, out[1][2]), (n + 10, 1, None), (n + 20, 1, [1.0] * (dims - 1) + [None]),
           (n + 30, 1, [NAN] * dims), (n + 40, 1, [INF] * dims)]
    return [(*r, "x", 1, "r") for r in out + odd + [out[5], out[10]]]


def usable(table):
    good = {r[0]: r for r in table if None not in r[:3] and None not in r[2] and np.isfinite(r[2]).all()}
    return [good[i] for i in sorted(good)]


def brute_force(table, n_positives=5, n_negatives=10):
    kept = usable(table)
    ids, labels = np.array([r[0] for r in kept]), np.array([r[1] for r in kept])
    x = np.floor(256 * np.array([r[2] for r in kept])).astype(int)
    found = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = x @ x[a]
        order = np.argsort(-score, kind="stable")
        for p in [j for j in order if labels[j] == labels[a] and j != a][:n_positives]:
            fits = [j for j in order if labels[j] != labels[a] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            found += [(ids[a], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(fits[:n_negatives])]
    return sorted(tuple(map(int, f)) for f in found)


def mined(df):
    return sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect())


def test_hard_negatives(spark):
    table = rows()
    df = spark.createDataFrame(table, SCHEMA).repartition(5)
    want = brute_force(table)
    assert want and mined(df) == want
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert mined(df) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert mined(df.limit(0)) == []
    assert mined(df.where("vec_id % 10 = 1")) == []


def test_hard_negatives_of_vectors_of_different_lengths(spark):
    table = [(0, 1, [1.0, 1.0]), (1, 1, [1.0]), (2, 2, [0.5, 0.0, 9.0]), (3, 2, []), (4, 2, [0.0, 1.0])]
    got = mined(spark.createDataFrame([(*r, "x", 1, "r") for r in table], SCHEMA))
    assert got == [(0, 1, 1, 2, 65536, 32768)]


@pytest.mark.parametrize("size", [3, 200, 1 << 24])
def test_scores_are_exact(size):
    draw = np.random.default_rng(size)
    x, anchors = draw.integers(-size, size + 1, (500, 24)), draw.integers(-size, size + 1, (7, 24))
    assert (scores(bit_planes(x), anchors) == anchors @ x.T).all()


@pytest.mark.parametrize("kind", ["plain", "whole numbers with copies", "flat"])
def test_spectra_grow_and_merge(kind):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(400, 12)) * np.linspace(0.1, 3, 12)
    if kind == "whole numbers with copies":
        x = np.round(x)
        x[:, 3], x[:200] = x[:, 4], x[0]
    elif kind == "flat":
        x[:, 2:] = 0
    one, other = Spectrum.empty(12), Spectrum.empty(12)
    for i, row in enumerate(x):
        (one if i % 3 else other).add(row)
    one.merge(other)
    centred = x - x.mean(0)
    want = centred.T @ centred
    assert one.n == 400 and np.allclose(one.mean, x.mean(0))
    assert np.allclose((one.vectors * one.values) @ one.vectors.T, want, atol=1e-10 * want.max())
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(12), atol=1e-12)


def test_whitening(spark):
    table = rows()
    df = spark.createDataFrame(table, SCHEMA).repartition(5)
    fitted = fit_whitening(df, "embedding", components=6)
    vectors = [r[2] for r in table if r[2] is not None and None not in r[2] and np.isfinite(r[2]).all()]
    x = np.unique(np.array(vectors), axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fitted.n == len(x) and np.allclose(fitted.variances, values[::-1][:6]) and fitted.identity_error < 1e-9
    assert np.isclose(fitted.total_variance, values.sum())
    got = fitted.apply(df, "embedding")
    assert got.columns == df.drop("whitened").columns + ["whitened"] and got.count() == len(vectors)
    want = (np.array(vectors) - x.mean(0)) @ axes[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    key = lambda r: tuple(np.round(np.abs(r), 6))
    assert sorted(map(key, (r.whitened for r in got.collect()))) == sorted(map(key, want))


def test_whitening_of_little_data(spark):
    schema = "vec_id long, embedding array<double>"
    empty = spark.createDataFrame([], schema)
    assert fit_whitening(empty, "embedding", 4).apply(empty, "embedding").collect() == []
    single = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [7.0]), (4, [])], schema)
    fitted = fit_whitening(single, "embedding", 4)
    assert fitted.n == 1 and [r.whitened for r in fitted.apply(single, "embedding").collect()] == [[], []]
    line = spark.createDataFrame([(i, [i * 1e6, 5.0, i * 2e6]) for i in range(4)], schema)
    assert len(fit_whitening(line, "embedding", 4).variances) == 1
