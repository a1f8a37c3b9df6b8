"""Whitening and clusters of small made-up vectors against direct computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockfit.llm.centroids import cluster, nearest_centroids
from blockfit.llm.whitening import fit_whitening, identity_error, usable, whiten


def table(spark, vectors):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, v array<double>, x string").repartition(3)


@pytest.mark.parametrize("width, rank, wanted", [(12, 12, 4), (12, 3, 8), (1, 1, 8), (40, 40, 3)])
def test_whitening_equals_an_eigendecomposition(spark, width, rank, wanted):
    rnd = np.random.default_rng(width + rank)
    x = rnd.standard_normal((200, rank)) * 3.0 ** -np.arange(rank) @ rnd.standard_normal((rank, width)) + 1000
    if rank == 12:
        x[:70] = x[0]
    rows = table(spark, x.tolist())
    model = fit_whitening(rows, "v", wanted)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:min(rank, wanted)], vectors[:, ::-1].T[:min(rank, wanted)]
    assert np.allclose(model.variances, values, rtol=1e-9)
    assert np.allclose(np.abs((model.components * vectors).sum(axis=1)), 1, atol=1e-9)
    assert np.isclose(model.total_variance, np.square(centred).sum() / len(x))
    done = whiten(rows, "v", model)
    assert identity_error(done, components=len(values)) < 1e-7
    one = done.where("vec_id = 7").first()
    assert np.allclose(one["whitened"], centred[7] @ model.components.T / np.sqrt(model.variances))


def test_equal_variances_are_all_found(spark):
    corners = [[s if i == j else 0.0 for j in range(6)] for i in range(6) for s in (-1.0, 1.0)]
    model = fit_whitening(table(spark, corners), "v", 6)
    assert np.allclose(model.variances, 1 / 6)
    assert np.allclose(model.components @ model.components.T, np.eye(6))


def test_tables_without_variance_have_no_components(spark):
    odd = [None, [], [1.0, None], [1.0, float("nan")], [float("inf"), 2.0], [3.0]]
    rows = usable(table(spark, odd + [[1.0, 2.0]] * 4), "v")
    assert rows.count() == 4
    model = fit_whitening(rows, "v")
    assert model.count == 4 and len(model.variances) == 0
    assert [r["whitened"] for r in whiten(rows, "v", model).collect()] == [[]] * 4
    none = usable(table(spark, odd[:5]), "v")
    assert len(fit_whitening(none, "v").variances) == 0 and whiten(none, "v", fit_whitening(none, "v")).count() == 0


def test_nearest_centroids_miss_nothing():
    rnd = np.random.default_rng(1)
    for spread in (2, 50, 10**6):
        rows, centroids = rnd.integers(-spread, spread, (500, 5)), rnd.integers(-spread, spread, (9, 5))
        centroids[4] = centroids[2]
        every = np.square(rows[:, None] - centroids[None]).sum(axis=2)
        number, distance = nearest_centroids(rows, centroids)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    rnd = np.random.default_rng(2)
    x = np.concatenate([rnd.integers(-9, 9, (150, 4)), np.full((80, 4), 3)])
    start = [x[0], x[1], x[2], np.full(4, 10**6)]
    centroids = np.array(start)
    for _ in range(3):
        near = np.square(x[:, None] - centroids[None]).sum(axis=2).argmin(axis=1)
        for c in set(near.tolist()):
            centroids[c] = x[near == c].sum(axis=0) // (near == c).sum()
    every = np.square(x[:, None] - centroids[None]).sum(axis=2)
    placed, moved, inertia = cluster(table(spark, x.astype(float).tolist()), "vec_id", "v", [s.tolist() for s in start])
    assert moved == centroids.tolist()
    rows = placed.orderBy("vec_id").collect()
    assert [r["cluster"] for r in rows] == every.argmin(axis=1).tolist()
    assert [r["distance"] for r in rows] == every.min(axis=1).tolist()
    assert inertia == [int(every.min(axis=1)[every.argmin(axis=1) == c].sum()) for c in range(4)]
    empty = table(spark, [[1.0]]).where(F.lit(False))
    assert cluster(empty, "vec_id", "v", [])[0].collect() == []
