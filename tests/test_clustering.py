"""K-means laws and PCA on small built data."""

from __future__ import annotations

import numpy as np
import pandas as pd

from orderlens.operators import clustering
from orderlens.operators.clustering import (covariance_matrix,
                                            inertia_by_k, kmeans_assign,
                                            principal_components)


def _blobs(spark, seed=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0], [6.0, 0.0], [0.0, 6.0]])
    pts = np.vstack([c + rng.normal(size=(60, 2)) for c in centres])
    # Odd rows: exact copies of one point.
    pts = np.vstack([pts, np.repeat(pts[:1], 5, axis=0)])
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "id int, x double, y double"), pts


def test_kmeans_result_is_a_fixed_point(spark):
    df, pts = _blobs(spark)
    out, centres = kmeans_assign(df, ["x", "y"], 3, n_init=3)
    labels = np.array([r["cluster"] for r in out.orderBy("id").collect()])
    assert sorted(set(labels)) == [0, 1, 2]
    for j in range(3):
        assert np.allclose(pts[labels == j].mean(axis=0), centres[j])
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert np.allclose(d[np.arange(len(pts)), labels], d.min(axis=1))


def test_no_row_can_move_and_lower_the_sum(spark):
    # The row at 0 is as near to the pair as to the crowd, which it pulls along less.
    x = [-1.0, 0.0] + [0.6] * 40 + [0.58, 0.62] * 5
    df = spark.createDataFrame([(v,) for v in x], "x double")
    rows = kmeans_assign(df, ["x"], 2, n_init=3)[0].collect()
    groups = lambda labels: [[r.x for r, c in zip(rows, labels) if c == j] for j in (0, 1)]
    total = lambda labels: sum(len(g) * np.var(g) for g in groups(labels) if g)
    labels = [r.cluster for r in rows]
    least = total(labels)
    for i, own in enumerate(labels):
        assert total(labels[:i] + [1 - own] + labels[i + 1:]) >= least - 1e-9


def test_last_steps_read_only_rows_near_borders(spark, monkeypatch):
    x = np.random.default_rng(1).normal(size=(20_000, 2))
    df = spark.createDataFrame(pd.DataFrame(x, columns=["x", "y"])).repartition(4)
    rows, one_pass = [], clustering._lloyd_pass

    def counted(work, cols, fits):
        stats = one_pass(work, cols, fits)
        rows.append(sum(s["n"].sum() for s in stats.values()))
        return stats

    monkeypatch.setattr(clustering, "_lloyd_pass", counted)
    out, centres = kmeans_assign(df, ["x", "y"], 4, n_init=2)
    got = out.toPandas()
    assert np.allclose(got.groupby("cluster")[["x", "y"]].mean(), centres, rtol=0, atol=1e-9)
    assert len(rows) > 15 and sum(rows) < len(rows) * len(x) / 2


def test_slow_fits_settle_too(monkeypatch):
    # Centres that start at one end of an even line take hundreds of passes.
    x = np.linspace(0.0, 1.0, 3000)
    rows, passes = pd.DataFrame({"x": x}), []

    def local_pass(work, cols, fits):
        passes.append(len(fits))
        out = next(clustering._partial_sums(fits, cols)(iter([work])))
        stats = {m: {"n": np.zeros(len(c)), "sum": np.zeros((len(c), 1)),
                     "sse": out["sse"].sum()} for m, c in fits.items()}
        for r in out.itertuples():
            stats[r.m]["n"][r.j], stats[r.m]["sum"][r.j] = r.n, r.s0
        return stats

    monkeypatch.setattr(clustering, "_lloyd_pass", local_pass)
    monkeypatch.setattr(clustering, "_seed_centres",
                        lambda *_: {0: x[:20, None].copy()})
    centres = clustering.kmeans_fits(rows, ["x"], [20], 1)[0]["centres"]
    nearest = np.abs(x[:, None] - centres[:, 0]).argmin(axis=1)
    assert len(passes) > 300
    assert np.allclose(centres[:, 0], [x[nearest == j].mean() for j in range(20)],
                       rtol=0, atol=1e-9)


def test_inertia_falls_with_k(spark):
    df, pts = _blobs(spark)
    sse = dict(inertia_by_k(df, ["x", "y"], [1, 2, 3], n_init=2))
    total = ((pts - pts.mean(axis=0)) ** 2).sum()
    assert abs(sse[1] - total) < 1e-6 * total
    assert sse[1] > sse[2] > sse[3]


def test_covariance_and_components(spark):
    df, pts = _blobs(spark)
    cov = covariance_matrix(df, ["x", "y"])
    assert np.allclose(cov, np.cov(pts.T, bias=True))
    vals, vecs = principal_components(cov, 2)
    assert vals[0] >= vals[1]
    assert np.allclose(cov @ vecs[:, 0], vals[0] * vecs[:, 0])
