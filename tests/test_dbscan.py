"""Grid DBSCAN against a brute-force implementation of the same definition."""

from __future__ import annotations

import numpy as np
import pytest

from logsignal.operators.dbscan import dbscan, dbscan_summary
from logsignal.plans.analysis import points
from tests.conftest import sf_dir


def brute_dbscan(rows, eps=0.6, min_samples=3):
    """{key: (cluster, kind)} by the definition, O(n^2)."""
    keys = [r[0] for r in rows]
    xy = np.array([[r[1], r[2]] for r in rows], dtype=float)
    n = len(rows)
    finite = np.isfinite(xy).all(axis=1)
    d2 = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)
    nb = (d2 <= eps * eps) & finite[:, None] & finite[None, :]
    core = (nb.sum(1) >= min_samples) & finite
    comp = -np.ones(n, dtype=int)
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], i
            while stack:
                j = stack.pop()
                for t in np.nonzero(nb[j] & core)[0]:
                    if comp[t] < 0:
                        comp[t] = i
                        stack.append(t)
    comps = sorted({c for c in comp if c >= 0}, key=lambda c: min(keys[i] for i in range(n) if comp[i] == c and core[i]))
    number = {c: k for k, c in enumerate(comps)}
    out = {}
    for i in range(n):
        if core[i]:
            out[keys[i]] = (number[comp[i]], "core")
        else:
            cl = [number[comp[j]] for j in np.nonzero(nb[i] & core)[0]]
            out[keys[i]] = (min(cl), "border") if cl else (-1, "noise")
    return out


def _check(spark, df, eps=0.6, min_samples=3):
    rows = [(r.service, r.x, r.y) for r in df.collect()]
    got = {r.service: (r.cluster, r.kind) for r in dbscan(df, eps, min_samples).collect()}
    assert got == brute_dbscan(rows, eps, min_samples)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_dbscan_on_stored_points(spark, scale):
    _check(spark, points(spark, sf_dir(scale)))


def test_dbscan_edge_cases(spark):
    rows = [("a", 1.0, 1.0), ("b", 1.0, 1.0), ("c", 1.0, 1.0), ("far", 9.0, 9.0),  # three equal points, one far
            ("d", 3.0, 0.0), ("e", 3.6, 0.0), ("f", 4.2, 0.0), ("g", 4.8, 0.0), ("h", 5.4, 0.0),  # chain at eps
            ("i", 7.0, 3.0), ("j", 7.0, 3.0), ("k", 7.55, 3.0), ("nan", float("nan"), 1.0)]
    df = spark.createDataFrame(rows, "service string, x double, y double")
    _check(spark, df)
    got = {r.service: (r.cluster, r.kind) for r in dbscan(df).collect()}
    assert got["a"] == (0, "core") and got["far"] == (-1, "noise") and got["nan"] == (-1, "noise")


def test_dbscan_random_dense_and_sparse(spark):
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(0, 0.3, (150, 2)), rng.normal(3, 0.5, (80, 2)), rng.uniform(-4, 8, (60, 2)),
                     np.round(rng.normal(6, 0.4, (40, 2)), 1)])
    rows = [(f"s{i:04d}", float(a), float(b)) for i, (a, b) in enumerate(pts)]
    df = spark.createDataFrame(rows, "service string, x double, y double")
    _check(spark, df)
    _check(spark, df, eps=0.25, min_samples=5)


@pytest.mark.parametrize(("gap", "clusters"), [(0.6005, 2), (0.5995, 1)])
def test_full_cells_are_linked_without_comparing_all_their_points(spark, gap, clusters):
    """Two dense walls of points whose facing sides lie just over or just under eps apart."""
    rng = np.random.default_rng(3)
    left = np.c_[rng.uniform(-0.15, 0, 2000), rng.uniform(0, 0.2, 2000)]
    right = np.c_[rng.uniform(gap, gap + 0.15, 2000), rng.uniform(0, 0.2, 2000)]
    left[0], right[0] = (0.0, 0.1), (gap, 0.1)
    rows = [(f"s{i:04d}", float(a), float(b)) for i, (a, b) in enumerate(np.vstack([left, right]))]
    s = dbscan_summary(dbscan(spark.createDataFrame(rows, "service string, x double, y double"))).first()
    assert (s.n_clusters, s.n_noise) == (clusters, 0)


def test_dbscan_summary(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 0.1), ("c", 0.1, 0.0), ("z", 5.0, 5.0)],
                               "service string, x double, y double")
    s = dbscan_summary(dbscan(df)).first()
    assert (s.n_clusters, s.n_noise, s.n_core) == (1, 1, 3)
