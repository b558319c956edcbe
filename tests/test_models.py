"""k-means, mini-batch k-means and mixtures against numpy checks on made-up points."""

from __future__ import annotations

import numpy as np
import pytest

from logsignal.operators import kmeans as km
from logsignal.operators.density import single_gaussian_fit
from logsignal.operators.mixture import fit_mixtures
from logsignal.plans import models as jobs
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(11)
    xy = np.vstack([rng.normal((1, 0), 0.3, (70, 2)), rng.normal((4, 1), 0.4, (60, 2)),
                    rng.normal((2.5, 3), 0.3, (50, 2)), np.c_[rng.uniform(0, 5, 40), np.zeros(40)]])
    rows = [(f"s{i:03d}", float(a), float(b)) for i, (a, b) in enumerate(xy)]
    return xy, spark.createDataFrame(rows, "service string, x double, y double")


def test_assign_and_inertia_match_numpy(spark, blobs):
    xy, df = blobs
    centres = [(1.0, 0.0), (4.0, 1.0), (2.5, 3.0), (2.5, 3.0)]  # the last duplicates a centre: ties go low
    d2 = ((xy[:, None, :] - np.array(centres)[None]) ** 2).sum(-1)
    got = {r.service: (r.centre, r.dist2) for r in km.assign_nearest(df, centres).collect()}
    for i, row in enumerate(d2):
        c, d = got[f"s{i:03d}"]
        assert c == int(np.argmin(row)) and d == pytest.approx(row.min())
    r = km.inertia(df, centres).first()
    assert r.n == len(xy) and r.inertia == pytest.approx(d2.min(1).sum())


def test_kmeans_is_a_lloyd_fixed_point(spark, blobs):
    xy, df = blobs
    res = km.fit_kmeans(df, k=4, n_init=4, seed=1)
    c = np.array(res.centres)
    lab = ((xy[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
    for j in range(4):
        assert np.allclose(xy[lab == j].mean(0), c[j], atol=1e-2)
    assert res.inertia == pytest.approx(((xy - c[lab]) ** 2).sum())
    assert res.centres == sorted(res.centres)


@pytest.mark.parametrize("held", [50_000, 50])
def test_grid_of_cells_gives_plain_lloyd_steps(spark, monkeypatch, held):
    """With the points between centres kept by the driver, and summed on the executors."""
    monkeypatch.setattr(km, "HELD_POINTS", held)
    rng = np.random.default_rng(3)
    p = np.vstack([rng.normal(c, 0.5, (1500, 2)) for c in [(0, 0), (4, 0), (0, 4)]] + [np.ones((200, 2))]).round(3)
    weighted = km.weighted_points(spark.createDataFrame(p.tolist(), "x double, y double"))
    grid, centres = km.PointGrid(weighted), np.array([[0.5, 0.1], [3.0, 1.0], [1.0, 3.0]])
    for _ in range(5):
        nearest = ((p[:, None] - centres) ** 2).sum(-1).argmin(1)
        sums = grid.centre_sums({7: centres})[7]
        assert np.allclose(sums, [[(nearest == j).sum(), *p[nearest == j].sum(0)] for j in range(3)])
        centres = sums[:, 1:] / sums[:, :1]
    assert grid.points_read < 5 * len(p) / 10


def test_minibatch_kmeans_is_close_to_kmeans(spark, blobs):
    xy, df = blobs
    full = km.fit_kmeans(df, k=4, n_init=4, seed=1)
    mb = km.fit_minibatch_kmeans(df, k=4, batch_size=30, n_init=3, seed=2, max_steps=60)
    assert len(mb.centres) == 4 and np.isfinite(np.array(mb.centres)).all()
    assert mb.inertia < 1.5 * full.inertia


def test_minibatch_kmeans_does_not_depend_on_partitions(spark, blobs):
    _, df = blobs
    fits = [km.fit_minibatch_kmeans(df.repartition(n), seed=4).centres for n in (1, 7)]
    assert fits[0] == fits[1]


def test_minibatch_steps_bring_no_drawn_rows_to_the_driver(spark, blobs, monkeypatch):
    _, df = blobs
    plain, sizes = type(df).collect, []

    def watched(self):
        rows = plain(self)
        sizes.append(len(rows))
        return rows

    monkeypatch.setattr(type(df), "collect", watched)
    km.fit_minibatch_kmeans(df, seed=4)
    assert max(sizes) <= 90  # the rows that the starts are picked from


@pytest.mark.parametrize("copies", [1, 400])
def test_minibatch_pools_do_not_depend_on_the_passes(spark, monkeypatch, copies):
    """Also where many rows share a key, so that a first guess at the lowest hashes finds too few rows."""
    xy = np.random.default_rng(8).normal(size=(2000, 2)).cumsum(axis=0)
    df = spark.createDataFrame([(f"s{i // copies}", float(a), float(b)) for i, (a, b) in enumerate(xy)], "service string, x double, y double")
    fits = []
    for pools in (1, 8):
        monkeypatch.setattr(km, "POOLS_PER_PASS", pools)
        fits.append(km.fit_minibatch_kmeans(df, k=3, batch_size=2, n_init=1, seed=5, max_steps=200, max_no_improvement=200).centres)
    assert fits[0] == fits[1]


def test_repeated_points_weigh_as_much_as_their_rows(spark):
    rows = [(f"a{i}", 0.0, 0.0) for i in range(30)] + [("b", 1.0, 0.0), ("c", 9.0, 0.0), ("d", 9.0, 1.0)]
    res = km.fit_kmeans(spark.createDataFrame(rows, "service string, x double, y double"), k=2, n_init=3)
    assert np.allclose(res.centres, [(1 / 31, 0), (9, 0.5)])
    assert res.inertia == pytest.approx(30 / 31 + 0.5)


def numpy_em_step(xy, comps):
    """One EM step from (weight, mean, cov) components, as the usual full-covariance update."""
    dens = []
    for w, m, c in comps:
        d = xy - m
        inv = np.linalg.inv(c)
        dens.append(w * np.exp(-0.5 * np.einsum("ij,jk,ik->i", d, inv, d)) / (2 * np.pi * np.sqrt(np.linalg.det(c))))
    r = np.array(dens).T
    r /= r.sum(1, keepdims=True)
    out = []
    for j in range(len(comps)):
        nk = r[:, j].sum()
        m = (r[:, j, None] * xy).sum(0) / nk
        d = xy - m
        out.append((nk / len(xy), m, (r[:, j, None, None] * d[:, :, None] * d[:, None, :]).sum(0) / nk + 1e-6 * np.eye(2)))
    return out


def test_mixtures(spark, blobs):
    xy, df = blobs
    models = fit_mixtures(df, [1, 2, 3], seed=0)
    one = models[1].components[0]
    g = single_gaussian_fit(df)
    assert (one.weight, one.mean_x, one.mean_y, one.cov_xx, one.cov_xy, one.cov_yy) == pytest.approx(
        (1.0, g.mean_x, g.mean_y, g.cov_xx, g.cov_xy, g.cov_yy), rel=1e-6)
    for k in (2, 3):
        m = models[k]
        assert m.converged and sum(c.weight for c in m.components) == pytest.approx(1.0)
        comps = [(c.weight, np.array([c.mean_x, c.mean_y]), np.array([[c.cov_xx, c.cov_xy], [c.cov_xy, c.cov_yy]]))
                 for c in m.components]
        nxt = numpy_em_step(xy, comps)
        for (w0, m0, _), (w1, m1, _) in zip(comps, nxt):
            assert abs(w0 - w1) < 0.05 and np.abs(m0 - m1).max() < 0.1
    rows = df.select(models[3].nll().alias("nll"), models[3].predict().alias("c")).collect()
    assert all(np.isfinite(r.nll) and 0 <= r.c < 3 for r in rows)


def numpy_joint(x, y, comps):
    """Log of weight times density per component, from rows of the fitted mixture table."""
    out = []
    for c in comps:
        cov = np.array([[c.cov_xx, c.cov_xy], [c.cov_xy, c.cov_yy]])
        d = np.stack([x - c.mean_x, y - c.mean_y])
        out.append(np.log(c.weight) - 0.5 * (d * np.linalg.solve(cov, d)).sum(0) - np.log(2 * np.pi) - 0.5 * np.log(np.linalg.det(cov)))
    return np.array(out)


def test_mixture_jobs_follow_from_the_fitted_table(spark):
    base = sf_dir("sf0.001")
    table = jobs.gmm_fit(spark, base).collect()

    def joint(pdf, k):
        comps = sorted((r for r in table if r.k == k), key=lambda r: r.component)
        return numpy_joint(pdf["x"].to_numpy(), pdf["y"].to_numpy(), comps)

    assigned, scored, grid = (f(spark, base).toPandas() for f in (jobs.gmm_assign, jobs.gmm_score, jobs.gmm_score_grid))
    for k in (2, 3):
        part = assigned[assigned.k == k]
        log_p = joint(part, k)
        posterior = np.exp(log_p - np.logaddexp.reduce(log_p, axis=0))
        np.testing.assert_allclose(part.probability, posterior.max(0), rtol=1e-6)
        np.testing.assert_allclose(posterior[part.component, np.arange(len(part))], posterior.max(0), rtol=1e-6)
        part = scored[scored.k == k]
        np.testing.assert_allclose(part.nll, -np.logaddexp.reduce(joint(part, k), axis=0), rtol=1e-6, atol=1e-6)
    for k in (1, 2, 3):
        part = grid[grid.k == k]
        assert len(part) == 100_000 and (part.x.min(), part.x.max(), part.y.min()) == pytest.approx((-1, 10, -1))
        np.testing.assert_allclose(part.nll, -np.logaddexp.reduce(joint(part, k), axis=0), rtol=1e-6, atol=1e-6)
    three = scored[scored.k == 3]
    expected = three[(three.nll > -np.log(3e-4)) & (three.x >= 1)].service
    assert sorted(r.service for r in jobs.gmm_outliers(spark, base).collect()) == sorted(expected)


def test_align_centres_finds_the_nearest():
    got = km.align_centres([(0.0, 0.0), (5.0, 5.0)], [(4.0, 5.0), (9.0, 9.0), (0.0, 1.0)])
    assert [(r[0], r[3], r[6]) for r in got] == [(0, 2, 1.0), (1, 0, 1.0)]


def test_align_centres_brings_no_drawn_rows_to_the_driver(spark, monkeypatch):
    base, sizes = sf_dir("sf0.01"), []
    frame = type(jobs.points(spark, base))
    plain = frame.collect

    def watched(self):
        rows = plain(self)
        sizes.append(len(rows))
        return rows

    fit = km.fit_minibatch_kmeans

    def watched_fit(*args, **named):
        monkeypatch.setattr(frame, "collect", watched)
        return fit(*args, **named)

    monkeypatch.setattr(km, "fit_minibatch_kmeans", watched_fit)
    found = jobs.align_centres(spark, base).toPandas()
    assert sorted(found["kmeans_centre"]) == [0, 1, 2, 3] and max(sizes) <= 90
