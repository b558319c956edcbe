"""Agreement and silhouette scores against direct numpy formulas."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from logsignal.operators import evaluation as ev
from logsignal.plans import clustering
from tests.conftest import sf_dir


def ref_scores(u, k):
    n = len(u)
    cu, ck, cuk = Counter(u), Counter(k), Counter(zip(u, k))
    hu = -sum(c / n * math.log(c / n) for c in cu.values())
    hk = -sum(c / n * math.log(c / n) for c in ck.values())
    mi = sum(c / n * math.log(n * c / (cu[a] * ck[b])) for (a, b), c in cuk.items())
    h = 1.0 if hu == 0 else mi / hu
    c = 1.0 if hk == 0 else mi / hk
    v = 0.0 if h + c == 0 else 2 * h * c / (h + c)

    def comb(m):
        return m * (m - 1) / 2

    idx = sum(comb(c) for c in cuk.values())
    a = sum(comb(c) for c in cu.values())
    b = sum(comb(c) for c in ck.values())
    exp = a * b / comb(n)
    mx = (a + b) / 2
    ari = 1.0 if mx == exp else (idx - exp) / (mx - exp)
    emi = 0.0
    for x in cu.values():
        for y in ck.values():
            for m in range(max(1, x + y - n), min(x, y) + 1):
                lp = (math.lgamma(x + 1) + math.lgamma(y + 1) + math.lgamma(n - x + 1) + math.lgamma(n - y + 1)
                      - math.lgamma(n + 1) - math.lgamma(m + 1) - math.lgamma(x - m + 1) - math.lgamma(y - m + 1)
                      - math.lgamma(n - x - y + m + 1))
                emi += m / n * math.log(n * m / (x * y)) * math.exp(lp)
    ami = 1.0 if len(cu) == len(ck) == 1 else (mi - emi) / ((hu + hk) / 2 - emi)
    return h, c, v, ari, ami


def ref_silhouette(xy, labels):
    xy = np.asarray(xy, float)
    labels = np.asarray(labels)
    d = np.sqrt(((xy[:, None] - xy[None]) ** 2).sum(-1))
    out = []
    for i in range(len(xy)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


@pytest.mark.parametrize("u,k", [
    ([0, 0, 1, 1, 1, 0, 1, 0], [0, 0, 1, 1, -1, 0, 1, 2]),
    ([0, 0, 0, 1], [5, 5, 5, 7]),
    ([0, 1, 0, 1, 0, 1], [1, 1, 1, 1, 1, 1]),
])
def test_label_scores_match_formulas(spark, u, k):
    df = spark.createDataFrame(list(zip(u, k)), "u int, k int")
    t = ev.contingency(df)
    terms = ev.entropy_terms(t)
    got = (ev.homogeneity(terms), ev.completeness(terms), ev.v_measure(terms), ev.adjusted_rand(t),
           ev.adjusted_mutual_info(t))
    assert got == pytest.approx(ref_scores(u, k), abs=1e-9)


def test_silhouette_is_exact_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    xy = np.vstack([rng.normal(0, 0.5, (60, 2)), rng.normal(3, 0.5, (50, 2)), [[1.0, 1.0]] * 4])
    labels = [0] * 60 + [1] * 50 + [-1] * 4
    rows = [(float(a), float(b), int(c)) for (a, b), c in zip(xy, labels)]
    df = spark.createDataFrame(rows, "x double, y double, cluster int")
    exact, used = ev.silhouette(df)
    assert used == len(rows)
    assert exact == pytest.approx(ref_silhouette(xy, labels), abs=1e-9)
    monkeypatch.setattr(ev, "POINTS_AT_ONCE", 30)  # several blocks on both sides
    assert ev.silhouette(df)[0] == pytest.approx(exact, abs=1e-9)


def test_sampled_silhouette_with_places_that_many_points_share(spark):
    rng = np.random.default_rng(6)
    places = rng.normal(0, 1, (400, 2)) + np.repeat([[0, 0], [2.5, 0]], 200, axis=0)
    rows = [(float(a), float(b), int(i >= 200)) for i, (a, b) in enumerate(places) for _ in range(1 + 3000 * (i % 40 == 0))]
    df = spark.createDataFrame(rows, "x double, y double, cluster int")
    exact, _ = ev.silhouette(df)
    for seed in range(3):
        approx, used = ev.silhouette(df, sample_size=20_000, seed=seed)
        assert abs(approx - exact) < 0.02 and abs(used - 20_000) < 400


def test_expected_mutual_info_of_large_labels(spark, monkeypatch):
    table = spark.createDataFrame([(0, 0, 70), (0, 1, 30), (1, 0, 20), (1, 1, 50), (2, 2, 9)], "u int, k int, n long")
    whole = ev.expected_mutual_info(table)
    monkeypatch.setattr(ev, "COUNTS_AT_ONCE", 7)
    assert ev.expected_mutual_info(table) == pytest.approx(whole, abs=1e-12)


def test_stored_scores_are_consistent(spark):
    base = sf_dir("sf0.01")
    lab = clustering._labelled(spark, base).collect()
    u = [r.u for r in lab]
    k = [r.k for r in lab]
    h, c, v, ari, ami = ref_scores(u, k)
    assert clustering.homogeneity_score(spark, base).first()[0] == pytest.approx(h, abs=1e-9)
    assert clustering.adjusted_mutual_info(spark, base).first()[0] == pytest.approx(ami, abs=1e-9)
    sil = clustering.silhouette_score(spark, base).first()[0]
    assert sil == pytest.approx(ref_silhouette([(r.x, r.y) for r in lab], k), abs=1e-9)
