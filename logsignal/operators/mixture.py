"""Gaussian mixtures with full covariance over two features, fitted by EM on Spark.

Each EM iteration is ONE aggregation over the points: the E-step is a column
expression (log-sum-exp over the components, with the current parameters as
literals) and the same pass sums the weighted moments the M-step needs. Only
those sums (a few numbers per component) reach the Spark driver.

Defaults follow the usual library choices: k-means start, 1e-6 added to each
covariance diagonal, convergence when the mean log-likelihood changes by less
than 1e-3, at most 100 iterations. Components are numbered by their mean
(x, then y) so results are repeatable. k = 1 is allowed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsignal.operators.kmeans import kmeans_per_k, nearest_struct, weighted_points

LOG_2PI = math.log(2 * math.pi)


@dataclass(frozen=True)
class Component:
    weight: float
    mean_x: float
    mean_y: float
    cov_xx: float
    cov_xy: float
    cov_yy: float

    def log_density(self, x: Column, y: Column) -> Column:
        det = self.cov_xx * self.cov_yy - self.cov_xy ** 2
        ixx, iyy, ixy = self.cov_yy / det, self.cov_xx / det, -self.cov_xy / det
        dx, dy = x - F.lit(self.mean_x), y - F.lit(self.mean_y)
        maha = dx * dx * F.lit(ixx) + F.lit(2.0 * ixy) * dx * dy + dy * dy * F.lit(iyy)
        return F.lit(-LOG_2PI - 0.5 * math.log(det)) - F.lit(0.5) * maha


@dataclass(frozen=True)
class GaussianMixture:
    components: tuple[Component, ...]
    n_iter: int
    converged: bool
    log_likelihood: float

    @property
    def k(self) -> int:
        return len(self.components)

    def _joint(self, x: Column, y: Column) -> list[Column]:
        return [F.lit(math.log(c.weight)) + c.log_density(x, y) for c in self.components]

    def log_likelihood_col(self, x: Column | None = None, y: Column | None = None) -> Column:
        x = F.col("x") if x is None else x
        y = F.col("y") if y is None else y
        joint = self._joint(x, y)
        if len(joint) == 1:
            return joint[0]
        m = F.greatest(*joint)
        return m + F.log(sum((F.exp(j - m) for j in joint), F.lit(0.0)))

    def nll(self, x: Column | None = None, y: Column | None = None) -> Column:
        """Negative log-likelihood of a point (natural logs)."""
        return -self.log_likelihood_col(x, y)

    def predict(self, x: Column | None = None, y: Column | None = None) -> Column:
        """Most probable component (ties to the lowest number)."""
        x = F.col("x") if x is None else x
        y = F.col("y") if y is None else y
        cands = [F.struct((-j).alias("neg"), F.lit(i).alias("c")) for i, j in enumerate(self._joint(x, y))]
        return F.array_min(F.array(*cands))["c"].cast("int")

    def probability(self, x: Column | None = None, y: Column | None = None) -> Column:
        """Posterior probability of the predicted component."""
        x = F.col("x") if x is None else x
        y = F.col("y") if y is None else y
        joint = self._joint(x, y)
        return F.exp(F.greatest(*joint) - self.log_likelihood_col(x, y)) if len(joint) > 1 else F.lit(1.0)


def _m_step(sums: list[tuple], n: int, reg_covar: float) -> tuple[Component, ...]:
    comps = []
    eps = 10 * 2.220446049250313e-16
    for w, sx, sy, sxx, sxy, syy in sums:
        nk = w + eps
        mx, my = sx / nk, sy / nk
        cxx = max(sxx / nk - mx * mx, 0.0) + reg_covar
        cyy = max(syy / nk - my * my, 0.0) + reg_covar
        cxy = sxy / nk - mx * my
        comps.append(Component(nk / n, mx, my, cxx, cxy, cyy))
    return tuple(comps)


def fit_mixtures(points: DataFrame, ks: list[int], seed: int = 0, max_iter: int = 100, tol: float = 1e-3,
                 reg_covar: float = 1e-6) -> dict[int, GaussianMixture]:
    """Fit one mixture per k in ``ks``; every EM pass aggregates the moments of all unconverged mixtures.

    Equal points are counted once and weighted.
    """
    pts = weighted_points(points).cache()
    try:
        multi = [k for k in ks if k > 1]
        starts = dict(zip(multi, kmeans_per_k(pts, multi, seed=seed))) if multi else {}
        resp0 = []
        for k in ks:
            if k == 1:
                resp0.append([F.lit(1.0)])
            else:
                label = nearest_struct(starts[k])["centre"]
                resp0.append([F.when(label == j, F.lit(1.0)).otherwise(F.lit(0.0)) for j in range(k)])
        sums, _, n = _moments_many(pts, resp0, None)
        comps = {k: _m_step(sm, n, reg_covar) for k, sm in zip(ks, sums)}
        prev = {k: -math.inf for k in ks}
        ll_mean = {k: -math.inf for k in ks}
        n_iter = {k: 0 for k in ks}
        converged = {k: False for k in ks}
        active = list(ks)
        for it in range(1, max_iter + 1):
            if not active:
                break
            staged, resp, lls = _staged_responsibilities(pts, [comps[k] for k in active], it, ll_mean, active)
            sums, ll_sums, n = _moments_many(staged, resp, lls)
            for k, sm, ll in zip(list(active), sums, ll_sums):
                ll_mean[k] = ll / n
                comps[k] = _m_step(sm, n, reg_covar)
                n_iter[k] = it
                if abs(ll_mean[k] - prev[k]) < tol:
                    converged[k] = True
                    active.remove(k)
                prev[k] = ll_mean[k]
        out = {}
        for k in ks:
            order = sorted(range(k), key=lambda j: (comps[k][j].mean_x, comps[k][j].mean_y))
            out[k] = GaussianMixture(tuple(comps[k][j] for j in order), n_iter[k], converged[k], ll_mean[k])
        return out
    finally:
        pts.unpersist()


def _staged_responsibilities(pts: DataFrame, comps_list: list, it: int, ll_mean: dict, ks: list[int]):
    """Joint log densities, their log-sum-exp and the responsibilities as separate projections.

    Staging keeps every density computed once per row (a single nested
    expression would repeat each density inside every responsibility).
    """
    joint_cols, names = [], []
    for m, comps in enumerate(comps_list):
        model = GaussianMixture(comps, it, False, ll_mean[ks[m]])
        cols = [f"j{m}_{j}" for j in range(len(comps))]
        joint_cols += [e.alias(c) for e, c in zip(model._joint(F.col("x"), F.col("y")), cols)]
        names.append(cols)
    step1 = pts.select("x", "y", "w", *joint_cols)
    lse_cols = []
    for m, cols in enumerate(names):
        if len(cols) == 1:
            lse_cols.append(F.col(cols[0]).alias(f"lse{m}"))
        else:
            mx = F.greatest(*[F.col(c) for c in cols])
            lse_cols.append((mx + F.log(sum((F.exp(F.col(c) - mx) for c in cols), F.lit(0.0)))).alias(f"lse{m}"))
    step2 = step1.select("*", *lse_cols)
    resp_cols = [F.exp(F.col(c) - F.col(f"lse{m}")).alias(f"r{m}_{j}") for m, cols in enumerate(names)
                 for j, c in enumerate(cols)]
    step3 = step2.select("x", "y", "w", *[F.col(f"lse{m}") for m in range(len(names))], *resp_cols)
    resp = [[F.col(f"r{m}_{j}") for j in range(len(cols))] for m, cols in enumerate(names)]
    lls = [F.col(f"lse{m}") for m in range(len(names))]
    return step3, resp, lls


def fit_mixture(points: DataFrame, k: int, seed: int = 0, max_iter: int = 100, tol: float = 1e-3,
                reg_covar: float = 1e-6) -> GaussianMixture:
    """Fit one mixture with k components."""
    return fit_mixtures(points, [k], seed, max_iter, tol, reg_covar)[k]


def _moments_many(df: DataFrame, resps: list[list[Column]], lls: list[Column] | None
                  ) -> tuple[list[list[tuple]], list[float], int]:
    """Moments of several mixtures, weighted by responsibility and by points, in one aggregation."""
    aggs = [F.sum("w").alias("n")]
    for m, resp in enumerate(resps):
        if lls is not None:
            aggs.append(F.sum(lls[m] * F.col("w")).alias(f"ll_{m}"))
        for j, share in enumerate(resp):
            r = share * F.col("w")
            aggs += [F.sum(r).alias(f"w{m}_{j}"), F.sum(r * F.col("x")).alias(f"sx{m}_{j}"),
                     F.sum(r * F.col("y")).alias(f"sy{m}_{j}"), F.sum(r * F.col("x") * F.col("x")).alias(f"sxx{m}_{j}"),
                     F.sum(r * F.col("x") * F.col("y")).alias(f"sxy{m}_{j}"),
                     F.sum(r * F.col("y") * F.col("y")).alias(f"syy{m}_{j}")]
    row = df.agg(*aggs).first()
    sums = [[tuple(row[f"{p}{m}_{j}"] or 0.0 for p in ("w", "sx", "sy", "sxx", "sxy", "syy")) for j in range(len(resp))]
            for m, resp in enumerate(resps)]
    lls_out = [row[f"ll_{m}"] for m in range(len(resps))] if lls is not None else []
    return sums, lls_out, int(row["n"])
