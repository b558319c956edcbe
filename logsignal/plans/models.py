"""Jobs fitting clustering and mixture models to the feature points.

All fits are seeded, so reruns give the same centres and components.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import kmeans as km
from logsignal.operators.mixture import fit_mixtures
from logsignal.plans.analysis import points

SEED = 0
# Likelihood below the density threshold 3e-4 of the Gaussian outlier rule.
GMM_NLL_THRESHOLD = -math.log(3e-4)
# Spare services with fewer than 10 queries (x = log10 of the query count).
GMM_MIN_X = 1.0


def kmeans_fit(spark: SparkSession, base_dir: str, k: int = 4, n_init: int = 10) -> km.KMeansResult:
    return km.fit_kmeans(points(spark, base_dir), k=k, n_init=n_init, seed=SEED)


def kmeans(spark: SparkSession, base_dir: str, k: int = 4, n_init: int = 10) -> DataFrame:
    """k-means (k-means++ starts, best of 10): per point its cluster, centre and the inertia."""
    pts = points(spark, base_dir)
    return km.fit_kmeans(pts, k=k, n_init=n_init, seed=SEED).transform(pts)


def minibatch_kmeans(spark: SparkSession, base_dir: str, k: int = 4, batch_size: int = 30,
                     n_init: int = 10) -> DataFrame:
    """Mini-batch k-means (batches of 30, 10 starts, early stop after 10 stale batches)."""
    pts = points(spark, base_dir)
    return km.fit_minibatch_kmeans(pts, k=k, batch_size=batch_size, n_init=n_init, seed=SEED).transform(pts)


def align_centres(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """For each k-means centre, the nearest mini-batch k-means centre."""
    pts = points(spark, base_dir)
    a = km.fit_kmeans(pts, k=k, seed=SEED)
    b = km.fit_minibatch_kmeans(pts, k=k, seed=SEED)
    rows = km.align_centres(a.centres, b.centres)
    return spark.createDataFrame(rows, "kmeans_centre INT, kmeans_x DOUBLE, kmeans_y DOUBLE, minibatch_centre INT, "
                                       "minibatch_x DOUBLE, minibatch_y DOUBLE, distance DOUBLE")


def assign_nearest_centre(spark: SparkSession, base_dir: str, centres: list[tuple[float, float]] | None = None
                          ) -> DataFrame:
    """Nearest centre per point; the centres default to those of the k-means fit."""
    pts = points(spark, base_dir)
    centres = centres or km.fit_kmeans(pts, seed=SEED).centres
    return km.assign_nearest(pts, centres)


def cluster_inertia(spark: SparkSession, base_dir: str, centres: list[tuple[float, float]] | None = None
                    ) -> DataFrame:
    """Sum of squared distances to the nearest centre, and the point count."""
    pts = points(spark, base_dir)
    centres = centres or km.fit_kmeans(pts, seed=SEED).centres
    return km.inertia(pts, centres)


def _mixtures(spark: SparkSession, base_dir: str, ks: tuple[int, ...]):
    pts = points(spark, base_dir)
    return pts, fit_mixtures(pts, list(ks), seed=SEED)


def gmm_fit(spark: SparkSession, base_dir: str, ks: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights, means and covariances of the full-covariance mixtures with k = 1, 2, 3."""
    _, models = _mixtures(spark, base_dir, ks)
    rows = [(k, i, c.weight, c.mean_x, c.mean_y, c.cov_xx, c.cov_xy, c.cov_yy, m.n_iter, m.converged,
             m.log_likelihood) for k, m in models.items() for i, c in enumerate(m.components)]
    return spark.createDataFrame(rows, "k INT, component INT, weight DOUBLE, mean_x DOUBLE, mean_y DOUBLE, "
                                       "cov_xx DOUBLE, cov_xy DOUBLE, cov_yy DOUBLE, n_iter INT, converged BOOLEAN, "
                                       "mean_log_likelihood DOUBLE")


def _per_model(pts: DataFrame, models: dict, cols) -> DataFrame:
    parts = [pts.select(F.lit(k).alias("k"), "service", "x", "y", *cols(m)) for k, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gmm_assign(spark: SparkSession, base_dir: str, ks: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Most probable component (and its probability) per point, for k = 2 and 3."""
    pts, models = _mixtures(spark, base_dir, ks)
    return _per_model(pts, models, lambda m: [m.predict().alias("component"), m.probability().alias("probability")])


def gmm_score(spark: SparkSession, base_dir: str, ks: tuple[int, ...] = (2, 3)) -> DataFrame:
    """Negative log-likelihood per point under the k = 2 and 3 mixtures."""
    pts, models = _mixtures(spark, base_dir, ks)
    return _per_model(pts, models, lambda m: [m.nll().alias("nll")])


def gmm_score_grid(spark: SparkSession, base_dir: str, ks: tuple[int, ...] = (1, 2, 3), nx: int = 100,
                   ny: int = 1000, x_range: tuple[float, float] = (-1.0, 10.0),
                   y_range: tuple[float, float] = (-1.0, 5.0)) -> DataFrame:
    """Mixture negative log-likelihood on an nx by ny grid, for contour views."""
    _, models = _mixtures(spark, base_dir, ks)
    sx = (x_range[1] - x_range[0]) / (nx - 1)
    sy = (y_range[1] - y_range[0]) / (ny - 1)
    grid = spark.range(nx * ny).select(
        (F.col("id") % nx).cast("int").alias("ix"), (F.col("id") / nx).cast("int").alias("iy"))
    grid = grid.select("ix", "iy", (F.lit(x_range[0]) + F.col("ix") * F.lit(sx)).alias("x"),
                       (F.lit(y_range[0]) + F.col("iy") * F.lit(sy)).alias("y"))
    parts = [grid.select(F.lit(k).alias("k"), "ix", "iy", "x", "y", m.nll().alias("nll")) for k, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gmm_outliers(spark: SparkSession, base_dir: str, k: int = 3, nll_threshold: float = GMM_NLL_THRESHOLD,
                 min_x: float = GMM_MIN_X) -> DataFrame:
    """Services unlikely under the mixture (nll above the threshold), sparing low-traffic ones."""
    pts, models = _mixtures(spark, base_dir, (k,))
    m = models[k]
    scored = pts.select("service", "x", "y", m.nll().alias("nll"), m.predict().alias("component"))
    return scored.filter((F.col("nll") > F.lit(nll_threshold)) & (F.col("x") >= F.lit(min_x)))
