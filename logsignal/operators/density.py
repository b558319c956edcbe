"""Gaussian density models of the feature points.

:class:`GaussianModel` is one Gaussian with independent features (mean and
population variance per feature); its density flags unlikely points.
:func:`single_gaussian_fit` is the one-component full-covariance mixture,
the maximum-likelihood fit with k = 1, which needs no iteration.

Fitting is one aggregation; scoring is a column expression with the fitted
numbers as literals, so no join and no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_EPSILON = 3e-4
REG_COVAR = 1e-6


@dataclass(frozen=True)
class GaussianModel:
    features: tuple[str, ...]
    n: int
    means: tuple[float, ...]
    variances: tuple[float, ...]

    @classmethod
    def fit(cls, points: DataFrame, features: tuple[str, ...] = ("x", "y")) -> "GaussianModel":
        aggs = [F.count(F.lit(1)).alias("n")]
        for f in features:
            aggs += [F.avg(f).alias(f"m_{f}"), F.var_pop(f).alias(f"v_{f}")]
        row = points.agg(*aggs).first()
        return cls(tuple(features), int(row["n"]), tuple(row[f"m_{f}"] for f in features),
                   tuple(row[f"v_{f}"] for f in features))

    def parameters(self, spark: SparkSession) -> DataFrame:
        rows = [(f, self.n, m, v) for f, m, v in zip(self.features, self.means, self.variances)]
        return spark.createDataFrame(rows, "feature STRING, n BIGINT, mean DOUBLE, variance DOUBLE")

    def save(self, spark: SparkSession, target: str) -> None:
        self.parameters(spark).write.mode("overwrite").parquet(target)

    @classmethod
    def load(cls, spark: SparkSession, target: str) -> "GaussianModel":
        return cls.from_parameters(spark.read.parquet(target))

    @classmethod
    def from_parameters(cls, table: DataFrame) -> "GaussianModel":
        rows = sorted(table.collect(), key=lambda r: r.feature)
        return cls(tuple(r.feature for r in rows), int(rows[0].n) if rows else 0,
                   tuple(r.mean for r in rows), tuple(r.variance for r in rows))

    def density(self) -> F.Column:
        """Product of the normal densities of the features with non-zero variance (1 if none)."""
        log_p = F.lit(0.0)
        for f, m, v in zip(self.features, self.means, self.variances):
            if v is None or not v > 0:
                continue
            log_p = log_p - (F.col(f) - F.lit(m)) ** 2 / F.lit(2.0 * v) - F.lit(0.5 * math.log(2 * math.pi * v))
        return F.exp(log_p)

    def transform(self, points: DataFrame, epsilon: float = DEFAULT_EPSILON) -> DataFrame:
        d = self.density()
        return points.withColumn("density", d).withColumn("is_outlier", F.col("density") < F.lit(epsilon))


@dataclass(frozen=True)
class FullGaussian:
    """One Gaussian with full covariance over two features."""

    n: int
    mean_x: float
    mean_y: float
    cov_xx: float
    cov_xy: float
    cov_yy: float

    def nll(self, x: F.Column, y: F.Column) -> F.Column:
        """Negative log-likelihood (natural logs) of a point, as a column expression."""
        det = self.cov_xx * self.cov_yy - self.cov_xy ** 2
        ixx, iyy, ixy = self.cov_yy / det, self.cov_xx / det, -self.cov_xy / det
        dx, dy = x - F.lit(self.mean_x), y - F.lit(self.mean_y)
        maha = dx * dx * F.lit(ixx) + F.lit(2.0 * ixy) * dx * dy + dy * dy * F.lit(iyy)
        return F.lit(math.log(2 * math.pi) + 0.5 * math.log(det)) + F.lit(0.5) * maha


def single_gaussian_fit(points: DataFrame, reg_covar: float = REG_COVAR) -> FullGaussian:
    """Mean and population covariance (plus ``reg_covar`` on the diagonal), one aggregation."""
    row = points.agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_pop("x").alias("vxx"), F.var_pop("y").alias("vyy"), F.covar_pop("x", "y").alias("vxy"),
    ).first()
    return FullGaussian(int(row.n), row.mx, row.my, row.vxx + reg_covar, row.vxy, row.vyy + reg_covar)
