"""Trained anomaly detectors in a store, and votes of the stored detectors over other services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators.dbscan import near_points, points_with_core
from logsignal.operators.density import DEFAULT_EPSILON, GaussianModel
from logsignal.operators.features import rule_label
from logsignal.sinks.published import PublishedFolder, publish_tables, read_published


def store_detectors(points: DataFrame, store: str, eps: float = 0.6, min_samples: int = 3) -> None:
    """Fit the detectors on ``(service, x, y)`` and publish them together in the folder ``store``.

    Stored are the Gaussian's parameters and the core points of the density clusters with their ``eps``.
    """
    spark = points.sparkSession
    cores = points_with_core(points, eps, min_samples, "service").filter("core").select("x", "y", F.lit(eps).alias("eps"))
    publish_tables(PublishedFolder(spark, store), {"gaussian": GaussianModel.fit(points).parameters(spark), "core_points": cores})


def detector_votes(spark: SparkSession, points: DataFrame, store: str, epsilon: float = DEFAULT_EPSILON) -> DataFrame:
    """Which detectors call each point anomalous: the rule, the stored Gaussian and the stored clusters."""
    gaussian = GaussianModel.from_parameters(read_published(spark, store, "gaussian"))
    cores = read_published(spark, store, "core_points")
    eps = cores.agg(F.max("eps")).first()[0]
    near = near_points(points, cores, eps or 1.0).withColumn("near", F.lit(True))
    finite = ~F.isnan("x") & ~F.isnan("y")
    votes = {"by_rule": (rule_label(F.col("x"), F.col("y")) == 1) & finite, "by_gaussian": (gaussian.density() < epsilon) & finite,
             "by_dbscan": ~F.coalesce("near", F.lit(False))}
    return points.join(near, ["x", "y"], "left").select("service", "x", "y", *[F.coalesce(v, F.lit(False)).alias(k) for k, v in votes.items()]).withColumn(
        "votes", sum(F.col(k).cast("int") for k in votes))
