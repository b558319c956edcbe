"""Jobs of density clustering and of its agreement with the rule labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import evaluation as ev
from logsignal.operators.dbscan import dbscan as _dbscan
from logsignal.operators.dbscan import dbscan_summary as _summary
from logsignal.operators.features import rule_label
from logsignal.plans.analysis import points

EPS = 0.6
MIN_SAMPLES = 3


def dbscan(spark: SparkSession, base_dir: str, eps: float = EPS, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """DBSCAN of the log feature points: cluster and kind (core, border, noise) per service."""
    return _dbscan(points(spark, base_dir), eps, min_samples)


def dbscan_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of clusters (noise excluded), noise points and core points."""
    return _summary(dbscan(spark, base_dir))


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule label (u) and DBSCAN cluster (k) per service, with the coordinates."""
    clusters = dbscan(spark, base_dir)
    return clusters.select("service", "x", "y", rule_label(F.col("x"), F.col("y")).alias("u"),
                           F.col("cluster").alias("k")).cache()


def _score(spark: SparkSession, base_dir: str, compute):
    """Run ``compute`` on the cached labelling and release the cache afterwards."""
    lab = _labelled(spark, base_dir)
    try:
        return compute(lab)
    finally:
        lab.unpersist()


def _one(spark: SparkSession, name: str, value) -> DataFrame:
    return spark.createDataFrame([(None if value is None else float(value),)], f"{name} DOUBLE")


def homogeneity_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """MI / H(rule labels): 1 when each cluster holds one rule label."""
    value = _score(spark, base_dir, lambda lab: ev.homogeneity(ev.entropy_terms(ev.contingency(lab))))
    return _one(spark, "homogeneity", value)


def completeness_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """MI / H(clusters): 1 when each rule label lies in one cluster."""
    value = _score(spark, base_dir, lambda lab: ev.completeness(ev.entropy_terms(ev.contingency(lab))))
    return _one(spark, "completeness", value)


def v_measure_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harmonic mean of homogeneity and completeness."""
    value = _score(spark, base_dir, lambda lab: ev.v_measure(ev.entropy_terms(ev.contingency(lab))))
    return _one(spark, "v_measure", value)


def adjusted_rand_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair agreement of rule labels and clusters, corrected for chance."""
    return _one(spark, "ari", _score(spark, base_dir, lambda lab: ev.adjusted_rand(ev.contingency(lab))))


def adjusted_mutual_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutual information of rule labels and clusters, corrected for chance (hypergeometric model)."""
    return _one(spark, "ami", _score(spark, base_dir, lambda lab: ev.adjusted_mutual_info(ev.contingency(lab))))


def silhouette_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean silhouette of the DBSCAN clustering (noise as a cluster)."""
    value, _ = _score(spark, base_dir, lambda lab: ev.silhouette(lab.withColumnRenamed("k", "cluster")))
    return _one(spark, "silhouette", value)


def silhouette_sampled(spark: SparkSession, base_dir: str, sample_size: int = 20_000) -> DataFrame:
    """Mean silhouette estimated from a hash sample of points scored against all points.

    A silhouette lies between -1 and 1, so 20,000 points keep the error under 0.02
    in all but a few of a thousand samples.
    """
    value, used = _score(spark, base_dir,
                         lambda lab: ev.silhouette(lab.withColumnRenamed("k", "cluster"), sample_size=sample_size))
    return spark.createDataFrame([(value, used)], "silhouette DOUBLE, n_used BIGINT")
