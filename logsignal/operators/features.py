"""Model features of services: log-scale traffic and failures, rule labels, training subsets.

``x = log10(query count)`` and ``y = log10(status error count + 1)``. Services
without queries are left out, since ``log10(0)`` is not finite. The manual rule
calls a service anomalous when it has many queries (``x > 2.5``) and a high
share of failed requests (``y / x > 0.7``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_MIN_X = 2.5
RULE_MIN_RATIO = 0.7


def log_features(frame: DataFrame, key: str = "service", query_col: str = "query_count",
                 status_col: str = "status_error_count") -> DataFrame:
    """``(key, x, y)`` for named entities with a positive query count."""
    q = F.col(query_col).cast("double")
    s = F.col(status_col).cast("double")
    return frame.filter((F.col(key) != "") & (q > 0) & ~F.isnan(q)).select(
        key, F.log10(q).alias("x"), F.log10(s + F.lit(1.0)).alias("y")
    )


def rule_label(x: F.Column, y: F.Column, min_x: float = RULE_MIN_X, min_ratio: float = RULE_MIN_RATIO) -> F.Column:
    """1 when ``x > min_x`` and ``y / x > min_ratio`` (both strict), else 0."""
    return F.when((x > min_x) & (y / x > min_ratio), F.lit(1)).otherwise(F.lit(0)).cast("int")


def rule_labels(points: DataFrame, key: str = "service") -> DataFrame:
    return points.select(key, "x", "y", rule_label(F.col("x"), F.col("y")).alias("rule_label"))


SUBSETS = ["normal", "anomalous", "nonzero_y", "nonzero_y_normal"]


def training_subsets(labelled: DataFrame, key: str = "service") -> DataFrame:
    """One row per (subset, point) for each subset the point belongs to."""
    normal = F.col("rule_label") == 0
    nonzero = F.col("y") != 0
    member = F.array(
        F.when(normal, F.lit("normal")),
        F.when(~normal, F.lit("anomalous")),
        F.when(nonzero, F.lit("nonzero_y")),
        F.when(nonzero & normal, F.lit("nonzero_y_normal")),
    )
    return labelled.select(F.explode(F.filter(member, lambda s: s.isNotNull())).alias("subset"),
                           key, "x", "y", "rule_label")
