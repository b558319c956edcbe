"""Compare the service statistics of two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def service_run_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """New, vanished and kept services, with the change of their traffic and failure ratio.

    ``before`` is an analysis frame of an exported run, ``now`` a service
    statistics table. Values of a missing run are null; growth needs earlier
    traffic, and a change of the failure ratio needs two finite ratios.
    """
    before = before.select("service", F.col("query_count").alias("query_before"),
                           F.col("status_error_ratio").alias("failure_before"), F.lit(True).alias("_before"))
    now = now.filter("service <> ''").select("service", F.col("query_sum").cast("double").alias("query_now"),
                                             F.col("status_error_ratio").alias("failure_now"), F.lit(True).alias("_now"))
    both = before.join(now, "service", "full")
    q, f0, f1 = F.col("query_before"), F.col("failure_before"), F.col("failure_now")
    return both.select(
        "service", F.when(F.col("_before").isNull(), "new").when(F.col("_now").isNull(), "gone").otherwise("kept").alias("state"),
        "query_before", "query_now", F.when(_finite(q) & (q > 0), F.col("query_now") / q).alias("query_growth"),
        "failure_before", "failure_now", F.when(_finite(f0) & _finite(f1), f1 - f0).alias("failure_change"))
