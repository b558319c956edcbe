"""Least-squares lines of y on x, per training subset, in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_fit(rows: DataFrame, group: str = "subset") -> DataFrame:
    """Per group: n, slope, intercept and R squared of y on x with intercept.

    With all x equal the slope is 0 and the intercept the mean of y. R squared
    is ``1 - SS_res / SS_tot``; when SS_tot is 0 it is 1 for a perfect fit and 0
    otherwise.
    """
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0))
    ss_res = F.when(F.col("sxx") > 0, F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"),
                                                 F.lit(0.0))).otherwise(F.col("syy"))
    r2 = (F.when(F.col("syy") > 0, F.lit(1.0) - ss_res / F.col("syy"))
          .when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select(group, "n", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
                      r2.alias("r2"))


def linear_predict(rows: DataFrame, fits: DataFrame, group: str = "subset") -> DataFrame:
    """Fitted value and residual of every row under its group's line (fits: one row per group)."""
    joined = rows.join(F.broadcast(fits.select(group, "slope", "intercept")), group)
    pred = F.col("intercept") + F.col("slope") * F.col("x")
    return joined.select(group, "service", "x", "y", pred.alias("y_pred"), (F.col("y") - pred).alias("residual"))
