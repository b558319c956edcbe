"""Profiling of per-service statistics: histograms, scaling, summaries, correlations.

Every operator here is one or two aggregations over the frame; only the
per-column bounds (a handful of numbers) travel to the Spark driver or are
broadcast back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.functions.numeric import finite_or_null, is_finite

HISTOGRAM_FEATURES = [
    "query_count", "check_error_count", "quota_error_count", "status_error_count",
    "check_error_ratio", "quota_error_ratio", "status_error_ratio",
]
SCALED_FEATURES = ["query_count", "check_error_count", "check_error_ratio", "status_error_count", "status_error_ratio"]


def _unpivot(frame: DataFrame, features: list[str], log1p10: bool = False) -> DataFrame:
    def val(c: str) -> F.Column:
        v = F.col(c).cast("double")
        return F.log10(v + F.lit(1.0)) if log1p10 else v

    cells = F.array(*[F.struct(F.lit(c).alias("feature"), val(c).alias("v")) for c in features])
    return frame.select(F.inline(cells))


def histograms(frame: DataFrame, features: list[str], bins: int = 20, log1p10: bool = False) -> DataFrame:
    """Equal-width histograms from each feature's minimum to its maximum.

    Over finite values only; a constant feature is widened by 0.5 on each
    side. Bin ``b`` covers ``[lo + (b-1)w, lo + b w)`` and the last bin also
    holds the maximum. All bins are returned, empty ones with count 0; a
    feature without finite values has no rows.
    """
    vals = _unpivot(frame, features, log1p10).filter(is_finite(F.col("v")))
    raw = vals.groupBy("feature").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    # One row per feature with finite values: small and bounded by the feature list.
    bounds = raw.select(
        "feature",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    n = F.lit(bins)

    def edge(b: F.Column) -> F.Column:
        return F.col("lo") + (b - 1) * (F.col("hi") - F.col("lo")) / n

    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) * n / (F.col("hi") - F.col("lo"))) + 1,
                               F.lit(1)), n)
    binned = vals.join(F.broadcast(bounds), "feature").select("feature", "v", "lo", "hi", guess.alias("g"))
    exact = (
        F.when((F.col("g") > 1) & (F.col("v") < edge(F.col("g"))), F.col("g") - 1)
        .when((F.col("g") < n) & (F.col("v") >= edge(F.col("g") + 1)), F.col("g") + 1)
        .otherwise(F.col("g"))
    )
    counts = binned.select("feature", exact.cast("int").alias("bin")).groupBy("feature", "bin").count()
    spine = bounds.select("feature", "lo", "hi", F.explode(F.sequence(F.lit(1), n)).alias("bin")).select(
        "feature", F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
    )
    return spine.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def column_bounds(frame: DataFrame, features: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Min and max of the finite values of each feature (one aggregation; a few numbers)."""
    aggs = []
    for c in features:
        v = finite_or_null(F.col(c))
        aggs += [F.min(v).alias(f"lo_{c}"), F.max(v).alias(f"hi_{c}")]
    row = frame.agg(*aggs).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in features}


def minmax_normalize(frame: DataFrame, features: list[str] | None = None, key: str = "service") -> DataFrame:
    """``(v - min) / (max - min)`` per column after turning NaN and infinities into NULL.

    NULL where the value is NULL or the column is constant.
    """
    features = features or SCALED_FEATURES
    bounds = column_bounds(frame, features)
    cols = []
    for c in features:
        lo, hi = bounds[c]
        if lo is None or hi is None or hi == lo:
            cols.append(F.lit(None).cast("double").alias(c))
        else:
            cols.append(((finite_or_null(F.col(c)) - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return frame.select(key, *cols)


def exact_quantiles(long_values: DataFrame, probs: list[float], accuracy: int = 10000) -> dict:
    """Exact interpolated quantiles ``v[(n-1)p]`` per feature of ``(feature, v)`` rows with finite values, without sorting.

    Each pass cuts the ranges that hold a wanted rank into at most ``accuracy`` parts and
    counts the values of every part, until the part with the rank holds equal values only.
    So only counts reach the Spark driver, as many for a large table as for a small one.
    Returns ``{feature: [quantile, ...]}``.
    """
    vals = long_values.filter(F.col("v").isNotNull())
    sizes = {r.feature: r for r in vals.groupBy("feature").agg(
        F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    # Where each wanted rank lies: a range of values, the number of values below it and inside it.
    ranges = {(f, side((r.n - 1) * p)): (r.lo, r.hi, 0, r.n) for f, r in sizes.items() for p in probs for side in (math.floor, math.ceil)}
    while wide := {(f, lo, hi, n) for (f, _), (lo, hi, _, n) in ranges.items() if lo < hi}:
        table = vals.sparkSession.createDataFrame(
            [(f, lo, hi, n <= accuracy) for f, lo, hi, n in wide], "feature string, lo double, hi double, few boolean")
        part = F.when(F.col("few"), F.col("v")).otherwise(F.least(
            F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * accuracy), F.lit(accuracy - 1)).cast("double"))
        counts = vals.join(F.broadcast(table), "feature").filter("v between lo and hi").groupBy(
            "feature", "lo", "hi", part.alias("part")).agg(F.min("v").alias("first"), F.max("v").alias("last"), F.count("*").alias("n"))
        parts: dict = {}
        for r in counts.collect():
            parts.setdefault((r.feature, r.lo, r.hi), []).append((r["first"], r["last"], r.n))
        for (f, rank), (lo, hi, below, _) in list(ranges.items()):
            for first, last, n in sorted(parts.get((f, lo, hi), [])):
                if rank < below + n:
                    ranges[f, rank] = (first, last, below, n)
                    break
                below += n
    out = {}
    for f, r in sizes.items():
        places = [(r.n - 1) * p for p in probs]
        low, high = ([ranges[f, side(h)][0] for h in places] for side in (math.floor, math.ceil))
        out[f] = [x + (h - math.floor(h)) * (y - x) for h, x, y in zip(places, low, high, strict=True)]
    return out


def describe_features(frame: DataFrame, features: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of each feature."""
    aggs = []
    for c in features:
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"n_{c}"), F.avg(v).alias(f"mean_{c}"), F.stddev_samp(v).alias(f"std_{c}"),
            F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}"),
        ]
    row = frame.agg(*aggs).first()
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in features])
    quart = exact_quantiles(frame.select(F.inline(cells)), [0.25, 0.5, 0.75])
    rows = []
    for c in features:
        n = row[f"n_{c}"]
        q = quart.get(c, [None, None, None])
        rows.append((c, n, row[f"mean_{c}"], row[f"std_{c}"] if n >= 2 else None, row[f"min_{c}"],
                     q[0], q[1], q[2], row[f"max_{c}"]))
    return frame.sparkSession.createDataFrame(
        rows, "feature STRING, count BIGINT, mean DOUBLE, std DOUBLE, min DOUBLE, q25 DOUBLE, q50 DOUBLE, "
              "q75 DOUBLE, max DOUBLE")


def correlation_matrix(frame: DataFrame, features: list[str]) -> DataFrame:
    """Pearson correlation of every pair (a after b in ``features``) over rows where both are set.

    One aggregation computes all pairs. NULL with fewer than two rows or a
    constant column; the value is clipped to [-1, 1] against rounding.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[:i]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        y, x = F.col(a), F.col(b)
        aggs += [F.regr_count(y, x).alias(f"n{k}"), F.regr_sxy(y, x).alias(f"sxy{k}"),
                 F.regr_sxx(y, x).alias(f"sxx{k}"), F.regr_syy(y, x).alias(f"syy{k}")]
    one = frame.agg(*aggs)

    def corr(k: int) -> F.Column:
        ok = (F.col(f"n{k}") >= 2) & (F.col(f"sxx{k}") > 0) & (F.col(f"syy{k}") > 0)
        r = F.col(f"sxy{k}") / F.sqrt(F.col(f"sxx{k}") * F.col(f"syy{k}"))
        return F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))

    rows = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), corr(k).alias("corr"))
                     for k, (a, b) in enumerate(pairs)])
    return one.select(F.inline(rows))


def linspace_frame(spark: SparkSession, start: float, stop: float, num: int, name: str = "x") -> DataFrame:
    """``num`` evenly spaced values from ``start`` to ``stop`` inclusive, with index ``i``."""
    step = (stop - start) / (num - 1) if num > 1 else 0.0
    if not math.isfinite(step):
        raise ValueError("bounds must be finite")
    return spark.range(num).select(
        F.col("id").cast("int").alias("i"), (F.lit(start) + F.col("id") * F.lit(step)).alias(name)
    )
