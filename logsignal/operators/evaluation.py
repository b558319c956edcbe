"""Agreement between two labelings, and silhouette scores.

U and K are two labelings of the same points (for example the rule labels and
the DBSCAN clusters, noise counting as an ordinary cluster). Every
information-theoretic score starts from the contingency table
``(u, k, n_uk)``, one Spark aggregation; its size is bounded by the number of
label pairs, not by the points. Logarithms are natural.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.functions.numeric import is_finite
from logsignal.session import ship_package


def contingency(labels: DataFrame, u: str = "u", k: str = "k") -> DataFrame:
    """``(u, k, n)``: points per label pair."""
    return labels.groupBy(F.col(u).alias("u"), F.col(k).alias("k")).agg(F.count(F.lit(1)).alias("n"))


def entropy_terms(table: DataFrame) -> dict:
    """n, H(U), H(K), MI and the label counts of a contingency table (one small aggregation each)."""
    n = table.agg(F.sum("n")).first()[0] or 0
    if n == 0:
        return {"n": 0, "hu": 0.0, "hk": 0.0, "mi": 0.0, "nu": 0, "nk": 0}
    a = table.groupBy("u").agg(F.sum("n").alias("a"))
    b = table.groupBy("k").agg(F.sum("n").alias("b"))
    nl = F.lit(float(n))

    def h(df: DataFrame, c: str) -> tuple[float, int]:
        row = df.agg(F.sum(-(F.col(c) / nl) * F.log(F.col(c) / nl)).alias("h"), F.count(F.lit(1)).alias("m")).first()
        return float(row.h or 0.0), int(row.m)

    hu, nu = h(a, "a")
    hk, nk = h(b, "b")
    cells = table.join(a, "u").join(b, "k")
    mi = cells.agg(F.sum((F.col("n") / nl) * F.log(nl * F.col("n") / (F.col("a") * F.col("b"))))).first()[0]
    return {"n": int(n), "hu": hu, "hk": hk, "mi": max(float(mi or 0.0), 0.0), "nu": nu, "nk": nk}


def homogeneity(t: dict) -> float:
    return 1.0 if t["hu"] == 0 else t["mi"] / t["hu"]


def completeness(t: dict) -> float:
    return 1.0 if t["hk"] == 0 else t["mi"] / t["hk"]


def v_measure(t: dict) -> float:
    h, c = homogeneity(t), completeness(t)
    return 0.0 if h + c == 0 else 2 * h * c / (h + c)


def adjusted_rand(table: DataFrame) -> float:
    """Adjusted Rand index; pair counts are summed as decimals so they cannot overflow."""
    def pairs(c):
        return (F.col(c).cast("decimal(38,0)") * (F.col(c) - 1).cast("decimal(38,0)") / F.lit(2)).cast(
            "decimal(38,0)")

    index = table.agg(F.sum(pairs("n"))).first()[0] or 0
    a = table.groupBy("u").agg(F.sum("n").alias("m")).agg(F.sum(pairs("m"))).first()[0] or 0
    b = table.groupBy("k").agg(F.sum("n").alias("m")).agg(F.sum(pairs("m"))).first()[0] or 0
    n = table.agg(F.sum("n")).first()[0] or 0
    total = n * (n - 1) // 2
    if total == 0:
        return 1.0
    expected = float(a) * float(b) / float(total)
    maximum = (float(a) + float(b)) / 2.0
    if maximum == expected:
        return 1.0
    return (float(index) - expected) / (maximum - expected)


COUNTS_AT_ONCE = 1 << 16


def expected_mutual_info(table: DataFrame) -> float:
    """EMI under the hypergeometric model, summed over all label pairs and feasible cell counts.

    A term depends on the two labels' sizes alone, so labels of equal size are
    taken together; n points have fewer than sqrt(2 n) different sizes. The sizes
    of one labeling go to the tasks, and the cell counts of large labels of the
    other are split over rows of ``COUNTS_AT_ONCE`` counts.
    """
    ship_package(table.sparkSession)
    n = int(table.agg(F.sum("n")).first()[0])

    def sizes(label: str) -> DataFrame:
        return table.groupBy(label).agg(F.sum("n").alias("size")).groupBy("size").agg(F.count(F.lit(1)).alias("labels"))

    others = [(int(r["size"]), int(r["labels"])) for r in sizes("k").collect()]

    def log_factorial(v) -> np.ndarray:
        return np.array([math.lgamma(x + 1.0) for x in np.atleast_1d(v).tolist()])

    def add_up(batches):
        for pdf in batches:
            total = 0.0
            for a, labels, part in pdf.itertuples(index=False):
                for b, other_labels in others:
                    m = np.arange(max(1, a + b - n, part * COUNTS_AT_ONCE), min(a, b, (part + 1) * COUNTS_AT_ONCE - 1) + 1)
                    if len(m):
                        fixed = log_factorial([a, b, n - a, n - b]).sum() - math.lgamma(n + 1.0)
                        log_p = fixed - sum(log_factorial(v) for v in (m, a - m, b - m, n - a - b + m))
                        total += labels * other_labels * float((m / n * np.log(n * m / (float(a) * b)) * np.exp(log_p)).sum())
            yield pd.DataFrame({"total": [total]})

    parts = sizes("u").select("size", "labels", F.explode(F.sequence(F.lit(0), F.expr(f"size div {COUNTS_AT_ONCE}"))).alias("part"))
    return float(parts.mapInPandas(add_up, "total double").agg(F.sum("total")).first()[0] or 0.0)


def adjusted_mutual_info(table: DataFrame) -> float:
    t = entropy_terms(table)
    if (t["nu"] == 1 and t["nk"] == 1) or (t["nu"] == 0 and t["nk"] == 0):
        return 1.0
    emi = expected_mutual_info(table)
    normalizer = (t["hu"] + t["hk"]) / 2.0
    denominator = normalizer - emi
    eps = np.finfo(float).eps
    denominator = min(denominator, -eps) if denominator < 0 else max(denominator, eps)
    return (t["mi"] - emi) / denominator


POINTS_AT_ONCE = 4096


def _distance_sums(points: DataFrame, n_points: int, queries: DataFrame, n_queries: int) -> DataFrame:
    """``(qid, own, weight, cluster, sd)``: per query point and cluster, the sum of distances to the cluster's points.

    Both sides are cut into blocks and every pair of blocks is one group, so a
    task holds two blocks whatever the number of points.
    """
    blocks, query_blocks = (max(1, -(-n // POINTS_AT_ONCE)) for n in (n_points, n_queries))

    def dealt(rows: DataFrame, own: str, other: str, n_own: int, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("x", "y", "cluster"), F.lit(n_own)).cast("int").alias(own)
        # New names for the columns keep the two sides apart where both come from one table.
        return rows.select(*[F.col(c).alias(c) for c in rows.columns], block, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def sums(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names = ["qid", "own", "weight", "cluster", "sd"]
        if left.empty or right.empty:
            return pd.DataFrame(columns=names)
        labels, place = np.unique(right["cluster"].to_numpy(), return_inverse=True)
        weights = np.zeros((len(right), len(labels)))
        weights[np.arange(len(right)), place] = right["w"]
        parts = []
        for s in range(0, len(left), 512):
            q = left.iloc[s:s + 512]
            d = np.hypot(*(q[c].to_numpy()[:, None] - right[c].to_numpy()[None, :] for c in ("x", "y")))
            parts.append(d @ weights)
        found = {c: np.repeat(left[o].to_numpy(), len(labels)) for c, o in (("qid", "qid"), ("own", "cluster"), ("weight", "w"))}
        return pd.DataFrame(found | {"cluster": np.tile(labels, len(left)), "sd": np.concatenate(parts).ravel()})[names]

    left = dealt(queries, "a", "b", query_blocks, blocks).groupBy("a", "b")
    pairs = left.cogroup(dealt(points, "b", "a", blocks, query_blocks).groupBy("a", "b"))
    out = pairs.applyInPandas(sums, "qid LONG, own INT, weight LONG, cluster INT, sd DOUBLE")
    return out.groupBy("qid", "own", "weight", "cluster").agg(F.sum("sd").alias("sd"))


def silhouette(labelled: DataFrame, sample_size: int | None = None, seed: int = 0) -> tuple[float | None, int]:
    """Mean silhouette (Euclidean) of ``(x, y, cluster)`` rows, and the number of points used.

    Exact when ``sample_size`` is None: every point against all points. Otherwise
    a hash sample of about ``sample_size`` rows is scored against all points, which
    keeps the work linear in the points. NULL when there are fewer than two labels or as many
    labels as points.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.filter(is_finite(F.col("x")) & is_finite(F.col("y"))).withColumn("cluster", F.col("cluster").cast("int"))

    points = rows.groupBy("x", "y", "cluster").agg(F.count(F.lit(1)).alias("w")).cache()
    try:
        sizes = points.groupBy("cluster").agg(F.sum("w").alias("m"), F.count(F.lit(1)).alias("distinct")).cache()
        totals = sizes.agg(F.count(F.lit(1)), F.sum("m"), F.sum("distinct")).first()
        labels, n, distinct = (int(v or 0) for v in totals)
        if labels < 2 or labels == n:
            return None, 0
        chosen = points
        if sample_size is not None and sample_size < n:
            # A place that many rows share is drawn as often as its rows are.
            drawn = F.pmod(F.xxhash64("x", "y", "cluster", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
            chosen = points.withColumn("w", F.floor(F.col("w") * F.lit(sample_size / n) + drawn)).filter("w > 0")
        queries = chosen.withColumn("qid", F.xxhash64("x", "y", "cluster"))
        per = _distance_sums(points, distinct, queries, min(distinct, sample_size or distinct)).join(sizes, "cluster")
        own = F.col("cluster") == F.col("own")
        scored = per.groupBy("qid", "weight").agg(
            F.sum(F.when(own, F.col("sd"))).alias("sd_own"), F.max(F.when(own, F.col("m"))).alias("m_own"),
            F.min(F.when(~own, F.col("sd") / F.col("m"))).alias("b"))
        a = F.when(F.col("m_own") > 1, F.col("sd_own") / (F.col("m_own") - 1))
        big = F.greatest(a, F.col("b"))
        s_i = F.when((F.col("m_own") <= 1) | (big == 0), F.lit(0.0)).otherwise((F.col("b") - a) / big)
        row = scored.agg(F.sum(F.col("weight") * s_i).alias("s"), F.sum("weight").alias("used")).first()
        return float(row.s) / int(row.used), int(row.used)
    finally:
        points.unpersist()
