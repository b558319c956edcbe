"""k-means clustering of the feature points.

* :func:`assign_nearest` labels rows with their nearest centre (a column
  expression over the centres as literals: no join, no shuffle).
* :func:`fit_kmeans` is Lloyd's k-means from k-means++ starts; equal points
  become one weighted point, all starts advance together, and the run with the
  lowest inertia wins. A grid of cells keeps the sums of its points, so an
  iteration only looks at points of cells that lie between centres.
* :func:`fit_minibatch_kmeans` is mini-batch k-means. A pool of rows, drawn by hashed
  key, serves ``STEPS_PER_POOL`` steps of all starts, so the same table gives the same
  centres however it is partitioned. One pass over the table draws up to
  ``POOLS_PER_PASS`` pools for a task that takes their steps; the Spark driver sees the
  centres only. Neither number grows with the data.

Centres are renumbered in (x, y) order so labels are repeatable.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsignal.session import ship_package

STEPS_PER_POOL = 32
POOLS_PER_PASS = 64
GRID = 128  # cells along each feature
HELD_POINTS = 50_000  # points of cells between centres that the Spark driver keeps between iterations


def weighted_points(points: DataFrame) -> DataFrame:
    """``(x, y, w)``: the different points and how many rows hold each."""
    return points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))


def _dist2(x: Column, y: Column, cx: float, cy: float) -> Column:
    return (x - F.lit(cx)) ** 2 + (y - F.lit(cy)) ** 2


def nearest_struct(centres: list[tuple[float, float]], x: Column | None = None, y: Column | None = None) -> Column:
    """``struct(dist2, centre)`` of the nearest centre; ties go to the lowest number."""
    x = F.col("x") if x is None else x
    y = F.col("y") if y is None else y
    cands = [F.struct(_dist2(x, y, cx, cy).alias("dist2"), F.lit(i).alias("centre")) for i, (cx, cy) in
             enumerate(centres)]
    return F.array_min(F.array(*cands))


def assign_nearest(points: DataFrame, centres: list[tuple[float, float]], key: str = "service") -> DataFrame:
    """``(key, centre, dist2)`` for every point."""
    n = nearest_struct(centres)
    return points.select(key, n["centre"].cast("int").alias("centre"), n["dist2"].alias("dist2"))


def inertia(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """One row: number of points and the sum of squared distances to the nearest centre."""
    n = nearest_struct(centres)
    return points.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(n["dist2"]), F.lit(0.0)).alias("inertia"))


def _ordered(centres: list[tuple[float, float]]) -> list[tuple[float, float]]:
    return sorted((float(a), float(b)) for a, b in centres)


@dataclass(frozen=True)
class KMeansResult:
    centres: list[tuple[float, float]]
    inertia: float
    seed: int

    def transform(self, points: DataFrame, key: str = "service") -> DataFrame:
        n = nearest_struct(self.centres)
        cx = F.array(*[F.lit(c[0]) for c in self.centres])
        cy = F.array(*[F.lit(c[1]) for c in self.centres])
        idx = n["centre"]
        return points.select(
            key, "x", "y", idx.cast("int").alias("cluster"), n["dist2"].alias("dist2"),
            F.element_at(cx, idx + 1).alias("centre_x"), F.element_at(cy, idx + 1).alias("centre_y"),
            F.lit(self.inertia).alias("inertia"),
        )


def _uniform(*values) -> Column:
    """A repeatable uniform number in (0, 1) from columns and numbers."""
    h = F.pmod(F.xxhash64(*[v if isinstance(v, Column) else F.lit(v) for v in values]), F.lit(1 << 30))
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(1 << 30))


def _with_centres(expanded: DataFrame, centres: list[list[tuple[float, float]]], step: int = 0) -> DataFrame:
    """Attach the row's start centres (``cx``, ``cy`` arrays) and the step number as columns.

    The centres are at most starts x k numbers, carried as literals.
    """
    cx = F.array(*[F.array(*[F.lit(float(c[0])) for c in cs]) if cs else F.array().cast("array<double>")
                   for cs in centres])
    cy = F.array(*[F.array(*[F.lit(float(c[1])) for c in cs]) if cs else F.array().cast("array<double>")
                   for cs in centres])
    return expanded.select("*", F.element_at(cx, F.col("start") + 1).alias("cx"),
                           F.element_at(cy, F.col("start") + 1).alias("cy"), F.lit(step).alias("step"))


def _nearest_in_arrays() -> Column:
    """``struct(d2, j)`` of the nearest centre among the row's ``cx``/``cy`` arrays (lowest j on ties)."""
    cands = F.transform(F.sequence(F.lit(0), F.size("cx") - 1), lambda j: F.struct(
        ((F.col("x") - F.col("cx")[j]) ** 2 + (F.col("y") - F.col("cy")[j]) ** 2).alias("d2"), j.alias("j")))
    return F.array_min(cands)


def kmeanspp_starts(points: DataFrame, ks: list[int], seed: int) -> list[list[tuple[float, float]]]:
    """k-means++ starts on weighted points, one per entry of ``ks`` (its k), all drawn in the same passes.

    Each pass draws, per start that still needs a centre, one point with
    probability proportional to its weight times its squared distance to the
    centres chosen so far, by the largest ``log(u) / weight`` (weighted sampling without a sort).
    """
    n_init = len(ks)
    expanded = points.select("x", "y", "w", F.explode(F.sequence(F.lit(0), F.lit(n_init - 1))).alias("start"))
    u = _uniform(F.col("x"), F.col("y"), seed, F.col("start"), 0)
    first = expanded.groupBy("start").agg(F.max_by(F.struct("x", "y"), F.log(u) / F.col("w")).alias("c")).collect()
    centres = [[] for _ in range(n_init)]
    for r in first:
        centres[r.start].append((r.c.x, r.c.y))
    for step in range(1, max(ks)):
        w = _nearest_in_arrays()["d2"] * F.col("w")
        u = _uniform(F.col("x"), F.col("y"), seed, F.col("start"), F.col("step"))
        score = F.when(w > 0, F.log(u) / w).otherwise(F.lit(float("-inf")))
        needing = [s for s in range(n_init) if len(centres[s]) < ks[s]]
        picked = _with_centres(expanded.filter(F.col("start").isin(needing)), centres, step).groupBy("start").agg(
            F.max_by(F.struct("x", "y"), score).alias("c")).collect()
        for r in picked:
            centres[r.start].append((r.c.x, r.c.y))
    return centres


class PointGrid:
    """Sums of the weighted points in ``GRID`` x ``GRID`` cells, and the nearest-centre sums they give."""

    def __init__(self, pts: DataFrame):
        w = F.col("w")
        r = pts.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
                    (F.sum(w * F.col("x")) / F.sum(w)).alias("x"), (F.sum(w * F.col("y")) / F.sum(w)).alias("y")).first()
        self.spread = pts.agg(F.sum(w * _dist2(F.col("x"), F.col("y"), r.x, r.y)) / F.sum(w)).first()[0] or 0.0

        def place(name: str, low: float, high: float) -> Column:
            step = (high - low) / GRID or 1.0
            return F.least(F.floor((F.col(name) - F.lit(low)) / F.lit(step)), F.lit(GRID - 1)).cast("int")

        self.pts = pts.withColumn("cell", place("x", r.x0, r.x1) * GRID + place("y", r.y0, r.y1))
        found = self.pts.groupBy("cell").agg(
            F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), F.sum(w * F.col("x")).alias("sx"), F.sum(w * F.col("y")).alias("sy"),
            F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")).toPandas()
        self.cells, self.n = found["cell"].to_numpy(), found["n"].to_numpy()
        self.sums = found[["w", "sx", "sy"]].to_numpy(float)
        self.low, self.high = found[["x0", "y0"]].to_numpy(float), found[["x1", "y1"]].to_numpy(float)
        self.held: dict[int, np.ndarray] = {}
        self.points_read = 0

    def owners(self, centres: np.ndarray) -> np.ndarray:
        """The centre that is nearest for every point of a cell, or -1 where that differs."""
        middle = (self.low + self.high) / 2
        owner = ((middle[:, None] - centres) ** 2).sum(-1).argmin(1)
        toward = centres[None] - centres[owner][:, None]
        farthest = np.maximum(self.low[:, None] * toward, self.high[:, None] * toward).sum(-1)
        squares = (centres**2).sum(-1)
        nearer = 2 * farthest < squares - squares[owner][:, None] - 1e-9
        nearer[np.arange(len(owner)), owner] = True
        return np.where(nearer.all(axis=1), owner, -1)

    def hold(self, cells: set[int]) -> bool:
        """Bring the points of some cells to the driver, unless they are too many."""
        missing = [c for c in cells if c not in self.held]
        wanted = self.n[np.isin(self.cells, missing)].sum()
        if wanted > HELD_POINTS:
            return False
        if wanted + sum(map(len, self.held.values())) > HELD_POINTS:
            self.held = {c: p for c, p in self.held.items() if c in cells}
            if wanted + sum(map(len, self.held.values())) > HELD_POINTS:
                return False
        if missing:
            table = self.pts.filter(F.col("cell").isin([int(c) for c in missing])).select("cell", "x", "y", "w").toPandas()
            self.points_read += len(table)
            self.held |= {int(c): part[["x", "y", "w"]].to_numpy(float) for c, part in table.groupby("cell")}
        return True

    def centre_sums(self, centres: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        """For each start the weight and the weighted sums of x and y of every centre's nearest points."""
        owners = {s: self.owners(c) for s, c in centres.items()}
        sums = {}
        for s, owner in owners.items():
            sure = owner >= 0
            sums[s] = np.stack([np.bincount(owner[sure], self.sums[sure, i], len(centres[s])) for i in range(3)], axis=1)
        between = {s: self.cells[owner < 0] for s, owner in owners.items()}
        if self.hold(set(np.concatenate(list(between.values())).tolist())):
            for s, cells in between.items():
                if len(cells):
                    p = np.concatenate([self.held[c] for c in cells.tolist()])
                    nearest = ((p[:, None, :2] - centres[s]) ** 2).sum(-1).argmin(1)
                    weights = (p[:, 2], p[:, 2] * p[:, 0], p[:, 2] * p[:, 1])
                    sums[s] += np.stack([np.bincount(nearest, v, len(centres[s])) for v in weights], axis=1)
            return sums
        starts = {s: i for i, s in enumerate(centres)}
        pairs = self.pts.sparkSession.createDataFrame([(starts[s], int(c)) for s, cells in between.items() for c in cells], "start int, cell int")
        rows = _with_centres(self.pts.join(F.broadcast(pairs), "cell"), [c.tolist() for c in centres.values()])
        w, near = F.col("w"), _nearest_in_arrays()
        self.points_read += int(self.n[np.isin(self.cells, np.concatenate(list(between.values())))].sum())
        for r in rows.select("start", near["j"].alias("j"), "x", "y", "w").groupBy("start", "j").agg(
                F.sum("w"), F.sum(w * F.col("x")), F.sum(w * F.col("y"))).collect():
            sums[list(centres)[r[0]]][r[1]] += r[2:]
        return sums


def _lloyd(pts: DataFrame, centres: list[list[tuple[float, float]]], max_iter: int, tol: float
           ) -> list[list[tuple[float, float]]]:
    """Lloyd iterations for several starts at once."""
    grid = PointGrid(pts)
    found, active = [np.array(c, dtype=float) for c in centres], set(range(len(centres)))
    for _ in range(max_iter):
        if not active:
            break
        for s, sums in grid.centre_sums({s: found[s] for s in sorted(active)}).items():
            filled = sums[:, 0] > 0
            moved = found[s].copy()
            moved[filled] = sums[filled, 1:] / sums[filled, :1]
            if ((moved - found[s]) ** 2).sum() <= tol * grid.spread / 2.0:
                active.discard(s)
            found[s] = moved
    return [[tuple(c) for c in cs.tolist()] for cs in found]


def kmeans_per_k(pts: DataFrame, ks: list[int], seed: int = 0, max_iter: int = 300, tol: float = 1e-4
                 ) -> list[list[tuple[float, float]]]:
    """One k-means++ start and Lloyd run on weighted points for each k in ``ks``, all in shared passes; centres in (x, y) order."""
    return [_ordered(c) for c in _lloyd(pts, kmeanspp_starts(pts, ks, seed), max_iter, tol)]


def _best_start(pts: DataFrame, centres: list[list[tuple[float, float]]]) -> int:
    """The start whose centres have the lowest inertia on weighted points (one aggregation for all starts)."""
    expanded = pts.select("x", "y", "w", F.explode(F.sequence(F.lit(0), F.lit(len(centres) - 1))).alias("start"))
    near = _nearest_in_arrays()
    joined = _with_centres(expanded, centres)
    costs = {r.start: r.cost for r in joined.groupBy("start").agg(F.sum(near["d2"] * F.col("w")).alias("cost")).collect()}
    return min(sorted(costs), key=lambda s: costs[s])


def _result(pts: DataFrame, centres: list[list[tuple[float, float]]], seed: int) -> KMeansResult:
    best = _best_start(pts, centres)
    chosen = _ordered(centres[best])
    cost = pts.agg(F.sum(nearest_struct(chosen)["dist2"] * F.col("w"))).first()[0]
    return KMeansResult(chosen, float(cost), seed + best)


def fit_kmeans(points: DataFrame, k: int = 4, n_init: int = 10, seed: int = 0, max_iter: int = 300,
               tol: float = 1e-4) -> KMeansResult:
    """Lloyd's k-means from ``n_init`` k-means++ starts; keeps the run with the lowest inertia.

    A run stops when no centre moves more than ``tol`` times the mean feature variance.
    """
    pts = weighted_points(points).cache()
    try:
        return _result(pts, _lloyd(pts, kmeanspp_starts(pts, [k] * n_init, seed), max_iter, tol), seed)
    finally:
        pts.unpersist()


def _drawn(points: DataFrame, rows: int, seed: int, key: str) -> np.ndarray:
    """The coordinates of the ``rows`` rows whose keys hash lowest."""
    order = F.xxhash64(F.lit(seed), F.lit(0), F.col(key))
    return np.array([(r.x, r.y) for r in points.orderBy(order, key, "x", "y").select("x", "y").limit(rows).collect()])


def _kmeanspp(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeding on a small in-memory sample."""
    centres = sample[rng.integers(len(sample))][None]
    while len(centres) < k:
        d2 = ((sample[:, None] - centres[None]) ** 2).sum(-1).min(1)
        pick = rng.choice(len(sample), p=d2 / d2.sum() if d2.sum() > 0 else None)
        centres = np.vstack([centres, sample[pick]])
    return centres


@dataclass
class MiniBatches:
    """How all starts take their steps; what they reached is in ``state``, made of numpy values alone."""

    batch_size: int
    alpha: float  # weight of the latest batch in the smoothed inertia
    max_no_improvement: int
    last: int
    state: dict

    def active(self) -> np.ndarray:
        return np.flatnonzero(self.state["stale"] < self.max_no_improvement)

    def take(self, pool: np.ndarray, first: int) -> None:
        """The steps from number ``first`` that one pool serves."""
        centres, counts, smoothed, best, stale, rng = self.state.values()
        for step in range(first, min(first + STEPS_PER_POOL, self.last)):
            for s in self.active():
                batch = pool[rng.integers(len(pool), size=self.batch_size)]
                d2 = ((batch[:, None] - centres[s][None]) ** 2).sum(-1)
                nearest = d2.argmin(1)
                for j in np.unique(nearest):
                    own = batch[nearest == j]
                    counts[s, j] += len(own)
                    centres[s][j] += (own - centres[s][j]).sum(0) / counts[s, j]
                cost = d2.min(1).mean()
                smoothed[s] = cost if step == 0 else smoothed[s] * (1 - self.alpha) + cost * self.alpha
                stale[s] = 0 if smoothed[s] < best[s] else stale[s] + 1
                best[s] = min(best[s], smoothed[s])


def _after_pools(points: DataFrame, n: int, firsts: list[int], rows: int, seed: int, key: str, run: MiniBatches) -> dict:
    """The state after the steps of several pools, each of the ``rows`` rows whose keys hash lowest for it."""
    ship_package(points.sparkSession)

    def steps(batches):
        pools = {first: [] for first in firsts}
        missing = dict.fromkeys(firsts, min(rows, n))
        for batch in batches:
            number, *xy = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("pool", "x", "y"))
            for first in np.unique(number).tolist():
                own = np.flatnonzero(number == first)[:missing[first - 1]]
                pools[first - 1].append(np.column_stack([c[own] for c in xy]))
                missing[first - 1] -= len(own)
        if not any(missing.values()):
            for first in firsts:
                run.take(np.concatenate(pools[first]), first)
        yield pa.RecordBatch.from_arrays([pa.array([None if any(missing.values()) else pickle.dumps(run.state)], pa.binary())], names=["state"])

    order = F.xxhash64(F.lit(seed), F.col("pool"), F.col(key))
    hashed = points.select(key, "x", "y", F.explode(F.array(*[F.lit(1 + first) for first in firsts])).alias("pool")).withColumn("order", order)
    share = (rows + 6 * math.sqrt(rows)) / n  # of the hashes that hold enough rows, unless many keys repeat
    while True:
        low = hashed if share >= 1 else hashed.filter(F.col("order") < int((share - 0.5) * 2.0**64))
        low = low.repartition(1).sortWithinPartitions("pool", "order", key, "x", "y").select("pool", "x", "y")
        found = low.mapInArrow(steps, "state binary").first()
        if found and found.state is not None:
            return pickle.loads(found.state)
        share *= 4


def fit_minibatch_kmeans(points: DataFrame, k: int = 4, batch_size: int = 30, n_init: int = 10, seed: int = 0,
                         max_steps: int | None = None, max_no_improvement: int = 10, key: str = "service",
                         init_size: int | None = None) -> KMeansResult:
    """Mini-batch k-means; returns the start with the lowest inertia on all points.

    A start ends when its smoothed batch inertia has not improved for
    ``max_no_improvement`` steps.
    """
    pts = weighted_points(points).cache()
    try:
        n = pts.agg(F.sum("w")).first()[0]
        if not n:
            raise ValueError("no points to cluster")
        rng = np.random.default_rng(seed)
        sample = _drawn(points, init_size or 3 * max(batch_size, k), seed, key)
        centres = [_kmeanspp(sample, k, rng) for _ in range(n_init)]
        state = {"centres": centres, "counts": np.zeros((n_init, k)), "smoothed": np.full(n_init, np.nan),
                 "best": np.full(n_init, np.inf), "stale": np.zeros(n_init, dtype=int), "rng": rng}
        run = MiniBatches(batch_size, min(1.0, batch_size * 2.0 / (n + 1)), max_no_improvement,
                          max_steps or max(1, 100 * n // batch_size), state)
        step, pools = 0, 1
        while step < run.last and len(run.active()):
            firsts = list(range(step, min(run.last, step + pools * STEPS_PER_POOL), STEPS_PER_POOL))
            run.state = _after_pools(points, n, firsts, batch_size * n_init * STEPS_PER_POOL, seed, key, run)
            step, pools = firsts[-1] + STEPS_PER_POOL, min(2 * pools, POOLS_PER_PASS)
        return _result(pts, [[tuple(c) for c in cs.tolist()] for cs in run.state["centres"]], seed)
    finally:
        pts.unpersist()


def align_centres(reference: list[tuple[float, float]], other: list[tuple[float, float]]) -> list[tuple]:
    """For each reference centre, the nearest other centre (not forced one-to-one)."""
    out = []
    for i, (ax, ay) in enumerate(reference):
        d = [((ax - bx) ** 2 + (ay - by) ** 2, j) for j, (bx, by) in enumerate(other)]
        d2, j = min(d)
        out.append((i, ax, ay, j, other[j][0], other[j][1], d2 ** 0.5))
    return out
