"""DBSCAN in two dimensions as Spark joins and aggregations.

Neighbours of a point are the points within distance ``<= eps``, itself
included; a point is core with at least ``min_samples`` neighbours. Core points
that are neighbours share a cluster (transitively); a non-core point with a
core neighbour is a border point of the lowest-numbered such cluster; other
points are noise (-1). Clusters are numbered 0, 1, ... in the order of their
smallest core key (code point order). Equal coordinates are distinct points.

How the pair work is kept linear (Gan and Tao's grid idea):

* Duplicate coordinates are collapsed into weighted distinct points.
* The plane is cut into cells of side ``eps / (2 sqrt 2)``. Any two points in
  cells at Chebyshev offset <= 1 are within eps ("certain" cells); only cells
  up to offset 3 can hold further neighbours ("ring" cells).
* A cell whose 3 x 3 block weighs ``min_samples`` or more holds only core
  points: no distance is computed for it. Exact checks run only for points of
  sparse blocks, which hold fewer than ``min_samples`` points, against their
  ring cells.
* All core points of one cell are mutually within eps, so clusters are
  connected components over core cells. Certain adjacencies need no check;
  ring cell pairs are checked only when they are not already in one component.
  The check compares bounding boxes and cuts the cells of undecided pairs into
  ever smaller parts; only parts of at most ``SMALL_PART`` points are compared
  point by point, so two full cells never meet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsignal.functions.numeric import is_finite
from logsignal.operators.graph import connected_components
from logsignal.session import cut_lineage

# Cell indexes are packed into one long: 31 bits per axis, so |index| < 2^30.
_OFFSET = 1 << 30

SMALL_PART = 64


def _cell_id(cx: Column, cy: Column) -> Column:
    return (cx + F.lit(_OFFSET)) * F.lit(1 << 31) + (cy + F.lit(_OFFSET))


def _offsets(lo: int, hi: int, ring_only: bool) -> Column:
    pairs = [(dx, dy) for dx in range(lo, hi + 1) for dy in range(lo, hi + 1)
             if not ring_only or max(abs(dx), abs(dy)) >= 2]
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in pairs])


def _shifted(df: DataFrame, offsets: Column, keep: list[str]) -> DataFrame:
    """Rows of ``df`` repeated once per offset, with the shifted cell as ``ncell``."""
    o = F.explode(offsets).alias("o")
    return df.select(*keep, "cx", "cy", o).select(
        *keep, "cx", "cy", _cell_id(F.col("cx") + F.col("o.dx"), F.col("cy") + F.col("o.dy")).alias("ncell"))


def _linked_components(core: DataFrame, pairs: DataFrame, side: float, eps2: float) -> DataFrame:
    """``(src, dst)``: the components in ``pairs`` of cells with two core points within eps of each other.

    ``pairs`` has ``(cell, ncell, comp, ncomp)``. A part is a cell cut ``depth`` times
    in half along both axes.
    """
    undecided = cut_lineage(pairs.select(
        "comp", "ncomp", *[F.struct(F.col(c).alias("cell"), F.lit(0).cast("long").alias("px"), F.lit(0).cast("long").alias("py")).alias(p)
                           for c, p in (("cell", "a"), ("ncell", "b"))]))
    cells = undecided.select(F.explode(F.array("a.cell", "b.cell")).alias("cell")).distinct()
    core = core.join(cells, "cell", "left_semi").select("cell", "cx", "cy", "x", "y")
    found, depth = undecided.select(F.col("comp").alias("src"), F.col("ncomp").alias("dst")).limit(0), 0
    while not undecided.isEmpty():
        parts = 1 << depth

        def place(value: str, cell: str, parts: int = parts) -> Column:
            inside = F.floor((F.col(value) / F.lit(side) - F.col(cell)) * F.lit(float(parts)))
            return F.greatest(F.lit(0), F.least(F.lit(parts - 1), inside)).cast("long")

        placed = core.select("x", "y", F.struct("cell", place("x", "cx").alias("px"), place("y", "cy").alias("py")).alias("part"))
        boxes = cut_lineage(placed.groupBy("part").agg(
            F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"), F.count("*").alias("n")))
        a, b = (boxes.select(F.col("part").alias(p), F.struct("x0", "x1", "y0", "y1", "n").alias(f"box_{p}")) for p in "ab")
        # The least and the largest distance that points of the two boxes can have.
        gaps = [F.greatest(F.col(f"box_b.{v}0") - F.col(f"box_a.{v}1"), F.col(f"box_a.{v}0") - F.col(f"box_b.{v}1"), F.lit(0.0))
                for v in "xy"]
        spans = [F.greatest(F.col(f"box_b.{v}1") - F.col(f"box_a.{v}0"), F.col(f"box_a.{v}1") - F.col(f"box_b.{v}0")) for v in "xy"]
        judged = cut_lineage(undecided.join(a, "a").join(b, "b").filter(gaps[0] ** 2 + gaps[1] ** 2 <= F.lit(eps2)).select(
            "comp", "ncomp", "a", "b", (spans[0] ** 2 + spans[1] ** 2 <= F.lit(eps2)).alias("sure"),
            (F.greatest("box_a.n", "box_b.n") <= SMALL_PART).alias("small")))

        few = judged.filter("small and not sure")
        near = few.join(placed.select(F.col("part").alias("a"), "x", "y"), "a").join(
            placed.select(F.col("part").alias("b"), F.col("x").alias("qx"), F.col("y").alias("qy")), "b").filter(
            (F.col("x") - F.col("qx")) ** 2 + (F.col("y") - F.col("qy")) ** 2 <= F.lit(eps2))
        links = judged.filter("sure").select("comp", "ncomp").unionByName(near.select("comp", "ncomp")).distinct()
        found = cut_lineage(found.unionByName(links.select(F.col("comp").alias("src"), F.col("ncomp").alias("dst"))))

        halves = F.array(F.lit(0), F.lit(1))
        rest = judged.filter("not small and not sure").join(
            found.select(F.col("src").alias("comp"), F.col("dst").alias("ncomp")), ["comp", "ncomp"], "left_anti")
        for p in "ab":
            rest = rest.withColumn("_x", F.explode(halves)).withColumn("_y", F.explode(halves)).withColumn(p, F.struct(
                F.col(f"{p}.cell").alias("cell"), (F.col(f"{p}.px") * 2 + F.col("_x")).alias("px"),
                (F.col(f"{p}.py") * 2 + F.col("_y")).alias("py")))
        undecided, depth = cut_lineage(rest.select("comp", "ncomp", "a", "b")), depth + 1
    return found


def cell_side(eps: float) -> float:
    """Cells so small that all points of two touching cells lie within ``eps``."""
    return eps / (2.0 * math.sqrt(2.0)) * (1.0 - 1e-9)


def points_with_core(points: DataFrame, eps: float, min_samples: int, key: str) -> DataFrame:
    """Every different finite point with its cell, and whether enough points lie within ``eps``."""
    side, eps2 = cell_side(eps), eps * eps
    distinct = points.filter(is_finite(F.col("x")) & is_finite(F.col("y"))).groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"), F.min(key).alias("kmin"))
    cells = distinct.select(
        "x", "y", "w", "kmin",
        F.floor(F.col("x") / F.lit(side)).cast("long").alias("cx"),
        F.floor(F.col("y") / F.lit(side)).cast("long").alias("cy"),
    ).withColumn("cell", _cell_id(F.col("cx"), F.col("cy")))
    cells = cut_lineage(cells)

    # Weight of each cell and of its 3 x 3 block (cell level: no per-point skew).
    cell_w = cells.groupBy("cell", "cx", "cy").agg(F.sum("w").alias("cw"))
    block = _shifted(cell_w, _offsets(-1, 1, False), ["cw"]).groupBy("ncell").agg(F.sum("cw").alias("bw"))
    cells = cells.join(block.withColumnRenamed("ncell", "cell"), "cell")

    # Exact neighbour weights only for points of sparse blocks, against ring cells.
    sparse = cells.filter(F.col("bw") < min_samples)
    ring_pairs = _shifted(sparse, _offsets(-3, 3, True), ["x", "y", "bw"]).join(
        cells.select(F.col("cell").alias("ncell"), F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("w").alias("qw")),
        "ncell")
    close = ((F.col("x") - F.col("qx")) ** 2 + (F.col("y") - F.col("qy")) ** 2) <= F.lit(eps2)
    ring_w = ring_pairs.filter(close).groupBy("x", "y").agg(F.sum("qw").alias("rw"))
    cells = cells.join(ring_w, ["x", "y"], "left").withColumn(
        "core", (F.col("bw") + F.coalesce(F.col("rw"), F.lit(0))) >= min_samples)
    return cut_lineage(cells)


def near_points(points: DataFrame, saved: DataFrame, eps: float) -> DataFrame:
    """The different ``(x, y)`` among ``points`` with any of ``saved`` within ``eps``."""
    def with_cell(rows: DataFrame) -> DataFrame:
        side = F.lit(cell_side(eps))
        return rows.filter(is_finite(F.col("x")) & is_finite(F.col("y"))).select("x", "y").distinct().select(
            "x", "y", F.floor(F.col("x") / side).cast("long").alias("cx"), F.floor(F.col("y") / side).cast("long").alias("cy"))

    asked, known = with_cell(points), with_cell(saved).select(_cell_id(F.col("cx"), F.col("cy")).alias("ncell"), F.col("x").alias("qx"), F.col("y").alias("qy"))
    touching = _shifted(asked, _offsets(-1, 1, False), ["x", "y"]).join(known.select("ncell").distinct(), "ncell", "left_semi").select("x", "y").distinct()
    rest = asked.join(touching, ["x", "y"], "left_anti")
    close = ((F.col("x") - F.col("qx")) ** 2 + (F.col("y") - F.col("qy")) ** 2) <= F.lit(eps * eps)
    ring = _shifted(rest, _offsets(-3, 3, True), ["x", "y"]).join(known, "ncell").filter(close).select("x", "y").distinct()
    return touching.unionByName(ring)


def dbscan(points: DataFrame, eps: float = 0.6, min_samples: int = 3, key: str = "service") -> DataFrame:
    """``(key, x, y, cluster, kind)`` with kind ``core``, ``border`` or ``noise``."""
    side, eps2 = cell_side(eps), eps * eps
    finite = is_finite(F.col("x")) & is_finite(F.col("y"))
    close = ((F.col("x") - F.col("qx")) ** 2 + (F.col("y") - F.col("qy")) ** 2) <= F.lit(eps2)
    base = points.select(key, "x", "y")
    cells = points_with_core(base, eps, min_samples, key)

    core = cells.filter("core")
    core_cells = cut_lineage(core.select("cell", "cx", "cy").distinct())

    # Components over certain adjacencies of core cells.
    certain_edges = _shifted(core_cells, _offsets(-1, 1, False), []).join(
        core_cells.select(F.col("cell").alias("ncell")), "ncell").select(
        _cell_id(F.col("cx"), F.col("cy")).alias("src"), F.col("ncell").alias("dst"))
    comp1 = connected_components(core_cells.select(F.col("cell").alias("id")), certain_edges)

    # Ring pairs of core cells in different components: does any point of one lie near the other?
    cc = core_cells.join(comp1.withColumnRenamed("id", "cell"), "cell").select("cell", "cx", "cy", "comp")
    pairs = _shifted(cc, _offsets(-3, 3, True), ["cell", "comp"]).join(
        cc.select(F.col("cell").alias("ncell"), F.col("comp").alias("ncomp")), "ncell").filter("comp < ncomp")
    linked = _linked_components(core, pairs.select("cell", "ncell", "comp", "ncomp"), side, eps2)
    if linked.isEmpty():
        cell_comp = comp1.select(F.col("id").alias("cell"), F.col("comp").alias("final"))
    else:
        comp2 = connected_components(comp1.select(F.col("comp").alias("id")).distinct(), linked)
        cell_comp = comp1.join(comp2.select(F.col("id").alias("comp"), F.col("comp").alias("final")), "comp").select(
            F.col("id").alias("cell"), "final")

    # Number clusters by their smallest core key.
    named = core.join(cell_comp, "cell").groupBy("final").agg(F.min("kmin").alias("label"))
    ranked = named.orderBy("label").rdd.zipWithIndex().map(lambda r: (r[0]["final"], r[1]))
    numbers = named.sparkSession.createDataFrame(ranked, "final LONG, cluster INT")
    cell_cluster = cut_lineage(cell_comp.join(numbers, "final").select("cell", "cluster"))

    # Border points: lowest cluster among core neighbours (certain cells, then checked ring cells).
    non_core = cells.filter(~F.col("core")).select("x", "y", "cx", "cy", "cell")
    by_certain = _shifted(non_core, _offsets(-1, 1, False), ["x", "y"]).join(
        cell_cluster.withColumnRenamed("cell", "ncell"), "ncell").groupBy("x", "y").agg(F.min("cluster").alias("c1"))
    core_pts = core.join(cell_cluster, "cell").select(F.col("cell").alias("ncell"), F.col("x").alias("qx"),
                                                       F.col("y").alias("qy"), "cluster")
    by_ring = _shifted(non_core, _offsets(-3, 3, True), ["x", "y"]).join(core_pts, "ncell").filter(close) \
        .groupBy("x", "y").agg(F.min("cluster").alias("c2"))
    border = non_core.join(by_certain, ["x", "y"], "left").join(by_ring, ["x", "y"], "left").select(
        "x", "y", F.least("c1", "c2").alias("cluster"))

    labelled = core.join(cell_cluster, "cell").select("x", "y", "cluster", F.lit("core").alias("kind")).unionByName(
        border.select("x", "y", F.coalesce("cluster", F.lit(-1)).alias("cluster"),
                      F.when(F.col("cluster").isNull(), F.lit("noise")).otherwise(F.lit("border")).alias("kind")))
    good = base.filter(finite).join(labelled, ["x", "y"])
    bad = base.filter(~finite).select(key, "x", "y", F.lit(-1).alias("cluster"), F.lit("noise").alias("kind"))
    return good.select(key, "x", "y", F.col("cluster").cast("int").alias("cluster"), "kind").unionByName(bad)


def dbscan_summary(labels: DataFrame) -> DataFrame:
    """Clusters (noise excluded), noise points and core points."""
    return labels.agg(
        F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("n_clusters"),
        F.count_if(F.col("cluster") == -1).alias("n_noise"),
        F.count_if(F.col("kind") == "core").alias("n_core"),
    )
