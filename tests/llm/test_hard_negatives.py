"""Hard negatives against a brute-force search in plain Python, on rows made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsignal.llm import hard_negatives


def by_hand(rows, scale=256.0, positives=5, negatives=3):
    kept = [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (anchor, a, own) in enumerate(kept):
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=False)), i, label, n) for n, (i, v, label) in enumerate(kept) if n != at)
        for p, positive, _, _ in [s for s in scored if s[2] == own][:positives]:
            near = [(i, n) for n, i, label, _ in scored if label != own and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (i, n) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("slice_rows", [1000, 7])
def test_same_as_brute_force(spark, slice_rows):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(300):
        c = rng.choice(centres)
        rows.append((i, [x + rng.gauss(0, 0.6) for x in c], rng.choice([rng.randrange(4), centres.index(c)])))
    rows += [(300, [1.0] * 6, None), (310, None, 1), (320, [None] + [1.0] * 5, 1), (330, [math.nan] * 6, 1), (340, [math.inf] * 6, 2)]
    rows += [(350, [], 1), (360, [2.0, 1.0], 1), (370, [0.0] * 6, 2), (380, [3e5] * 6, 3), (390, [-4e6, 5e6, 1.0, 1.0, 1.0, 1.0], 0)]
    rows += [(20, rows[20][1], rows[20][2])] * 2 + [(rows[40][0] + 1000, rows[40][1], rows[40][2])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, row int, anchor string")
    found = hard_negatives.mine_hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0, slice_rows=slice_rows).collect()
    assert sorted(map(tuple, found)) == by_hand(rows)


def test_no_anchors_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 5).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [1, 100, 3000, 2**26, 2**40])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, c = (rng.integers(-size, size, (n, 9), endpoint=True) for n in (5, 23))
    c[3] = 2**30
    exact = a.astype(object) @ c.astype(object).T
    limit = np.iinfo(np.int64).max
    assert (hard_negatives.exact_scores(a, c) == np.clip(exact, -limit, limit)).all()
