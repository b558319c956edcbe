"""Hard negatives: rows of another label that score close below an anchor's positives.

A score is the inner product of two rows' vectors of whole numbers. It comes from
Kronecker-packed products: the components of several candidates are biased to be
positive and put side by side into the fields of one wide number, so that one
multiplication by an anchor's component serves them all. The sum over the
components holds every candidate's score in its own field, wide enough never to
spill into the next; unpacking and taking off the bias gives exact scores. Wide
numbers are whole doubles below 2^53, which matrix products add up exactly.
Rows with very large components use Python's unbounded integers instead.

The anchors are a set of queries against all rows. They are taken in slices of
about ``slice_rows``, sent to every task; each task reads its share of the rows in
blocks and keeps the best few for each anchor. The first pass over the rows finds
an anchor's positives, the second its negatives below each of them. Results of a
slice are stored before the next one starts.

Edge cases: rows without a label or vector, and vectors with a null, NaN or
infinite component take no part. A shorter vector reads as if zeros followed.
Repeated rows count each time; only the anchor's own row is no candidate. Components
and scores beyond 64 bits are held at the limits. Without anchors or rows the result
is empty. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsignal.session import scratch_path, ship_package

EXACT_BITS = 53  # whole numbers below 2^53 are exact in a double
PLAIN_LIMIT = 1 << 20  # larger components are multiplied apart from the rest
LONG = np.iinfo(np.int64)
NONE = LONG.min  # the key of a row that is no candidate
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of every anchor with every candidate, several candidates at a time."""
    (n, size), m = anchors.shape, len(candidates)
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    largest = size * (int(anchors.max(initial=0)) - low_a) * (int(candidates.max(initial=0)) - low_c)
    width = max(largest.bit_length(), 1)
    fields = EXACT_BITS // width
    if not fields:
        return _wide_products(anchors.astype(object) - low_a, candidates.astype(object) - low_c, low_a, low_c, -(-width // 8))
    a, c = anchors - low_a, candidates - low_c
    rows = -(-m // fields)
    packed = np.zeros((rows, size))
    for f in range(fields):
        part = c[f * rows:(f + 1) * rows]
        packed[:len(part)] += part * float(1 << f * width)
    product = (a.astype(np.float64) @ packed.T).astype(np.int64)
    found = np.empty((n, fields * rows), dtype=np.int64)
    for f in range(fields):
        found[:, f * rows:(f + 1) * rows] = product >> f * width & (1 << width) - 1
    found = found[:, :m]
    found += (low_c * a.sum(axis=1) + size * low_a * low_c)[:, None]
    found += low_a * c.sum(axis=1)
    return found


def _wide_products(a: np.ndarray, c: np.ndarray, low_a: int, low_c: int, width: int) -> np.ndarray:
    """The same with all candidates in one integer per component, in fields of ``width`` bytes."""
    packed = [int.from_bytes(b"".join(x.to_bytes(width, "little") for x in column), "little") for column in c.T]
    taken_off = [low_a * int(sum(row)) for row in c]
    found = np.empty((len(a), len(c)), dtype=np.int64)
    for i, row in enumerate(a):
        fields = sum(x * wide for x, wide in zip(row, packed, strict=True)).to_bytes(width * len(c), "little")
        rest = low_c * int(sum(row)) + len(row) * low_a * low_c
        for j, less in enumerate(taken_off):
            score = int.from_bytes(fields[j * width:(j + 1) * width], "little") + less + rest
            found[i, j] = min(max(score, -LONG.max), LONG.max)
    return found


def exact_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of two sets of whole-number vectors, as an anchors x candidates array."""
    def parts(rows: np.ndarray) -> list[np.ndarray]:
        large = ((rows > PLAIN_LIMIT) | (rows < -PLAIN_LIMIT)).any(axis=1)
        return [p for p in (np.flatnonzero(~large), np.flatnonzero(large)) if len(p)]

    of_anchors, of_candidates = parts(anchors), parts(candidates)
    if len(of_anchors) == len(of_candidates) == 1:
        return _packed_products(anchors, candidates)
    found = np.empty((len(anchors), len(candidates)), dtype=np.int64)
    for a in of_anchors:
        for c in of_candidates:
            found[np.ix_(a, c)] = _packed_products(anchors[a], candidates[c])
    return found


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Rows of a list column as an array of ``size`` columns, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy()
    if (lengths == size).all():
        return flat.reshape(-1, size)
    filled = np.zeros((len(lengths), size), dtype=np.int64)
    filled[np.arange(size) < lengths[:, None]] = flat
    return filled


class Best:
    """The best ``keep`` (score, id) for every place of an array, over all blocks seen so far."""

    def __init__(self, shape: tuple[int, ...], keep: int):
        self.keep = keep
        self.scores = np.full((*shape, keep), NONE)
        self.ids = np.full((*shape, keep), LONG.max)

    def add(self, at, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in one block of candidates; ``keys`` orders each row's candidates and ends in their place."""
        m = keys.shape[1]
        if m > self.keep:
            keys = np.partition(keys, m - self.keep, axis=1)[:, m - self.keep:]
        place = m - 1 - keys % m
        new_scores = np.where(keys == NONE, NONE, np.take_along_axis(scores, place, axis=1))
        both_scores = np.concatenate([self.scores[at], new_scores], axis=1)
        both_ids = np.concatenate([self.ids[at], np.where(keys == NONE, LONG.max, ids[place])], axis=1)
        order = np.lexsort((both_ids, -np.maximum(both_scores, -LONG.max)), axis=1)[:, :self.keep]
        self.scores[at] = np.take_along_axis(both_scores, order, axis=1)
        self.ids[at] = np.take_along_axis(both_ids, order, axis=1)


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _scored_blocks(batches, anchors: np.ndarray, size: int, rows: int = 4096, anchor_rows: int = 512):
    """For every block of rows and part of the anchors: the part, the block's columns, scores and keys.

    Keys sort like (score, smaller id first) and are unique within a row.
    """
    for block in _blocks(batches, rows):
        row, ids, labels = (block.column(i).to_numpy() for i in range(3))
        order = np.lexsort((row, ids))
        row, ids, labels, vectors = row[order], ids[order], labels[order], _matrix(block.column(3), size)[order]
        last_first = np.arange(len(ids))[::-1]
        for start in range(0, len(anchors), anchor_rows):
            part = slice(start, start + anchor_rows)
            scores = exact_scores(anchors[part], vectors)
            ranks = scores
            if max(int(scores.max()), -int(scores.min())) >= LONG.max // (2 * len(ids)):
                ranks = np.unique(scores, return_inverse=True)[1].reshape(scores.shape)
            yield part, row, ids, labels, scores, ranks * len(ids) + last_first


def _positives(stored: DataFrame, slice_: dict, keep: int, size: int) -> DataFrame:
    """``(anchor, n, positive_id, score)``: the best ``keep`` other rows of each anchor's label."""
    def find(batches):
        best = Best((len(slice_["row"]),), keep)
        for part, row, ids, labels, scores, keys in _scored_blocks(batches, slice_["vectors"], size):
            fits = (labels == slice_["label"][part, None]) & (row != slice_["row"][part, None])
            best.add(part, np.where(fits, keys, NONE), scores, ids)
        anchor, n = np.nonzero(best.scores != NONE)
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(best.ids[anchor, n]), pa.array(best.scores[anchor, n])],
                                         names=["anchor", "positive_id", "score"])

    found = stored.mapInArrow(find, "anchor long, positive_id long, score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "positive_id")
    return found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= keep)


def _negatives(stored: DataFrame, slice_: dict, positives: pa.Table, keep: int, band: tuple[int, int], size: int) -> DataFrame:
    """The best ``keep`` rows of other labels inside the band below each positive."""
    anchor, n, positive_id, score = (positives.column(c).to_numpy() for c in ("anchor", "n", "positive_id", "score"))
    n = n - 1
    of_positive = [int(s) for s in score]
    # Scores outside the band can't lie between these bounds; a negative positive's band is empty.
    shape = (len(slice_["row"]), int(n.max(initial=0)) + 1)
    least, most = np.full(shape, 1), np.full(shape, 0)
    least[anchor, n] = [-(-band[0] * s // 100) if s >= 0 else 1 for s in of_positive]
    most[anchor, n] = [band[1] * s // 100 if s >= 0 else 0 for s in of_positive]
    ids, scores_of = np.zeros(shape, dtype=np.int64), np.zeros(shape, dtype=np.int64)
    ids[anchor, n], scores_of[anchor, n] = positive_id, score
    anchor_ids = slice_["id"]

    def find(batches):
        best = [Best(shape[:1], keep) for _ in range(shape[1])]
        for part, _, row_ids, labels, scores, keys in _scored_blocks(batches, slice_["vectors"], size):
            keys = np.where(labels == slice_["label"][part, None], NONE, keys)
            for k, kept in enumerate(best):
                fits = (scores >= least[part, k, None]) & (scores <= most[part, k, None])
                some = np.flatnonzero(fits.any(axis=1))
                if len(some):
                    kept.add(part.start + some, np.where(fits[some], keys[some], NONE), scores[some], row_ids)
        for k, kept in enumerate(best):
            a, place = np.nonzero(kept.scores != NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (a, np.full(len(a), k), anchor_ids[a], ids[a, k], kept.ids[a, place], scores_of[a, k],
                                       kept.scores[a, place])],
                names=["anchor", "n", "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    found = stored.mapInArrow(find, "anchor long, n long, anchor_id long, positive_id long, negative_id long, "
                                    "positive_score long, negative_score long")
    order = Window.partitionBy("anchor", "n").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def mine_hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: float = 256.0, positives: int = 5, negatives: int = 3,
                        band: tuple[int, int] = (50, 95), slice_rows: int = 16_384) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that meet ``anchors``.

    Components become ``floor(scale * x)``. Of each anchor's ``positives`` best other rows of its
    label, each gets the best ``negatives`` rows of other labels that score between ``band`` percent
    of it. Higher scores come first, then smaller ids.
    """
    spark = rows.sparkSession
    ship_package(spark)
    double = F.transform(vector_col, lambda x: x.cast("double"))
    path = scratch_path(spark, "scaled-vectors")
    usable = F.forall(double, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows.filter(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(double, lambda x: F.floor(x * F.lit(scale)).cast("long")).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    ).repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).select(
        F.monotonically_increasing_id().alias("row"), "id", "label", "vector", "is_anchor").write.parquet(path)
    stored = spark.read.parquet(path)
    size, n_anchors = stored.agg(F.max(F.size("vector")), F.count_if("is_anchor")).first()
    if not n_anchors:
        return spark.createDataFrame([], RESULT)
    candidates = stored.select("row", "id", "label", "vector")
    slices, out = -(-n_anchors // slice_rows), scratch_path(spark, "hard-negatives")
    for k in range(slices):
        chosen = stored.filter("is_anchor").filter(F.pmod(F.xxhash64("row"), F.lit(slices)) == k)
        table = chosen.select("row", "id", "label", "vector").toArrow().combine_chunks()
        slice_ = {name: table.column(name).to_numpy() for name in ("row", "id", "label")}
        slice_["vectors"] = _matrix(table.column("vector").combine_chunks(), size)
        best = _positives(candidates, slice_, positives, size).toArrow()
        _negatives(candidates, slice_, best, negatives, band, size).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(out)
    return spark.read.schema(RESULT).parquet(out)
