"""Quality rules: count rules and a calibrated classifier over whole texts.

The classifier is a logistic regression on hashed n-gram frequencies: words,
word pairs and byte trigrams each fall into one of ``BUCKETS`` buckets, and a
text's feature is the share of its n-grams in each. It is fitted with Spark ML
on at most ``sample_rows`` labelled rows, calibrated on rows held out from the
fit, and applied to Arrow batches of every text. The weights (one number per
bucket) are the only thing sent to the tasks.

Edge cases: a null text counts as empty; a text under ``min_words`` words or
with too many repeated words fails whatever the classifier says; a null label
or id is not trained on; without labels of both kinds the classifier accepts
every text. Repeated rows are scored alike. Input columns that carry the name
of a result column are replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsignal.llm.text import TextBlock, mixed, per_row, text_blocks
from logsignal.session import ship_package

BUCKETS = 1 << 14
FAMILIES = 3  # words, word pairs, byte trigrams
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass
class QualityModel:
    """Weights per hashed n-gram, and the slope and offset that turn a score into a probability."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FAMILIES * BUCKETS))
    slope: float = 0.0
    offset: float = 20.0

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -30, 30)))


def ngram_buckets(block: TextBlock) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per n-gram family: the bucket of every n-gram, and the n-gram count before each row."""
    starts, ends, before = block.words()
    words = block.span_hash(starts, ends)
    first = np.zeros(len(words), dtype=bool)
    first[before[:-1][before[:-1] < before[1:]]] = True
    pairs = np.flatnonzero(~first[1:])
    hashed = mixed(words[pairs] * np.uint64(3) + words[pairs + 1])
    data = block.data.astype(np.uint32)
    inside = np.ones(max(len(data) - 2, 0), dtype=bool)
    for back in (1, 2):  # trigrams do not run across rows
        at = block.bounds[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    at = np.flatnonzero(inside)
    trigrams = (data[at] | data[at + 1] << np.uint32(8) | data[at + 2] << np.uint32(16)) * np.uint32(2654435761)
    return [
        ((words % np.uint64(BUCKETS)).astype(np.int64), before),
        ((hashed % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS, np.searchsorted(pairs, before)),
        ((trigrams >> np.uint32(18)).astype(np.int64) + 2 * BUCKETS, np.searchsorted(at, block.bounds)),
    ]


def scores(block: TextBlock, weights: np.ndarray) -> np.ndarray:
    total = np.zeros(block.rows)
    for buckets, before in ngram_buckets(block):
        total += per_row(weights[buckets], before) / np.maximum(np.diff(before), 1)
    return total


def _repeats(keys: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its row holds an equal item, and whether an equal one stands earlier."""
    rows = np.repeat(np.arange(len(before) - 1), np.diff(before))
    order = np.lexsort((keys, rows))  # stable: equal items stay in text order
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    earlier, any_equal = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order[1:]] = same
    any_equal[order[1:]] = same
    any_equal[order[:-1]] |= same
    return any_equal, earlier


def text_counts(block: TextBlock) -> list[np.ndarray]:
    """The ``COUNTS`` of every row."""
    starts, ends, before = block.words()
    characters = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=characters[1:])
    word_chars = per_row(characters[ends] - characters[starts], before)
    n_symbols = per_row(SYMBOLS[block.data], block.bounds)

    line_starts, line_ends, lines_before = block.lines()
    filled = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    # An equal earlier line has a word exactly when this one has.
    _, earlier = _repeats(block.span_hash(line_starts, line_ends), lines_before)
    n_dup_lines = per_row(earlier & filled, lines_before)

    words = block.span_hash(starts, ends)
    repeated = np.zeros(len(words), dtype=bool)
    rows = np.repeat(np.arange(block.rows), np.diff(before))
    at = np.flatnonzero(rows[2:] == rows[:-2])
    if len(at):
        windows = mixed(mixed(words[at] * np.uint64(3) + words[at + 1]) * np.uint64(5) + words[at + 2])
        any_equal, _ = _repeats(windows, np.searchsorted(at, before))
        for shift in range(3):
            repeated[at[any_equal] + shift] = True
    return [np.diff(before), word_chars, n_symbols, n_dup_lines, per_row(repeated, before)]


def fit_quality_model(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", sample_rows: int = 3000, iterations: int = 15) -> QualityModel:
    """Fit and calibrate the classifier on at most ``sample_rows`` labelled rows.

    The rows are those with the smallest hashed ids, so the same tables always
    give the same sample; one in five of them is held out for the calibration.
    """
    ship_package(documents.sparkSession)
    picked = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
        .filter("_id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("_id"), "_id", "label").limit(sample_rows)
    )
    # At most sample_rows ids: sent to the scan of the documents, so no text is shuffled to find them.
    rows = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "_id")

    def features(batches):
        for batch in batches:
            text = batch.column("text")
            index, value = [None] * len(text), [None] * len(text)
            for block in text_blocks(text):
                families = ngram_buckets(block)
                for i in range(block.rows):
                    counted = [np.unique(b[n[i]:n[i + 1]], return_counts=True) for b, n in families]
                    index[block.first_row + i] = np.concatenate([k for k, _ in counted])
                    value[block.first_row + i] = np.concatenate([c / max(c.sum(), 1) for _, c in counted])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("label"), pa.array(index, pa.list_(pa.int32())),
                 pa.array(value, pa.list_(pa.float64()))], names=["_id", "label", "index", "value"])

    schema = f"_id {rows.schema['_id'].dataType.simpleString()}, label double, index array<int>, value array<double>"
    as_vector = F.udf(lambda index, value: SparseVector(FAMILIES * BUCKETS, index, value), VectorUDT())
    sample = rows.mapInArrow(features, schema).select(
        "label", (F.pmod(F.xxhash64("_id", F.lit("held out")), F.lit(5)) == 0).alias("held_out"),
        as_vector("index", "value").alias("features")).persist()
    try:
        seen = {(r["held_out"], r["label"]) for r in sample.select("held_out", "label").distinct().collect()}
        if not {(False, 0.0), (False, 1.0)} <= seen:
            return QualityModel()
        fitted = LogisticRegression(maxIter=iterations, regParam=0.01).fit(sample.filter("not held_out"))
        model = QualityModel(fitted.coefficients.toArray(), 1.0, float(fitted.intercept))
        if {(True, 0.0), (True, 1.0)} <= seen:
            weights = fitted.coefficients
            score = F.udf(lambda v: SparseVector(1, [0], [float(v.dot(weights))]), VectorUDT())
            held_out = sample.filter("held_out").select("label", score("features").alias("features"))
            line = LogisticRegression(maxIter=50, regParam=0.001).fit(held_out)
            model.slope, model.offset = float(line.coefficients[0]), float(line.intercept)
        return model
    finally:
        sample.unpersist()


def score_quality(documents: DataFrame, model: QualityModel, text_col: str = "text", min_words: int = 50,
                  max_repeat_percent: int = 50, min_probability: float = 0.5) -> DataFrame:
    """Add the counts, ``base_failed``, the ``probability`` of good quality and ``kept`` to every row."""
    ship_package(documents.sparkSession)
    added = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS] + [
        T.StructField("base_failed", T.BooleanType()), T.StructField("probability", T.DoubleType()),
        T.StructField("kept", T.BooleanType())])
    text = documents[text_col].alias("_text_to_score")
    source = documents.select(*[documents[c] for c in documents.columns if c not in added.names], text)
    passed = source.schema.fields[:-1]

    def score(batches):
        for batch in batches:
            parts = []
            for block in text_blocks(batch.column(len(passed))):
                counts = text_counts(block)
                failed = (counts[0] < min_words) | (100 * counts[4] > max_repeat_percent * counts[0])
                chance = model.probability(scores(block, model.weights))
                parts.append([*counts, failed, chance, ~failed & (chance >= min_probability)])
            if parts:
                new = [pa.array(np.concatenate(p)) for p in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=[f.name for f in passed] + added.names)

    return source.mapInArrow(score, T.StructType(passed + added.fields))


def keep_good(documents: DataFrame, model: QualityModel, text_col: str = "text", **rules) -> DataFrame:
    """The rows of ``documents`` that pass, with their own columns."""
    named = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("_row"),
                             documents[text_col].alias("_text"))
    return score_quality(named, model, "_text", **rules).filter("kept").select("_row.*")
