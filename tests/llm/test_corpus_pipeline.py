"""The stages of the corpus pipeline on documents made up for the tests, each against an independent calculation."""

from __future__ import annotations

import collections
import random

import pytest

import corpus_pipeline
from logsignal.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def tables(spark):
    """Good prose, rejected junk, copies, and documents with benchmark text, from two sources."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    items = [prose(25) for _ in range(4)]
    texts = {i: prose(rng.randint(60, 120)) for i in range(300)}
    junk = {i: " ".join("$#" + w[0] * 9 for w in rng.choices(words, k=80)) for i in range(300, 400)}
    short = {i: prose(20) for i in range(400, 410)}
    copies = {i: texts[i - 500] for i in range(500, 530)}
    leaks = {i: f"{prose(60)} {items[i % 4]} {prose(60)}" for i in range(600, 620)}
    documents = texts | junk | short | copies | leaks
    folder = scratch_path(spark, "made-up-corpus")
    spark.createDataFrame([(i, t, "en", "big" if i % 5 else "small", len(t)) for i, t in documents.items()], SCHEMA).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts.keys() | copies.keys() | leaks.keys(), copies.keys(), leaks.keys()


def test_every_stage_keeps_what_it_should(spark, tables):
    folder, good, copies, leaks = tables
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append(collections.Counter(r.doc_id for r in docs.select("doc_id").collect()))
        assert docs.columns[:5] == columns
    assert kept[0].keys() == good and kept[1].keys() == good - copies and kept[2].keys() == good - copies - leaks
    # Square-root weights: the fifth of small documents becomes a third of the rows.
    assert sum(n for i, n in kept[3].items() if i % 5 == 0) / kept[3].total() == pytest.approx(1 / 3, abs=0.07)
    assert kept[3].total() == pytest.approx(300, rel=0.2) and kept[3].keys() <= kept[2].keys()
    assert kept[4] == kept[3]
    sizes = [r["count"] for r in docs.groupBy("shard").count().collect()]
    assert len(sizes) == corpus_pipeline.SHARDS and max(sizes) - min(sizes) <= 1


def test_run_writes_all_stages_and_takes_an_empty_table(spark, tables):
    folder, good, copies, leaks = tables
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} <= good - copies - leaks
    empty = scratch_path(spark, "empty-corpus")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
