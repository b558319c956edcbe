"""From raw documents to shuffled training shards.

Stages, in order: quality rules, near-duplicate removal, benchmark
decontamination, mixing of sources, sharding. Each takes what the stage before
it kept. ``run`` writes every stage's result as a Parquet table under the shared
checkpoint folder and reads it back for the next one, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsignal.llm import decontamination, mixing, quality, sharding, simhash
from logsignal.session import scratch_path
from logsignal.sources.tables import read_table

SHARDS = 40


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the classifier."""
    return quality.keep_good(docs, quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_toward_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources approach their square-root mix."""
    return mixing.mix_sources(docs, exponent=0.5).drop("copy")


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every row in one of ``SHARDS`` shards of equal size, in random order."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_toward_weights),
    ("sharding", shuffle_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the sharded rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
