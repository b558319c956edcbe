"""Jobs over stored tables: each applies one corpus operator to a whole table.

Every function takes ``(spark, base_dir)``, reads Parquet tables named
``<table>.parquet`` under ``base_dir`` and returns a DataFrame. Where an operator
returns texts or spans, its job returns their sizes and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.llm import (byte_bpe, decontamination, html_text, line_dedup, lm_scoring, mixing, quality, repeated_spans,
                           sharding, simhash, url_filter)
from logsignal.sources.tables import read_table


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url")).drop("url")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts of every document, and the checksum of the text left after dropping repeated lines."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents, min_chars=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words, log score and mean log score per word of every document."""
    return lm_scoring.score_documents(read_table(spark, base_dir, "documents"))


def documents_without_repeated_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Removed bytes and spans of every document, and the checksum of the bytes left."""
    cut = repeated_spans.remove_repeated_spans(read_table(spark, base_dir, "documents"), window=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def shuffled_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into shards of equal row counts."""
    placed = sharding.shuffle_into_shards(read_table(spark, base_dir, "documents"), shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents repeated toward the square-root mix of their sources, in random order."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"), exponent=0.5)


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that contain benchmark text, with the item, place and length of each overlap."""
    return decontamination.benchmark_overlaps(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts, rule result and verdict of every document."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(documents, read_table(spark, base_dir, "labels"))
    return quality.score_quality(documents, model).drop("text")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(read_table(spark, base_dir, "pages"))


def encoded_documents(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the bytes they decode to.

    ``rank_file`` defaults to a multilingual vocabulary in the folder that TOKENIZER_DIR names.
    """
    vocabulary = byte_bpe.read_vocabulary(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.round_trip_digests(read_table(spark, base_dir, "documents"), vocabulary)
