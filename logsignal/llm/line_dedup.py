"""Drop lines that an earlier document already has, batch by batch.

The hashes of all lines seen so far are kept in levelled runs: tables bucketed
and sorted by hash. A new batch aggregates its own lines, merge-joins them with
each run (only the batch is shuffled, the runs lie ready), drops what a run or
an earlier document of the batch holds, and adds its new hashes as a run of
level 0. When a level has ``fan_in`` runs they are compacted into one of the
next level, so the number of runs grows with the logarithm of the batches.

A line's key is the line without white space at both ends and with A to Z
lower-cased. Keys under ``min_chars`` characters are never dropped. Keys are
compared by 128 bits of hash.

Edge cases: a null text is one empty line. Rows with equal ids are one document
and never make each other lose lines. Rows without an id keep all lines and are
not remembered. Without rows the result is empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.llm.columns import WHITE_SPACE, ascii_lower
from logsignal.session import remove_scratch, scratch_path

KEY = ["h1", "h2"]


class LineRuns:
    """Levelled runs of line hashes under the shared folder."""

    def __init__(self, spark: SparkSession, fan_in: int = 2):
        self.spark, self.fan_in = spark, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.made: list[tuple[str, str]] = []

    def _write(self, keys: DataFrame) -> str:
        name, path = f"line_run_{uuid.uuid4().hex}", scratch_path(self.spark, "line-run")
        self.made.append((name, path))
        keys.select(*KEY).repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option(
            "path", path).saveAsTable(name)
        return name

    def mark(self, keys: DataFrame) -> DataFrame:
        """Add ``known``: whether a run holds the key."""
        known = F.lit(False)
        for i, name in enumerate(name for level in self.levels for name in level):
            keys = keys.join(self.spark.table(name).withColumn(f"_run{i}", F.lit(True)), KEY, "left")
            known = known | F.coalesce(F.col(f"_run{i}"), F.lit(False))
        return keys.withColumn("known", known).select(*[c for c in keys.columns if not c.startswith("_run")], "known")

    def add(self, keys: DataFrame) -> None:
        """Add keys that no run holds, then compact full levels."""
        run, level = self._write(keys), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan_in:
                return
            merged = self.spark.table(self.levels[level][0])
            for name in self.levels[level][1:]:
                merged = merged.unionByName(self.spark.table(name))
            run, self.levels[level] = self._write(merged), []
            level += 1

    def close(self) -> None:
        """Remove the tables that this object wrote."""
        for name, path in self.made:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            remove_scratch(self.spark, path)
        self.levels, self.made = [], []


def _text(text_col: str):
    return F.coalesce(F.col(text_col), F.lit(""))


def line_keys(documents: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``(id, text_hash, at, h1, h2)`` of every line long enough to be dropped."""
    text = _text(text_col)
    lines = documents.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    keys = lines.withColumn("key", F.trim("line", F.lit(WHITE_SPACE))).filter(F.char_length("key") >= min_chars)
    keys = keys.withColumn("key", ascii_lower(F.col("key")))
    return keys.select("id", "text_hash", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"))


def lines_to_drop(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """Take one batch: its lines that repeat an earlier document, and its new keys into the runs."""
    spark = lines.sparkSession
    path = scratch_path(spark, "line-batch")
    firsts = lines.groupBy(*KEY).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    runs.mark(firsts).write.parquet(path)
    keys = spark.read.parquet(path)
    dropped_path = scratch_path(spark, "lines-to-drop")
    repeated = keys.filter("known or first_id <> last_id")
    lines.join(repeated, KEY).filter("known or id <> first_id").select("id", "text_hash", "at").write.parquet(dropped_path)
    runs.add(keys.filter("not known"))
    remove_scratch(spark, path)
    return spark.read.parquet(dropped_path)


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                        batches: int = 4, fan_in: int = 2) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to every row.

    A repeated line stays in the document with the smallest id. The documents
    are taken as ``batches`` ranges of ids, lowest first.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_lines", "n_dropped", "kept_text")
    path = scratch_path(spark, "line-keys")
    line_keys(documents, id_col, text_col, min_chars).write.parquet(path)
    lines = spark.read.parquet(path)
    edges = documents.agg(F.percentile_approx(id_col, F.lit([i / batches for i in range(1, batches)]))).first()[0]
    edges = sorted(set(edges or []))
    runs, dropped = LineRuns(spark, fan_in), None
    try:
        for low, high in zip([None, *edges], [*edges, None], strict=True):
            batch = lines
            if low is not None:
                batch = batch.filter(F.col("id") > low)
            if high is not None:
                batch = batch.filter(F.col("id") <= high)
            found = lines_to_drop(batch, runs)
            dropped = found if dropped is None else dropped.unionByName(found)
    finally:
        runs.close()
        remove_scratch(spark, path)
    dropped = dropped.distinct().groupBy("id", "text_hash").agg(F.collect_list("at").alias("places"))

    # Rows travel in a struct, so no column of theirs can clash.
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    joined = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(_text(text_col)).alias("text_hash")).join(
        dropped, ["id", "text_hash"], "left")
    # The outer transform binds the split lines once for the inner one.
    kept = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places"), lambda i: F.get(lines, i)), "\n"))
    feeds = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n")))
    return joined.select(
        "row.*", (feeds + 1).cast("long").alias("n_lines"),
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), text).otherwise(F.get(kept, F.lit(0))).alias("kept_text"))
