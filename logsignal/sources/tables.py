"""Table and file readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``.

    Callers select only the columns they use; Spark then prunes the scan
    (nested struct fields included) and pushes filters into it.
    """
    return spark.read.parquet(table_path(base_dir, name))


def scan_log_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Every line of the text files matching a glob, with its file and a line id.

    ``line_id`` is unique and stable for a fixed set of files; ``line_no`` is
    null because Spark splits large files between tasks.
    """
    df = spark.read.text(pattern).withColumnRenamed("value", "line")
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
        "line",
    )
