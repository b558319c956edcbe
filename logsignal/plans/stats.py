"""Jobs over the exported service statistics table: loading and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsignal.sources import stats_table
from logsignal.sources.tables import read_table


def frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats_table.analysis_frame(read_table(spark, base_dir, "exported_service_stats"))


def analysis_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named services with feature names and every value parsed as a double."""
    return frame(spark, base_dir)


def error_services(spark: SparkSession, base_dir: str) -> DataFrame:
    """Services with check, quota or status errors, per error kind."""
    return stats_table.error_services(frame(spark, base_dir))


def preview_service_stats(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first five rows of the analysis frame in service order."""
    return stats_table.preview_rows(frame(spark, base_dir), n)
