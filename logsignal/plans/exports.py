"""Legacy-format exports and the keyed metric appender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import rollup
from logsignal.session import scratch_path
from logsignal.sinks.tables import append_keyed_metric as _append
from logsignal.sinks.tables import legacy_entity_intervals, legacy_service_stats, read_output, write_table
from logsignal.sources.tables import read_table


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_entries")


def legacy_service_stats_export(spark: SparkSession, base_dir: str, target: str | None = None,
                                interval_seconds: int = 2, interval_count: int = 5) -> DataFrame:
    """Write the service statistics as the legacy all-string table (replacing it); return it."""
    stats = rollup.service_stats(_entries(spark, base_dir), interval_seconds, interval_count)
    target = target or scratch_path(spark, "legacy-service-stats")
    write_table(legacy_service_stats(stats), target)
    return read_output(spark, target)


def legacy_entity_interval_export(spark: SparkSession, base_dir: str, target: str | None = None,
                                  interval_seconds: int = 2) -> DataFrame:
    """Write the long interval table with padded labels and string values (replacing it); return it."""
    long_table = rollup.entity_interval_long(rollup.entity_intervals(_entries(spark, base_dir), interval_seconds))
    target = target or scratch_path(spark, "legacy-entity-intervals")
    write_table(legacy_entity_intervals(long_table), target)
    return read_output(spark, target)


def operation_latency_by_service(entries: DataFrame) -> DataFrame:
    """Mean operation latency (ms) per service, over operations with both start and end times."""
    ops = entries.filter(F.col("time_usec") > 0).select(
        F.coalesce(F.col("proto_content.service_name"), F.lit("")).alias("service"),
        F.explode("proto_content.operations").alias("op"),
    )
    start, end = F.col("op.start_time"), F.col("op.end_time")
    latency_ms = ((end["seconds"] - start["seconds"]) * F.lit(1000.0)
                  + (end["nanos"] - start["nanos"]).cast("double") / F.lit(1e6))
    timed = ops.filter(start["seconds"].isNotNull() & end["seconds"].isNotNull())
    return timed.groupBy("service").agg(F.avg(latency_ms).alias("latency_ms"))


def append_keyed_metric(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Append per-service mean operation latency as (destination, aggResponseTime) rows; return them."""
    pairs = operation_latency_by_service(_entries(spark, base_dir))
    target = target or scratch_path(spark, "keyed-metric")
    written = _append(pairs, target, key_col="service", value_col="latency_ms")
    return written
