"""Streaming service interval counters over arriving log files.

Lines are read as a file stream. Every micro-batch is parsed, its bad lines
are written to a quarantine table, and its good entries are checked against a
fixed lateness rule: an entry counts only if it arrived no later than its
interval start + interval + allowed lateness. Late entries are dropped and
counted. The counts of each micro-batch are then added to the stored interval
table, which rewrites the days they touch and notes the batch in the same step.

The lateness rule is a property of each row, so the result never depends on how
lines were split into batches. A batch that runs again finds itself noted and
changes nothing. Together with the source offsets kept in the checkpoint location
this makes a stop and restart neither lose nor double count lines.

With saved traffic profiles the stream also raises alerts. An interval is final once
a line has arrived after its deadline, since lines come in the order of arrival. It
is then scored once against its service's profile, and abnormal ones go to an alert
table. ``close_intervals`` scores those still open when no more lines will come.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.functions.counters import entry_counters
from logsignal.operators.rollup import COUNTERS, service_intervals
from logsignal.sinks.published import DAY_SECONDS, KeyedCounts, PublishedFolder
from logsignal.sources.json_logs import parse_json_lines
from logsignal.sources.quarantine import bad_lines

LINE_SCHEMA = "line_id BIGINT, source_file STRING, line_no BIGINT, arrived_at TIMESTAMP, line STRING"
INTERVAL_SCHEMA = "seconds BIGINT, service STRING, " + ", ".join(f"{c} BIGINT" for c in COUNTERS)
ALERT_SCHEMA = "seconds BIGINT, service STRING, query BIGINT, mean DOUBLE, std DOUBLE, zscore DOUBLE"


def interval_store(spark: SparkSession, state_dir: str) -> KeyedCounts:
    """The stored interval table of a stream or of repeated batch runs."""
    return KeyedCounts(PublishedFolder(spark, f"{state_dir.rstrip('/')}/intervals"), ["seconds", "service"], COUNTERS, INTERVAL_SCHEMA)


@dataclass(frozen=True)
class StreamJob:
    """Where a stream keeps its state, and how it counts."""

    store: KeyedCounts
    state_dir: str
    interval_seconds: int = 300
    lateness_seconds: int = 7200
    profiles: DataFrame | None = None
    threshold: float = 3.0

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Parse one micro-batch, write its quarantine and late count, and add its interval counts."""
        if batch_id <= self.store.folder.manifest()[1].get("batch", -1):
            self.raise_alerts(batch_id)
            return
        parsed = parse_json_lines(batch, keep=("line_id", "source_file", "line_no", "arrived_at")).persist()
        try:
            self.write_part(bad_lines(parsed, "log_lines"), "quarantine", batch_id)
            good = entry_counters(parsed.filter(F.col("reason").isNull()), self.interval_seconds, keep=("arrived_at",))
            deadline = F.col("seconds") + F.lit(self.interval_seconds + self.lateness_seconds)
            flagged = good.withColumn("late", F.unix_micros(F.col("arrived_at")) > deadline * 1_000_000)
            self.write_part(flagged.agg(F.count_if("late").alias("late_entries"), F.count_if(~F.col("late")).alias("counted_entries")),
                            "progress", batch_id)
            arrived = parsed.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
            number, content = self.store.folder.manifest()
            notes = {"batch": batch_id, "arrived": max(arrived or 0, content.get("arrived", 0))}
            self.store.add(service_intervals(flagged.filter(~F.col("late"))), number, content | notes)
        finally:
            parsed.unpersist()
        self.raise_alerts(batch_id)

    def write_part(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch").parquet(f"{self.state_dir}/{table}")

    def raise_alerts(self, batch_id: int, last: bool = False) -> None:
        """Score the intervals that became final since the last time, and write the abnormal ones."""
        if self.profiles is None:
            return
        number, content = self.store.folder.manifest()
        scored = content.get("scored_before", -(1 << 40))
        # Final: seconds + interval + lateness lies before the latest arrival.
        final = -(-content.get("arrived", 0) // 1_000_000) - self.interval_seconds - self.lateness_seconds
        if last:
            final = 1 << 40
        if final <= scored:
            return
        counts = self.store.table(scored // DAY_SECONDS, final // DAY_SECONDS).filter((F.col("seconds") >= scored) & (F.col("seconds") < final))
        zscore = (F.col("query") - F.col("mean")) / F.nullif("std", F.lit(0.0))
        alerts = counts.join(self.profiles, "service").withColumn("zscore", zscore).filter(F.col("zscore") > self.threshold)
        alerts = alerts.select("seconds", "service", "query", "mean", "std", "zscore")
        content = self.store.folder.with_rows(content, "alerts", alerts, ALERT_SCHEMA)
        self.store.folder.publish(number, content | {"scored_before": final})


def traffic_profiles(entries: DataFrame, interval_seconds: int = 300) -> DataFrame:
    """``(service, mean, std)`` of each service's queries per interval, over the intervals it has entries in."""
    return service_intervals(entry_counters(entries, interval_seconds)).groupBy("service").agg(
        F.avg("query").alias("mean"), F.stddev_samp("query").alias("std"))


def start_stream(spark: SparkSession, source_dir: str, state_dir: str, interval_seconds: int = 300,
                 lateness_seconds: int = 7200, max_files_per_trigger: int = 1, available_now: bool = True,
                 profiles: DataFrame | None = None):
    """Start the streaming job over Parquet files of log lines landing in ``source_dir``.

    ``profiles`` (service, mean, std of the queries per interval) turns on alerts.
    """
    state_dir = state_dir.rstrip("/")
    job = StreamJob(interval_store(spark, state_dir), state_dir, interval_seconds, lateness_seconds, profiles)
    lines = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(source_dir))
    writer = lines.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint").foreachBatch(job.process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def interval_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current service interval table."""
    return interval_store(spark, state_dir).table()


def close_intervals(spark: SparkSession, state_dir: str, profiles: DataFrame) -> None:
    """Score all intervals that are still open; for a stream that gets no more lines."""
    StreamJob(interval_store(spark, state_dir), state_dir.rstrip("/"), profiles=profiles).raise_alerts(-1, last=True)


def alert_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts raised so far, one for each abnormal interval of a service."""
    return interval_store(spark, state_dir).folder.rows("alerts", ALERT_SCHEMA)


def late_entries(spark: SparkSession, state_dir: str) -> DataFrame:
    """Late and counted entries over all batches."""
    progress = spark.read.parquet(f"{state_dir.rstrip('/')}/progress")
    return progress.agg(F.sum("late_entries").alias("late_entries"), F.sum("counted_entries").alias("counted_entries"))
