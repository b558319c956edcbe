"""Repeated batch runs that merge newly arrived log files into a stored interval table.

State lives under one folder on shared storage: the interval table (see
:class:`logsignal.sinks.published.KeyedCounts`) the source files that have been
counted, and their bad lines. All change together when a run publishes its manifest, so a run that
stops half-way counts nothing, and its files are taken again.

A run takes only source files that are not among them (an anti join), so a rerun over
processed files changes nothing. In any grouping or order of runs the table equals the
one computed from all files at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.functions.counters import entry_counters
from logsignal.operators.rollup import service_intervals
from logsignal.sources.json_logs import parse_json_lines
from logsignal.sources.quarantine import bad_lines
from logsignal.streaming.intervals import interval_store

FILE_SCHEMA = "source_file STRING"
BAD_SCHEMA = "source_table STRING, line_id BIGINT, source_file STRING, line_no BIGINT, reason STRING"


def run_once(lines: DataFrame, state_dir: str, interval_seconds: int = 300) -> DataFrame:
    """Merge the counts of the not yet processed files among ``lines`` into the stored table.

    ``lines`` has ``line_id, source_file, line_no, line``. Returns the merged table.
    """
    store = interval_store(lines.sparkSession, state_dir)
    new_lines = lines.join(store.folder.rows("files", FILE_SCHEMA), "source_file", "left_anti")
    new_files = new_lines.select("source_file").distinct()
    if not new_files.isEmpty():
        parsed = parse_json_lines(new_lines, keep=("line_id", "source_file", "line_no")).persist()
        try:
            number, content = store.folder.manifest()
            content = store.folder.with_rows(content, "files", new_files, FILE_SCHEMA)
            content = store.folder.with_rows(content, "bad_lines", bad_lines(parsed, "log_lines"), BAD_SCHEMA)
            store.add(service_intervals(entry_counters(parsed.filter(F.col("reason").isNull()), interval_seconds)), number, content)
        finally:
            parsed.unpersist()
    return store.table()


def quarantined(spark: SparkSession, state_dir: str) -> DataFrame:
    """The unusable lines of all counted files."""
    return interval_store(spark, state_dir).folder.rows("bad_lines", BAD_SCHEMA)
