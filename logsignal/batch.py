"""The batch job as a command: log files to the four output tables.

Example::

    spark-submit --master yarn -m logsignal.batch "hdfs:///logs/*/*.json" hdfs:///tables --interval 300 --count 2016

(or ``python -m logsignal.batch ...``). The tables are published together under the
output folder; :func:`logsignal.sinks.published.read_published` reads them by name.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.plans.tables_job import OutputTables, lines_to_tables
from logsignal.sinks.published import read_published
from logsignal.sources.tables import scan_log_lines


def positive(text: str) -> int:
    if (value := int(text)) <= 0:
        raise argparse.ArgumentTypeError(f"{text} is not positive")
    return value


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="logsignal.batch", description="Count log files into the four output tables.")
    parser.add_argument("pattern", help="path pattern of the log files")
    parser.add_argument("folder", help="folder to publish the tables in")
    parser.add_argument("--interval", type=positive, default=2, help="seconds in an interval")
    parser.add_argument("--count", type=positive, default=5, help="number of intervals that the statistics cover")
    parser.add_argument("--text-format", action="store_true", help="lines are in protobuf text format, not JSON")
    defaults = OutputTables("")
    for name in ("entity_intervals", "service_intervals", "service_stats", "consumer_stats"):
        parser.add_argument(f"--{name.replace('_', '-')}", default=getattr(defaults, name), help="name of this output table")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> OutputTables:
    """Run the job for some command-line arguments; returns the published tables' names."""
    args = arguments(argv)
    spark = SparkSession.builder.appName("logsignal-batch").getOrCreate()
    out = OutputTables(args.folder, args.entity_intervals, args.service_intervals, args.service_stats, args.consumer_stats)
    lines_to_tables(scan_log_lines(spark, args.pattern), out, args.text_format, args.interval, args.count, args.pattern)
    return out


def table_totals(spark: SparkSession, out: OutputTables) -> DataFrame:
    """Rows and queries of every service and consumer in each published table.

    An entity has the same queries in all of its tables, which makes this a check of a run.
    """
    parts = []
    for table, kind, name, queries in (
            (out.entity_intervals, F.col("entity_type"), "entity_name", F.when(F.col("field_name") == "query", F.col("field_value")).otherwise(0)),
            (out.service_intervals, F.lit("service"), "service", F.col("query")),
            (out.service_stats, F.lit("service"), "service", F.col("query_sum")),
            (out.consumer_stats, F.lit("consumer"), "consumer", F.col("query_sum"))):
        parts.append(read_published(spark, out.folder, table).groupBy(
            F.lit(table).alias("output_table"), kind.alias("entity_type"), F.col(name).alias("entity_name")).agg(
            F.count("*").alias("row_count"), F.sum(queries).cast("long").alias("query_sum")))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


if __name__ == "__main__":
    main()
