"""Outages and traffic bursts of services, and the consumers behind them.

Both reports count entries per (interval, service) first, so a hot service costs
one row per map task and interval; later steps move interval rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsignal.functions.counters import counted, interval_start, operation_consumers, service_name

# Day 4 of the epoch was a Monday.
WEEK = "(seconds - 4 * 86400) div (7 * 86400)"


def failure_incidents(entries: DataFrame, interval_seconds: int = 300, min_failed: int = 2) -> DataFrame:
    """Runs of adjacent intervals in which most entries of a service failed.

    Each incident has its bounds, its entries, the time of its first failure (microseconds),
    the most frequent status code (the smallest one among ties) and the number of consumers
    that saw failures.
    """
    code = F.col("proto_content.status.code")
    rows = counted(entries).select(interval_start("time_usec", interval_seconds).alias("seconds"),
                                   service_name().alias("service"), code.alias("code"), "time_usec",
                                   operation_consumers().alias("consumers"))
    key = ["service", "seconds"]
    counts = rows.groupBy(*key).agg(F.count("*").alias("entries"), F.count_if(F.col("code") != 0).alias("failed"),
                                    F.min(F.when(F.col("code") != 0, F.col("time_usec"))).alias("first"))
    by_time = Window.partitionBy("service").orderBy("seconds")
    follows = F.coalesce(F.lag("seconds").over(by_time) == F.col("seconds") - interval_seconds, F.lit(False))
    failing = counts.filter("2 * failed > entries").withColumn("_first", F.when(~follows, F.col("seconds")))
    failing = failing.withColumn("start_seconds", F.max("_first").over(by_time)).drop("_first")

    run = ["service", "start_seconds"]
    incidents = failing.groupBy(*run).agg(
        (F.max("seconds") + interval_seconds).alias("end_seconds"), F.sum("entries").alias("entries"),
        F.sum("failed").alias("failed_entries"), F.min("first").alias("first_failure_usec")).filter(F.col("failed_entries") >= min_failed)
    members = failing.select(*key, "start_seconds")
    failed = rows.filter("code <> 0")
    codes = failed.groupBy(*key, "code").agg(F.count("*").alias("n")).join(members, key).groupBy(*run, "code").agg(
        F.sum("n").alias("n")).groupBy(*run).agg(
        F.max_by("code", F.struct("n", -F.col("code").cast("long"))).alias("top_status_code"))
    callers = failed.select(*key, F.explode("consumers").alias("consumer")).fillna("", "consumer").distinct().join(
        members, key).select(*run, "consumer").distinct().groupBy(*run).agg(F.count("*").alias("consumers"))
    return incidents.join(codes, run).join(callers, run, "left").select(
        *run, "end_seconds", "entries", "failed_entries", "first_failure_usec", "top_status_code",
        F.coalesce("consumers", F.lit(0)).alias("consumers"))


def shared_outages(incidents: DataFrame, interval_seconds: int = 300) -> DataFrame:
    """For every incident the number of other services that failed at the same time, and which failed first.

    Incidents are never paired with each other, however many services fail together. Equal
    spans of time are handled once, and a span meets, interval by interval, only sums over
    services: those failing as it begins, and those that start to fail later in it. A service
    that had already failed earlier in the span is taken off again.
    """
    by_time = Window.partitionBy("service").orderBy("start_seconds")
    spans = incidents.select("service", "start_seconds", "end_seconds", "first_failure_usec",
                             F.lag("end_seconds").over(by_time).alias("previous_end"))
    first = F.struct(F.col("first_failure_usec").alias("usec"), "service")
    span = ["start_seconds", "end_seconds"]
    inside = F.explode(F.sequence("start_seconds", F.col("end_seconds") - interval_seconds, F.lit(interval_seconds).cast("long")))
    windows = spans.groupBy(*span).agg(F.count("*").alias("n"), F.min(first).alias("first")).withColumn("seconds", inside)
    failing = windows.groupBy("seconds").agg(
        F.sum("n").alias("failing"), F.sum(F.when(F.col("start_seconds") == F.col("seconds"), F.col("n")).otherwise(0)).alias("starting"),
        F.min("first").alias("first"))
    again = spans.filter("previous_end is not null").groupBy(F.col("start_seconds").alias("seconds"), "previous_end").agg(
        F.count("*").alias("again"))
    longest = spans.agg(F.max(F.col("end_seconds") - F.col("start_seconds"))).first()[0] or 0
    again = again.filter(F.col("seconds") - F.col("previous_end") < longest)
    steps = windows.select(*span, "seconds")
    seen = steps.join(failing, "seconds").groupBy(*span).agg(
        F.sum(F.when(F.col("seconds") == F.col("start_seconds"), F.col("failing")).otherwise(F.col("starting"))).alias("services"),
        F.min("first").alias("first"))
    twice = steps.filter("seconds > start_seconds").join(again, "seconds").filter("previous_end > start_seconds").groupBy(*span).agg(
        F.sum("again").alias("again"))
    return spans.join(seen.join(twice, span, "left"), span).select(
        "service", *span, (F.col("services") - F.coalesce("again", F.lit(0)) - 1).alias("other_services"),
        F.col("first.service").alias("first_service"), (F.col("first_failure_usec") - F.col("first.usec")).alias("lead_us"))


def burst_consumers(entries: DataFrame, scores: DataFrame, interval_seconds: int = 300) -> DataFrame:
    """Each consumer's share of every traffic burst, next to its share in the rest of that week.

    ``scores`` has one row per interval and service with ``query`` and
    ``is_burst``. The usual share is 0 for a consumer seen only in bursts, and
    null where the service had no queries outside of them.
    """
    calls = counted(entries).select(
        interval_start("time_usec", interval_seconds).alias("seconds"), service_name().alias("service"),
        F.explode(operation_consumers()).alias("consumer")).fillna("", "consumer")
    calls = calls.groupBy("seconds", "service", "consumer").agg(F.count("*").alias("query"))
    scores = scores.select("seconds", "service", "is_burst", F.col("query").alias("_all"), F.expr(WEEK).alias("_week"))
    week = ["_week", "service"]
    # Weeks of services without a burst are left out before the consumers are counted.
    usual_all = scores.groupBy(*week).agg(
        F.sum(F.when(~F.col("is_burst"), F.col("_all"))).alias("_usual_all"), F.bool_or("is_burst").alias("_any")
    ).filter("_any").drop("_any")
    marked = calls.join(scores.join(usual_all, week), ["seconds", "service"])
    usual = marked.filter("not is_burst").groupBy(*week, "consumer").agg(F.sum("query").alias("_usual"))
    return marked.filter("is_burst").join(usual, [*week, "consumer"], "left").select(
        "seconds", "service", "consumer", "query", (F.col("query") / F.col("_all")).alias("burst_share"),
        F.when(F.col("_usual_all") > 0, F.coalesce("_usual", F.lit(0)) / F.col("_usual_all")).alias("usual_share"))
