"""Interval rollups and per-entity statistics of request logs.

Entities are services (by name) and consumers (by calling project). Every
counter is summed per fixed time interval first; statistics are then taken over
the intervals in which the entity appears (silent intervals are not zeros).

Plan shape: the entry scan reads only the payload paths it needs; the first
aggregation, keyed by (interval, entity), runs a partial aggregate before its
shuffle, so a hot service or consumer costs one row per map task and interval;
the per-entity aggregation then shuffles only interval rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsignal.functions.counters import consumer_queries, counted, entry_counters, interval_start, list_length
from logsignal.functions.counters import operation_consumers, service_name, status_failed
from logsignal.functions.numeric import range_deviation, ratio_nan_inf

COUNTERS = ["query", "check_error", "quota_error", "status_error"]
# Field labels of the long table, in counter order.
FIELD_LABELS = {"query": "query", "check_error": "check", "quota_error": "quota", "status_error": "status"}


def _check_count(interval_count: int) -> None:
    if interval_count <= 0:
        raise ValueError("interval_count must be positive")


def service_intervals(counters: DataFrame) -> DataFrame:
    """Per (interval, service): sums of the four entry counters; all-zero rows stay."""
    return counters.groupBy("seconds", "service").agg(*[F.sum(c).alias(c) for c in COUNTERS])


def service_interval_table(entries: DataFrame, interval_seconds: int = 2) -> DataFrame:
    """``(seconds, service, query, check_error, quota_error, status_error)`` from log entries."""
    return service_intervals(entry_counters(entries, interval_seconds))


def service_stats_from_intervals(intervals: DataFrame, interval_count: int = 5) -> DataFrame:
    """Per service: totals, mean queries per configured interval, range deviation, error ratios.

    The mean divides by ``interval_count`` as given, never by the number of
    intervals observed. Ratios give NaN for 0/0 and Infinity for n/0.
    """
    _check_count(interval_count)
    agg = intervals.groupBy("service").agg(
        *[F.sum(c).alias(f"{c}_sum") for c in COUNTERS],
        F.max("query").alias("_hi"),
        F.min("query").alias("_lo"),
    )
    q = F.col("query_sum")
    return agg.select(
        "service",
        *[F.col(f"{c}_sum") for c in COUNTERS],
        (q.cast("double") / F.lit(float(interval_count))).alias("query_per_interval"),
        range_deviation(F.col("_hi"), F.col("_lo"), q).alias("query_dev"),
        ratio_nan_inf(F.col("check_error_sum"), q).alias("check_error_ratio"),
        ratio_nan_inf(F.col("quota_error_sum"), q).alias("quota_error_ratio"),
        ratio_nan_inf(F.col("status_error_sum"), q).alias("status_error_ratio"),
    )


def service_stats(entries: DataFrame, interval_seconds: int = 2, interval_count: int = 5) -> DataFrame:
    """The flagship statistics table: one row per service with a counted entry."""
    return service_stats_from_intervals(service_interval_table(entries, interval_seconds), interval_count)


def consumer_intervals(entries: DataFrame, interval_seconds: int = 2) -> DataFrame:
    """Per (interval, consumer): number of operations credited to the consumer."""
    return consumer_queries(entries, interval_seconds).groupBy("seconds", "consumer").agg(
        F.count(F.lit(1)).alias("query")
    )


def consumer_stats_from_intervals(intervals: DataFrame, interval_count: int = 5) -> DataFrame:
    """Per consumer: query total, mean per configured interval and range deviation."""
    _check_count(interval_count)
    agg = intervals.groupBy("consumer").agg(
        F.sum("query").alias("query_sum"), F.max("query").alias("_hi"), F.min("query").alias("_lo")
    )
    q = F.col("query_sum")
    return agg.select(
        "consumer",
        "query_sum",
        (q.cast("double") / F.lit(float(interval_count))).alias("query_per_interval"),
        range_deviation(F.col("_hi"), F.col("_lo"), q).alias("query_dev"),
    )


def consumer_stats(entries: DataFrame, interval_seconds: int = 2, interval_count: int = 5) -> DataFrame:
    return consumer_stats_from_intervals(consumer_intervals(entries, interval_seconds), interval_count)


def entity_intervals(
    entries: DataFrame, interval_seconds: int = 2, time_col: str = "time_usec", payload: str = "proto_content"
) -> DataFrame:
    """Service and consumer interval counters from ONE scan and ONE shuffle.

    Each counted entry yields its service row plus one consumer row per
    operation; a single aggregation keyed by (interval, entity type, entity
    name) sums them. Result columns: ``seconds, entity_type, entity_name`` and
    the four counters (consumers carry only ``query``; the others are 0).
    """
    rows = counted(entries, time_col)
    zero = F.lit(0).cast("long")
    service_row = F.struct(
        F.lit("service").alias("entity_type"),
        service_name(payload).alias("entity_name"),
        list_length(operation_consumers(payload)).alias("query"),
        list_length(F.col(f"{payload}.check_errors.code")).alias("check_error"),
        list_length(F.col(f"{payload}.quota_errors.code")).alias("quota_error"),
        status_failed(payload).alias("status_error"),
    )
    consumer_rows = F.transform(
        F.coalesce(operation_consumers(payload), F.array().cast("array<string>")),
        lambda c: F.struct(
            F.lit("consumer").alias("entity_type"),
            F.coalesce(c, F.lit("")).alias("entity_name"),
            F.lit(1).cast("long").alias("query"),
            zero.alias("check_error"),
            zero.alias("quota_error"),
            zero.alias("status_error"),
        ),
    )
    exploded = rows.select(
        interval_start(time_col, interval_seconds).alias("seconds"),
        F.inline(F.concat(F.array(service_row), consumer_rows)),
    )
    return exploded.groupBy("seconds", "entity_type", "entity_name").agg(*[F.sum(c).alias(c) for c in COUNTERS])


def service_rows(intervals: DataFrame) -> DataFrame:
    """The service part of :func:`entity_intervals` as the wide service interval table."""
    return intervals.filter(F.col("entity_type") == "service").select(
        "seconds", F.col("entity_name").alias("service"), *COUNTERS
    )


def consumer_rows(intervals: DataFrame) -> DataFrame:
    return intervals.filter(F.col("entity_type") == "consumer").select(
        "seconds", F.col("entity_name").alias("consumer"), "query"
    )


def _field_array(prefix: str = "") -> F.Column:
    """Array of (field_name, value) structs: four for services, query only for consumers."""
    all_fields = F.array(
        *[F.struct(F.lit(FIELD_LABELS[c]).alias("field_name"), F.col(prefix + c).alias("v")) for c in COUNTERS]
    )
    query_only = F.array(F.struct(F.lit("query").alias("field_name"), F.col(prefix + "query").alias("v")))
    return F.when(F.col("entity_type") == "service", all_fields).otherwise(query_only)


def entity_interval_long(intervals: DataFrame) -> DataFrame:
    """Long table ``(seconds, entity_type, entity_name, field_name, field_value)``.

    A narrow transformation of :func:`entity_intervals`: services give four
    rows (zeros included), consumers one ``query`` row.
    """
    return intervals.select(
        "seconds", "entity_type", "entity_name", F.explode(_field_array()).alias("f")
    ).select("seconds", "entity_type", "entity_name", F.col("f.field_name").alias("field_name"),
             F.col("f.v").alias("field_value"))


def entity_field_summary(intervals: DataFrame, interval_count: int = 5) -> DataFrame:
    """Per (entity, field): min, max and total over present intervals, mean, range deviation.

    One aggregation per entity covers all four fields; the long shape is made
    afterwards by a narrow explode.
    """
    _check_count(interval_count)
    aggs = []
    for c in COUNTERS:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"), F.sum(c).alias(f"sum_{c}")]
    per_entity = intervals.groupBy("entity_type", "entity_name").agg(*aggs)

    def stats(c: str) -> F.Column:
        return F.struct(
            F.lit(FIELD_LABELS[c]).alias("field_name"),
            F.col(f"min_{c}").alias("min_value"),
            F.col(f"max_{c}").alias("max_value"),
            F.col(f"sum_{c}").alias("sum_value"),
        )

    fields = F.when(F.col("entity_type") == "service", F.array(*[stats(c) for c in COUNTERS])).otherwise(
        F.array(stats("query"))
    )
    out = per_entity.select("entity_type", "entity_name", F.inline(fields))
    return out.select(
        "entity_type",
        "entity_name",
        "field_name",
        "min_value",
        "max_value",
        "sum_value",
        (F.col("sum_value").cast("double") / F.lit(float(interval_count))).alias("mean_value"),
        range_deviation(F.col("max_value"), F.col("min_value"), F.col("sum_value")).alias("deviation"),
    )


def stats_from_entity_intervals(intervals: DataFrame, interval_count: int = 5) -> DataFrame:
    """Service and consumer statistics from the shared interval table in one aggregation.

    Returns entity_type plus the service statistics columns; consumer rows have
    only the query columns filled. Split with :func:`split_stats`.
    """
    _check_count(interval_count)
    agg = intervals.groupBy("entity_type", "entity_name").agg(
        *[F.sum(c).alias(f"{c}_sum") for c in COUNTERS],
        F.max("query").alias("_hi"),
        F.min("query").alias("_lo"),
    )
    q = F.col("query_sum")
    return agg.select(
        "entity_type",
        "entity_name",
        *[F.col(f"{c}_sum") for c in COUNTERS],
        (q.cast("double") / F.lit(float(interval_count))).alias("query_per_interval"),
        range_deviation(F.col("_hi"), F.col("_lo"), q).alias("query_dev"),
        ratio_nan_inf(F.col("check_error_sum"), q).alias("check_error_ratio"),
        ratio_nan_inf(F.col("quota_error_sum"), q).alias("quota_error_ratio"),
        ratio_nan_inf(F.col("status_error_sum"), q).alias("status_error_ratio"),
    )


def split_stats(stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    services = stats.filter(F.col("entity_type") == "service").select(
        F.col("entity_name").alias("service"),
        "query_sum", "check_error_sum", "quota_error_sum", "status_error_sum",
        "query_per_interval", "query_dev", "check_error_ratio", "quota_error_ratio", "status_error_ratio",
    )
    consumers = stats.filter(F.col("entity_type") == "consumer").select(
        F.col("entity_name").alias("consumer"), "query_sum", "query_per_interval", "query_dev"
    )
    return services, consumers


def service_error_ratios(entries: DataFrame) -> DataFrame:
    """Per (service, error kind): the error total, the service's query total and their ratio.

    Totals do not depend on the interval width, so this aggregates entries
    straight to services (one shuffle).
    """
    totals = entry_counters(entries, 1).groupBy("service").agg(*[F.sum(c).alias(c) for c in COUNTERS])
    kinds = F.array(
        *[F.struct(F.lit(FIELD_LABELS[c]).alias("field_name"), F.col(c).alias("field_sum"))
          for c in ("check_error", "quota_error", "status_error")]
    )
    out = totals.select("service", F.col("query").alias("query_sum"), F.inline(kinds))
    return out.select(
        "service", "field_name", "field_sum", "query_sum",
        ratio_nan_inf(F.col("field_sum"), F.col("query_sum")).alias("ratio"),
    )


def gap_free_series(intervals: DataFrame, interval_seconds: int) -> DataFrame:
    """Fill every silent interval between a service's first and last interval with zeros.

    Each interval row learns the start of the service's next interval with
    ``lead`` and emits itself plus zero rows for the gap. No join, and the
    window shuffle moves only interval rows (bounded by the span per service).
    """
    w = Window.partitionBy("service").orderBy("seconds")
    step = F.lit(interval_seconds).cast("long")
    nxt = F.coalesce(F.lead("seconds").over(w), F.col("seconds") + step)
    with_next = intervals.select("service", "seconds", *COUNTERS, nxt.alias("_next"))
    starts = F.sequence(F.col("seconds"), F.col("_next") - step, step)
    exploded = with_next.select("service", *COUNTERS, "seconds", F.explode(starts).alias("_t"))
    first = F.col("_t") == F.col("seconds")
    return exploded.select(
        F.col("_t").alias("seconds"),
        "service",
        *[F.when(first, F.col(c)).otherwise(F.lit(0).cast("long")).alias(c) for c in COUNTERS],
    )


def select_entity_field(long_table: DataFrame, entity_type: str = "service", field_name: str = "query"
                        ) -> DataFrame:
    """Rows of one entity type and field from the long table, without those two key columns."""
    return long_table.filter((F.col("entity_type") == entity_type) & (F.col("field_name") == field_name)).drop(
        "entity_type", "field_name")


def drop_interval_key(long_table: DataFrame) -> DataFrame:
    """The long table keyed by entity and field only: the interval column dropped, repeats kept."""
    return long_table.drop("seconds")
