"""Jobs over single API operations: a searchable table of them, and their response times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsignal.functions.counters import counted


def operation_rows(parsed: DataFrame) -> DataFrame:
    """One row per operation of the good lines among ``parsed`` (lines parsed with their details)."""
    good = parsed.filter(F.col("reason").isNull())
    pairs = F.arrays_zip(F.col("proto_content.operations").alias("known"), F.col("details.operations").alias("more"))
    rows = good.select("*", F.posexplode(pairs).alias("operation_no", "_op"))

    def text(name: str):
        return F.coalesce(F.col(name), F.lit(""))

    return rows.select(
        "line_id", "operation_no", "time_usec", F.to_date(F.timestamp_micros("time_usec")).alias("event_date"),
        F.col("proto_content.service_name").alias("service"), F.col("_op.known.consumer_project_id").alias("consumer"),
        text("_op.more.operation_id").alias("operation_id"), text("_op.more.operation_name").alias("operation_name"),
        F.coalesce("details.method", F.lit("UNKNOWN_METHOD")).alias("method"),
        F.col("proto_content.status.code").alias("status_code"), text("details.status_message").alias("status_message"))


def grouped_quantiles(values: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles of a non-negative whole number per group, interpolated between neighbours.

    A first pass counts each group's values in narrow ranges (a few hundred per
    group at most). Only the ranges that hold a wanted rank are then ordered, each
    on its own, so a hot group is never sorted or held in one task.
    """
    equal = values.groupBy(*keys, value).agg(F.count("*").alias("_n")).withColumn(
        "_range", F.floor(32 * F.log2(F.col(value) + 1)).cast("int"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range"))
    ranges = equal.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n")).select(
        *keys, "_range", (upto - F.col("_n")).alias("_before"), upto.alias("_upto"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_all"))
    places = {name: (F.col("_all") - 1) * F.lit(q) for name, q in quantiles.items()}
    ranks = {(name, side): side_of(place).cast("long") for name, place in places.items()
             for side, side_of in (("low", F.floor), ("high", F.ceil))}
    wanted = F.lit(False)
    for rank in ranks.values():
        wanted = wanted | ((rank >= F.col("_before")) & (rank < F.col("_upto")))
    inside = equal.join(ranges.filter(wanted).drop("_upto"), [*keys, "_range"])
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy(value))
    inside = inside.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n"))
    found = inside.groupBy(*keys).agg(F.max("_all").alias("_all"), *[
        F.max(F.when((rank >= F.col("_first")) & (rank < F.col("_last")), F.col(value))).alias(f"_{name}_{side}")
        for (name, side), rank in ranks.items()])
    return found.select(*keys, *[
        (F.col(f"_{name}_low") + (F.col(f"_{name}_high") - F.col(f"_{name}_low")) * (place - F.floor(place))).alias(name)
        for name, place in places.items()])


def response_times(parsed: DataFrame) -> DataFrame:
    """Mean, median, tail and worst latency (ms) per service and operation name.

    An operation counts when it has both times and does not end before it starts.
    """
    good = counted(parsed.filter(F.col("reason").isNull()))
    rows = good.select(F.col("proto_content.service_name").alias("service"), F.explode("details.operations").alias("o")).select(
        "service", F.coalesce("o.operation_name", F.lit("")).alias("operation_name"),
        (F.col("o.end_ns") - F.col("o.start_ns")).alias("ns")).filter("ns >= 0")
    keys = ["service", "operation_name"]
    totals = rows.groupBy(*keys).agg(F.count("*").alias("operations"), F.avg(F.col("ns") / 1e6).alias("mean_ms"),
                                     (F.max("ns") / 1e6).alias("max_ms"))
    tails = grouped_quantiles(rows, keys, "ns", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return totals.join(tails, keys).select(
        *keys, "operations", "mean_ms", *[(F.col(p) / 1e6).alias(f"{p}_ms") for p in ("p50", "p95", "p99")], "max_ms")
