"""Behaviour of single consumers: the order of their calls, and where a service has cut them off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsignal.functions.counters import counted, list_length, operation_consumers, service_name

SLICE_USEC = 3_600_000_000


def call_steps(entries: DataFrame) -> DataFrame:
    """``(consumer, a, b)``: every two successive calls of a consumer, by time, entry and place in the entry.

    Calls are put in order within an hour, and the hours' first and last calls are linked, so a
    busy consumer is spread over tasks.
    """
    calls = counted(entries).select("insert_id", "time_usec", F.posexplode(F.arrays_zip(
        operation_consumers().alias("consumer"), F.col("proto_content.operations.operation_name").alias("name")))).select(
        F.col("col.consumer").alias("consumer"), F.coalesce("col.name", F.lit("")).alias("b"),
        F.struct("time_usec", "insert_id", "pos").alias("at"), F.floor(F.col("time_usec") / SLICE_USEC).alias("hour")).filter("consumer <> ''")
    in_hour = Window.partitionBy("consumer", "hour").orderBy("at")
    steps = calls.withColumn("a", F.lag("b").over(in_hour))
    edges = calls.groupBy("consumer", "hour").agg(F.min_by("b", "at").alias("b"), F.max_by("b", "at").alias("last"))
    between = edges.withColumn("a", F.lag("last").over(Window.partitionBy("consumer").orderBy("hour")))
    return steps.select("consumer", "a", "b").unionByName(between.select("consumer", "a", "b")).filter("a is not null")


def unusual_call_sequences(entries: DataFrame) -> DataFrame:
    """Steps of every consumer and their mean surprise under the steps of all other consumers.

    A step from ``a`` to ``b`` has the probability ``(k + 1) / (m + V)``: ``k`` and ``m`` count the
    others' steps from ``a`` to ``b`` and from ``a`` on, ``V`` is the number of operation names.
    ``entries`` must not hold redelivered copies.
    """
    own = call_steps(entries).groupBy("consumer", "a", "b").agg(F.count("*").alias("n")).persist()
    names = counted(entries).select(F.explode(F.arrays_zip(
        operation_consumers().alias("consumer"), F.col("proto_content.operations.operation_name").alias("name"))).alias("o")).filter(
        "o.consumer <> ''").agg(F.count_distinct(F.coalesce("o.name", F.lit("")))).first()[0]
    pairs = own.groupBy("a", "b").agg(F.sum("n").alias("pair"))
    starts = pairs.groupBy("a").agg(F.sum("pair").alias("start"))
    own_starts = own.groupBy("consumer", "a").agg(F.sum("n").alias("own_start"))
    known = own.join(own_starts, ["consumer", "a"]).join(pairs.join(starts, "a"), ["a", "b"])
    p = (F.col("pair") - F.col("n") + 1) / (F.col("start") - F.col("own_start") + F.lit(names))
    return known.groupBy("consumer").agg(F.sum("n").alias("steps"), (F.sum(-F.ln(p) * F.col("n")) / F.sum("n")).alias("surprise"))


def cut_off_consumers(entries: DataFrame) -> DataFrame:
    """Consumers whose requests a service has refused (with a check error) ever since the last accepted one.

    ``entries`` must not hold redelivered copies. The code is the most frequent one among the
    refusals, the smallest among ties.
    """
    key = ["service", "consumer"]
    requests = counted(entries).select(
        service_name().alias("service"), F.explode(F.array_distinct(operation_consumers())).alias("consumer"), "time_usec",
        (list_length(F.col("proto_content.check_errors.code")) > 0).alias("refused"),
        F.col("proto_content.check_errors.code").alias("codes")).filter("consumer <> ''")
    last = requests.groupBy(*key).agg(F.max(F.when(~F.col("refused"), F.col("time_usec"))).alias("last"),
                                      F.max(F.when(F.col("refused"), F.col("time_usec"))).alias("latest")).filter("latest > last")
    later = requests.filter("refused").join(last, key).filter("time_usec > last")
    found = later.groupBy(*key, "last").agg(F.min("time_usec").alias("since"), F.count("*").alias("refused"))
    codes = later.select(*key, F.explode("codes").alias("code")).groupBy(*key, F.coalesce("code", F.lit("")).alias("code")).agg(
        F.count("*").alias("n"))
    by_count = Window.partitionBy(*key).orderBy(F.desc("n"), "code")
    top = codes.withColumn("place", F.row_number().over(by_count)).filter("place = 1")
    return found.join(top, key).select(*key, F.timestamp_micros("last").alias("last_accepted"),
                                       F.timestamp_micros("since").alias("refused_since"), "refused", F.col("code").alias("error_code"))
