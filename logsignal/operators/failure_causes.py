"""What sets failed requests of a service apart from its others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsignal.functions.counters import counted, status_failed


def _named(value: Column, absent: str) -> Column:
    return F.when(value != "", value).otherwise(F.lit(absent))


def request_attributes() -> Column:
    """Every different (attribute, value) of an entry parsed with its details."""
    def pair(attribute: Column, value: Column) -> Column:
        return F.struct(attribute.alias("attribute"), value.alias("value"))

    d, operations = F.col("details"), F.col("details.operations")
    own = F.array(pair(F.lit("backend_type"), _named(d["backend_type"], "UNKNOWN_TYPE")),
                  pair(F.lit("method"), _named(d["method"], "UNKNOWN_METHOD")),
                  pair(F.lit("service_config_id"), _named(d["service_config_id"], "")))
    modes = F.transform(operations, lambda o: pair(F.lit("quota_mode"), _named(o["quota_mode"], "UNSPECIFIED")))
    labels = F.flatten(F.transform(operations, lambda o: F.transform(o["labels"], lambda x: pair(
        F.concat(F.lit("label:"), F.coalesce(x["key"], F.lit(""))), _named(x["value"], "")))))
    return F.array_distinct(F.concat(own, modes, labels))


def failure_causes(parsed: DataFrame) -> DataFrame:
    """How much more often a service's requests fail with an attribute's value than overall.

    ``parsed`` holds log lines parsed with their details. One row per service, attribute and
    value that occur in a failed request; ``lift`` is the failed share with the value over the
    service's failed share. An entry counts once for a value however often it carries it.
    """
    rows = counted(parsed.filter(F.col("reason").isNull())).select(
        F.col("proto_content.service_name").alias("service"), status_failed().alias("failed"), request_attributes().alias("pairs"))
    by_service = rows.groupBy("service").agg(F.avg("failed").alias("usual")).filter("usual > 0")
    found = rows.select("service", "failed", F.inline("pairs")).groupBy("service", "attribute", "value").agg(
        F.count("*").alias("entries"), F.sum("failed").alias("failed_entries")).filter("failed_entries > 0")
    ratio = F.col("failed_entries") / F.col("entries")
    return found.join(by_service, "service").select(
        "service", "attribute", "value", "entries", "failed_entries", ratio.alias("failure_ratio"), (ratio / F.col("usual")).alias("lift"))
