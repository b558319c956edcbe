"""Per-entry counters: the row-level input of every rollup.

For one log entry: query is the number of operations, check and quota are the
lengths of the error lists, and status is 1 when the RPC status code is set and
not 0. Absent lists count 0 and an absent service name is the empty name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def list_length(c: Column) -> Column:
    """Length of an array column, 0 when the array is NULL."""
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("long")


def interval_start(time_col: str, interval_seconds: int) -> Column:
    """Start (epoch seconds) of the fixed interval holding a positive microsecond time.

    ``s = time_usec div 10^6``, start ``= s - s mod interval``; integer
    arithmetic throughout, so no precision is lost on 16-digit times.
    """
    if interval_seconds <= 0:
        raise ValueError("interval_seconds must be positive")
    s = F.expr(f"`{time_col}` div 1000000")
    return s - F.pmod(s, F.lit(interval_seconds).cast("long"))



def operation_consumers(payload: str = "proto_content") -> Column:
    """The consumer id of every operation, as an array with one element per operation.

    Extracting one field of the struct array (rather than reading the whole
    array or looping with ``transform``) lets the Parquet scan read only that
    nested column.
    """
    return F.col(f"{payload}.operations.consumer_project_id")


def service_name(payload: str = "proto_content") -> Column:
    return F.coalesce(F.col(f"{payload}.service_name"), F.lit(""))


def status_failed(payload: str = "proto_content") -> Column:
    code = F.col(f"{payload}.status.code")
    return F.when(code.isNotNull() & (code != 0), F.lit(1)).otherwise(F.lit(0)).cast("long")


def counted(entries: DataFrame, time_col: str = "time_usec") -> DataFrame:
    """Entries that count: a positive event time. Repeated rows are kept."""
    return entries.filter(F.col(time_col) > 0)


def entry_counters(
    entries: DataFrame,
    interval_seconds: int = 2,
    keep: tuple[str, ...] = (),
    time_col: str = "time_usec",
    payload: str = "proto_content",
) -> DataFrame:
    """One row per counted entry: seconds, service and the four counters.

    ``keep`` names extra input columns to carry along (for example
    ``insert_id``). Only the payload paths used here are read, so the Parquet
    scan prunes the nested columns it does not need.
    """
    rows = counted(entries, time_col)
    return rows.select(
        *[F.col(k) for k in keep],
        F.col(time_col).alias("time_usec"),
        interval_start(time_col, interval_seconds).alias("seconds"),
        service_name(payload).alias("service"),
        list_length(operation_consumers(payload)).alias("query"),
        list_length(F.col(f"{payload}.check_errors.code")).alias("check_error"),
        list_length(F.col(f"{payload}.quota_errors.code")).alias("quota_error"),
        status_failed(payload).alias("status_error"),
    )


def consumer_queries(
    entries: DataFrame,
    interval_seconds: int = 2,
    time_col: str = "time_usec",
    payload: str = "proto_content",
) -> DataFrame:
    """One row per operation of a counted entry: (seconds, consumer).

    The same consumer twice in one entry gives two rows; entries without
    operations give none (``explode``, not ``explode_outer``).
    """
    rows = counted(entries, time_col)
    return rows.select(
        interval_start(time_col, interval_seconds).alias("seconds"),
        F.explode(operation_consumers(payload)).alias("consumer"),
    ).select("seconds", F.coalesce(F.col("consumer"), F.lit("")).alias("consumer"))
