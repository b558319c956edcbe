"""The exported per-service statistics table and the analysis frame built from it.

The exported table holds every number as text, as Java prints a double
(``123.0``, ``1.0E7``, ``NaN``, ``Infinity``). The analysis frame drops the
service with the empty name, renames the columns to feature names and parses
every value as a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.functions.numeric import parse_double
from logsignal.schema import EXPORTED_TO_ANALYSIS

EXPORTED_COLUMNS = ["service"] + [src for src, _ in EXPORTED_TO_ANALYSIS]


def scan_service_stats(stats: DataFrame) -> DataFrame:
    """Only the ten statistics columns (the scan reads nothing else)."""
    return stats.select(*EXPORTED_COLUMNS)


def analysis_frame(stats: DataFrame) -> DataFrame:
    """Named services only, feature names, every value parsed as a double."""
    return scan_service_stats(stats).filter(F.col("service") != "").select(
        "service", *[parse_double(F.col(src)).alias(dst) for src, dst in EXPORTED_TO_ANALYSIS]
    )


def preview_rows(frame: DataFrame, n: int = 5, key: str = "service") -> DataFrame:
    """The first ``n`` rows in key order: a repeatable preview (a top-k, not a sample)."""
    return frame.orderBy(F.col(key).asc()).limit(n)


def error_services(frame: DataFrame) -> DataFrame:
    """Per error kind, the services with a non-zero (and non-NULL) error count."""
    kinds = F.array(
        *[
            F.struct(F.lit(kind).alias("error_kind"), F.col(f"{kind}_error_count").alias("error_count"))
            for kind in ("check", "quota", "status")
        ]
    )
    return (
        frame.select("service", F.inline(kinds))
        .filter(F.col("error_count").isNotNull() & (F.col("error_count") != 0))
        .select("error_kind", "service", "error_count")
    )
