"""Schemas of log entries and of the output tables.

The entry schema holds only the payload paths that any statistic reads; other
payload fields are ignored at ingest, which keeps the parsed rows narrow.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("time_usec", T.LongType()),
        T.StructField(
            "proto_content",
            T.StructType(
                [
                    T.StructField("service_name", T.StringType()),
                    T.StructField(
                        "operations",
                        T.ArrayType(T.StructType([T.StructField("consumer_project_id", T.StringType())])),
                    ),
                    T.StructField("status", T.StructType([T.StructField("code", T.IntegerType())])),
                    T.StructField("check_errors", T.ArrayType(T.StructType([T.StructField("code", T.StringType())]))),
                    T.StructField("quota_errors", T.ArrayType(T.StructType([T.StructField("code", T.StringType())]))),
                ]
            ),
        ),
    ]
)

# Output tables, typed and in snake_case.
ENTITY_INTERVAL_DDL = (
    "seconds BIGINT, entity_type STRING, entity_name STRING, field_name STRING, field_value BIGINT"
)
SERVICE_INTERVAL_DDL = (
    "seconds BIGINT, service STRING, query BIGINT, check_error BIGINT, quota_error BIGINT, status_error BIGINT"
)
SERVICE_STATS_DDL = (
    "service STRING, query_sum BIGINT, check_error_sum BIGINT, quota_error_sum BIGINT, "
    "status_error_sum BIGINT, query_per_interval DOUBLE, query_dev DOUBLE, check_error_ratio DOUBLE, "
    "quota_error_ratio DOUBLE, status_error_ratio DOUBLE"
)
CONSUMER_STATS_DDL = "consumer STRING, query_sum BIGINT, query_per_interval DOUBLE, query_dev DOUBLE"

# The legacy tables declare every column as STRING, with these names.
LEGACY_SERVICE_STATS_COLUMNS = [
    ("service", "service"),
    ("querySum", "query_sum"),
    ("checkErrorSum", "check_error_sum"),
    ("quotaErrorSum", "quota_error_sum"),
    ("statusErrorSum", "status_error_sum"),
    ("queryPerInterval", "query_per_interval"),
    ("queryDev", "query_dev"),
    ("checkErrorRatio", "check_error_ratio"),
    ("quotaErrorRatio", "quota_error_ratio"),
    ("statusErrorRatio", "status_error_ratio"),
]

# Column names of the exported statistics table and their analysis names.
EXPORTED_TO_ANALYSIS = [
    ("querySum", "query_count"),
    ("checkErrorSum", "check_error_count"),
    ("quotaErrorSum", "quota_error_count"),
    ("statusErrorSum", "status_error_count"),
    ("queryPerInterval", "query_per_interval"),
    ("queryDev", "query_deviation"),
    ("checkErrorRatio", "check_error_ratio"),
    ("quotaErrorRatio", "quota_error_ratio"),
    ("statusErrorRatio", "status_error_ratio"),
]
