-- The exported statistics of named services, with feature names and values parsed as doubles.
SELECT service,
       TRY_CAST(querySum AS DOUBLE) AS query_count, TRY_CAST(checkErrorSum AS DOUBLE) AS check_error_count,
       TRY_CAST(quotaErrorSum AS DOUBLE) AS quota_error_count, TRY_CAST(statusErrorSum AS DOUBLE) AS status_error_count,
       TRY_CAST(queryPerInterval AS DOUBLE) AS query_per_interval, TRY_CAST(queryDev AS DOUBLE) AS query_deviation,
       TRY_CAST(checkErrorRatio AS DOUBLE) AS check_error_ratio, TRY_CAST(quotaErrorRatio AS DOUBLE) AS quota_error_ratio,
       TRY_CAST(statusErrorRatio AS DOUBLE) AS status_error_ratio
FROM exported_service_stats WHERE service <> ''
