-- Five features scaled to [0, 1] by column min and max, after NaN and infinities become NULL.
WITH f AS (
  SELECT service,
         TRY_CAST(querySum AS DOUBLE) AS query_count, TRY_CAST(checkErrorSum AS DOUBLE) AS check_error_count,
         TRY_CAST(quotaErrorSum AS DOUBLE) AS quota_error_count, TRY_CAST(statusErrorSum AS DOUBLE) AS status_error_count,
         TRY_CAST(checkErrorRatio AS DOUBLE) AS check_error_ratio, TRY_CAST(quotaErrorRatio AS DOUBLE) AS quota_error_ratio,
         TRY_CAST(statusErrorRatio AS DOUBLE) AS status_error_ratio
  FROM exported_service_stats WHERE service <> ''
), v AS (
  SELECT service,
         CASE WHEN isfinite(query_count) THEN query_count END AS query_count,
         CASE WHEN isfinite(check_error_count) THEN check_error_count END AS check_error_count,
         CASE WHEN isfinite(check_error_ratio) THEN check_error_ratio END AS check_error_ratio,
         CASE WHEN isfinite(status_error_count) THEN status_error_count END AS status_error_count,
         CASE WHEN isfinite(status_error_ratio) THEN status_error_ratio END AS status_error_ratio
  FROM f
), b AS (SELECT min(query_count) AS lo_query_count, max(query_count) AS hi_query_count, min(check_error_count) AS lo_check_error_count, max(check_error_count) AS hi_check_error_count, min(check_error_ratio) AS lo_check_error_ratio, max(check_error_ratio) AS hi_check_error_ratio, min(status_error_count) AS lo_status_error_count, max(status_error_count) AS hi_status_error_count, min(status_error_ratio) AS lo_status_error_ratio, max(status_error_ratio) AS hi_status_error_ratio FROM v), mm AS (
  SELECT v.service,
       CASE WHEN b.hi_query_count > b.lo_query_count THEN (v.query_count - b.lo_query_count) / (b.hi_query_count - b.lo_query_count) END AS query_count,
       CASE WHEN b.hi_check_error_count > b.lo_check_error_count THEN (v.check_error_count - b.lo_check_error_count) / (b.hi_check_error_count - b.lo_check_error_count) END AS check_error_count,
       CASE WHEN b.hi_check_error_ratio > b.lo_check_error_ratio THEN (v.check_error_ratio - b.lo_check_error_ratio) / (b.hi_check_error_ratio - b.lo_check_error_ratio) END AS check_error_ratio,
       CASE WHEN b.hi_status_error_count > b.lo_status_error_count THEN (v.status_error_count - b.lo_status_error_count) / (b.hi_status_error_count - b.lo_status_error_count) END AS status_error_count,
       CASE WHEN b.hi_status_error_ratio > b.lo_status_error_ratio THEN (v.status_error_ratio - b.lo_status_error_ratio) / (b.hi_status_error_ratio - b.lo_status_error_ratio) END AS status_error_ratio
  FROM v, b
)
SELECT * FROM mm
