-- Count, mean, sample std, min, interpolated quartiles and max of the scaled features.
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
SELECT 'query_count' AS feature, CAST(count(query_count) AS BIGINT) AS count, avg(query_count) AS mean, CASE WHEN count(query_count) >= 2 THEN stddev_samp(query_count) END AS std, min(query_count) AS min, quantile_cont(query_count, 0.25) AS q25, quantile_cont(query_count, 0.5) AS q50, quantile_cont(query_count, 0.75) AS q75, max(query_count) AS max FROM mm
UNION ALL SELECT 'check_error_count' AS feature, CAST(count(check_error_count) AS BIGINT) AS count, avg(check_error_count) AS mean, CASE WHEN count(check_error_count) >= 2 THEN stddev_samp(check_error_count) END AS std, min(check_error_count) AS min, quantile_cont(check_error_count, 0.25) AS q25, quantile_cont(check_error_count, 0.5) AS q50, quantile_cont(check_error_count, 0.75) AS q75, max(check_error_count) AS max FROM mm
UNION ALL SELECT 'check_error_ratio' AS feature, CAST(count(check_error_ratio) AS BIGINT) AS count, avg(check_error_ratio) AS mean, CASE WHEN count(check_error_ratio) >= 2 THEN stddev_samp(check_error_ratio) END AS std, min(check_error_ratio) AS min, quantile_cont(check_error_ratio, 0.25) AS q25, quantile_cont(check_error_ratio, 0.5) AS q50, quantile_cont(check_error_ratio, 0.75) AS q75, max(check_error_ratio) AS max FROM mm
UNION ALL SELECT 'status_error_count' AS feature, CAST(count(status_error_count) AS BIGINT) AS count, avg(status_error_count) AS mean, CASE WHEN count(status_error_count) >= 2 THEN stddev_samp(status_error_count) END AS std, min(status_error_count) AS min, quantile_cont(status_error_count, 0.25) AS q25, quantile_cont(status_error_count, 0.5) AS q50, quantile_cont(status_error_count, 0.75) AS q75, max(status_error_count) AS max FROM mm
UNION ALL SELECT 'status_error_ratio' AS feature, CAST(count(status_error_ratio) AS BIGINT) AS count, avg(status_error_ratio) AS mean, CASE WHEN count(status_error_ratio) >= 2 THEN stddev_samp(status_error_ratio) END AS std, min(status_error_ratio) AS min, quantile_cont(status_error_ratio, 0.25) AS q25, quantile_cont(status_error_ratio, 0.5) AS q50, quantile_cont(status_error_ratio, 0.75) AS q75, max(status_error_ratio) AS max FROM mm
