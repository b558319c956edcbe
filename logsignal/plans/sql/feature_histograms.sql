-- Twenty equal-width bins of the query count and the six error columns, over finite values.
WITH f AS (
  SELECT service,
         TRY_CAST(querySum AS DOUBLE) AS query_count, TRY_CAST(checkErrorSum AS DOUBLE) AS check_error_count,
         TRY_CAST(quotaErrorSum AS DOUBLE) AS quota_error_count, TRY_CAST(statusErrorSum AS DOUBLE) AS status_error_count,
         TRY_CAST(checkErrorRatio AS DOUBLE) AS check_error_ratio, TRY_CAST(quotaErrorRatio AS DOUBLE) AS quota_error_ratio,
         TRY_CAST(statusErrorRatio AS DOUBLE) AS status_error_ratio
  FROM exported_service_stats WHERE service <> ''
), u AS (
  SELECT 'query_count' AS feature, query_count AS v FROM f
  UNION ALL SELECT 'check_error_count' AS feature, check_error_count AS v FROM f
  UNION ALL SELECT 'quota_error_count' AS feature, quota_error_count AS v FROM f
  UNION ALL SELECT 'status_error_count' AS feature, status_error_count AS v FROM f
  UNION ALL SELECT 'check_error_ratio' AS feature, check_error_ratio AS v FROM f
  UNION ALL SELECT 'quota_error_ratio' AS feature, quota_error_ratio AS v FROM f
  UNION ALL SELECT 'status_error_ratio' AS feature, status_error_ratio AS v FROM f
), vals AS (SELECT feature, v FROM u WHERE isfinite(v)), raw AS (
  SELECT feature, min(v) AS lo0, max(v) AS hi0 FROM vals GROUP BY feature
), bnd AS (
  SELECT feature, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM raw
), spine AS (
  SELECT feature, CAST(b AS INTEGER) AS bin, lo + (b - 1) * (hi - lo) / 20 AS lower, lo + b * (hi - lo) / 20 AS upper
  FROM bnd, range(1, 21) t(b)
)
SELECT s.feature, s.bin, s.lower, s.upper,
       CAST(count(v.v) AS BIGINT) AS count
FROM spine s LEFT JOIN vals v ON v.feature = s.feature AND v.v >= s.lower AND (v.v < s.upper OR s.bin = 20)
GROUP BY s.feature, s.bin, s.lower, s.upper
