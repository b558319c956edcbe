-- The manual rule: anomalous when x > 2.5 and y / x > 0.7.
WITH f AS (
  SELECT service,
         TRY_CAST(querySum AS DOUBLE) AS query_count, TRY_CAST(checkErrorSum AS DOUBLE) AS check_error_count,
         TRY_CAST(quotaErrorSum AS DOUBLE) AS quota_error_count, TRY_CAST(statusErrorSum AS DOUBLE) AS status_error_count,
         TRY_CAST(checkErrorRatio AS DOUBLE) AS check_error_ratio, TRY_CAST(quotaErrorRatio AS DOUBLE) AS quota_error_ratio,
         TRY_CAST(statusErrorRatio AS DOUBLE) AS status_error_ratio
  FROM exported_service_stats WHERE service <> ''
), p AS (
  SELECT service, log10(query_count) AS x, log10(status_error_count + 1) AS y
  FROM f WHERE query_count > 0 AND NOT isnan(query_count)
), l AS (
  SELECT service, x, y, CASE WHEN x > 2.5 AND y / x > 0.7 THEN 1 ELSE 0 END AS rule_label FROM p
)
SELECT service, x, y, rule_label FROM l
