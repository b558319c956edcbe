-- The one-component full-covariance mixture: mean and population covariance plus 1e-6 on the diagonal.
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
)
SELECT 1.0 AS weight, avg(x) AS mean_x, avg(y) AS mean_y, var_pop(x) + 1e-6 AS cov_xx, covar_pop(x, y) AS cov_xy,
       var_pop(y) + 1e-6 AS cov_yy
FROM p
