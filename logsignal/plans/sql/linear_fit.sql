-- Least-squares line of y on x and R squared for all points, nonzero y and normal points.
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
), s AS (
  SELECT 'all' AS subset, service, x, y FROM l
  UNION ALL SELECT 'nonzero_y', service, x, y FROM l WHERE y <> 0
  UNION ALL SELECT 'normal', service, x, y FROM l WHERE rule_label = 0
), fit AS (
  SELECT subset, CAST(count(*) AS BIGINT) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
         avg(x) AS mx, avg(y) AS my
  FROM s GROUP BY subset
), lines AS (
  SELECT subset, n, CASE WHEN sxx > 0 THEN sxy / sxx ELSE 0.0 END AS slope, sxx, syy, sxy, mx, my FROM fit
)
SELECT subset, n, slope, my - slope * mx AS intercept,
       CASE WHEN syy > 0 THEN 1.0 - (CASE WHEN sxx > 0 THEN greatest(syy - sxy * sxy / sxx, 0.0) ELSE syy END) / syy
            WHEN (CASE WHEN sxx > 0 THEN greatest(syy - sxy * sxy / sxx, 0.0) ELSE syy END) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM lines
