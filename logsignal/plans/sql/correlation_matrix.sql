-- Pearson correlations of the scaled features over rows where both are set, strict lower triangle.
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
SELECT 'check_error_count' AS a, 'query_count' AS b, CASE WHEN regr_count(check_error_count, query_count) >= 2 AND regr_sxx(check_error_count, query_count) > 0 AND regr_syy(check_error_count, query_count) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(check_error_count, query_count) / sqrt(regr_sxx(check_error_count, query_count) * regr_syy(check_error_count, query_count)))) END AS corr FROM mm
UNION ALL SELECT 'check_error_ratio' AS a, 'query_count' AS b, CASE WHEN regr_count(check_error_ratio, query_count) >= 2 AND regr_sxx(check_error_ratio, query_count) > 0 AND regr_syy(check_error_ratio, query_count) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(check_error_ratio, query_count) / sqrt(regr_sxx(check_error_ratio, query_count) * regr_syy(check_error_ratio, query_count)))) END AS corr FROM mm
UNION ALL SELECT 'check_error_ratio' AS a, 'check_error_count' AS b, CASE WHEN regr_count(check_error_ratio, check_error_count) >= 2 AND regr_sxx(check_error_ratio, check_error_count) > 0 AND regr_syy(check_error_ratio, check_error_count) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(check_error_ratio, check_error_count) / sqrt(regr_sxx(check_error_ratio, check_error_count) * regr_syy(check_error_ratio, check_error_count)))) END AS corr FROM mm
UNION ALL SELECT 'status_error_count' AS a, 'query_count' AS b, CASE WHEN regr_count(status_error_count, query_count) >= 2 AND regr_sxx(status_error_count, query_count) > 0 AND regr_syy(status_error_count, query_count) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(status_error_count, query_count) / sqrt(regr_sxx(status_error_count, query_count) * regr_syy(status_error_count, query_count)))) END AS corr FROM mm
UNION ALL SELECT 'status_error_count' AS a, 'check_error_count' AS b, CASE WHEN regr_count(status_error_count, check_error_count) >= 2 AND regr_sxx(status_error_count, check_error_count) > 0 AND regr_syy(status_error_count, check_error_count) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(status_error_count, check_error_count) / sqrt(regr_sxx(status_error_count, check_error_count) * regr_syy(status_error_count, check_error_count)))) END AS corr FROM mm
UNION ALL SELECT 'status_error_count' AS a, 'check_error_ratio' AS b, CASE WHEN regr_count(status_error_count, check_error_ratio) >= 2 AND regr_sxx(status_error_count, check_error_ratio) > 0 AND regr_syy(status_error_count, check_error_ratio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(status_error_count, check_error_ratio) / sqrt(regr_sxx(status_error_count, check_error_ratio) * regr_syy(status_error_count, check_error_ratio)))) END AS corr FROM mm
UNION ALL SELECT 'status_error_ratio' AS a, 'query_count' AS b, CASE WHEN regr_count(status_error_ratio, query_count) >= 2 AND regr_sxx(status_error_ratio, query_count) > 0 AND regr_syy(status_error_ratio, query_count) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(status_error_ratio, query_count) / sqrt(regr_sxx(status_error_ratio, query_count) * regr_syy(status_error_ratio, query_count)))) END AS corr FROM mm
UNION ALL SELECT 'status_error_ratio' AS a, 'check_error_count' AS b, CASE WHEN regr_count(status_error_ratio, check_error_count) >= 2 AND regr_sxx(status_error_ratio, check_error_count) > 0 AND regr_syy(status_error_ratio, check_error_count) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(status_error_ratio, check_error_count) / sqrt(regr_sxx(status_error_ratio, check_error_count) * regr_syy(status_error_ratio, check_error_count)))) END AS corr FROM mm
UNION ALL SELECT 'status_error_ratio' AS a, 'check_error_ratio' AS b, CASE WHEN regr_count(status_error_ratio, check_error_ratio) >= 2 AND regr_sxx(status_error_ratio, check_error_ratio) > 0 AND regr_syy(status_error_ratio, check_error_ratio) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(status_error_ratio, check_error_ratio) / sqrt(regr_sxx(status_error_ratio, check_error_ratio) * regr_syy(status_error_ratio, check_error_ratio)))) END AS corr FROM mm
UNION ALL SELECT 'status_error_ratio' AS a, 'status_error_count' AS b, CASE WHEN regr_count(status_error_ratio, status_error_count) >= 2 AND regr_sxx(status_error_ratio, status_error_count) > 0 AND regr_syy(status_error_ratio, status_error_count) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(status_error_ratio, status_error_count) / sqrt(regr_sxx(status_error_ratio, status_error_count) * regr_syy(status_error_ratio, status_error_count)))) END AS corr FROM mm
