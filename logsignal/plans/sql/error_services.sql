-- Services with a non-zero check, quota or status error count, per error kind.
WITH f AS (
  SELECT service, TRY_CAST(checkErrorSum AS DOUBLE) AS c, TRY_CAST(quotaErrorSum AS DOUBLE) AS u,
         TRY_CAST(statusErrorSum AS DOUBLE) AS s
  FROM exported_service_stats WHERE service <> ''
)
SELECT 'check' AS error_kind, service, c AS error_count FROM f WHERE c <> 0
UNION ALL SELECT 'quota', service, u FROM f WHERE u <> 0
UNION ALL SELECT 'status', service, s FROM f WHERE s <> 0
