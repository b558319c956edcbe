-- Negative log-likelihood of each point under the one-component full-covariance mixture.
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
), m AS (
  SELECT avg(x) AS mx, avg(y) AS my, var_pop(x) + 1e-6 AS a, covar_pop(x, y) AS b, var_pop(y) + 1e-6 AS c FROM p
)
SELECT p.service, p.x, p.y,
       ln(2 * pi()) + 0.5 * ln(m.a * m.c - m.b * m.b)
       + 0.5 * ((p.x - m.mx) * (p.x - m.mx) * m.c - 2 * m.b * (p.x - m.mx) * (p.y - m.my) + (p.y - m.my) * (p.y - m.my) * m.a)
         / (m.a * m.c - m.b * m.b) AS nll
FROM p, m
