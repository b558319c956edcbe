-- Density of every point under the independent-feature Gaussian; zero-variance features left out.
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
), g AS (SELECT count(*) AS n, avg(x) AS mx, var_pop(x) AS vx, avg(y) AS my, var_pop(y) AS vy FROM p)
SELECT p.service, p.x, p.y, (CASE WHEN g.vx > 0 THEN exp(-(p.x - g.mx) * (p.x - g.mx) / (2 * g.vx)) / sqrt(2 * pi() * g.vx) ELSE 1.0 END) *
       (CASE WHEN g.vy > 0 THEN exp(-(p.y - g.my) * (p.y - g.my) / (2 * g.vy)) / sqrt(2 * pi() * g.vy) ELSE 1.0 END) AS density
FROM p, g
