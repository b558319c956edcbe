-- Gaussian fitted on the log_entries services, scoring the exported statistics.
WITH e AS (
  SELECT time_usec // 1000000 AS s,
         coalesce(proto_content.service_name, '') AS service,
         coalesce(len(proto_content.operations), 0) AS q,
         CASE WHEN coalesce(proto_content.status.code, 0) <> 0 THEN 1 ELSE 0 END AS fl
  FROM log_entries WHERE time_usec > 0
), st AS (
  SELECT service, sum(q) AS qs, sum(fl) AS fs FROM e GROUP BY service
), p AS (
  SELECT service, log10(qs) AS x, log10(fs + 1) AS y FROM st WHERE service <> '' AND qs > 0
), g AS (SELECT count(*) AS n, avg(x) AS mx, var_pop(x) AS vx, avg(y) AS my, var_pop(y) AS vy FROM p), f AS (
  SELECT service,
         TRY_CAST(querySum AS DOUBLE) AS query_count, TRY_CAST(checkErrorSum AS DOUBLE) AS check_error_count,
         TRY_CAST(quotaErrorSum AS DOUBLE) AS quota_error_count, TRY_CAST(statusErrorSum AS DOUBLE) AS status_error_count,
         TRY_CAST(checkErrorRatio AS DOUBLE) AS check_error_ratio, TRY_CAST(quotaErrorRatio AS DOUBLE) AS quota_error_ratio,
         TRY_CAST(statusErrorRatio AS DOUBLE) AS status_error_ratio
  FROM exported_service_stats WHERE service <> ''
), q AS (
  SELECT service, log10(query_count) AS x, log10(status_error_count + 1) AS y
  FROM f WHERE query_count > 0 AND NOT isnan(query_count)
)
SELECT q.service, q.x, q.y, (CASE WHEN g.vx > 0 THEN exp(-(q.x - g.mx) * (q.x - g.mx) / (2 * g.vx)) / sqrt(2 * pi() * g.vx) ELSE 1.0 END) *
       (CASE WHEN g.vy > 0 THEN exp(-(q.y - g.my) * (q.y - g.my) / (2 * g.vy)) / sqrt(2 * pi() * g.vy) ELSE 1.0 END) AS density,
       ((CASE WHEN g.vx > 0 THEN exp(-(q.x - g.mx) * (q.x - g.mx) / (2 * g.vx)) / sqrt(2 * pi() * g.vx) ELSE 1.0 END) *
       (CASE WHEN g.vy > 0 THEN exp(-(q.y - g.my) * (q.y - g.my) / (2 * g.vy)) / sqrt(2 * pi() * g.vy) ELSE 1.0 END)) < 3e-4 AS is_outlier
FROM q, g
