-- Named services of log_entries with rule labels and Gaussian outlier flags (totals do not depend on the interval).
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
), g AS (SELECT count(*) AS n, avg(x) AS mx, var_pop(x) AS vx, avg(y) AS my, var_pop(y) AS vy FROM p), d AS (
  SELECT p.service, p.x, p.y, (CASE WHEN g.vx > 0 THEN exp(-(p.x - g.mx) * (p.x - g.mx) / (2 * g.vx)) / sqrt(2 * pi() * g.vx) ELSE 1.0 END) *
       (CASE WHEN g.vy > 0 THEN exp(-(p.y - g.my) * (p.y - g.my) / (2 * g.vy)) / sqrt(2 * pi() * g.vy) ELSE 1.0 END) AS density
  FROM p, g
)
SELECT service, x, y, CASE WHEN x > 2.5 AND y / x > 0.7 THEN 1 ELSE 0 END AS rule_label, density,
       density < 3e-4 AS is_outlier
FROM d
