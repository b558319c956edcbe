-- Detectors trained on this week's entries, voting on the services of the exported run.
WITH iv AS (
  SELECT coalesce(proto_content.service_name, '') AS service, coalesce(len(proto_content.operations), 0) AS q,
         CASE WHEN proto_content.status.code <> 0 THEN 1 ELSE 0 END AS f
  FROM log_entries WHERE time_usec > 0
), t AS (
  SELECT log10(sum(q)) AS x, log10(sum(f) + 1) AS y FROM iv GROUP BY service HAVING service <> '' AND sum(q) > 0
), m AS (
  SELECT avg(x) AS mx, var_pop(x) AS vx, avg(y) AS my, var_pop(y) AS vy FROM t
), core AS (
  SELECT DISTINCT a.x, a.y FROM t a WHERE (SELECT count(*) FROM t b WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 0.6 * 0.6) >= 3
), p AS (
  SELECT service, log10(CAST(querySum AS DOUBLE)) AS x, log10(CAST(statusErrorSum AS DOUBLE) + 1) AS y
  FROM exported_service_stats WHERE service <> '' AND CAST(querySum AS DOUBLE) > 0
), v AS (
  SELECT service, x, y, x > 2.5 AND y / x > 0.7 AS by_rule,
         (CASE WHEN vx > 0 THEN exp(-((x - mx) ** 2) / (2 * vx)) / sqrt(2 * pi() * vx) ELSE 1 END)
         * (CASE WHEN vy > 0 THEN exp(-((y - my) ** 2) / (2 * vy)) / sqrt(2 * pi() * vy) ELSE 1 END) < 3e-4 AS by_gaussian,
         NOT EXISTS (SELECT 1 FROM core WHERE (p.x - core.x) ** 2 + (p.y - core.y) ** 2 <= 0.6 * 0.6) AS by_dbscan
  FROM p, m
)
SELECT *, CAST(by_rule AS INT) + CAST(by_gaussian AS INT) + CAST(by_dbscan AS INT) AS votes FROM v
