-- Gap-free 300 s series of the four counters per service, from its first to its last counted interval.
WITH e AS (
  SELECT (time_usec // 1000000) - (time_usec // 1000000) % 300 AS seconds,
         coalesce(proto_content.service_name, '') AS service,
         coalesce(len(proto_content.operations), 0) AS q,
         coalesce(len(proto_content.check_errors), 0) AS c,
         coalesce(len(proto_content.quota_errors), 0) AS u,
         CASE WHEN coalesce(proto_content.status.code, 0) <> 0 THEN 1 ELSE 0 END AS f
  FROM log_entries WHERE time_usec > 0
), iv AS (
  SELECT seconds, service, sum(q) AS q, sum(c) AS c, sum(u) AS u, sum(f) AS f FROM e GROUP BY 1, 2
), span AS (
  SELECT service, min(seconds) AS lo, max(seconds) AS hi FROM iv GROUP BY service
), grid AS (
  SELECT service, unnest(range(lo, hi + 300, 300)) AS seconds FROM span
)
SELECT CAST(g.seconds AS BIGINT) AS seconds, g.service,
       CAST(coalesce(iv.q, 0) AS BIGINT) AS query, CAST(coalesce(iv.c, 0) AS BIGINT) AS check_error,
       CAST(coalesce(iv.u, 0) AS BIGINT) AS quota_error, CAST(coalesce(iv.f, 0) AS BIGINT) AS status_error
FROM grid g LEFT JOIN iv ON iv.service = g.service AND iv.seconds = g.seconds
