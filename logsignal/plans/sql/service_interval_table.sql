-- Per (2 s interval, service) sums of the four entry counters over log_entries.
WITH e AS (
  SELECT time_usec // 1000000 AS s,
         coalesce(proto_content.service_name, '') AS service,
         coalesce(len(proto_content.operations), 0) AS q,
         coalesce(len(proto_content.check_errors), 0) AS c,
         coalesce(len(proto_content.quota_errors), 0) AS u,
         CASE WHEN coalesce(proto_content.status.code, 0) <> 0 THEN 1 ELSE 0 END AS f
  FROM log_entries WHERE time_usec > 0
)
SELECT CAST(s - s % 2 AS BIGINT) AS seconds, service, CAST(sum(q) AS BIGINT) AS query,
       CAST(sum(c) AS BIGINT) AS check_error, CAST(sum(u) AS BIGINT) AS quota_error, CAST(sum(f) AS BIGINT) AS status_error
FROM e GROUP BY 1, 2
