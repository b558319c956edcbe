-- Per entity and field over the long 2 s interval table: min, max, total, mean over 5 configured intervals, range deviation.
WITH e AS (
  SELECT (time_usec // 1000000) - (time_usec // 1000000) % 2 AS seconds,
         coalesce(proto_content.service_name, '') AS service,
         coalesce(len(proto_content.operations), 0) AS q,
         coalesce(len(proto_content.check_errors), 0) AS c,
         coalesce(len(proto_content.quota_errors), 0) AS u,
         CASE WHEN coalesce(proto_content.status.code, 0) <> 0 THEN 1 ELSE 0 END AS f
  FROM log_entries WHERE time_usec > 0
), s AS (
  SELECT seconds, service, sum(q) AS q, sum(c) AS c, sum(u) AS u, sum(f) AS f FROM e GROUP BY 1, 2
), ops AS (
  SELECT (time_usec // 1000000) - (time_usec // 1000000) % 2 AS seconds, coalesce(o.consumer_project_id, '') AS consumer
  FROM (SELECT time_usec, unnest(proto_content.operations) AS o FROM log_entries WHERE time_usec > 0)
), lng AS (
  SELECT 'service' AS entity_type, service AS entity_name, 'query' AS field_name, q AS v FROM s
  UNION ALL SELECT 'service', service, 'check', c FROM s
  UNION ALL SELECT 'service', service, 'quota', u FROM s
  UNION ALL SELECT 'service', service, 'status', f FROM s
  UNION ALL SELECT 'consumer', consumer, 'query', count(*) FROM ops GROUP BY seconds, consumer
)
SELECT entity_type, entity_name, field_name, CAST(min(v) AS BIGINT) AS min_value, CAST(max(v) AS BIGINT) AS max_value,
       CAST(sum(v) AS BIGINT) AS sum_value, sum(v) / 5.0 AS mean_value,
       CASE WHEN sum(v) = 0 THEN 0.0 ELSE (max(v) - min(v)) / CAST(sum(v) AS DOUBLE) END AS deviation
FROM lng GROUP BY 1, 2, 3
