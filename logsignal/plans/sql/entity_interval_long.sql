-- Service (four fields) and consumer (query) counters per 2 s interval, in one long table.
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
)
SELECT CAST(seconds AS BIGINT) AS seconds, 'service' AS entity_type, service AS entity_name, 'query' AS field_name, CAST(q AS BIGINT) AS field_value FROM s
UNION ALL SELECT CAST(seconds AS BIGINT), 'service', service, 'check', CAST(c AS BIGINT) FROM s
UNION ALL SELECT CAST(seconds AS BIGINT), 'service', service, 'quota', CAST(u AS BIGINT) FROM s
UNION ALL SELECT CAST(seconds AS BIGINT), 'service', service, 'status', CAST(f AS BIGINT) FROM s
UNION ALL SELECT CAST(seconds AS BIGINT), 'consumer', consumer, 'query', CAST(count(*) AS BIGINT) FROM ops GROUP BY seconds, consumer
