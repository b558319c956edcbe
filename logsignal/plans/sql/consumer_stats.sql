-- Per-consumer query statistics over log_entries, interval 2 s, configured interval count 5.
WITH ops AS (
  SELECT (time_usec // 1000000) - (time_usec // 1000000) % 2 AS seconds,
         coalesce(o.consumer_project_id, '') AS consumer
  FROM (SELECT time_usec, unnest(proto_content.operations) AS o FROM log_entries WHERE time_usec > 0)
), iv AS (
  SELECT seconds, consumer, count(*) AS q FROM ops GROUP BY 1, 2
)
SELECT consumer, CAST(sum(q) AS BIGINT) AS query_sum, sum(q) / 5.0 AS query_per_interval,
       CASE WHEN sum(q) = 0 THEN 0.0 ELSE (max(q) - min(q)) / CAST(sum(q) AS DOUBLE) END AS query_dev
FROM iv GROUP BY consumer
