-- Five-minute query counts of every service against the mean and deviation of its own week.
WITH iv AS (
  SELECT time_usec // 1000000 - (time_usec // 1000000) % 300 AS seconds, coalesce(proto_content.service_name, '') AS service,
         CAST(sum(coalesce(len(proto_content.operations), 0)) AS BIGINT) AS query
  FROM log_entries WHERE time_usec > 0 GROUP BY 1, 2
), s AS (
  SELECT *, avg(query) OVER w AS mean, stddev_samp(query) OVER w AS std
  FROM iv WINDOW w AS (PARTITION BY service, date_trunc('week', make_timestamp(seconds * 1000000)))
)
SELECT seconds, service, query, mean, std, CASE WHEN std > 0 THEN (query - mean) / std END AS zscore,
       coalesce(std > 0 AND (query - mean) / std > 3, false) AS is_burst
FROM s
