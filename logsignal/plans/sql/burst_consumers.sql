-- Every consumer's share of a service's traffic burst, and its share outside of bursts in the same week.
WITH scores AS (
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
), calls AS (
  SELECT seconds, service, coalesce(o.consumer_project_id, '') AS consumer, count(*) AS query
  FROM (SELECT time_usec // 1000000 - (time_usec // 1000000) % 300 AS seconds, coalesce(proto_content.service_name, '') AS service,
               unnest(proto_content.operations) AS o
        FROM log_entries WHERE time_usec > 0) GROUP BY ALL
), m AS (
  SELECT c.*, s.is_burst, s.query AS total, date_trunc('week', make_timestamp(seconds * 1000000)) AS week
  FROM calls c JOIN scores s USING (seconds, service)
), usual AS (
  SELECT week, service, consumer, sum(query) AS n FROM m WHERE NOT is_burst GROUP BY ALL
), usual_all AS (
  SELECT week, service, sum(n) AS n FROM usual GROUP BY ALL
)
SELECT m.seconds, m.service, m.consumer, m.query, m.query / m.total AS burst_share,
       CAST(CASE WHEN a.n > 0 THEN coalesce(u.n, 0) / a.n END AS DOUBLE) AS usual_share
FROM m LEFT JOIN usual u ON u.week = m.week AND u.service = m.service AND u.consumer = m.consumer
       LEFT JOIN usual_all a ON a.week = m.week AND a.service = m.service
WHERE m.is_burst
