-- The latest day's hourly queries of every service against the six days before.
WITH h AS (
  SELECT coalesce(proto_content.service_name, '') AS service, time_usec // 86400000000 AS day,
         CAST(time_usec // 3600000000 % 24 AS INTEGER) AS hour, CAST(sum(coalesce(len(proto_content.operations), 0)) AS BIGINT) AS query
  FROM log_entries WHERE time_usec > 0 GROUP BY ALL
), d AS (SELECT max(day) AS d FROM h),
hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
grid AS (
  SELECT service, day, hour FROM (SELECT DISTINCT service FROM h, d WHERE day < d AND day >= d - 6) s,
         (SELECT d - 1 - range AS day FROM d, range(6)) t, hours
), profile AS (
  SELECT service, hour, avg(coalesce(query, 0)) AS expected, stddev_samp(coalesce(query, 0)) AS deviation
  FROM grid LEFT JOIN h USING (service, day, hour) GROUP BY ALL
), today AS (SELECT h.* FROM h, d WHERE day = d)
SELECT service, hour, coalesce(query, 0) AS query, expected, deviation,
       CASE WHEN deviation > 0 THEN (coalesce(query, 0) - expected) / deviation END AS zscore
FROM (SELECT service FROM today UNION SELECT service FROM profile) s CROSS JOIN hours
     LEFT JOIN today USING (service, hour) LEFT JOIN profile USING (service, hour)
