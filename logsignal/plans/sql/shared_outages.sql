-- Every outage with the number of other services that failed at the same time, and the one that failed first.
WITH e AS (
  SELECT time_usec, time_usec // 1000000 - (time_usec // 1000000) % 300 AS seconds, coalesce(proto_content.service_name, '') AS service,
         coalesce(proto_content.status.code, 0) <> 0 AS failed
  FROM log_entries WHERE time_usec > 0
), iv AS (
  SELECT service, seconds, count(*) AS n, count(*) FILTER (failed) AS failed, min(time_usec) FILTER (failed) AS first_usec FROM e GROUP BY ALL
), bad AS (
  SELECT *, seconds - 300 * row_number() OVER (PARTITION BY service ORDER BY seconds) AS run FROM iv WHERE 2 * failed > n
), inc AS (
  SELECT service, min(seconds) AS s, max(seconds) + 300 AS e, min(first_usec) AS first_usec FROM bad GROUP BY service, run HAVING sum(failed) >= 2
)
SELECT a.service, a.s AS start_seconds, a.e AS end_seconds, count(DISTINCT b.service) - 1 AS other_services,
       arg_min(b.service, (b.first_usec, b.service)) AS first_service, a.first_usec - min(b.first_usec) AS lead_us
FROM inc a JOIN inc b ON a.s < b.e AND b.s < a.e GROUP BY a.service, a.s, a.e, a.first_usec
