-- Runs of adjacent five-minute intervals in which most entries of a service failed.
WITH e AS (
  SELECT time_usec // 1000000 - (time_usec // 1000000) % 300 AS seconds, coalesce(proto_content.service_name, '') AS service,
         proto_content.status.code AS code, proto_content.operations AS ops
  FROM log_entries WHERE time_usec > 0
), iv AS (
  SELECT service, seconds, count(*) AS n, count(*) FILTER (code <> 0) AS failed FROM e GROUP BY ALL
), bad AS (
  SELECT *, seconds - 300 * row_number() OVER (PARTITION BY service ORDER BY seconds) AS run FROM iv WHERE 2 * failed > n
), inc AS (
  SELECT service, run, min(seconds) AS start_seconds, max(seconds) + 300 AS end_seconds, CAST(sum(n) AS BIGINT) AS entries,
         CAST(sum(failed) AS BIGINT) AS failed_entries
  FROM bad GROUP BY ALL HAVING sum(failed) >= 2
), f AS (
  SELECT inc.service, start_seconds, code, ops
  FROM inc JOIN e ON e.service = inc.service AND e.seconds >= start_seconds AND e.seconds < end_seconds WHERE code <> 0
), codes AS (
  SELECT service, start_seconds, code FROM f GROUP BY service, start_seconds, code
  QUALIFY row_number() OVER (PARTITION BY service, start_seconds ORDER BY count(*) DESC, code) = 1
), callers AS (
  SELECT service, start_seconds, count(DISTINCT coalesce(o.consumer_project_id, '')) AS consumers
  FROM (SELECT service, start_seconds, unnest(ops) AS o FROM f) GROUP BY ALL
)
SELECT service, start_seconds, end_seconds, entries, failed_entries, code AS top_status_code, coalesce(consumers, 0) AS consumers
FROM inc JOIN codes USING (service, start_seconds) LEFT JOIN callers USING (service, start_seconds)
