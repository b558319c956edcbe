-- Service totals of log_entries against those of the exported run.
WITH now AS (
  SELECT coalesce(proto_content.service_name, '') AS service, CAST(sum(coalesce(len(proto_content.operations), 0)) AS DOUBLE) AS q,
         CAST(count(*) FILTER (proto_content.status.code <> 0) AS DOUBLE) AS f
  FROM log_entries WHERE time_usec > 0 GROUP BY 1
), n AS (
  SELECT service, q AS query_now,
         CASE WHEN q > 0 THEN f / q WHEN f > 0 THEN 'Infinity'::DOUBLE ELSE 'NaN'::DOUBLE END AS failure_now
  FROM now WHERE service <> ''
), b AS (
  SELECT service, TRY_CAST(querySum AS DOUBLE) AS query_before, TRY_CAST(statusErrorRatio AS DOUBLE) AS failure_before
  FROM exported_service_stats WHERE service <> ''
)
SELECT coalesce(b.service, n.service) AS service,
       CASE WHEN b.service IS NULL THEN 'new' WHEN n.service IS NULL THEN 'gone' ELSE 'kept' END AS state,
       query_before, query_now, CASE WHEN isfinite(query_before) AND query_before > 0 THEN query_now / query_before END AS query_growth,
       failure_before, failure_now,
       CASE WHEN isfinite(failure_before) AND isfinite(failure_now) THEN failure_now - failure_before END AS failure_change
FROM b FULL JOIN n ON b.service = n.service
