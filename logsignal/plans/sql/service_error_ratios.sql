-- Per service and error kind: the error total, the query total and their ratio (NaN for 0/0, Infinity for n/0).
WITH t AS (
  SELECT coalesce(proto_content.service_name, '') AS service,
         CAST(sum(coalesce(len(proto_content.operations), 0)) AS BIGINT) AS q,
         CAST(sum(coalesce(len(proto_content.check_errors), 0)) AS BIGINT) AS c,
         CAST(sum(coalesce(len(proto_content.quota_errors), 0)) AS BIGINT) AS u,
         CAST(sum(CASE WHEN coalesce(proto_content.status.code, 0) <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS f
  FROM log_entries WHERE time_usec > 0 GROUP BY 1
), k AS (
  SELECT service, 'check' AS field_name, c AS field_sum, q AS query_sum FROM t
  UNION ALL SELECT service, 'quota', u, q FROM t
  UNION ALL SELECT service, 'status', f, q FROM t
)
SELECT service, field_name, field_sum, query_sum,
       CASE WHEN query_sum = 0 THEN (CASE WHEN field_sum = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END)
            ELSE field_sum / CAST(query_sum AS DOUBLE) END AS ratio
FROM k
