-- Service statistics over one row per insert_id, next to those over all rows.
WITH once AS (SELECT DISTINCT ON (insert_id) * FROM log_entries),
a AS (
WITH e AS (
  SELECT time_usec // 1000000 AS s,
         coalesce(proto_content.service_name, '') AS service,
         coalesce(len(proto_content.operations), 0) AS q,
         coalesce(len(proto_content.check_errors), 0) AS c,
         coalesce(len(proto_content.quota_errors), 0) AS u,
         CASE WHEN coalesce(proto_content.status.code, 0) <> 0 THEN 1 ELSE 0 END AS f
  FROM once WHERE time_usec > 0
), iv AS (
  SELECT s - s % 2 AS seconds, service, sum(q) AS q, sum(c) AS c, sum(u) AS u, sum(f) AS f
  FROM e GROUP BY 1, 2
), t AS (
  SELECT service, CAST(sum(q) AS BIGINT) AS qs, CAST(sum(c) AS BIGINT) AS cs, CAST(sum(u) AS BIGINT) AS us,
         CAST(sum(f) AS BIGINT) AS fs, max(q) AS hi, min(q) AS lo
  FROM iv GROUP BY service
)
SELECT service, qs AS query_sum, cs AS check_error_sum, us AS quota_error_sum, fs AS status_error_sum,
       qs / 5.0 AS query_per_interval,
       CASE WHEN qs = 0 THEN 0.0 ELSE (hi - lo) / CAST(qs AS DOUBLE) END AS query_dev,
       CASE WHEN qs = 0 THEN (CASE WHEN cs = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE cs / CAST(qs AS DOUBLE) END AS check_error_ratio,
       CASE WHEN qs = 0 THEN (CASE WHEN us = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE us / CAST(qs AS DOUBLE) END AS quota_error_ratio,
       CASE WHEN qs = 0 THEN (CASE WHEN fs = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE fs / CAST(qs AS DOUBLE) END AS status_error_ratio
FROM t
),
b AS (
WITH e AS (
  SELECT time_usec // 1000000 AS s,
         coalesce(proto_content.service_name, '') AS service,
         coalesce(len(proto_content.operations), 0) AS q,
         coalesce(len(proto_content.check_errors), 0) AS c,
         coalesce(len(proto_content.quota_errors), 0) AS u,
         CASE WHEN coalesce(proto_content.status.code, 0) <> 0 THEN 1 ELSE 0 END AS f
  FROM log_entries WHERE time_usec > 0
), iv AS (
  SELECT s - s % 2 AS seconds, service, sum(q) AS q, sum(c) AS c, sum(u) AS u, sum(f) AS f
  FROM e GROUP BY 1, 2
), t AS (
  SELECT service, CAST(sum(q) AS BIGINT) AS qs, CAST(sum(c) AS BIGINT) AS cs, CAST(sum(u) AS BIGINT) AS us,
         CAST(sum(f) AS BIGINT) AS fs, max(q) AS hi, min(q) AS lo
  FROM iv GROUP BY service
)
SELECT service, qs AS query_sum, cs AS check_error_sum, us AS quota_error_sum, fs AS status_error_sum,
       qs / 5.0 AS query_per_interval,
       CASE WHEN qs = 0 THEN 0.0 ELSE (hi - lo) / CAST(qs AS DOUBLE) END AS query_dev,
       CASE WHEN qs = 0 THEN (CASE WHEN cs = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE cs / CAST(qs AS DOUBLE) END AS check_error_ratio,
       CASE WHEN qs = 0 THEN (CASE WHEN us = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE us / CAST(qs AS DOUBLE) END AS quota_error_ratio,
       CASE WHEN qs = 0 THEN (CASE WHEN fs = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END) ELSE fs / CAST(qs AS DOUBLE) END AS status_error_ratio
FROM t
),
r AS (
  SELECT coalesce(proto_content.service_name, '') AS service, count(*) - count(DISTINCT insert_id) AS redelivered
  FROM log_entries WHERE time_usec > 0 GROUP BY 1
)
SELECT a.*, b.query_sum AS query_sum_all, b.check_error_sum AS check_error_sum_all, b.quota_error_sum AS quota_error_sum_all, b.status_error_sum AS status_error_sum_all, b.query_per_interval AS query_per_interval_all, b.query_dev AS query_dev_all, b.check_error_ratio AS check_error_ratio_all, b.quota_error_ratio AS quota_error_ratio_all, b.status_error_ratio AS status_error_ratio_all, redelivered
FROM a JOIN b USING (service) JOIN r USING (service)
