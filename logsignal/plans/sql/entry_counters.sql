-- Per counted entry of log_entries: event time, 2 s interval start, service and the four counters.
SELECT insert_id,
       make_timestamp(time_usec) AS event_time,
       CAST((time_usec // 1000000) - (time_usec // 1000000) % 2 AS BIGINT) AS seconds,
       coalesce(proto_content.service_name, '') AS service,
       CAST(coalesce(len(proto_content.operations), 0) AS BIGINT) AS query,
       CAST(coalesce(len(proto_content.check_errors), 0) AS BIGINT) AS check_error,
       CAST(coalesce(len(proto_content.quota_errors), 0) AS BIGINT) AS quota_error,
       CAST(CASE WHEN coalesce(proto_content.status.code, 0) <> 0 THEN 1 ELSE 0 END AS BIGINT) AS status_error
FROM log_entries WHERE time_usec > 0
