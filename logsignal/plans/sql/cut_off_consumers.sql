-- Consumers that a service has refused ever since their last accepted request.
WITH e AS (
  SELECT DISTINCT ON (insert_id) insert_id, time_usec, proto_content AS p FROM log_entries WHERE time_usec > 0
), r AS (
  SELECT DISTINCT insert_id, time_usec, coalesce(p.service_name, '') AS service, o.consumer_project_id AS consumer,
         coalesce(len(p.check_errors), 0) > 0 AS refused, p.check_errors AS errors
  FROM (SELECT insert_id, time_usec, p, unnest(p.operations) AS o FROM e) WHERE coalesce(o.consumer_project_id, '') <> ''
), later AS (
  SELECT *, max(time_usec) FILTER (NOT refused) OVER (PARTITION BY service, consumer) AS last FROM r
  QUALIFY refused AND time_usec > last
), codes AS (
  SELECT service, consumer, coalesce(x.code, '') AS code, count(*) AS n FROM (SELECT service, consumer, unnest(errors) AS x FROM later) GROUP BY service, consumer, coalesce(x.code, '')
  QUALIFY row_number() OVER (PARTITION BY service, consumer ORDER BY count(*) DESC, coalesce(x.code, '')) = 1
)
SELECT service, consumer, make_timestamp(last) AS last_accepted, make_timestamp(min(time_usec)) AS refused_since,
       count(*) AS refused, any_value(code) AS error_code
FROM later JOIN codes USING (service, consumer) GROUP BY service, consumer, last
