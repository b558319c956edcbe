-- Mean surprise of each consumer's successive calls under the steps of all other consumers.
WITH e AS (
  SELECT DISTINCT ON (insert_id) insert_id, time_usec, proto_content.operations AS ops FROM log_entries WHERE time_usec > 0
), c AS (
  SELECT insert_id, time_usec, unnest(ops) AS o, generate_subscripts(ops, 1) AS pos FROM e
), calls AS (
  SELECT o.consumer_project_id AS consumer, coalesce(o.operation_name, '') AS name, time_usec, insert_id, pos
  FROM c WHERE coalesce(o.consumer_project_id, '') <> ''
), steps AS (
  SELECT consumer, lag(name) OVER (PARTITION BY consumer ORDER BY time_usec, insert_id, pos) AS a, name AS b FROM calls
), own AS (
  SELECT consumer, a, b, count(*) AS n FROM steps WHERE a IS NOT NULL GROUP BY ALL
), known AS (
  SELECT *, sum(n) OVER (PARTITION BY a, b) - n AS k, sum(n) OVER (PARTITION BY a) - sum(n) OVER (PARTITION BY consumer, a) AS m FROM own
)
SELECT consumer, CAST(sum(n) AS BIGINT) AS steps,
       sum(-ln((k + 1) / (m + (SELECT count(DISTINCT name) FROM calls))) * n) / sum(n) AS surprise
FROM known GROUP BY consumer
