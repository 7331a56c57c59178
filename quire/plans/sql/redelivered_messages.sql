-- Result of the redelivered_messages job over the input tables (DuckDB dialect).
WITH m AS (
  SELECT "partition", "offset", ingest_ts, key, value FROM event_messages WHERE value IS NOT NULL
),
ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY key, value) AS deliveries,
    first_value("partition") OVER w AS first_partition,
    first_value("offset") OVER w AS first_offset,
    first_value(ingest_ts) OVER w AS first_ingest_ts,
    row_number() OVER w AS r
  FROM m
  WINDOW w AS (PARTITION BY key, value ORDER BY ingest_ts, "partition", "offset")
)
SELECT "partition", "offset", ingest_ts, first_partition, first_offset, first_ingest_ts, deliveries::BIGINT AS deliveries
FROM ranked
WHERE r > 1
