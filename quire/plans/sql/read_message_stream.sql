-- Result of the read_message_stream job over the input tables (DuckDB dialect).
SELECT "partition", "offset", ingest_ts, key, value FROM event_messages
